"""Raw documents to packed training sequences, one stage after the other.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.llm.decontamination import benchmark_blocks, matches
from paymetrics.llm.jobs import LEAKED_SHARE, rank_file, table
from paymetrics.llm.language_id import UNDETERMINED, language_of, learn_languages
from paymetrics.llm.packing import pack_documents
from paymetrics.llm.secrets import mask_secrets, scan_secrets
from paymetrics.llm.simhash import near_duplicates
from paymetrics.session import new_work_dir


#: Least cosine with a known language, for texts long enough to judge by it (characters).  A text in an unknown
#: language comes out near 0, and so may a sentence of a few words in a known one.
LEAST_COSINE, JUDGED_LENGTH = 0.15, 200


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: list[str] | None = None) -> DataFrame:
    """Keep documents in the given languages, by default in any that the labelled documents show.

    Null texts and texts without a letter go, and so do longer texts that are unlike every language.
    """
    profiles = learn_languages(docs)
    if not profiles.names:  # nothing is labelled: any letter counts
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def kept(found: Column) -> Column:
        alike = (found["score"] >= LEAST_COSINE) | (F.length("text") < JUDGED_LENGTH)
        return (found["lang"] != UNDETERMINED) & alike & (F.lit(True) if languages is None else found["lang"].isin(languages))

    return docs.where(F.exists(F.array(language_of(F.col("text"), profiles)), kept))  # judges each text once


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and once where rows repeat.

    A hash of the text tells documents with the same id, or without one, apart; those without come last.
    """
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")))
    first = near_duplicates(keyed, doc_id="_row", shingle=3, distance=2).where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    benchmark = table(spark, sf_dir, "benchmark")
    kind, clean = benchmark.schema["item_id"].dataType.simpleString(), docs
    for items in benchmark_blocks(docs, benchmark, least_share=LEAKED_SHARE):
        clean = clean.where(F.size(matches(F.col("text"), items, kind, LEAKED_SHARE)) == 0)
    return clean


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new length.  All documents stay."""
    found = scan_secrets(docs, repository=F.concat_ws("/", "source", "lang")).where(F.size("secrets") > 0)
    found = found.dropDuplicates(["doc_id", "text_key"]).withColumnsRenamed({"doc_id": "_found", "text_key": "_key", "secrets": "_secrets"})
    same = F.col("doc_id").eqNullSafe(F.col("_found")) & (F.xxhash64("text") == F.col("_key"))
    joined = docs.join(found, same, "left").withColumn("_masked", mask_secrets(F.col("text"), F.col("_secrets")))
    changed = F.col("_secrets").isNotNull()
    kept = {"text": F.when(changed, F.col("_masked")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.when(changed, F.length("_masked")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(kept).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored below the checkpoint folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
