"""The operators applied to the tables of a folder, with production parameters.

Each function takes a session and a folder that holds ``<table>.parquet`` and
returns a lazy DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import find_benchmark
from .language_id import language_of, learn_languages
from .language_model import score_texts, train_trie
from .packing import pack_documents
from .quality_classifier import classify_quality
from .quality_rules import filter_quality
from .secrets import scan_secrets
from .simhash import near_duplicates
from .slack_packing import pack_tightly
from .token_counts import count_section_tokens
from .url_filter import Rule, judge_urls, matching_rule, with_url_parts

#: A document leaks a benchmark item if it aligns with this share of it.
LEAKED_SHARE = 0.4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the documents lies in the packed sequences, with a checksum of each piece's ids."""
    packed = pack_documents(table(spark, folder, "documents"), rank_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket",
    )


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the documents lies in the fewest sequences, with a checksum of its ids."""
    packed = pack_tightly(table(spark, folder, "documents"), rank_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of them; the rest measures the accuracy."""
    documents = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = learn_languages(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates: three-word shingles, at most two differing bits."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether it is kept: long enough, not repetitive, and usual for its language and source."""
    judged = filter_quality(table(spark, folder, "documents"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & F.col("usual")).alias("kept"), "failed",
    )


#: Sites whose verdict is settled.
SITE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL; the pages that a site rule settles are the labels to learn from."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    labelled = with_url_parts(pages).select("url", matching_rule(SITE_RULES)["verdict"].alias("verdict")).where("verdict is not null")
    return judge_urls(pages, labelled, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document.  A source counts as owner, its texts in one language as a repository."""
    repository = F.concat_ws("/", "source", "lang")
    found = scan_secrets(table(spark, folder, "documents"), repository=repository)
    spans = lambda kept: F.array_join(F.transform(kept, lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda item: item["kind"].isin(*kinds))
    number = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(spans(of("assign", "access", "hex")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda item: item["live"])).alias("n_live"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that align with a large share of a benchmark item."""
    return find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"), least_share=LEAKED_SHARE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text and site; the source is the host and a language in it a path."""
    documents = table(spark, folder, "documents")
    judged = classify_quality(documents, table(spark, folder, "labels"), host="source", path="lang")
    return judged.withColumn("kept", F.col("quality") >= 0.5)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of each line of the documents; a token that crosses lines counts for the first."""
    return count_section_tokens(table(spark, folder, "documents"), rank_file(), crossing="first")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a trigram model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = table(spark, folder, "documents")
    trie = train_trie(documents.where(~held_out))
    scored = score_texts(documents, trie)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(trie.tokens).cast("long").alias("train_tokens"), "base_score", "score")
