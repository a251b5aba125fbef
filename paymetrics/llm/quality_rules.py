"""Quality rules whose cutoffs follow each language and source.

Every document is measured once.  Mergeable quantile sketches of the measures, one for each
language and source, give the range of the usual documents there, and a document outside it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.session import with_checkpoints

from .blocks import SPACES

#: Words in the windows whose repetition counts.
WINDOW = 8

#: Measures (higher is worse) and how far above the usual range each may always go.
TOLERANCE = {"symbol_share": 0.03, "duplicate_line_share": 0.3, "repeat_share": 0.3, "capital_share": 0.3, "mark_share": 0.1, "echo_share": 0.2}


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, symbols, repeated lines and repeated words, and the shares that ``TOLERANCE`` names.

    Words are separated by white space.  ``n_repeat_words`` counts the words inside eight-word
    windows that occur twice or more in the text.  A null text has no words and all counts are 0.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    count = lambda kept: F.length(F.regexp_replace(whole, kept, ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    step = documents.withColumn("_words", F.array_remove(F.split(whole, SPACES), "")).withColumn("_lines", lines)
    step = step.withColumns({"n_words": F.size("_words").cast("long"), "_hash": F.transform("_words", lambda word: F.xxhash64(word))})
    for width in (1, 2, 4):  # the hash of twice as many words from two neighbours' hashes
        step = step.withColumn("_hash2", F.zip_with("_hash", F.slice("_hash", 1 + width, F.greatest("n_words", F.lit(1)).cast("int")), lambda a, b: F.xxhash64(a, b)))
        if width == 1:
            echoes = F.zip_with("_hash", F.slice("_hash", 2, F.greatest("n_words", F.lit(1)).cast("int")), lambda a, b: a == b)
            step = step.withColumn("_echo", F.size(F.filter(echoes, lambda same: same)))
        step = step.drop("_hash").withColumnRenamed("_hash2", "_hash")
    step = step.withColumn("_hash", F.slice("_hash", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")))
    repeats = F.size(F.array_distinct("_hash")) < F.size("_hash")
    step = step.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_hash", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))))
    same = lambda item, at: item["value"].eqNullSafe(F.get("_sorted", at)["value"])
    again = F.filter("_sorted", lambda item, at: same(item, at - 1) | same(item, at + 1))
    step = step.withColumn("_at", F.array_sort(F.transform(again, lambda item: item["at"])))
    covered = F.transform("_at", lambda start, at: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", at + 1) - start, F.lit(WINDOW))))
    step = step.withColumns({
        "word_chars": count(SPACES).cast("long"),
        "n_symbols": (F.length(whole) - count(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, more: total + more), F.lit(0)).cast("long"),
        "_capitals": F.length(whole) - count(r"\p{Lu}+"),
        "_marks": F.length(whole) - count(r"[!?=~^@_\\]+"),
        "_n_lines": F.size("_lines"),
    })
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return step.withColumns({
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("_capitals") / chars,
        "mark_share": F.col("_marks") / chars,
        "echo_share": F.col("_echo") / words,
    }).drop("_words", "_lines", "_hash", "_sorted", "_at", "_echo", "_capitals", "_marks", "_n_lines")


def usual_limits(measured: DataFrame, keys: list[str], *, spread: float = 4.0, least_rows: int = 50) -> DataFrame:
    """The highest usual value of each measure for each combination of the keys.

    That is the upper quartile plus ``spread`` times the distance between the quartiles, or plus
    the measure's tolerance if that is more.  A group with fewer than ``least_rows`` documents
    takes the quartiles of all groups' sketches merged.
    """
    sketches = measured.groupBy(*keys).agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(name).alias(name) for name in TOLERANCE)).checkpoint()
    merged = sketches.agg(*(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in TOLERANCE))
    chosen = lambda name: F.when(F.col("rows") < least_rows, F.col(f"all_{name}")).otherwise(F.col(name))

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(chosen(name), F.lit(rank)) for rank in (0.25, 0.75))
        return high + F.greatest(spread * (high - low), F.lit(TOLERANCE[name]))

    return sketches.join(F.broadcast(merged)).select(*keys, *(limit(name).alias(f"most_{name}") for name in TOLERANCE))  # merged is one row


def filter_quality(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Judge every document by the limits of its language and source.

    Returns doc_id, the counts and shares of ``measure_texts``, ``usual`` (no measure is above its
    limit) and ``failed`` (names of the measures that are).  Null languages and sources form groups
    of their own.  The text is read once; the measures are kept in the checkpoint folder.
    """
    with_checkpoints(documents.sparkSession)
    names = {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
    measured = measure_texts(documents.select(*(F.col(f"`{column}`").alias(name) for name, column in names.items()))).drop("text").checkpoint()
    limits = usual_limits(measured, ["lang", "source"]).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    failed = F.array_compact(F.array(*(F.when(F.col(name) > F.col(f"most_{name}"), F.lit(name)) for name in TOLERANCE)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.withColumn("failed", failed).select("doc_id", *counts, *TOLERANCE, (F.size("failed") == 0).alias("usual"), "failed")
