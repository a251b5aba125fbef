"""Document quality from the text itself and from the site it comes from.

A classifier learns from labelled documents.  Its verdicts also rate each host and each path, by
hierarchical empirical Bayes: a path with few documents is drawn towards its host, a host with few
towards the mean of all, the more so the less such groups differ.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.session import with_checkpoints

from .blocks import columns
from .quality_rules import TOLERANCE, measure_texts


def _features() -> dict[str, Column]:
    """The text's measures; a share counts less and less beyond what is tolerable."""
    shares = {f"_{name}": F.col(name) / (F.col(name) + tolerance) for name, tolerance in TOLERANCE.items()}
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return shares | {"_log_words": F.log1p("n_words"), "_word_length": F.least(length, F.lit(20.0)), "_odd_length": F.least(F.abs(length - 5), F.lit(10.0))}


def _logit(share: Column) -> Column:
    kept = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(kept / (1 - kept))


def classify_texts(measured: DataFrame, labels: DataFrame, most_labels: int) -> DataFrame:
    """Add ``text_quality``, the probability of label 1; 0.5 where no labels of both kinds exist."""
    known = measured.join(labels.where("label in (0, 1)"), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labels)
    known = known.select(F.col("label").cast("double").alias("label"), *(value.alias(name) for name, value in _features().items())).checkpoint()
    if known.select("label").distinct().count() < 2:
        return measured.withColumn("text_quality", F.lit(0.5))
    assemble = VectorAssembler(inputCols=list(_features()), outputCol="features")
    model = Pipeline(stages=[assemble, LogisticRegression(regParam=0.001)]).fit(known)
    return model.transform(measured.withColumns(_features())).select(*measured.columns, vector_to_array("probability")[1].alias("text_quality"))


def rate_sites(scored: DataFrame) -> DataFrame:
    """For each host and path: sums and counts of ``text_quality``, the overall mean, and the strengths of shrinkage.

    A strength is the number of documents that weigh as much as the group above: the variance
    within groups over the variance between them, the latter without what chance explains.
    """
    paths = scored.groupBy("host", "path").agg(F.sum("text_quality").alias("path_sum"), F.count("*").alias("path_rows"), F.sum(F.col("text_quality") ** 2).alias("squares")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_rows").alias("host_rows"), F.sum("squares").alias("host_squares"))
    both = paths.join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    overall = hosts.agg(
        (F.sum("host_sum") / F.sum("host_rows")).alias("mean"),
        (F.sum(F.col("host_squares") - F.col("host_sum") ** 2 / F.col("host_rows")) / F.sum("host_rows")).alias("host_within"),
        F.count("*").alias("hosts"), F.sum(F.col("host_sum") ** 2 / F.col("host_rows")).alias("host_between"), F.sum("host_rows").alias("rows"),
    )
    inner = both.agg(
        (F.sum(F.col("squares") - F.col("path_sum") ** 2 / F.col("path_rows")) / F.sum("path_rows")).alias("path_within"), F.count("*").alias("paths"),
        F.sum(F.col("path_rows") * (F.col("path_sum") / F.col("path_rows") - F.col("host_sum") / F.col("host_rows")) ** 2).alias("path_between"),
    )
    strength = lambda within, spread, groups: F.greatest(within, F.lit(1e-6)) / F.greatest((spread - within * groups) / F.col("rows"), within / 10_000, F.lit(1e-9))
    totals = overall.join(F.broadcast(inner)).select(  # one row each
        "mean",
        strength(F.col("host_within"), F.col("host_between") - F.col("rows") * F.col("mean") ** 2, F.col("hosts")).alias("host_strength"),
        strength(F.col("path_within"), F.col("path_between"), F.col("paths") - F.col("hosts")).alias("path_strength"),
    )
    return both.drop("squares", "host_squares").join(F.broadcast(totals))


def classify_quality(
    documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "host", path: str = "path", label: str = "quality",
    most_labels: int = 20_000,
) -> DataFrame:
    """The probability that each document is good, given its text and what else its site holds.

    ``labels`` holds doc_id and a label of 1 (good) or 0; at most ``most_labels`` of them, in the order of
    their ids' hash, teach the classifier.  Every document counts towards its path and host, but is
    itself left out of what they say about it.  Null hosts and paths form groups of their own, and
    null or empty texts are judged as texts without words.  Repeated rows are judged once each.

    Returns doc_id, text_quality, host_quality, path_quality (the shrunken means) and quality.
    """
    with_checkpoints(documents.sparkSession)
    source = columns(documents, doc_id=doc_id, text=text, host=host, path=path)
    measured = measure_texts(source).drop("text").checkpoint()
    labels = columns(labels, doc_id=doc_id, label=label).groupBy("doc_id").agg(F.min("label").alias("label"))
    scored = classify_texts(measured, labels, most_labels).select("doc_id", "host", "path", "text_quality").checkpoint()
    sites = rate_sites(scored).withColumnsRenamed({"host": "_host", "path": "_path"})
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    shrunk = lambda level, above: (F.col(f"{level}_sum") - F.col("text_quality") + F.col(f"{level}_strength") * F.col(above)) / (F.col(f"{level}_rows") - 1 + F.col(f"{level}_strength"))
    joined = joined.withColumn("host_quality", shrunk("host", "mean")).withColumn("path_quality", shrunk("path", "host_quality"))
    odds = _logit(F.col("text_quality")) - _logit(F.col("mean")) + _logit(F.col("path_quality"))
    return joined.select("doc_id", "text_quality", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("quality"))
