"""URL verdicts: site rules first, then a logistic regression on character n-grams of host and path."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.session import with_checkpoints

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict on a host, all its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(F.col(f"`{url}`").cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), ascii_uppercase, ascii_lowercase), "path": part(2)})


def matching_rule(rules: list[Rule]) -> Column:
    """A struct with the ``rule`` (host and path) and ``verdict`` of the longest rule that fits ``host`` and ``path``, or null.

    The rules are literals of the plan, so their list should stay below some hundreds.
    """
    fits = [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path),
            F.struct(F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length int, rule string, verdict string>")


def _grams(size: int) -> Column:
    """Character n-grams of host and path, marked by where they come from and with the ends in view."""

    def of(part: str) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$" + " " * (size - 2)))
        return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda at: F.concat(F.lit(part[0]), text.substr(at, F.lit(size))))

    return F.concat(of("host"), of("path"))


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: list[Rule], *, url: str = "url", size: int = 4, features: int = 1 << 16, most_labels: int = 20_000
) -> DataFrame:
    """Judge every page's URL by the longest fitting rule, or else by what the labelled URLs teach.

    ``labelled`` holds url and verdict (allow or block; other rows are ignored).  The regression
    learns from at most ``most_labels`` of its distinct URLs, taken in the order of their hash.
    With labels of one kind only, that verdict is given to all; with none, allow.

    Returns the pages' columns and host, path, rule, block_probability and verdict; these replace
    columns of the same name.  Null URLs have an empty host and path and are judged as such.
    """
    with_checkpoints(pages.sparkSession)
    labels = with_url_parts(labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select("url", "verdict"))
    labels = labels.dropDuplicates(["host", "path", "verdict"]).orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most_labels)
    labels = labels.select(_grams(size).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label")).checkpoint()
    kinds = [row.label for row in labels.select("label").distinct().collect()]
    parts = with_url_parts(pages.select(F.struct("*").alias("page"), F.col(f"`{url}`").alias("url")))
    if len(kinds) == 2:
        stages = [HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"), LogisticRegression(regParam=0.001)]
        parts = Pipeline(stages=stages).fit(labels).transform(parts.withColumn("grams", _grams(size)))
        parts = parts.withColumn("block_probability", vector_to_array("probability")[1])
    else:
        parts = parts.withColumn("block_probability", F.lit(kinds[0] if kinds else 0.0))
    method = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    fitting = parts.withColumn("fitting", matching_rule(rules))
    own = ("host", "path", "rule", "block_probability", "verdict")
    return fitting.select(
        *(F.col(f"page.`{column}`") for column in pages.columns if column not in own), "host", "path", F.col("fitting.rule").alias("rule"),
        "block_probability", F.coalesce("fitting.verdict", method).alias("verdict"),
    )
