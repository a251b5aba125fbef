"""The fixed decline-code lookup: category, recoverability and recovery action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FAILURE_REASON_SCHEMA = StructType(
    [
        StructField("failure_code", StringType(), False),
        StructField("failure_category", StringType(), False),
        StructField("failure_recoverability", StringType(), False),
        StructField("recovery_action", StringType(), False),
    ]
)

# Decline codes with their category, recoverability and the suggested action:
# (failure_code, failure_category, failure_recoverability, recovery_action).
FAILURE_REASONS = [
    ("incorrect_cvc", "soft_decline", "high", "prompt_retry"),
    ("authentication_required", "soft_decline", "high", "prompt_authentication"),
    ("processing_error", "soft_decline", "high", "retry_automatically"),
    ("insufficient_funds", "soft_decline", "medium", "retry_later"),
    ("expired_card", "hard_decline", "medium", "prompt_card_update"),
    ("card_declined", "hard_decline", "low", "do_not_retry"),
    ("do_not_honor", "hard_decline", "low", "do_not_retry"),
]

# Recoverability values that count as recoverable value.
RECOVERABLE = ("high", "medium")


def failure_reasons(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The lookup as a DataFrame: the built-in seven rows, or a CSV with a header.

    The table is a handful of rows, so joins to it are broadcast.
    """
    if path is None:
        # Built from literals inside the JVM (no Python rows to ship to executors).
        names = FAILURE_REASON_SCHEMA.fieldNames()
        rows = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in FAILURE_REASONS])
        return spark.range(1).select(F.inline(rows))
    return (
        spark.read.option("header", "true")
        .schema(StructType([*FAILURE_REASON_SCHEMA.fields, StructField("notes", StringType(), True)]))
        .csv(path)
        .select(*FAILURE_REASON_SCHEMA.fieldNames())
    )


def checked_failure_reasons(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The lookup after its rules were checked; a lookup that breaks one raises ``ValueError``.

    A repeated code would count its declines twice, so codes must be unique and filled.
    """
    reasons = failure_reasons(spark, path)
    outside = lambda column, *values: F.count_if(~F.coalesce(F.col(column).isin(*values), F.lit(False)))
    broken = reasons.agg(
        (F.count("failure_code") - F.count_distinct("failure_code")).alias("repeated failure_code"),
        F.count_if(F.col("failure_code").isNull()).alias("null failure_code"),
        outside("failure_category", "soft_decline", "hard_decline").alias("unknown failure_category"),
        outside("failure_recoverability", "high", "medium", "low").alias("unknown failure_recoverability"),
        F.count_if(F.col("recovery_action").isNull()).alias("null recovery_action"),
    ).first()
    problems = [f"{rule} ({rows})" for rule, rows in broken.asDict().items() if rows]
    if problems:
        raise ValueError(f"decline-code lookup {path or ''} breaks its rules: {', '.join(problems)}")
    return reasons
