"""Readers of the seven raw tables and load-verification reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.sources.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan one raw table (a Parquet file or folder) with its declared schema.

    Nanosecond times arrive as integers.  Column pruning and filters reach the
    Parquet scan, so later projections read only the columns they use.
    """
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {table!r}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def table_path(root: str, table: str) -> str:
    """Location of a raw table in a folder holding one ``<table>.parquet`` each."""
    return f"{root.rstrip('/')}/{table}.parquet"


class RawTables:
    """Lazy access to the raw tables under one root folder, by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, table_path(self.root, table), table)

    def all(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in RAW_SCHEMAS}


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: ordinal, name, declared type and null count.

    All null counts come from one global aggregation (one scan, partial
    aggregation per task), then the single result row is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(field.name).cast("long").alias("null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries))).select(
        F.lit(table).alias("table_name"), "ordinal", "column_name", "data_type", "null_count"
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column types and null counts of every raw table."""
    return reduce(DataFrame.unionByName, [column_profile(df, t) for t, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (every repeated row counted): table_name, row_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
