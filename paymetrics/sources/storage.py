"""The raw store: dated landing zone, day-partitioned fact tables and published marts.

Layout below a store root:

* ``landing/<table>/YYYY/MM/DD/`` -- a day's batch exactly as delivered;
* ``raw/<table>/``                -- entity snapshots, replaced wholesale;
* ``raw/<table>/load_date=YYYY-MM-DD/`` -- fact feeds, one partition per UTC
  day of the row's creation time;
* ``marts/<name>/``               -- published marts.

A day is replaced by overwriting its partition, so loading a day again after
a failed or repeated run leaves exactly the data of one clean load, and an
empty batch clears the day.  Whole tables are replaced the same way: the new
data is complete before it takes the old data's place, so a failed write leaves
the old table.  Tables without a partition column lie in the one folder
``whole_table=true`` for that reason.  One writer per table is assumed; never
overwrite a path that the same job is reading.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paymetrics.functions.time import instant_to_date
from paymetrics.sources.raw import read_raw
from paymetrics.sources.schemas import CREATED_AT, RAW_SCHEMAS

LOAD_DATE = "load_date"
#: The only partition of a table that has no partition column of its own.
WHOLE_TABLE = "whole_table"


def landing_path(root: str, table: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/landing/{table}/{day:%Y/%m/%d}"


def table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{table}"


def day_path(root: str, table: str, day: dt.date) -> str:
    return f"{table_root(root, table)}/{LOAD_DATE}={day.isoformat()}"


def with_event_date(df: DataFrame, column: str, name: str = LOAD_DATE) -> DataFrame:
    """Add the UTC date of ``column`` (nanosecond long, timestamp or date) as ``name``.

    A missing column or an unsupported type raises ``ValueError``; nanoseconds
    are floored with integer arithmetic, never divided as floats.
    """
    if column not in df.columns:
        raise ValueError(f"no column {column!r} to date the rows by")
    return df.withColumn(name, instant_to_date(F.col(column), df.schema[column].dataType))


def day_batch(df: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Rows of a fact feed whose creation time falls on UTC ``day`` (repeats included)."""
    return with_event_date(df, CREATED_AT[table]).filter(F.col(LOAD_DATE) == F.lit(day)).drop(LOAD_DATE)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _stored_files(spark: SparkSession, path: str, schema: StructType) -> set[str]:
    return set(spark.read.schema(schema).parquet(path).inputFiles()) if path_exists(spark, path) else set()


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace all that is stored at ``path``; if the write fails, the old table stays complete.

    Spark stages the new partitions and moves them into place when all are written.  Partitions
    that the new data lacks are emptied after that.  Files that lie beside the partition folders,
    as a plain write leaves them, are replaced in place, without that protection.
    """
    spark = df.sparkSession
    if not partition_by:
        df, partition_by = df.withColumn(WHOLE_TABLE, F.lit(True)), [WHOLE_TABLE]
    blank = spark.createDataFrame([], df.drop(*partition_by).schema)
    before = _stored_files(spark, path, df.schema)
    if any("=" not in file.rpartition("/")[0].rpartition("/")[2] for file in before):
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
        return path
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    left = before and before & _stored_files(spark, path, df.schema)
    for folder in sorted({file.rpartition("/")[0] for file in left}):
        blank.write.mode("overwrite").parquet(folder)
    if partition_by == [WHOLE_TABLE] and not path_exists(spark, f"{path}/{WHOLE_TABLE}=true"):
        blank.write.mode("overwrite").parquet(f"{path}/{WHOLE_TABLE}=true")
    return path


def land(df: DataFrame, root: str, table: str, day: dt.date) -> str:
    """Write a day's batch to the dated landing zone, replacing an earlier landing.

    An empty batch still lands (as a schema-only file), so the load of that
    day finds it and clears the day.
    """
    path = landing_path(root, table, day)
    df.write.mode("overwrite").parquet(path)
    return path


def load_full(df: DataFrame, root: str, table: str) -> str:
    """Replace a raw table wholesale (entity snapshots, or a baseline load).

    Fact feeds are stored by day, as the daily loads do, so later days add to
    the history instead of hiding it.  A failed load leaves the old table.
    """
    if table in CREATED_AT:
        dated = with_event_date(df, CREATED_AT[table])
        writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if dated.rdd.getNumPartitions() < writers:
            # A small feed would have few tasks write all days in turn.  A large one, in order of
            # arrival, is written where it is read: each task covers few days.
            dated = dated.repartition(writers, LOAD_DATE)
        return replace_table(dated, table_root(root, table), [LOAD_DATE])
    return replace_table(df, table_root(root, table))


def replace_day(spark: SparkSession, root: str, table: str, day: dt.date) -> str:
    """Load the landed batch of ``day`` into its partition, replacing what was there.

    The landed batch must exist (a missing landing is an error).  Only rows
    whose load date is ``day`` are written.  The new partition is staged and
    takes the old one's place when the write has succeeded, so a failed load
    leaves the day as it was and a retry never doubles rows.  A batch without
    rows clears the day.  Other days are untouched.
    """
    batch = read_raw(spark, landing_path(root, table, day), table)
    rows = with_event_date(batch, CREATED_AT[table]).filter(F.col(LOAD_DATE) == F.lit(day))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(table_root(root, table))
    )
    path = day_path(root, table, day)
    if rows.isEmpty():
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.mode("overwrite").parquet(path)
    return path


def backfill(
    spark: SparkSession, source: DataFrame, root: str, table: str, start: dt.date, end: dt.date
) -> list[dt.date]:
    """Load every day from ``start`` to ``end`` inclusive in one distributed write.

    Each day present in ``source`` replaces its own partition (dynamic
    partition overwrite); days of the range without rows are then cleared
    with an empty overwrite.  Days outside the range are untouched.  Returns
    the days that were cleared.
    """
    dated = with_event_date(source, CREATED_AT[table]).filter(
        F.col(LOAD_DATE).between(F.lit(start), F.lit(end))
    )
    # No shuffle: each task writes the days its input split covers.  Feeds
    # arrive roughly in time order, so a split spans few days and each day is
    # written by as many tasks as its size needs.
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE)
        .parquet(table_root(root, table))
    )
    # Days of the range still holding data from an earlier load but absent
    # from this batch must be emptied.  Only stored days can need it, so the
    # partition folders are listed once (at most one entry per day).
    present = {r[LOAD_DATE] for r in dated.select(LOAD_DATE).distinct().collect()}
    stale = [d for d in stored_days(spark, root, table) if start <= d <= end and d not in present]
    blank = spark.createDataFrame([], RAW_SCHEMAS[table])
    for day in stale:
        blank.write.mode("overwrite").parquet(day_path(root, table, day))
    return stale


def stored_days(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """Days that have a partition folder in a stored fact table (one listing call).

    Data files beside the day folders would never be read, so they are an error.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_root(root, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    days = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{LOAD_DATE}="):
            if name != f"{LOAD_DATE}=__HIVE_DEFAULT_PARTITION__":
                days.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        elif not name.startswith(("_", ".")):
            raise ValueError(f"{status.getPath()} lies beside the day folders of {table}")
    return sorted(days)


def read_stored(spark: SparkSession, root: str, table: str, with_load_date: bool = False) -> DataFrame:
    """A stored raw table.  Fact tables carry ``load_date`` as a partition column;
    filters on it prune partitions."""
    schema = RAW_SCHEMAS[table]
    if table in CREATED_AT:
        stored_days(spark, root, table)
        schema = StructType([*schema.fields, StructField(LOAD_DATE, DateType(), True)])
    df = spark.read.schema(schema).parquet(table_root(root, table))
    return df.select(*schema.fieldNames()) if with_load_date else df.select(*RAW_SCHEMAS[table].fieldNames())


def stored_day_counts(
    spark: SparkSession, root: str, tables: list[str], start: dt.date, end: dt.date
) -> DataFrame:
    """Rows stored per (table_name, load_date) for every day of a range, 0 when empty."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(LOAD_DATE)
    )
    parts = []
    for table in tables:
        counts = (
            read_stored(spark, root, table, with_load_date=True)
            .filter(F.col(LOAD_DATE).between(F.lit(start), F.lit(end)))
            .groupBy(LOAD_DATE)
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parts.append(
            days.join(counts, LOAD_DATE, "left").select(
                F.lit(table).alias("table_name"),
                LOAD_DATE,
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _laid_out(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None) -> DataFrame:
    """Rows dealt to the session's shuffle partitions and sorted as a partitioned table stores them.

    With ``cluster_by`` each task gets a range of the partition and cluster columns together, so a
    day with very many rows is written by several tasks.  The explicit number keeps adaptive
    execution from merging the writers into a few that write many folders in turn.
    """
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not cluster_by:
        return df.repartition(writers, *partition_by)
    order = [*partition_by, *cluster_by]
    return df.repartitionByRange(writers, *order).sortWithinPartitions(*order)


def publish(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Materialize a mart, replacing earlier contents wholly; a failed write leaves them as they were.

    With ``partition_by`` each value gets a folder.  With ``cluster_by`` as well, rows are sorted
    by those columns inside it, so readers that filter on them skip row groups by their statistics.
    """
    return replace_table(_laid_out(df, partition_by, cluster_by) if partition_by else df, path, partition_by)


def read_published(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published mart back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> str:
    """Replace only the partitions of a published table that ``df`` has rows for."""
    (
        _laid_out(df, partition_by, cluster_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def store_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Store a table in buckets of ``key`` and return it; joins and groupings by the key then need no shuffle.

    The buckets are known to the session's catalog, under a name of their own.  Tables stored with
    the same number of shuffle partitions fit each other.
    """
    buckets, name = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


class StoredTables:
    """Lazy access to the stored raw tables by name (facts without ``load_date``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, table: str) -> DataFrame:
        return read_stored(self.spark, self.root, table)


def stored_raw(spark: SparkSession, root: str) -> StoredTables:
    """The stored raw tables of ``root``, read on first use."""
    return StoredTables(spark, root)


def land_and_load_day(spark: SparkSession, sources: dict[str, DataFrame], root: str, day: dt.date) -> None:
    """Land and load one day of every given fact feed (``sources`` maps table -> all rows).

    The feeds are independent, so each is landed and loaded from its own thread.
    """

    def one(table: str, df: DataFrame) -> None:
        land(day_batch(df, table, day), root, table, day)
        replace_day(spark, root, table, day)

    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        for f in [pool.submit(one, t, df) for t, df in sources.items()]:
            f.result()


__all__ = [
    "backfill",
    "day_batch",
    "land",
    "land_and_load_day",
    "load_full",
    "publish",
    "read_published",
    "read_stored",
    "replace_day",
    "replace_partitions",
    "replace_table",
    "store_bucketed",
    "stored_day_counts",
    "stored_raw",
    "with_event_date",
]
