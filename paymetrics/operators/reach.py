"""How many customers a period reached, gained and lost, from one small sketch a day.

A sketch stands for the set of a day's customers.  Sketches merge without counting anyone twice, so
any range of days is answered without reading payments again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size; at 15 its count is off by about half a percent.
SKETCH_SIZE = 15


def daily_customers(daily: DataFrame) -> DataFrame:
    """One sketch of the active customers per day: transaction_date, customers."""
    return daily.groupBy("transaction_date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def calendar_months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every month from ``first`` to ``last``."""
    months, start = [], first.replace(day=1)
    while start <= last:
        following = (start + dt.timedelta(days=31)).replace(day=1)
        months.append((start, following - dt.timedelta(days=1)))
        start = following
    return months


def customer_reach(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Active, new and lost customers of consecutive periods, each against the period before.

    ``summaries`` comes from :func:`daily_customers`.  Nobody was active before the first period.
    """
    spark = summaries.sparkSession
    listed = spark.createDataFrame([(n, *period) for n, period in enumerate(periods)], "number int, period_start date, period_end date")
    days = listed.select("number", F.explode(F.sequence("period_start", "period_end")).alias("transaction_date"))
    merged = days.join(summaries, "transaction_date").groupBy("number").agg(F.hll_union_agg("customers").alias("now"))
    before = merged.select((F.col("number") + 1).alias("number"), F.col("now").alias("before"))
    size = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    either = size(F.coalesce(F.hll_union("now", "before"), "now", "before"))
    return listed.join(merged, "number", "left").join(before, "number", "left").select(
        "period_start", "period_end", size("now").alias("active_customers"),
        F.greatest(either - size("before"), F.lit(0.0)).alias("new_customers"), F.greatest(either - size("now"), F.lit(0.0)).alias("lost_customers"),
    )
