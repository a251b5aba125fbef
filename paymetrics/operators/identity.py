"""Customer records that belong together: one person's records, and accounts linked by stored cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymetrics.functions import strip_unicode
from paymetrics.operators.components import components

COUNTED_STATUSES = ("active", "suspended", "closed")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Persons (``customer_unique_id``) behind two or more customer records, with the records' statuses.

    ``other_records`` counts records with a null or any other status.
    """
    status = F.col("account_status")
    return (
        customers.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            *[F.count_if(status == s).alias(f"{s}_records") for s in COUNTED_STATUSES],
            F.count_if(status.isNull() | ~status.isin(*COUNTED_STATUSES)).alias("other_records"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .filter(F.col("record_count") >= 2)
    )


def linked_customer_accounts(customers: DataFrame, methods: DataFrame) -> DataFrame:
    """Groups of customers that share a person id or a stored card, directly or through others.

    Each shared token links its customers to the smallest of them, so a token held by very many
    customers costs one link for each, not one for each pair.  Null and blank tokens link nobody.
    """
    persons = customers.select("customer_id", F.lit("person").alias("kind"), F.col("customer_unique_id").alias("token"))
    cards = methods.select("customer_id", F.lit("card").alias("kind"), F.col("card_fingerprint_token").alias("token"))
    known = cards.join(customers.select("customer_id"), "customer_id", "left_semi")
    held = persons.unionByName(known).filter(F.length(strip_unicode("token")) > 0)
    first = held.groupBy("kind", "token").agg(F.min("customer_id").alias("other"), F.max("customer_id").alias("last"))
    shared = first.filter(F.col("other") != F.col("last")).drop("last")
    links = held.join(shared, ["kind", "token"]).select(F.col("customer_id").alias("node"), "other")
    members = components(links)
    roots = members.select(F.col("root").alias("node"), "root").distinct()
    grouped = members.select("node", "root").unionByName(roots).distinct()
    sizes = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "group_size")
