"""All models of the warehouse, built lazily from one set of raw tables.

``Models`` names every staged, intermediate, mart and star table once, so a
job that needs several of them shares one logical plan per model (and one
Parquet scan per raw table per query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paymetrics.operators import intermediate, marts, staging, star
from paymetrics.operators import quality as dq
from paymetrics.sources.lookup import checked_failure_reasons, failure_reasons
from paymetrics.sources.raw import RawTables


class Models:
    """Lazily built models over ``raw`` (a mapping from raw table name to DataFrame).

    ``lookup`` names a CSV file of decline codes, which is checked before use, in place of the built-in ones.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame] | RawTables, lookup: str | None = None):
        self.spark = spark
        self.raw = raw
        self.lookup = lookup

    def use(self, name: str, table: DataFrame) -> DataFrame:
        """Serve ``name`` from ``table`` (for example its stored copy) from now on."""
        self.__dict__[name] = table
        return table

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, lookup: str | None = None) -> "Models":
        """Models over the raw tables stored as ``<root>/<table>.parquet``."""
        return cls(spark, RawTables(spark, root), lookup)

    # ----------------------------------------------------------------- staging
    @cached_property
    def stage_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw["transactions"])

    @cached_property
    def stage_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["customers"])

    @cached_property
    def stage_merchants(self) -> DataFrame:
        return staging.stage_merchants(self.raw["merchants"])

    @cached_property
    def stage_refunds(self) -> DataFrame:
        return staging.stage_refunds(self.raw["refunds"])

    @cached_property
    def stage_disputes(self) -> DataFrame:
        return staging.stage_disputes(self.raw["disputes"])

    @cached_property
    def failure_reasons(self) -> DataFrame:
        return checked_failure_reasons(self.spark, self.lookup) if self.lookup else failure_reasons(self.spark)

    # ----------------------------------------------------------------- intermediate
    @cached_property
    def authorization_attempts(self) -> DataFrame:
        return intermediate.authorization_attempts(self.stage_transactions)

    @cached_property
    def classified_failures(self) -> DataFrame:
        return intermediate.classified_failures(self.stage_transactions, self.failure_reasons)

    @cached_property
    def customer_daily_activity(self) -> DataFrame:
        return intermediate.customer_daily(self.stage_transactions)

    @cached_property
    def refunds_by_transaction(self) -> DataFrame:
        return intermediate.refunds_by_transaction(self.stage_refunds)

    @cached_property
    def disputes_by_transaction(self) -> DataFrame:
        return intermediate.disputes_by_transaction(self.stage_disputes)

    # ----------------------------------------------------------------- marts
    @cached_property
    def card_auth_rates_daily(self) -> DataFrame:
        return marts.card_auth_rates_daily(self.authorization_attempts)

    @cached_property
    def failure_opportunity_daily(self) -> DataFrame:
        return marts.failure_opportunity(self.classified_failures)

    @cached_property
    def failure_opportunity_per_currency(self) -> DataFrame:
        return marts.failure_opportunity(self.classified_failures, per_currency=True)

    @cached_property
    def customer_payment_health(self) -> DataFrame:
        return marts.customer_payment_health(self.customer_daily_activity)

    @cached_property
    def merchant_health_daily(self) -> DataFrame:
        return marts.merchant_health(
            self.stage_transactions, self.stage_refunds, self.stage_disputes, self.stage_merchants
        )

    @cached_property
    def monetization_daily(self) -> DataFrame:
        return marts.monetization_daily(self.stage_transactions, self.stage_refunds)

    # ----------------------------------------------------------------- star
    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.stage_customers)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return star.dim_merchant(self.stage_merchants)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return star.fact_transactions(self.authorization_attempts)

    # ----------------------------------------------------------------- layer views
    def staging_tables(self) -> dict[str, DataFrame]:
        return {
            "stage_transactions": self.stage_transactions,
            "stage_customers": self.stage_customers,
            "stage_merchants": self.stage_merchants,
            "stage_refunds": self.stage_refunds,
            "stage_disputes": self.stage_disputes,
        }

    def intermediate_tables(self) -> dict[str, DataFrame]:
        return {
            "stage_transactions": self.stage_transactions,
            "classified_failures": self.classified_failures,
            "customer_daily_activity": self.customer_daily_activity,
            "refunds_by_transaction": self.refunds_by_transaction,
            "disputes_by_transaction": self.disputes_by_transaction,
        }

    def mart_tables(self) -> dict[str, DataFrame]:
        return {
            "card_auth_rates_daily": self.card_auth_rates_daily,
            "failure_opportunity_daily": self.failure_opportunity_daily,
            "customer_payment_health": self.customer_payment_health,
            "merchant_health_daily": self.merchant_health_daily,
            "monetization_daily": self.monetization_daily,
        }

    def star_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_merchant": self.dim_merchant,
            "dim_date": self.dim_date,
            "fact_transactions": self.fact_transactions,
        }

    # ----------------------------------------------------------------- check suites
    def raw_checks(self) -> DataFrame:
        return dq.check_suite({"transactions": self.raw["transactions"]}, dq.RAW_RULES)

    def staging_checks(self) -> DataFrame:
        return dq.check_suite(self.staging_tables(), dq.STAGING_RULES)

    def intermediate_checks(self) -> DataFrame:
        return dq.check_suite(self.intermediate_tables(), dq.INTERMEDIATE_RULES)

    def mart_checks(self) -> DataFrame:
        return dq.check_suite(self.mart_tables(), dq.MART_RULES)

    def star_checks(self) -> DataFrame:
        return dq.check_suite(self.star_tables(), dq.STAR_RULES)
