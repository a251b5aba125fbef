"""Data-quality checks and the per-layer check suites that gate a build.

Each check returns its violations and passes when there are none.  A suite
evaluates many rules at once: every row-level rule on a table (not-null,
range, length, accepted values) is fused into a single aggregation over that
table, so a suite scans each table once for them; a key's uniqueness rule and
all foreign keys pointing at it share one grouping of the key values.  Nulls pass
every rule except not_null; bounds are inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --------------------------------------------------------------------------- single checks


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once: value, row_count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: list[str] | tuple[str, ...]) -> DataFrame:
    """Non-null values outside ``values`` (compared exactly): value, row_count."""
    return (
        df.filter(~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null foreign keys with no parent: value, row_count (child rows)."""
    parents = parent.select(F.col(key).alias("__parent_key"))
    orphans = child.filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("__parent_key"), "left_anti"
    )
    return orphans.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def _out_of_range(column: str, lo=None, hi=None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def between(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows whose non-null ``column`` lies outside ``[lo, hi]``."""
    return df.filter(_out_of_range(column, lo, hi))


def _wrong_length(column: str, n: int) -> Column:
    return F.coalesce(F.length(F.col(column)) != n, F.lit(False))


def length_equals(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose non-null string ``column`` is not ``n`` characters long."""
    return df.filter(_wrong_length(column, n))


RATE_COLUMNS = [
    "merchant_authorization_rate_pct",
    "merchant_refund_rate_pct",
    "merchant_dispute_rate_pct",
    "merchant_lost_dispute_rate_pct",
]


def rate_out_of_bounds() -> Column:
    """A merchant-health row has a rate below 0 or above 100 (null rates pass)."""
    return reduce(lambda a, b: a | b, [_out_of_range(c, 0, 100) for c in RATE_COLUMNS])


def does_not_reconcile() -> Column:
    """A merchant-health row whose counts or values do not add up."""
    c = F.col
    bad = (
        (c("eligible_payment_attempts") != c("successful_transactions") + c("failed_transactions"))
        | (c("refunded_transactions") > c("successful_transactions"))
        | (c("disputed_transactions") > c("successful_transactions"))
        | (c("lost_dispute_transactions") > c("disputed_transactions"))
        | (c("attempted_payment_value") < 0)
        | (c("successful_payment_value") < 0)
        | (c("failed_payment_value") < 0)
    )
    return F.coalesce(bad, F.lit(False))


def rate_bounds(merchant_health: DataFrame) -> DataFrame:
    """Merchant-health rows with any rate below 0 or above 100 (null rates pass)."""
    return merchant_health.filter(rate_out_of_bounds()).select(
        "metric_date", "merchant_id", "currency", *RATE_COLUMNS
    )


def reconciliation(merchant_health: DataFrame) -> DataFrame:
    """Merchant-health rows whose counts or values do not reconcile."""
    return merchant_health.filter(does_not_reconcile()).select(
        "metric_date",
        "merchant_id",
        "currency",
        "eligible_payment_attempts",
        "successful_transactions",
        "failed_transactions",
        "refunded_transactions",
        "disputed_transactions",
        "lost_dispute_transactions",
        "attempted_payment_value",
        "successful_payment_value",
        "failed_payment_value",
    )


def unique_grain(df: DataFrame, columns: list[str]) -> DataFrame:
    """Grain keys occurring more than once, with ``row_count`` (null keys group together)."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


# --------------------------------------------------------------------------- suites


@dataclass(frozen=True)
class Rule:
    """One declared rule on a named table.

    ``rule_type`` is not_null, unique, accepted_values, relationships, range,
    length, rate_bounds, reconciliation, unique_grain (over ``grain``), or a
    custom check name (whose failures are the rows of a DataFrame given in
    ``custom``).
    """

    table: str
    rule_type: str
    column: str | None = None
    values: tuple[str, ...] = ()
    lo: float | None = None
    hi: float | None = None
    length: int | None = None
    parent: tuple[str, str] | None = None
    custom: str | None = None
    grain: tuple[str, ...] = ()

    @property
    def rule_id(self) -> str:
        parts = [self.table, self.rule_type] + ([self.column] if self.column else [])
        return ".".join(parts)


ROW_RULES = ("not_null", "range", "length", "accepted_values", "rate_bounds", "reconciliation")


def breaks(rule: Rule) -> Column:
    """Whether a row breaks a row rule."""
    if rule.rule_type == "rate_bounds":
        return rate_out_of_bounds()
    if rule.rule_type == "reconciliation":
        return does_not_reconcile()
    if rule.rule_type == "not_null":
        return F.col(rule.column).isNull()
    if rule.rule_type == "range":
        return _out_of_range(rule.column, rule.lo, rule.hi)
    if rule.rule_type == "length":
        return _wrong_length(rule.column, rule.length)
    if rule.rule_type == "accepted_values":
        return ~F.col(rule.column).isin(*rule.values)
    raise ValueError(rule.rule_type)


def _row_rule_failures(rule: Rule) -> Column:
    if rule.rule_type == "accepted_values":
        # Distinct offending values, nulls passing.
        return F.count_distinct(F.when(breaks(rule), F.col(rule.column)))
    return F.count_if(breaks(rule))


def _result_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Unpivot a one-row frame whose column ``r{i}`` holds rule i's failures."""
    entries = [
        F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.table).alias("table_name"),
            F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.column).cast("string").alias("column_name"),
            F.col(f"r{i}").cast("long").alias("failures"),
        )
        for i, r in enumerate(rules)
    ]
    return df.select(F.inline(F.array(*entries)))


def check_suite(
    tables: dict[str, DataFrame], rules: list[Rule], custom: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Evaluate ``rules`` over ``tables``: one row per rule with failures and passed.

    failures counts violating rows for not_null, range, length and
    relationships, and distinct offending values for unique and
    accepted_values.  Row rules on one table share a single aggregation.
    """
    custom = custom or {}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule_type in ROW_RULES:
            by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        fused = tables[table].agg(
            *[_row_rule_failures(r).alias(f"r{i}") for i, r in enumerate(table_rules)]
        )
        parts.append(_result_rows(fused, table_rules))
    keyed: dict[tuple[str, str], list[Rule]] = {}
    for r in rules:
        if r.rule_type == "unique":
            keyed.setdefault((r.table, r.column), []).append(r)
        elif r.rule_type == "relationships":
            keyed.setdefault(r.parent, []).append(r)
    for (table, key), key_rules in keyed.items():
        parts.append(_result_rows(_key_checks(tables, table, key, key_rules), key_rules))
    for r in rules:
        if r.rule_type in ("unique", "relationships"):
            continue
        if r.rule_type == "unique_grain":
            found = unique_grain(tables[r.table], list(r.grain)).agg(F.count(F.lit(1)).alias("r0"))
        elif r.rule_type in ROW_RULES:
            continue
        else:
            found = custom[r.custom or r.rule_type].agg(F.count(F.lit(1)).alias("r0"))
        parts.append(_result_rows(found, [r]))
    results = reduce(DataFrame.unionByName, parts)
    return results.select(
        "rule_id", "table_name", "rule_type", "column_name", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def _key_checks(tables: dict[str, DataFrame], table: str, key: str, rules: list[Rule]) -> DataFrame:
    """Uniqueness of ``table.key`` and every foreign key pointing at it, in one grouping.

    The key column and each child's foreign-key column are stacked, tagged by
    source, and counted per key value: a unique rule fails for values seen
    twice or more in the parent, a relationship for child rows whose value
    has no parent row.  The key values are shuffled once, however many
    children point at them, and partial aggregation collapses repeats first.
    """
    parent = tables[table]
    key_type = parent.schema[key].dataType
    sources = [parent.select(F.col(key).alias("__k"), F.lit(0).alias("__src"))]
    children = [r for r in rules if r.rule_type == "relationships"]
    for i, r in enumerate(children, start=1):
        sources.append(
            tables[r.table].select(F.col(r.column).cast(key_type).alias("__k"), F.lit(i).alias("__src"))
        )
    counts = (
        reduce(DataFrame.unionByName, sources)
        .filter(F.col("__k").isNotNull())
        .groupBy("__k")
        .agg(*[F.count_if(F.col("__src") == i).alias(f"__n{i}") for i in range(len(children) + 1)])
    )
    measures = []
    for i, r in enumerate(rules):
        if r.rule_type == "unique":
            measures.append(F.count_if(F.col("__n0") > 1).alias(f"r{i}"))
        else:
            n = children.index(r) + 1
            measures.append(
                F.coalesce(F.sum(F.when(F.col("__n0") == 0, F.col(f"__n{n}"))), F.lit(0)).alias(f"r{i}")
            )
    return counts.agg(*measures)


class QualityGateError(RuntimeError):
    """A check suite failed, so the next layer must not be built."""

    def __init__(self, layer: str, failed: list[tuple[str, int]]):
        self.layer = layer
        self.failed = failed
        shown = ", ".join(f"{rid}={n}" for rid, n in failed[:10])
        super().__init__(f"{layer} checks failed ({len(failed)} rules): {shown}")


def enforce(layer: str, suite: DataFrame) -> list[tuple[str, int]]:
    """Raise :class:`QualityGateError` when any rule failed.

    The suite result has one row per declared rule, a fixed small number, so
    collecting its failing rows is bounded whatever the data size.
    """
    failed = [
        (row["rule_id"], row["failures"])
        for row in suite.filter(~F.col("passed")).select("rule_id", "failures").collect()
    ]
    if failed:
        raise QualityGateError(layer, sorted(failed))
    return failed


# --------------------------------------------------------------------------- declared rules

TRANSACTION_STATUSES = ("succeeded", "requires_payment_method", "canceled", "requires_action", "processing")
DISPUTE_STATUSES = ("needs_response", "under_review", "won", "lost")

RAW_RULES = [
    Rule("transactions", "not_null", "transaction_id"),
    Rule("transactions", "unique", "transaction_id"),
]


def _nn(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "not_null", c) for c in cols]


STAGING_NOT_NULL = [
    *_nn("stage_transactions", "transaction_id", "merchant_id", "transaction_created_at",
         "transaction_date", "amount", "currency", "status"),
    *_nn("stage_merchants", "merchant_id", "account_status"),
    *_nn("stage_refunds", "refund_id", "transaction_id", "refund_created_at", "refund_amount",
         "currency", "refund_status"),
    *_nn("stage_disputes", "dispute_id", "transaction_id", "dispute_created_at", "currency",
         "dispute_status"),
]
STAGING_UNIQUE = [
    Rule("stage_transactions", "unique", "transaction_id"),
    Rule("stage_merchants", "unique", "merchant_id"),
    Rule("stage_refunds", "unique", "refund_id"),
    Rule("stage_disputes", "unique", "dispute_id"),
]
STAGING_ACCEPTED = [
    Rule("stage_transactions", "accepted_values", "status", values=TRANSACTION_STATUSES),
    Rule("stage_disputes", "accepted_values", "dispute_status", values=DISPUTE_STATUSES),
]
STAGING_RELATIONSHIPS = [
    Rule("stage_refunds", "relationships", "transaction_id", parent=("stage_transactions", "transaction_id")),
    Rule("stage_disputes", "relationships", "transaction_id", parent=("stage_transactions", "transaction_id")),
]
STAGING_RANGES = [
    Rule("stage_transactions", "range", "amount_minor", lo=0),
    Rule("stage_transactions", "range", "risk_score", lo=0, hi=1),
    Rule("stage_transactions", "range", "processing_time_ms", lo=0),
    Rule("stage_refunds", "range", "refund_amount", lo=0),
]
STAGING_LENGTHS = [Rule("stage_transactions", "length", "currency", length=3)]

STAGING_RULES = (
    STAGING_NOT_NULL + STAGING_UNIQUE + STAGING_ACCEPTED + STAGING_RELATIONSHIPS
    + STAGING_RANGES + STAGING_LENGTHS
)

INTERMEDIATE_RULES = [
    Rule("classified_failures", "unique", "transaction_id"),
    *_nn("classified_failures", "transaction_id", "failure_code", "failure_category",
         "failure_recoverability", "amount", "currency"),
    *_nn("customer_daily_activity", "customer_id", "transaction_date", "daily_attempt_count",
         "daily_success_count", "daily_failure_count"),
    Rule("refunds_by_transaction", "unique", "transaction_id"),
    *_nn("refunds_by_transaction", "transaction_id"),
    Rule("disputes_by_transaction", "unique", "transaction_id"),
    *_nn("disputes_by_transaction", "transaction_id", "dispute_count"),
    Rule("disputes_by_transaction", "relationships", "transaction_id",
         parent=("stage_transactions", "transaction_id")),
]

MART_RULES = [
    *_nn("card_auth_rates_daily", "transaction_date", "merchant_country", "payment_method_type",
         "card_brand", "currency"),
    *_nn("failure_opportunity_daily", "transaction_date", "merchant_country", "payment_method_type",
         "currency", "failure_code", "failure_category", "failure_recoverability"),
    *_nn("customer_payment_health", "customer_id", "transaction_date"),
    *_nn("monetization_daily", "metric_date", "currency"),
    *_nn("merchant_health_daily", "metric_date", "merchant_id", "currency"),
    Rule("merchant_health_daily", "rate_bounds"),
    Rule("merchant_health_daily", "reconciliation"),
    Rule("merchant_health_daily", "unique_grain", grain=("metric_date", "merchant_id", "currency")),
]

STAR_RULES = [
    Rule("dim_customer", "unique", "customer_id"),
    *_nn("dim_customer", "customer_id"),
    Rule("dim_merchant", "unique", "merchant_id"),
    *_nn("dim_merchant", "merchant_id"),
    Rule("dim_date", "unique", "calendar_date"),
    *_nn("dim_date", "calendar_date"),
    Rule("fact_transactions", "unique", "transaction_id"),
    *_nn("fact_transactions", "transaction_id", "customer_id", "merchant_id", "transaction_date"),
    Rule("fact_transactions", "relationships", "customer_id", parent=("dim_customer", "customer_id")),
    Rule("fact_transactions", "relationships", "merchant_id", parent=("dim_merchant", "merchant_id")),
    Rule("fact_transactions", "relationships", "transaction_date", parent=("dim_date", "calendar_date")),
]


# --------------------------------------------------------------------------- violation reports


def not_null_report(tables: dict[str, DataFrame], rules: list[Rule] = STAGING_NOT_NULL) -> DataFrame:
    """Null rows per declared not-null column: table_name, column_name, null_rows."""
    suite = check_suite(tables, rules)
    return suite.select("table_name", "column_name", F.col("failures").alias("null_rows"))


def range_report(tables: dict[str, DataFrame], rules: list[Rule] = STAGING_RANGES) -> DataFrame:
    """Out-of-range rows per declared range rule: table_name, column_name, violating_rows."""
    suite = check_suite(tables, rules)
    return suite.select("table_name", "column_name", F.col("failures").alias("violating_rows"))


def _labelled(found: DataFrame, rule: Rule) -> DataFrame:
    return found.select(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.col("value").cast("string").alias("value"),
        F.col("row_count"),
    )


def unique_report(tables: dict[str, DataFrame], rules: list[Rule] = STAGING_UNIQUE) -> DataFrame:
    """Repeated key values: table_name, column_name, value, row_count."""
    return reduce(
        DataFrame.unionByName, [_labelled(unique(tables[r.table], r.column), r) for r in rules]
    )


def accepted_values_report(
    tables: dict[str, DataFrame], rules: list[Rule] = STAGING_ACCEPTED
) -> DataFrame:
    """Values outside their domain: table_name, column_name, value, row_count."""
    return reduce(
        DataFrame.unionByName,
        [_labelled(accepted_values(tables[r.table], r.column, r.values), r) for r in rules],
    )


def relationships_report(
    tables: dict[str, DataFrame], rules: list[Rule] = STAGING_RELATIONSHIPS
) -> DataFrame:
    """Child key values without a parent: table_name, column_name, value, row_count."""
    return reduce(
        DataFrame.unionByName,
        [
            _labelled(relationships(tables[r.table], r.column, tables[r.parent[0]], r.parent[1]), r)
            for r in rules
        ],
    )


def length_report(df: DataFrame, column: str = "currency", n: int = 3) -> DataFrame:
    """Distinct non-null values whose length is not ``n``: value, row_count."""
    return (
        length_equals(df, column, n)
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
