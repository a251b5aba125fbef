"""DuckDB SQL stating what each report returns, for cross-checking the Spark jobs.

The SQL runs over the raw tables registered as views under their own names
(``transactions``, ``refunds``, ...).  It is written independently of the
DataFrame code: staging, cleaning and rounding are spelled out in SQL, and
money percentages use integer cents so both engines round identically.
Reports whose result depends on a stored or streamed run state the same
figures over the whole input.
"""

from __future__ import annotations

# Unicode white space as Java's \s under (?U): ASCII controls, NEL and the Z classes.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _up(c: str) -> str:
    return f"upper({_strip(c)})"


def _low(c: str) -> str:
    return f"lower({_strip(c)})"


def _floor_div(c: str, n: int) -> str:
    return f"(({c} - ((({c}) % {n}) + {n}) % {n}) // {n})"


def _ts(c: str) -> str:
    return f"make_timestamp({_floor_div(c, 1000)})"


def _date(c: str) -> str:
    return f"CAST(to_days(CAST({_floor_div(c, 86400000000000)} AS INTEGER)) + DATE '1970-01-01' AS DATE)"


def _major(amount: str, currency: str) -> str:
    return (
        f"CASE WHEN {currency} = 'JPY' THEN CAST({amount} AS DECIMAL(21,2)) "
        f"ELSE CAST(CAST({amount} AS DECIMAL(19,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(21,2)) END"
    )


def _rate(a: str, b: str, divide_first: bool = False) -> str:
    """round2 of a percentage of counts in double; null when b = 0."""
    v = f"(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE)) * 100.0" if divide_first else f"(100.0 * CAST({a} AS DOUBLE)) / CAST({b} AS DOUBLE)"
    return f"CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL ELSE round({v} * 100.0) / 100.0 END"


def _half_away_div(num: str, den: str) -> str:
    """round(num / den) half away from zero, integer operands (HUGEINT)."""
    return (
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den})) "
        f"* (CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * (CASE WHEN {den} < 0 THEN -1 ELSE 1 END))"
    )


def _cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def _money_share(num: str, den: str) -> str:
    """Exact quotient to 9 places, times 100, to 2 places (both half away from zero)."""
    a, b = _cents(num), _cents(den)
    nano = _half_away_div(f"({a} * 1000000000)", b)
    hundredths = _half_away_div(nano, "100000")
    return (
        f"CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL "
        f"ELSE CAST(CAST({hundredths} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END"
    )


def _exact_pct(num: str, den: str) -> str:
    a, b = _cents(num), _cents(den)
    units = _half_away_div(f"({a} * 10000)", b)
    return (
        f"CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL "
        f"ELSE CAST(CAST({units} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END"
    )


# --------------------------------------------------------------------------- staging

STAGE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, merchant_id, payment_method_id, amount_minor, cardholder_present,
  mcc, is_cross_border, risk_score, processing_time_ms, data_version,
  {_ts('transaction_created_at')} AS transaction_created_at,
  {_date('transaction_created_at')} AS transaction_date,
  {_major('amount_minor', 'currency')} AS amount,
  {_up('currency')} AS currency,
  {_low('payment_method_type')} AS payment_method_type,
  {_low('card_brand')} AS card_brand,
  {_low('card_funding')} AS card_funding,
  {_low('authorization_method')} AS authorization_method,
  {_up('merchant_country')} AS merchant_country,
  {_up('issuer_country')} AS issuer_country,
  {_low('capture_method')} AS capture_method,
  {_low('status')} AS status,
  {_low('failure_code')} AS failure_code,
  {_ts('record_created_at')} AS record_created_at,
  {_ts('record_last_updated')} AS record_last_updated,
  {_low('source_system')} AS source_system
FROM transactions
"""

STAGE_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, data_version,
  {_strip('customer_name_token')} AS customer_name_token,
  {_up('home_country')} AS home_country,
  {_up('preferred_currency')} AS preferred_currency,
  {_low('customer_segment')} AS customer_segment,
  {_low('customer_value_segment')} AS customer_value_segment,
  {_low('risk_level')} AS risk_level,
  {_low('account_status')} AS account_status,
  {_date('customer_since_date')} AS customer_since_date,
  {_ts('record_created_at')} AS record_created_at,
  {_ts('record_last_updated')} AS record_last_updated,
  {_low('source_system')} AS source_system
FROM customers
"""

STAGE_MERCHANTS_SQL = f"""
SELECT merchant_id, CAST(mcc AS VARCHAR) AS mcc,
  CAST(processing_fee_pct AS DECIMAL(18,9)) AS processing_fee_pct, data_version,
  {_strip('merchant_name_token')} AS merchant_name_token,
  {_low('merchant_category')} AS merchant_category,
  {_up('merchant_country')} AS merchant_country,
  {_low('merchant_tier')} AS merchant_tier,
  {_low('risk_category')} AS risk_category,
  {_up('settlement_currency')} AS settlement_currency,
  {_low('account_status')} AS account_status,
  {_date('onboarding_date')} AS onboarding_date,
  {_ts('record_created_at')} AS record_created_at,
  {_ts('record_last_updated')} AS record_last_updated,
  {_low('source_system')} AS source_system
FROM merchants
"""

STAGE_REFUNDS_SQL = f"""
SELECT refund_id, transaction_id, currency, refund_reason, refund_status, data_version, source_system,
  {_ts('refund_created_at')} AS refund_created_at,
  {_date('refund_created_at')} AS refund_date,
  {_major('amount_minor', 'currency')} AS refund_amount,
  {_ts('record_created_at')} AS record_created_at,
  {_ts('record_last_updated')} AS record_last_updated
FROM refunds
"""

STAGE_DISPUTES_SQL = f"""
SELECT dispute_id, transaction_id, amount_minor, currency, dispute_reason, dispute_status, data_version,
  source_system,
  {_ts('dispute_created_at')} AS dispute_created_at,
  {_ts('evidence_due_at')} AS evidence_due_at,
  {_ts('closed_at')} AS closed_at,
  {_ts('record_created_at')} AS record_created_at,
  {_ts('record_last_updated')} AS record_last_updated
FROM disputes
"""

FAILURE_REASON_VALUES_SQL = """
SELECT * FROM (VALUES
  ('incorrect_cvc', 'soft_decline', 'high', 'prompt_retry'),
  ('authentication_required', 'soft_decline', 'high', 'prompt_authentication'),
  ('processing_error', 'soft_decline', 'high', 'retry_automatically'),
  ('insufficient_funds', 'soft_decline', 'medium', 'retry_later'),
  ('expired_card', 'hard_decline', 'medium', 'prompt_card_update'),
  ('card_declined', 'hard_decline', 'low', 'do_not_retry'),
  ('do_not_honor', 'hard_decline', 'low', 'do_not_retry')
) AS t(failure_code, failure_category, failure_recoverability, recovery_action)
"""

# --------------------------------------------------------------------------- intermediate

AUTHORIZATION_ATTEMPTS_SQL = """
SELECT transaction_id, customer_id, merchant_id, payment_method_id, transaction_created_at, amount, currency,
  payment_method_type, card_brand, card_funding, cardholder_present, authorization_method, mcc,
  merchant_country, issuer_country, is_cross_border, capture_method, status, failure_code, risk_score,
  processing_time_ms, transaction_date,
  CAST(CASE WHEN status = 'succeeded' THEN 1 ELSE 0 END AS BIGINT) AS is_successful,
  CAST(CASE WHEN status = 'succeeded' THEN 0 ELSE 1 END AS BIGINT) AS is_failed,
  CASE WHEN risk_score < 0.2 THEN 'low' WHEN risk_score < 0.5 THEN 'medium'
       WHEN risk_score < 0.8 THEN 'high' ELSE 'very_high' END AS risk_bucket
FROM stage_transactions
WHERE status <> 'processing'
"""

CLASSIFIED_FAILURES_SQL = """
SELECT t.transaction_id, t.merchant_id, t.customer_id, t.transaction_date, t.transaction_created_at, t.amount,
  t.currency, t.merchant_country, t.issuer_country, t.is_cross_border, t.payment_method_type, t.card_brand,
  t.card_funding, t.failure_code, r.failure_category, r.failure_recoverability, r.recovery_action
FROM stage_transactions t LEFT JOIN failure_reasons r ON t.failure_code = r.failure_code
WHERE t.status = 'requires_payment_method'
"""

CUSTOMER_DAILY_ACTIVITY_SQL = """
SELECT customer_id, transaction_date,
  count(*) AS daily_attempt_count,
  count(*) FILTER (WHERE status = 'succeeded') AS daily_success_count,
  count(*) FILTER (WHERE status = 'requires_payment_method') AS daily_failure_count
FROM stage_transactions
WHERE status IN ('succeeded', 'requires_payment_method')
GROUP BY customer_id, transaction_date
"""

REFUNDS_BY_TRANSACTION_SQL = """
SELECT transaction_id, count(*) AS refund_count,
  CAST(round(sum(refund_amount), 2) AS DECIMAL(31,2)) AS refunded_amount
FROM stage_refunds GROUP BY transaction_id
"""

DISPUTES_BY_TRANSACTION_SQL = """
SELECT transaction_id, CAST(1 AS BIGINT) AS has_dispute, count(*) AS dispute_count,
  min(dispute_created_at) AS first_dispute_at, max(dispute_created_at) AS latest_dispute_at,
  count(*) FILTER (WHERE dispute_status = 'lost') AS lost_dispute_count,
  CAST(CASE WHEN count(*) FILTER (WHERE dispute_status = 'lost') > 0 THEN 1 ELSE 0 END AS BIGINT) AS has_lost_dispute
FROM stage_disputes GROUP BY transaction_id
"""

# --------------------------------------------------------------------------- marts

CARD_AUTH_RATES_DAILY_SQL = f"""
SELECT transaction_date, merchant_country, payment_method_type, card_brand, currency,
  count(*) AS eligible_transactions,
  CAST(sum(is_successful) AS BIGINT) AS successful_transactions,
  CAST(sum(is_failed) AS BIGINT) AS failed_transactions,
  {_rate('sum(is_successful)', 'count(*)')} AS authorization_rate,
  CAST(sum(amount) AS DECIMAL(31,2)) AS total_payment_volume,
  CAST(sum(CASE WHEN is_successful = 1 THEN amount ELSE 0 END) AS DECIMAL(31,2)) AS successful_payment_volume
FROM authorization_attempts
WHERE payment_method_type = 'card'
GROUP BY ALL
"""

_FAILURE_GRAIN = ("transaction_date, merchant_country, payment_method_type, card_brand, card_funding, "
                  "currency, failure_code, failure_category, failure_recoverability")


def _failure_opportunity(per_currency: bool) -> str:
    part = "transaction_date, currency" if per_currency else "transaction_date"
    ties = [c.strip() for c in _FAILURE_GRAIN.split(",") if c.strip() not in part.replace(" ", "").split(",")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ties)
    return f"""
WITH segments AS (
  SELECT {_FAILURE_GRAIN},
    count(*) AS failed_transaction_count,
    CAST(sum(amount) AS DECIMAL(31,2)) AS failed_payment_value,
    count(*) FILTER (WHERE failure_recoverability IN ('high', 'medium')) AS recoverable_transaction_count,
    CAST(sum(CASE WHEN failure_recoverability IN ('high', 'medium') THEN amount ELSE 0 END) AS DECIMAL(31,2))
      AS recoverable_payment_value
  FROM classified_failures GROUP BY ALL
), framed AS (
  SELECT *,
    sum(failed_payment_value) OVER (PARTITION BY {part}) AS day_total,
    sum(failed_payment_value) OVER (PARTITION BY {part} ORDER BY failed_payment_value DESC, {order}
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM segments
)
SELECT {_FAILURE_GRAIN}, failed_transaction_count, failed_payment_value, recoverable_transaction_count,
  recoverable_payment_value,
  {_money_share('recoverable_payment_value', 'failed_payment_value')} AS recoverable_failure_pct,
  {_money_share('failed_payment_value', 'day_total')} AS failed_value_share_of_day,
  {_money_share('running', 'day_total')} AS cumulative_failed_value_share_of_day
FROM framed
"""


FAILURE_OPPORTUNITY_DAILY_SQL = _failure_opportunity(False)
FAILURE_OPPORTUNITY_PER_CURRENCY_SQL = _failure_opportunity(True)

CUSTOMER_PAYMENT_HEALTH_SQL = """
WITH r AS (
  SELECT customer_id, transaction_date, daily_failure_count AS failure_count,
    daily_success_count AS successful_payment_count,
    CAST(sum(daily_attempt_count) OVER w AS BIGINT) AS rolling_30d_attempt_count,
    CAST(sum(daily_success_count) OVER w AS BIGINT) AS rolling_30d_success_count,
    CAST(sum(daily_failure_count) OVER w AS BIGINT) AS rolling_30d_failure_count
  FROM customer_daily_activity
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
)
SELECT *, rolling_30d_failure_count >= 2 AS is_repeat_failure_customer,
  rolling_30d_attempt_count > 0 AND rolling_30d_success_count = 0 AS no_recent_success_flag
FROM r
"""

MERCHANT_HEALTH_DAILY_SQL = f"""
WITH flags AS (
  SELECT transaction_id, bool_or(kind = 'r') AS has_refund, bool_or(kind = 'd') AS has_dispute,
    bool_or(kind = 'd' AND lost) AS has_lost_dispute
  FROM (SELECT transaction_id, 'r' AS kind, false AS lost FROM stage_refunds
        UNION ALL SELECT transaction_id, 'd', coalesce(dispute_status = 'lost', false) FROM stage_disputes)
  GROUP BY transaction_id
), counts AS (
  SELECT t.transaction_date AS metric_date, t.merchant_id, t.currency,
    count(*) AS total_transactions,
    count(*) FILTER (WHERE status = 'succeeded') AS successful_transactions,
    count(*) FILTER (WHERE status = 'requires_payment_method') AS failed_transactions,
    count(*) FILTER (WHERE status = 'canceled') AS canceled_transactions,
    count(*) FILTER (WHERE status = 'requires_action') AS requires_action_transactions,
    count(*) FILTER (WHERE status = 'processing') AS processing_transactions,
    CAST(sum(CASE WHEN status IN ('succeeded', 'requires_payment_method') THEN amount ELSE 0 END) AS DECIMAL(31,2)) AS attempted_payment_value,
    CAST(sum(CASE WHEN status = 'succeeded' THEN amount ELSE 0 END) AS DECIMAL(31,2)) AS successful_payment_value,
    CAST(sum(CASE WHEN status = 'requires_payment_method' THEN amount ELSE 0 END) AS DECIMAL(31,2)) AS failed_payment_value,
    count(*) FILTER (WHERE status = 'succeeded' AND f.has_refund) AS refunded_transactions,
    count(*) FILTER (WHERE status = 'succeeded' AND f.has_dispute) AS disputed_transactions,
    count(*) FILTER (WHERE status = 'succeeded' AND f.has_lost_dispute) AS lost_dispute_transactions
  FROM stage_transactions t LEFT JOIN flags f ON t.transaction_id = f.transaction_id
  GROUP BY ALL
)
SELECT c.metric_date, c.merchant_id, m.merchant_name_token, m.mcc, m.merchant_category, m.merchant_country,
  m.merchant_tier, m.risk_category, m.settlement_currency, m.account_status, m.onboarding_date, c.currency,
  c.total_transactions, c.successful_transactions + c.failed_transactions AS eligible_payment_attempts,
  c.successful_transactions, c.failed_transactions, c.canceled_transactions, c.requires_action_transactions,
  c.processing_transactions, c.attempted_payment_value, c.successful_payment_value, c.failed_payment_value,
  c.refunded_transactions, c.disputed_transactions, c.lost_dispute_transactions,
  {_rate('c.successful_transactions', '(c.successful_transactions + c.failed_transactions)', True)} AS merchant_authorization_rate_pct,
  {_rate('c.refunded_transactions', 'c.successful_transactions', True)} AS merchant_refund_rate_pct,
  {_rate('c.disputed_transactions', 'c.successful_transactions', True)} AS merchant_dispute_rate_pct,
  {_rate('c.lost_dispute_transactions', 'c.successful_transactions', True)} AS merchant_lost_dispute_rate_pct
FROM counts c LEFT JOIN stage_merchants m ON c.merchant_id = m.merchant_id
"""

_STATUSES = [
    ("succeeded", "successful_transactions", "successful_payment_volume"),
    ("requires_payment_method", "requires_payment_method_transactions", "requires_payment_method_volume"),
    ("requires_action", "requires_action_transactions", "requires_action_volume"),
    ("canceled", "canceled_transactions", "canceled_payment_volume"),
    ("processing", "processing_transactions", "processing_payment_volume"),
]

MONETIZATION_DAILY_SQL = (
    "SELECT t.transaction_date AS metric_date, t.currency, count(*) AS total_transactions, "
    + ", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {c}" for s, c, _ in _STATUSES)
    + ", CAST(count(*) FILTER (WHERE status = 'succeeded') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS transaction_success_rate"
    + ", CAST(round(sum(amount), 2) AS DECIMAL(31,2)) AS transaction_volume, "
    + ", ".join(
        f"CAST(round(sum(CASE WHEN status = '{s}' THEN amount ELSE 0 END), 2) AS DECIMAL(31,2)) AS {v}"
        for s, _, v in _STATUSES
    )
    + ", CAST(sum(coalesce(r.refunded_amount, 0)) AS DECIMAL(31,2)) AS refund_volume "
    "FROM stage_transactions t LEFT JOIN refunds_by_transaction r ON t.transaction_id = r.transaction_id "
    "GROUP BY ALL"
)

# --------------------------------------------------------------------------- star

DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_unique_id, customer_name_token, home_country, preferred_currency, customer_segment,
  customer_value_segment, risk_level, account_status, customer_since_date,
  coalesce(account_status = 'active', false) AS is_active
FROM stage_customers
"""

DIM_MERCHANT_SQL = """
SELECT merchant_id, merchant_name_token, mcc, merchant_category, merchant_country, merchant_tier, risk_category,
  settlement_currency, processing_fee_pct, account_status, onboarding_date,
  coalesce(account_status = 'active', false) AS is_active,
  CASE WHEN processing_fee_pct >= 0.03 THEN 'high' WHEN processing_fee_pct >= 0.02 THEN 'medium' ELSE 'low' END
    AS processing_fee_band
FROM stage_merchants
"""

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS calendar_date, CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(year(d) AS INTEGER) AS year,
  CAST(strftime(d, '%U') AS INTEGER) AS week_number, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS VARCHAR) AS quarter_number, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_of_week_name, isodow(d) <= 5 AS is_weekday,
  count(*) OVER (PARTITION BY year(d), month(d)) AS days_in_month
FROM generate_series(DATE '2025-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS g(d)
"""

FACT_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, merchant_id, payment_method_id, transaction_date, transaction_created_at,
  amount, currency, payment_method_type, card_brand, card_funding, cardholder_present, authorization_method,
  mcc, merchant_country, issuer_country, is_cross_border, capture_method, status, failure_code, risk_score,
  risk_bucket, processing_time_ms, is_successful, is_failed
FROM authorization_attempts
"""

STAR_ROLLUP_SQL = f"""
SELECT d.year, d.month, c.customer_segment, m.merchant_tier, f.currency,
  count(*) AS eligible_transactions, CAST(sum(f.is_successful) AS BIGINT) AS successful_transactions,
  {_rate('sum(f.is_successful)', 'count(*)')} AS authorization_rate_pct,
  CAST(sum(f.amount) AS DECIMAL(31,2)) AS total_payment_volume,
  CAST(sum(CASE WHEN f.is_successful = 1 THEN f.amount ELSE 0 END) AS DECIMAL(31,2)) AS successful_payment_volume
FROM fact_transactions f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_merchant m ON f.merchant_id = m.merchant_id
LEFT JOIN dim_date d ON f.transaction_date = d.calendar_date
GROUP BY ALL
"""

# --------------------------------------------------------------------------- model CTEs

_MODELS = [
    ("stage_transactions", STAGE_TRANSACTIONS_SQL),
    ("stage_customers", STAGE_CUSTOMERS_SQL),
    ("stage_merchants", STAGE_MERCHANTS_SQL),
    ("stage_refunds", STAGE_REFUNDS_SQL),
    ("stage_disputes", STAGE_DISPUTES_SQL),
    ("failure_reasons", FAILURE_REASON_VALUES_SQL),
    ("authorization_attempts", AUTHORIZATION_ATTEMPTS_SQL),
    ("classified_failures", CLASSIFIED_FAILURES_SQL),
    ("customer_daily_activity", CUSTOMER_DAILY_ACTIVITY_SQL),
    ("refunds_by_transaction", REFUNDS_BY_TRANSACTION_SQL),
    ("disputes_by_transaction", DISPUTES_BY_TRANSACTION_SQL),
    ("card_auth_rates_daily", CARD_AUTH_RATES_DAILY_SQL),
    ("failure_opportunity_daily", FAILURE_OPPORTUNITY_DAILY_SQL),
    ("failure_opportunity_per_currency", FAILURE_OPPORTUNITY_PER_CURRENCY_SQL),
    ("customer_payment_health", CUSTOMER_PAYMENT_HEALTH_SQL),
    ("merchant_health_daily", MERCHANT_HEALTH_DAILY_SQL),
    ("monetization_daily", MONETIZATION_DAILY_SQL),
    ("dim_customer", DIM_CUSTOMER_SQL),
    ("dim_merchant", DIM_MERCHANT_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("fact_transactions", FACT_TRANSACTIONS_SQL),
]
_MODEL_SQL = dict(_MODELS)


def _deps(sql: str) -> list[str]:
    """Models referenced by ``sql``, with their own dependencies, in definition order."""
    import re

    needed: set[str] = set()
    stack = [sql]
    while stack:
        text = stack.pop()
        for name, body in _MODELS:
            if name not in needed and re.search(rf"\b{name}\b", text):
                needed.add(name)
                stack.append(body)
    return [n for n, _ in _MODELS if n in needed]


def with_models(sql: str) -> str:
    """``sql`` prefixed with CTEs for every model it reads."""
    deps = _deps(sql)
    if not deps:
        return sql
    ctes = ",\n".join(f"{n} AS ({_MODEL_SQL[n]})" for n in deps)
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{sql}"


def _model(name: str) -> str:
    return with_models(f"SELECT * FROM {name}")


# --------------------------------------------------------------------------- reports

PAYMENT_OVERVIEW_SQL = """
SELECT currency, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
  CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions,
  CAST(sum(requires_payment_method_transactions) AS BIGINT) AS requires_payment_method_transactions,
  CAST(sum(requires_action_transactions) AS BIGINT) AS requires_action_transactions,
  CAST(sum(canceled_transactions) AS BIGINT) AS canceled_transactions,
  CAST(sum(processing_transactions) AS BIGINT) AS processing_transactions,
  CAST(sum(successful_transactions) AS DOUBLE) / CAST(sum(total_transactions) AS DOUBLE) AS transaction_success_rate,
  CAST(sum(successful_payment_volume) AS DECIMAL(38,2)) AS successful_payment_volume,
  CAST(sum(refund_volume) AS DECIMAL(38,2)) AS refund_volume
FROM monetization_daily GROUP BY currency
"""

PAYMENT_TREND_DAILY_SQL = """
SELECT metric_date, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
  CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions,
  CAST(sum(successful_transactions) AS DOUBLE) / CAST(sum(total_transactions) AS DOUBLE) AS transaction_success_rate
FROM monetization_daily GROUP BY metric_date
"""


def _authorization_by(dimension: str, source: str, from_fact: bool) -> str:
    e = "count(*)" if from_fact else "sum(eligible_transactions)"
    s = "sum(is_successful)" if from_fact else "sum(successful_transactions)"
    return f"""
SELECT {dimension}, CAST({e} AS BIGINT) AS eligible_transactions, CAST({s} AS BIGINT) AS successful_transactions,
  {_rate(s, e)} AS authorization_rate
FROM {source} GROUP BY {dimension}
"""


AUTHORIZATION_BY_COUNTRY_SQL = _authorization_by("merchant_country", "card_auth_rates_daily", False)
AUTHORIZATION_BY_BRAND_SQL = _authorization_by("card_brand", "card_auth_rates_daily", False)
AUTHORIZATION_BY_METHOD_SQL = _authorization_by("payment_method_type", "fact_transactions", True)

FAILURE_CODE_RANKING_SQL = f"""
WITH per_code AS (
  SELECT currency, failure_code, CAST(sum(failed_transaction_count) AS BIGINT) AS failed_transaction_count,
    CAST(sum(failed_payment_value) AS DECIMAL(38,2)) AS failed_payment_value,
    CAST(sum(recoverable_payment_value) AS DECIMAL(38,2)) AS recoverable_payment_value
  FROM failure_opportunity_daily GROUP BY currency, failure_code
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY failed_payment_value DESC,
      failure_code ASC NULLS FIRST) AS INTEGER) AS rank,
    sum(failed_payment_value) OVER (PARTITION BY currency ORDER BY failed_payment_value DESC,
      failure_code ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(failed_payment_value) OVER (PARTITION BY currency) AS total
  FROM per_code
)
SELECT r.currency, r.failure_code, r.rank, r.failed_transaction_count, r.failed_payment_value,
  r.recoverable_payment_value, f.failure_recoverability, {_exact_pct('r.running', 'r.total')} AS cumulative_share_pct
FROM ranked r LEFT JOIN failure_reasons f ON r.failure_code = f.failure_code
WHERE r.rank <= 10
"""

MERCHANT_FAILED_VALUE_TOP_SQL = """
WITH per_merchant AS (
  SELECT currency, merchant_id, max(merchant_tier) AS merchant_tier,
    CAST(sum(failed_payment_value) AS DECIMAL(38,2)) AS failed_payment_value,
    CAST(sum(failed_transactions) AS BIGINT) AS failed_transactions
  FROM merchant_health_daily GROUP BY currency, merchant_id
)
SELECT currency, rank, merchant_id, merchant_tier, failed_payment_value, failed_transactions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY failed_payment_value DESC,
    merchant_id ASC NULLS FIRST) AS INTEGER) AS rank FROM per_merchant
) WHERE rank <= 10
"""

MERCHANT_AUTH_RATE_HISTOGRAM_SQL = """
SELECT CAST(least(floor((100.0 * s / e) / 10.0) * 10, 90) AS INTEGER) AS bucket_low, count(*) AS merchant_count
FROM (SELECT merchant_id, sum(successful_transactions) AS s, sum(eligible_payment_attempts) AS e
      FROM merchant_health_daily GROUP BY merchant_id) WHERE e > 0
GROUP BY 1
"""

REFUND_RATE_BY_CATEGORY_SQL = f"""
SELECT merchant_category, CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions,
  CAST(sum(refunded_transactions) AS BIGINT) AS refunded_transactions,
  {_rate('sum(refunded_transactions)', 'sum(successful_transactions)')} AS refund_rate_pct
FROM merchant_health_daily GROUP BY merchant_category
"""

DISPUTE_RATE_BY_TIER_SQL = f"""
SELECT merchant_tier, CAST(sum(successful_transactions) AS BIGINT) AS successful_transactions,
  CAST(sum(disputed_transactions) AS BIGINT) AS disputed_transactions,
  CAST(sum(lost_dispute_transactions) AS BIGINT) AS lost_dispute_transactions,
  {_rate('sum(disputed_transactions)', 'sum(successful_transactions)')} AS dispute_rate_pct,
  {_rate('sum(lost_dispute_transactions)', 'sum(successful_transactions)')} AS lost_dispute_rate_pct
FROM merchant_health_daily GROUP BY merchant_tier
"""

CUSTOMER_FRICTION_DAILY_SQL = """
SELECT transaction_date, count(*) AS customers,
  count(*) FILTER (WHERE is_repeat_failure_customer) AS repeat_failure_customers,
  count(*) FILTER (WHERE no_recent_success_flag) AS no_recent_success_customers,
  CAST(count(*) FILTER (WHERE is_repeat_failure_customer) AS DOUBLE) / count(*) AS repeat_failure_share,
  CAST(count(*) FILTER (WHERE no_recent_success_flag) AS DOUBLE) / count(*) AS no_recent_success_share
FROM customer_payment_health GROUP BY transaction_date
"""

CUSTOMER_FRICTION_BY_SEGMENT_SQL = """
SELECT c.customer_segment, count(*) AS customer_days,
  count(*) FILTER (WHERE h.is_repeat_failure_customer) AS repeat_failure_days,
  count(*) FILTER (WHERE h.no_recent_success_flag) AS no_recent_success_days,
  CAST(count(*) FILTER (WHERE h.is_repeat_failure_customer) AS DOUBLE) / count(*) AS repeat_failure_share,
  CAST(count(*) FILTER (WHERE h.no_recent_success_flag) AS DOUBLE) / count(*) AS no_recent_success_share
FROM customer_payment_health h LEFT JOIN dim_customer c ON h.customer_id = c.customer_id
GROUP BY c.customer_segment
"""

ROLLING_FAILURE_DISTRIBUTION_SQL = """
SELECT rolling_30d_failure_count, count(*) AS customer_days FROM customer_payment_health GROUP BY 1
"""

ROLLING_SUCCESS_TREND_SQL = """
SELECT transaction_date, CAST(sum(rolling_30d_attempt_count) AS BIGINT) AS rolling_attempts,
  CAST(sum(rolling_30d_success_count) AS BIGINT) AS rolling_successes,
  CASE WHEN sum(rolling_30d_attempt_count) = 0 THEN NULL
       ELSE CAST(sum(rolling_30d_success_count) AS DOUBLE) / CAST(sum(rolling_30d_attempt_count) AS DOUBLE) END
    AS rolling_success_rate
FROM customer_payment_health GROUP BY transaction_date
"""

# --------------------------------------------------------------------------- checks

MERCHANT_HEALTH_RATE_BOUNDS_SQL = """
SELECT metric_date, merchant_id, currency, merchant_authorization_rate_pct, merchant_refund_rate_pct,
  merchant_dispute_rate_pct, merchant_lost_dispute_rate_pct
FROM merchant_health_daily
WHERE merchant_authorization_rate_pct < 0 OR merchant_authorization_rate_pct > 100
   OR merchant_refund_rate_pct < 0 OR merchant_refund_rate_pct > 100
   OR merchant_dispute_rate_pct < 0 OR merchant_dispute_rate_pct > 100
   OR merchant_lost_dispute_rate_pct < 0 OR merchant_lost_dispute_rate_pct > 100
"""

MERCHANT_HEALTH_RECONCILIATION_SQL = """
SELECT metric_date, merchant_id, currency, eligible_payment_attempts, successful_transactions,
  failed_transactions, refunded_transactions, disputed_transactions, lost_dispute_transactions,
  attempted_payment_value, successful_payment_value, failed_payment_value
FROM merchant_health_daily
WHERE eligible_payment_attempts <> successful_transactions + failed_transactions
   OR refunded_transactions > successful_transactions OR disputed_transactions > successful_transactions
   OR lost_dispute_transactions > disputed_transactions OR attempted_payment_value < 0
   OR successful_payment_value < 0 OR failed_payment_value < 0
"""

MERCHANT_HEALTH_GRAIN_CHECK_SQL = """
SELECT metric_date, merchant_id, currency, count(*) AS row_count
FROM merchant_health_daily GROUP BY ALL HAVING count(*) > 1
"""

_NOT_NULL = [
    ("stage_transactions", ["transaction_id", "merchant_id", "transaction_created_at", "transaction_date",
                            "amount", "currency", "status"]),
    ("stage_merchants", ["merchant_id", "account_status"]),
    ("stage_refunds", ["refund_id", "transaction_id", "refund_created_at", "refund_amount", "currency",
                       "refund_status"]),
    ("stage_disputes", ["dispute_id", "transaction_id", "dispute_created_at", "currency", "dispute_status"]),
]

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _NOT_NULL
    for c in cols
)

_KEYS = [("stage_transactions", "transaction_id"), ("stage_merchants", "merchant_id"),
         ("stage_refunds", "refund_id"), ("stage_disputes", "dispute_id")]

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _KEYS
)

ACCEPTED_VALUES_VIOLATIONS_SQL = """
SELECT 'stage_transactions' AS table_name, 'status' AS column_name, status AS value, count(*) AS row_count
FROM stage_transactions
WHERE status NOT IN ('succeeded', 'requires_payment_method', 'canceled', 'requires_action', 'processing')
GROUP BY status
UNION ALL
SELECT 'stage_disputes', 'dispute_status', dispute_status, count(*) FROM stage_disputes
WHERE dispute_status NOT IN ('needs_response', 'under_review', 'won', 'lost') GROUP BY dispute_status
"""

RELATIONSHIP_VIOLATIONS_SQL = """
SELECT 'stage_refunds' AS table_name, 'transaction_id' AS column_name, transaction_id AS value, count(*) AS row_count
FROM stage_refunds WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM stage_transactions WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
UNION ALL
SELECT 'stage_disputes', 'transaction_id', transaction_id, count(*)
FROM stage_disputes WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM stage_transactions WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
"""

RANGE_VIOLATIONS_SQL = """
SELECT 'stage_transactions' AS table_name, 'amount_minor' AS column_name,
  count(*) FILTER (WHERE amount_minor < 0) AS violating_rows FROM stage_transactions
UNION ALL SELECT 'stage_transactions', 'risk_score', count(*) FILTER (WHERE risk_score < 0 OR risk_score > 1) FROM stage_transactions
UNION ALL SELECT 'stage_transactions', 'processing_time_ms', count(*) FILTER (WHERE processing_time_ms < 0) FROM stage_transactions
UNION ALL SELECT 'stage_refunds', 'refund_amount', count(*) FILTER (WHERE refund_amount < 0) FROM stage_refunds
"""

LENGTH_VIOLATIONS_SQL = """
SELECT currency AS value, count(*) AS row_count FROM stage_transactions
WHERE currency IS NOT NULL AND length(currency) <> 3 GROUP BY currency
"""


def _suite_rows(rows: list[tuple[str, str, str | None, str]]) -> str:
    """(table, rule_type, column, failures-expression SQL) -> the suite's rows."""
    parts = []
    for table, rule, column, failures in rows:
        rid = f"{table}.{rule}" + (f".{column}" if column else "")
        col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{rid}' AS rule_id, '{table}' AS table_name, '{rule}' AS rule_type, {col} AS column_name, "
            f"CAST(({failures}) AS BIGINT) AS failures"
        )
    return "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _nn(table: str, col: str) -> tuple:
    return (table, "not_null", col, f"SELECT count(*) FROM {table} WHERE {col} IS NULL")


def _uq(table: str, col: str) -> tuple:
    return (table, "unique", col,
            f"SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")


def _rel(table: str, col: str, parent: str, key: str) -> tuple:
    return (table, "relationships", col,
            f"SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


RAW_CHECK_SUITE_SQL = _suite_rows([_nn("transactions", "transaction_id"), _uq("transactions", "transaction_id")])

STAGING_CHECK_SUITE_SQL = _suite_rows(
    [_nn(t, c) for t, cols in _NOT_NULL for c in cols]
    + [_uq(t, c) for t, c in _KEYS]
    + [
        ("stage_transactions", "accepted_values", "status",
         "SELECT count(DISTINCT status) FROM stage_transactions WHERE status NOT IN "
         "('succeeded', 'requires_payment_method', 'canceled', 'requires_action', 'processing')"),
        ("stage_disputes", "accepted_values", "dispute_status",
         "SELECT count(DISTINCT dispute_status) FROM stage_disputes WHERE dispute_status NOT IN "
         "('needs_response', 'under_review', 'won', 'lost')"),
        _rel("stage_refunds", "transaction_id", "stage_transactions", "transaction_id"),
        _rel("stage_disputes", "transaction_id", "stage_transactions", "transaction_id"),
        ("stage_transactions", "range", "amount_minor", "SELECT count(*) FROM stage_transactions WHERE amount_minor < 0"),
        ("stage_transactions", "range", "risk_score",
         "SELECT count(*) FROM stage_transactions WHERE risk_score < 0 OR risk_score > 1"),
        ("stage_transactions", "range", "processing_time_ms",
         "SELECT count(*) FROM stage_transactions WHERE processing_time_ms < 0"),
        ("stage_refunds", "range", "refund_amount", "SELECT count(*) FROM stage_refunds WHERE refund_amount < 0"),
        ("stage_transactions", "length", "currency",
         "SELECT count(*) FROM stage_transactions WHERE length(currency) <> 3"),
    ]
)

INTERMEDIATE_CHECK_SUITE_SQL = _suite_rows(
    [_uq("classified_failures", "transaction_id")]
    + [_nn("classified_failures", c) for c in ["transaction_id", "failure_code", "failure_category",
                                               "failure_recoverability", "amount", "currency"]]
    + [_nn("customer_daily_activity", c) for c in ["customer_id", "transaction_date", "daily_attempt_count",
                                                   "daily_success_count", "daily_failure_count"]]
    + [_uq("refunds_by_transaction", "transaction_id"), _nn("refunds_by_transaction", "transaction_id")]
    + [_uq("disputes_by_transaction", "transaction_id"), _nn("disputes_by_transaction", "transaction_id"),
       _nn("disputes_by_transaction", "dispute_count"),
       _rel("disputes_by_transaction", "transaction_id", "stage_transactions", "transaction_id")]
)

MART_CHECK_SUITE_SQL = _suite_rows(
    [_nn("card_auth_rates_daily", c) for c in ["transaction_date", "merchant_country", "payment_method_type",
                                                "card_brand", "currency"]]
    + [_nn("failure_opportunity_daily", c) for c in ["transaction_date", "merchant_country", "payment_method_type",
                                                     "currency", "failure_code", "failure_category",
                                                     "failure_recoverability"]]
    + [_nn("customer_payment_health", c) for c in ["customer_id", "transaction_date"]]
    + [_nn("monetization_daily", c) for c in ["metric_date", "currency"]]
    + [_nn("merchant_health_daily", c) for c in ["metric_date", "merchant_id", "currency"]]
    + [
        ("merchant_health_daily", "rate_bounds", None, f"SELECT count(*) FROM ({MERCHANT_HEALTH_RATE_BOUNDS_SQL})"),
        ("merchant_health_daily", "reconciliation", None,
         f"SELECT count(*) FROM ({MERCHANT_HEALTH_RECONCILIATION_SQL})"),
        ("merchant_health_daily", "unique_grain", None, f"SELECT count(*) FROM ({MERCHANT_HEALTH_GRAIN_CHECK_SQL})"),
    ]
)

STAR_CHECK_SUITE_SQL = _suite_rows(
    [_uq("dim_customer", "customer_id"), _nn("dim_customer", "customer_id"),
     _uq("dim_merchant", "merchant_id"), _nn("dim_merchant", "merchant_id"),
     _uq("dim_date", "calendar_date"), _nn("dim_date", "calendar_date"),
     _uq("fact_transactions", "transaction_id")]
    + [_nn("fact_transactions", c) for c in ["transaction_id", "customer_id", "merchant_id", "transaction_date"]]
    + [_rel("fact_transactions", "customer_id", "dim_customer", "customer_id"),
       _rel("fact_transactions", "merchant_id", "dim_merchant", "merchant_id"),
       _rel("fact_transactions", "transaction_date", "dim_date", "calendar_date")]
)


# --------------------------------------------------------------------------- events and activity

ACTIVITY_PROFILE_SQL = """
SELECT min(transaction_date) AS first_day, max(transaction_date) AS last_day,
  CAST(max(transaction_date) - min(transaction_date) + 1 AS INTEGER) AS day_span,
  CAST(count(*) AS DOUBLE) / CAST(max(transaction_date) - min(transaction_date) + 1 AS DOUBLE) AS rows_per_day,
  CAST(max(transaction_date) + 1 AS DATE) AS next_day,
  CAST(count(*) FILTER (WHERE status = 'succeeded') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS success_share
FROM stage_transactions
"""

ELIGIBLE_ENTITIES_SQL = """
WITH active_customers AS (SELECT customer_id FROM stage_customers WHERE account_status = 'active'),
usable AS (SELECT * FROM payment_methods WHERE customer_id IN (SELECT customer_id FROM active_customers))
SELECT 'merchant' AS entity_type, merchant_id AS entity_id FROM stage_merchants WHERE account_status = 'active'
UNION ALL SELECT 'payment_method', payment_method_id FROM usable
UNION ALL SELECT 'customer', customer_id FROM active_customers WHERE customer_id IN (SELECT customer_id FROM usable)
"""

SNAPSHOT_ATTRIBUTES_SQL = f"""
SELECT t.transaction_id, t.merchant_id, t.payment_method_id, m.mcc, m.merchant_country, m.settlement_currency,
  {_low('p.payment_method_type')} AS payment_method_type, {_low('p.card_brand')} AS card_brand,
  {_low('p.card_funding')} AS card_funding, coalesce({_up('p.issuer_country')}, 'UNKNOWN') AS issuer_country,
  NOT coalesce(coalesce({_up('p.issuer_country')}, 'UNKNOWN') = m.merchant_country, false) AS is_cross_border
FROM stage_transactions t
JOIN stage_merchants m ON t.merchant_id = m.merchant_id
JOIN payment_methods p ON t.payment_method_id = p.payment_method_id
"""

REFUNDABLE_PAYMENTS_SQL = """
SELECT transaction_id, customer_id, merchant_id, transaction_created_at, amount_minor, currency
FROM stage_transactions WHERE status = 'succeeded'
"""

DISPUTABLE_PAYMENTS_SQL = """
SELECT transaction_id, customer_id, merchant_id, transaction_created_at, amount_minor, currency
FROM stage_transactions WHERE status = 'succeeded' AND payment_method_type = 'card'
"""

_ENVELOPE = ("'synthetic-v1' AS api_version, false AS livemode, 'synthetic' AS source_system")


def _lifecycle(where: str = "") -> str:
    status = _low("status")
    return f"""
WITH p AS (
  SELECT transaction_id, customer_id, merchant_id, transaction_created_at AS t, processing_time_ms AS ms,
    amount_minor, {_up('currency')} AS currency, {status} AS status, {_low('failure_code')} AS failure_code
  FROM transactions {where}
), e AS (
  SELECT transaction_id, customer_id, merchant_id, 'payment_intent.created' AS event_type, t AS ts_ns,
    json_object('amount_minor', amount_minor, 'currency', currency, 'status', 'requires_confirmation') AS payload
  FROM p
  UNION ALL
  SELECT transaction_id, customer_id, merchant_id,
    CASE status WHEN 'succeeded' THEN 'payment_intent.processing'
      WHEN 'requires_payment_method' THEN 'payment_intent.payment_failed'
      WHEN 'canceled' THEN 'payment_intent.canceled' WHEN 'requires_action' THEN 'payment_intent.requires_action'
      ELSE 'payment_intent.processing' END,
    CASE WHEN status = 'succeeded' THEN t + ms * 550000 ELSE t + ms * 1000000 END,
    CASE WHEN status = 'requires_payment_method' THEN json_object('status', status, 'failure_code', failure_code)
      WHEN status IN ('canceled', 'requires_action') THEN json_object('status', status)
      ELSE json_object('status', 'processing') END
  FROM p
  UNION ALL
  SELECT transaction_id, customer_id, merchant_id, 'payment_intent.succeeded', t + ms * 1000000,
    json_object('status', status)
  FROM p WHERE status = 'succeeded'
)
SELECT event_type, 'payment_intent' AS object_type, transaction_id AS object_id, transaction_id, customer_id,
  merchant_id, CAST(ts_ns AS BIGINT) AS event_created_at, {_ENVELOPE}, CAST(payload AS VARCHAR) AS payload_json,
  CAST(ts_ns AS BIGINT) AS record_created_at
FROM e
"""


PAYMENT_LIFECYCLE_EVENTS_SQL = _lifecycle()


def _adjustments(refund_where: str = "", dispute_where: str = "") -> str:
    return f"""
WITH parents AS (SELECT transaction_id, customer_id, merchant_id FROM transactions
                 QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY data_version DESC NULLS LAST) = 1),
a AS (
  SELECT 'refund.created' AS event_type, 'refund' AS object_type, refund_id AS object_id, transaction_id,
    refund_created_at AS ts_ns,
    json_object('amount_minor', amount_minor, 'currency', currency, 'status', refund_status, 'reason', refund_reason) AS payload
  FROM refunds {refund_where}
  UNION ALL
  SELECT 'charge.dispute.created', 'dispute', dispute_id, transaction_id, dispute_created_at,
    json_object('amount_minor', amount_minor, 'currency', currency, 'status', dispute_status, 'reason', dispute_reason)
  FROM disputes {dispute_where}
)
SELECT a.event_type, a.object_type, a.object_id, a.transaction_id, p.customer_id, p.merchant_id,
  a.ts_ns AS event_created_at, {_ENVELOPE}, CAST(a.payload AS VARCHAR) AS payload_json, a.ts_ns AS record_created_at
FROM a LEFT JOIN parents p ON a.transaction_id = p.transaction_id
"""


ADJUSTMENT_EVENTS_SQL = _adjustments()

_LAST_DAY = "(SELECT max(transaction_date) FROM stage_transactions)"


def _on_day(col: str, day_sql: str) -> str:
    return f"WHERE {_date(col)} = {day_sql}"


EVENT_LOG_DAILY_SQL = f"""
WITH lifecycle AS ({_lifecycle(_on_day('transaction_created_at', _LAST_DAY))}),
adjustments AS ({_adjustments(_on_day('refund_created_at', _LAST_DAY), _on_day('dispute_created_at', _LAST_DAY))}),
events AS (SELECT * FROM lifecycle UNION ALL SELECT * FROM adjustments)
SELECT 'evt_' || substr(sha256(concat_ws('|', CAST({_LAST_DAY} AS VARCHAR), object_id, event_type)), 1, 24) AS event_id,
  *
FROM events
ORDER BY event_created_at, event_id
"""

# --------------------------------------------------------------------------- sources


def _read_raw_tables_sql() -> str:
    from paymetrics.sources.schemas import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for i, field in enumerate(schema.fields):
            parts.append(
                f"SELECT '{table}' AS table_name, {i + 1} AS ordinal, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


READ_RAW_TABLES_SQL = _read_raw_tables_sql()

_RAW_TABLES = ["customers", "merchants", "payment_methods", "transactions", "refunds", "disputes", "payment_events"]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _RAW_TABLES
)

# --------------------------------------------------------------------------- audits

LATE_REFUND_RESTATEMENT_SQL = """
WITH cut AS (SELECT max(transaction_created_at) AS c FROM stage_transactions),
per_payment AS (
  SELECT transaction_id, round(sum(CASE WHEN refund_created_at <= (SELECT c FROM cut) THEN refund_amount END), 2) AS before,
    round(sum(refund_amount), 2) AS after
  FROM stage_refunds GROUP BY transaction_id
), daily AS (
  SELECT t.transaction_date AS metric_date, t.currency,
    CAST(sum(coalesce(p.before, 0)) AS DECIMAL(31,2)) AS refund_volume_before,
    CAST(sum(coalesce(p.after, 0)) AS DECIMAL(31,2)) AS refund_volume_after
  FROM stage_transactions t LEFT JOIN per_payment p ON t.transaction_id = p.transaction_id
  GROUP BY ALL
)
SELECT metric_date, currency, refund_volume_before, refund_volume_after,
  CAST(refund_volume_after - refund_volume_before AS DECIMAL(32,2)) AS restated_amount
FROM daily WHERE refund_volume_before <> refund_volume_after
"""

MART_TOTALS_RECONCILIATION_SQL = """
WITH days AS (SELECT transaction_date, sum(failed_payment_value) AS total,
                max(cumulative_failed_value_share_of_day) AS top
              FROM failure_opportunity_daily GROUP BY transaction_date),
checks AS (
  SELECT 'merchant_health_total' AS check_name, (SELECT count(*) FROM stage_transactions) AS expected,
    (SELECT sum(total_transactions) FROM merchant_health_daily) AS actual
  UNION ALL SELECT 'monetization_total', (SELECT count(*) FROM stage_transactions),
    (SELECT sum(total_transactions) FROM monetization_daily)
  UNION ALL SELECT 'card_auth_eligible',
    (SELECT count(*) FROM authorization_attempts WHERE payment_method_type = 'card'),
    (SELECT sum(eligible_transactions) FROM card_auth_rates_daily)
  UNION ALL SELECT 'failure_count', (SELECT count(*) FROM classified_failures),
    (SELECT sum(failed_transaction_count) FROM failure_opportunity_daily)
  UNION ALL SELECT 'customer_attempts',
    (SELECT count(*) FROM stage_transactions WHERE status IN ('succeeded', 'requires_payment_method')),
    (SELECT sum(failure_count + successful_payment_count) FROM customer_payment_health)
  UNION ALL SELECT 'pareto_days', (SELECT count(*) FROM days WHERE total > 0),
    (SELECT count(*) FROM days WHERE total > 0 AND top = 100)
)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(coalesce(actual, 0) AS BIGINT) AS actual,
  CAST(expected AS BIGINT) = CAST(coalesce(actual, 0) AS BIGINT) AS passed
FROM checks
"""

EVENT_STATUS_RECONCILIATION_SQL = """
WITH payments AS (SELECT transaction_id, arg_max(status, data_version) AS payment_status
                  FROM stage_transactions GROUP BY transaction_id),
terminal AS (
  SELECT object_id AS transaction_id, event_type FROM (
    SELECT object_id, event_type, row_number() OVER (PARTITION BY object_id
      ORDER BY event_created_at DESC, event_type ASC) AS rn
    FROM payment_events WHERE object_type = 'payment_intent' AND event_type <> 'payment_intent.created'
  ) WHERE rn = 1
)
SELECT p.transaction_id, p.payment_status,
  CASE t.event_type WHEN 'payment_intent.succeeded' THEN 'succeeded'
    WHEN 'payment_intent.payment_failed' THEN 'requires_payment_method'
    WHEN 'payment_intent.canceled' THEN 'canceled' WHEN 'payment_intent.requires_action' THEN 'requires_action'
    WHEN 'payment_intent.processing' THEN 'processing' END AS event_status
FROM payments p LEFT JOIN terminal t ON p.transaction_id = t.transaction_id
WHERE event_status IS NULL OR p.payment_status IS DISTINCT FROM event_status
"""

_FACT_KEYS = [("transactions", "transaction_id", "transaction_created_at"),
              ("refunds", "refund_id", "refund_created_at"),
              ("disputes", "dispute_id", "dispute_created_at"),
              ("payment_events", "event_id", "event_created_at")]

DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
     GROUP BY {k} HAVING count(*) >= 2)) AS conflicting_keys"""
    for t, k, _ in _FACT_KEYS
)

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_date(c)} AS created_date, count(*) AS rows,
  count(*) FILTER (WHERE {_date('record_created_at')} > {_date(c)}) AS late_rows,
  CAST({_floor_div(f'max(record_created_at - {c})', 1000000000)} AS BIGINT) AS max_delay_seconds
FROM {t} GROUP BY 1, 2"""
    for t, _, c in _FACT_KEYS
)

CROSS_MIDNIGHT_EVENTS_SQL = f"""
WITH days AS (SELECT transaction_id, min({_date('transaction_created_at')}) AS transaction_date
              FROM transactions GROUP BY transaction_id)
SELECT e.event_id, e.transaction_id, e.event_type, d.transaction_date, {_date('e.event_created_at')} AS event_date
FROM payment_events e JOIN days d ON e.transaction_id = d.transaction_id
WHERE e.object_type = 'payment_intent' AND {_date('e.event_created_at')} <> d.transaction_date
"""

# --------------------------------------------------------------------------- stored and streamed runs

BASELINE_FULL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
    for n in ["card_auth_rates_daily", "failure_opportunity_daily", "customer_payment_health",
              "merchant_health_daily", "monetization_daily", "dim_customer", "dim_merchant", "dim_date",
              "fact_transactions"]
)


def _fact_days(day_sql: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, d AS load_date, "
        f"(SELECT count(*) FROM {t} WHERE {_date(c)} = d) AS row_count FROM (SELECT {day_sql} AS d)"
        for t, _, c in _FACT_KEYS
    )


DAILY_INCREMENT_LOAD_SQL = with_models(_fact_days(_LAST_DAY))

DAILY_LOAD_RETRY_SQL = with_models(
    _fact_days(f"CAST({_LAST_DAY} - 1 AS DATE)") + "\nUNION ALL\n" + _fact_days(_LAST_DAY)
)

_ALL_LOAD_DATES = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, {_date(c)} AS load_date FROM {t}" for t, _, c in _FACT_KEYS)

BACKFILL_DAYS_SQL = f"""
WITH dated AS ({_ALL_LOAD_DATES}),
span AS (SELECT min(load_date) AS a, max(load_date) AS b FROM dated),
days AS (SELECT CAST(d AS DATE) AS load_date FROM span, generate_series(span.a, span.b, INTERVAL 1 DAY) AS g(d)),
tables AS (SELECT DISTINCT table_name FROM (VALUES ('transactions'), ('refunds'), ('disputes'), ('payment_events')) v(table_name)),
counts AS (SELECT table_name, load_date, count(*) AS n FROM dated GROUP BY ALL)
SELECT t.table_name, d.load_date, coalesce(c.n, 0) AS row_count
FROM tables t, days d LEFT JOIN counts c ON c.table_name = t.table_name AND c.load_date = d.load_date
"""

EVENT_STREAM_INGEST_SQL = f"SELECT *, {_date('event_created_at')} AS event_date FROM payment_events"

STREAMING_DAILY_LOAD_SQL = with_models(
    "SELECT metric_date, currency, total_transactions, successful_transactions, transaction_success_rate, "
    "transaction_volume, successful_payment_volume, refund_volume FROM monetization_daily"
)

# --------------------------------------------------------------------------- dashboard extras

_MIX = [("successful_transactions", "successful_share"),
        ("requires_payment_method_transactions", "requires_payment_method_share"),
        ("requires_action_transactions", "requires_action_share"),
        ("canceled_transactions", "canceled_share"),
        ("processing_transactions", "processing_share")]

PAYMENT_STATUS_MIX_DAILY_SQL = (
    "SELECT metric_date, CAST(sum(total_transactions) AS BIGINT) AS total_transactions, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c, _ in _MIX) + ", "
    + ", ".join(f"CAST(sum({c}) AS DOUBLE) / CAST(sum(total_transactions) AS DOUBLE) AS {s}" for c, s in _MIX)
    + " FROM monetization_daily GROUP BY metric_date"
)

FAILURE_RECOVERABILITY_MIX_SQL = f"""
WITH per_class AS (
  SELECT currency, failure_recoverability, CAST(sum(failed_transaction_count) AS BIGINT) AS failed_transaction_count,
    CAST(sum(failed_payment_value) AS DECIMAL(38,2)) AS failed_payment_value,
    CAST(sum(recoverable_payment_value) AS DECIMAL(38,2)) AS recoverable_payment_value
  FROM failure_opportunity_daily GROUP BY currency, failure_recoverability
), totals AS (SELECT *, sum(failed_payment_value) OVER (PARTITION BY currency) AS total FROM per_class)
SELECT currency, failure_recoverability, failed_transaction_count, failed_payment_value, recoverable_payment_value,
  {_exact_pct('failed_payment_value', 'total')} AS share_of_failed_value_pct
FROM totals
"""

_SCORE_COUNTS = ["total_transactions", "eligible_payment_attempts", "successful_transactions", "failed_transactions",
                 "refunded_transactions", "disputed_transactions", "lost_dispute_transactions"]
_SCORE_VALUES = ["attempted_payment_value", "successful_payment_value", "failed_payment_value"]

MERCHANT_SCORECARD_SQL = (
    "WITH g AS (SELECT merchant_id, currency, max(merchant_tier) AS merchant_tier, "
    "max(merchant_category) AS merchant_category, max(risk_category) AS risk_category, count(*) AS active_days, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _SCORE_COUNTS) + ", "
    + ", ".join(f"CAST(sum({v}) AS DECIMAL(38,2)) AS {v}" for v in _SCORE_VALUES)
    + " FROM merchant_health_daily GROUP BY merchant_id, currency) "
    "SELECT merchant_id, currency, merchant_tier, merchant_category, risk_category, active_days, "
    + ", ".join(_SCORE_COUNTS + _SCORE_VALUES) + ", "
    + f"{_rate('successful_transactions', 'eligible_payment_attempts', True)} AS authorization_rate_pct, "
    + f"{_rate('refunded_transactions', 'successful_transactions', True)} AS refund_rate_pct, "
    + f"{_rate('disputed_transactions', 'successful_transactions', True)} AS dispute_rate_pct, "
    + f"{_rate('lost_dispute_transactions', 'successful_transactions', True)} AS lost_dispute_rate_pct "
    "FROM g"
)


PAYMENT_METHOD_MIX_DAILY_SQL = """
SELECT transaction_date, payment_method_type, card_funding, currency,
  count(*) AS eligible_transactions, CAST(sum(is_successful) AS BIGINT) AS successful_transactions,
  """ + _rate("sum(is_successful)", "count(*)") + """ AS authorization_rate,
  CAST(sum(amount) AS DECIMAL(31,2)) AS total_payment_volume,
  CAST(sum(CASE WHEN is_successful = 1 THEN amount ELSE 0 END) AS DECIMAL(31,2)) AS successful_payment_volume
FROM fact_transactions GROUP BY ALL
"""


LATEST_PAYMENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY data_version DESC NULLS LAST,
    record_last_updated DESC NULLS LAST, customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
    payment_method_id DESC NULLS LAST, amount_minor DESC NULLS LAST, cardholder_present DESC NULLS LAST,
    mcc DESC NULLS LAST, is_cross_border DESC NULLS LAST, risk_score DESC NULLS LAST,
    processing_time_ms DESC NULLS LAST, transaction_created_at DESC NULLS LAST, transaction_date DESC NULLS LAST,
    amount DESC NULLS LAST, currency DESC NULLS LAST, payment_method_type DESC NULLS LAST,
    card_brand DESC NULLS LAST, card_funding DESC NULLS LAST, authorization_method DESC NULLS LAST,
    merchant_country DESC NULLS LAST, issuer_country DESC NULLS LAST, capture_method DESC NULLS LAST,
    status DESC NULLS LAST, failure_code DESC NULLS LAST, record_created_at DESC NULLS LAST,
    source_system DESC NULLS LAST) AS rn
  FROM stage_transactions
) WHERE rn = 1
"""

# --------------------------------------------------------------------------- proceeds, subtotals, drift

_LATEST_PAYMENTS = """latest AS (
  SELECT * FROM stage_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY data_version DESC NULLS LAST) = 1
)"""

_RETURNS = f"""refunded AS (
  SELECT transaction_id, sum(refund_amount) FILTER (state = 'succeeded') AS refunded, sum(refund_amount) FILTER (state = 'pending') AS pending
  FROM (SELECT DISTINCT ON (refund_id) *, {_low('refund_status')} AS state FROM stage_refunds) GROUP BY 1
),
disputed AS (
  SELECT transaction_id, sum(major) FILTER (state = 'lost') AS lost, sum(major) FILTER (state IN ('needs_response', 'under_review')) AS disputed
  FROM (SELECT DISTINCT ON (dispute_id) *, {_low('dispute_status')} AS state, {_major('amount_minor', 'currency')} AS major FROM stage_disputes) GROUP BY 1
)"""

PAYMENT_EXPOSURE_SQL = f"""
WITH {_LATEST_PAYMENTS}, {_RETURNS},
sums AS (
  SELECT transaction_id, merchant_id, currency, CAST(CASE WHEN status = 'succeeded' THEN amount ELSE 0 END AS DECIMAL(21,2)) AS paid_amount,
    CAST(coalesce(refunded, 0) AS DECIMAL(31,2)) AS refunded_amount, CAST(coalesce(pending, 0) AS DECIMAL(31,2)) AS pending_refund_amount,
    CAST(coalesce(lost, 0) AS DECIMAL(31,2)) AS lost_amount, CAST(coalesce(disputed, 0) AS DECIMAL(31,2)) AS open_dispute_amount
  FROM latest LEFT JOIN refunded USING (transaction_id) LEFT JOIN disputed USING (transaction_id)
)
SELECT *, CAST(paid_amount - refunded_amount - lost_amount AS DECIMAL(31,2)) AS retained_amount,
  refunded_amount + lost_amount > paid_amount AS gave_back_too_much
FROM sums
"""

MERCHANT_NET_PROCEEDS_SQL = f"""
WITH {_LATEST_PAYMENTS}, {_RETURNS},
monthly AS (
  SELECT merchant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, currency, CAST(sum(amount) AS DECIMAL(31,2)) AS successful_volume,
    CAST(coalesce(sum(refunded), 0) AS DECIMAL(31,2)) AS refunded_volume, CAST(coalesce(sum(lost), 0) AS DECIMAL(31,2)) AS lost_dispute_volume
  FROM latest LEFT JOIN refunded USING (transaction_id) LEFT JOIN disputed USING (transaction_id) WHERE status = 'succeeded' GROUP BY ALL
),
charged AS (
  SELECT monthly.*, CAST(round(CAST(successful_volume AS DECIMAL(27,2)) * CAST(processing_fee_pct AS DECIMAL(10,9)), 2) AS DECIMAL(31,2)) AS processing_fee
  FROM monthly LEFT JOIN stage_merchants USING (merchant_id)
)
SELECT *, CAST(successful_volume - refunded_volume - lost_dispute_volume - processing_fee AS DECIMAL(31,2)) AS net_proceeds FROM charged
"""

STAR_SUBTOTALS_SQL = f"""
WITH joined AS (
  SELECT f.currency, d.year, d.month, c.customer_segment, m.merchant_tier, f.is_successful, f.amount
  FROM fact_transactions f LEFT JOIN dim_date d ON f.transaction_date = d.calendar_date
    LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN dim_merchant m USING (merchant_id)
)
SELECT CAST(5 - bit_count(GROUPING(currency, year, month, customer_segment, merchant_tier)) AS INTEGER) AS level,
  currency, year, month, customer_segment, merchant_tier, count(*) AS eligible_transactions, CAST(sum(is_successful) AS BIGINT) AS successful_transactions,
  {_rate('sum(is_successful)', 'count(*)')} AS authorization_rate_pct, CAST(sum(amount) AS DECIMAL(31,2)) AS total_payment_volume,
  CAST(coalesce(sum(amount) FILTER (is_successful = 1), 0) AS DECIMAL(31,2)) AS successful_payment_volume
FROM joined
GROUP BY GROUPING SETS ((currency), (currency, year), (currency, year, month), (currency, year, month, customer_segment),
  (currency, year, month, customer_segment, merchant_tier))
"""

_COMPARED = {
    "transactions": ["currency", "payment_method_type", "card_brand", "card_funding", "cardholder_present", "authorization_method", "mcc", "merchant_country",
                     "issuer_country", "is_cross_border", "capture_method", "status", "failure_code", "source_system"],
    "refunds": ["currency", "refund_reason", "refund_status", "initiated_by", "source_system"],
    "disputes": ["currency", "dispute_reason", "dispute_status", "source_system"],
    "payment_events": ["event_type", "object_type", "api_version", "livemode", "source_system"],
}

_DRIFT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
    f"coalesce({_date(created)} < DATE '2026-08-01', false) AS early FROM {table}"
    for table, _, created in _FACT_KEYS for column in _COMPARED[table]
)

BASELINE_DRIFT_REPORT_SQL = f"""
WITH counted AS (
  SELECT table_name, column_name, value, count(*) FILTER (early) AS baseline_rows, count(*) FILTER (NOT early) AS daily_rows FROM ({_DRIFT_ROWS}) GROUP BY ALL
),
shares AS (
  SELECT *, 100.0::DOUBLE * baseline_rows / nullif(sum(baseline_rows) OVER w, 0) AS baseline_share_pct,
    100.0::DOUBLE * daily_rows / nullif(sum(daily_rows) OVER w, 0) AS daily_share_pct
  FROM counted WINDOW w AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, value, baseline_rows, baseline_share_pct, daily_rows, daily_share_pct,
  round(daily_share_pct - baseline_share_pct, 6) AS change_points
FROM shares
"""

# --------------------------------------------------------------------------- registry

# The records that a build with blocking checks sets aside: table_name, record_id.
QUARANTINED_RECORDS_SQL = with_models("""
SELECT * FROM (
  WITH good_merchants AS (SELECT merchant_id FROM stage_merchants WHERE account_status IS NOT NULL),
  latest AS (
    SELECT * FROM stage_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY data_version DESC NULLS LAST) = 1
  ),
  good_payments AS (
    SELECT transaction_id FROM latest
    WHERE customer_id IN (SELECT customer_id FROM stage_customers)
      AND merchant_id IN (SELECT merchant_id FROM good_merchants)
      AND transaction_date BETWEEN DATE '2025-01-01' AND DATE '2030-12-31'
      AND amount IS NOT NULL AND length(currency) = 3 AND amount_minor >= 0
      AND coalesce(risk_score, 0) BETWEEN 0 AND 1 AND coalesce(processing_time_ms, 0) >= 0
      AND status IN ('succeeded', 'requires_payment_method', 'canceled', 'requires_action', 'processing')
      AND (status <> 'requires_payment_method' OR (
        coalesce(failure_code IN (SELECT failure_code FROM failure_reasons), false)
        AND merchant_country IS NOT NULL AND payment_method_type IS NOT NULL))
      AND (status = 'processing' OR coalesce(payment_method_type, '') <> 'card'
        OR (merchant_country IS NOT NULL AND card_brand IS NOT NULL))
  )
  SELECT 'merchants' AS table_name, merchant_id AS record_id FROM stage_merchants
  WHERE merchant_id NOT IN (SELECT merchant_id FROM good_merchants)
  UNION SELECT 'transactions', transaction_id FROM latest WHERE transaction_id NOT IN (SELECT transaction_id FROM good_payments)
  UNION SELECT 'refunds', refund_id FROM stage_refunds
  WHERE transaction_id NOT IN (SELECT transaction_id FROM good_payments)
    OR refund_created_at IS NULL OR refund_amount IS NULL OR refund_amount < 0 OR currency IS NULL OR refund_status IS NULL
  UNION SELECT 'disputes', dispute_id FROM stage_disputes
  WHERE transaction_id NOT IN (SELECT transaction_id FROM good_payments)
    OR dispute_created_at IS NULL OR currency IS NULL
    OR coalesce(dispute_status NOT IN ('needs_response', 'under_review', 'won', 'lost'), true)
)
""")

LIVE_REFUND_VOLUME_SQL = with_models("""
SELECT t.transaction_date AS metric_date, t.currency, count(*) AS matched_refunds,
  CAST(sum(r.refund_amount) AS DECIMAL(31,2)) AS refund_volume
FROM stage_transactions t JOIN stage_refunds r ON t.transaction_id = r.transaction_id
  AND r.refund_created_at BETWEEN t.transaction_created_at AND t.transaction_created_at + INTERVAL 720 HOURS
WHERE coalesce(t.record_created_at <= t.transaction_created_at + INTERVAL 1080 HOURS, true)
  AND coalesce(r.record_created_at <= r.refund_created_at + INTERVAL 1080 HOURS, true)
GROUP BY ALL
""")

_HOUR_NS = 3_600_000_000_000

OVERDUE_PAYMENT_ALERTS_SQL = f"""
WITH counted AS (
  SELECT * FROM payment_events WHERE coalesce(record_created_at - event_created_at <= {48 * _HOUR_NS}, true)
), intents AS (
  SELECT object_id AS transaction_id, event_type, event_created_at AS happened_at FROM counted WHERE event_type LIKE 'payment_intent.%'
), created AS (
  SELECT transaction_id, min(happened_at) AS created_at, min(happened_at) + {24 * _HOUR_NS} AS deadline_at
  FROM intents WHERE event_type = 'payment_intent.created' GROUP BY transaction_id
), timely AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY happened_at DESC, event_type DESC) AS place,
    bool_or(event_type IN ('payment_intent.succeeded', 'payment_intent.payment_failed', 'payment_intent.canceled'))
      OVER (PARTITION BY transaction_id) AS settled
  FROM intents JOIN created USING (transaction_id) WHERE happened_at <= deadline_at
)
SELECT transaction_id, created_at, deadline_at, event_type AS last_event_type FROM timely
WHERE place = 1 AND NOT settled AND deadline_at + {48 * _HOUR_NS} <= (SELECT max(event_created_at) FROM counted)
"""

ERASE_CUSTOMERS_SQL = f"""
WITH persons AS (
  SELECT customer_unique_id FROM customers GROUP BY 1 HAVING bool_and(coalesce({_low('account_status')} = 'closed', false))
), gone AS (
  SELECT customer_id FROM customers WHERE customer_unique_id IN (FROM persons)
), methods AS (
  SELECT payment_method_id FROM payment_methods WHERE customer_id IN (FROM gone)
)
SELECT 'customers' AS table_name, count(*) AS rows_before,
  count(*) FILTER (WHERE customer_id IN (FROM gone)) AS rows_removed, 0::BIGINT AS rows_changed FROM customers
UNION ALL
SELECT 'payment_methods', count(*), count(*) FILTER (WHERE customer_id IN (FROM gone)), 0 FROM payment_methods
UNION ALL
SELECT 'transactions', count(*), 0, count(*) FILTER (WHERE customer_id IN (FROM gone) OR payment_method_id IN (FROM methods))
FROM transactions
UNION ALL
SELECT 'payment_events', count(*), 0, count(*) FILTER (WHERE customer_id IN (FROM gone)) FROM payment_events
"""

REFERENCE_SQL: dict[str, str] = {
    "stage_transactions": _model("stage_transactions"),
    "stage_customers": _model("stage_customers"),
    "stage_merchants": _model("stage_merchants"),
    "stage_refunds": _model("stage_refunds"),
    "stage_disputes": _model("stage_disputes"),
    "authorization_attempts": _model("authorization_attempts"),
    "classified_failures": _model("classified_failures"),
    "customer_daily_activity": _model("customer_daily_activity"),
    "refunds_by_transaction": _model("refunds_by_transaction"),
    "disputes_by_transaction": _model("disputes_by_transaction"),
    "card_auth_rates_daily": _model("card_auth_rates_daily"),
    "failure_opportunity_daily": _model("failure_opportunity_daily"),
    "failure_opportunity_per_currency": _model("failure_opportunity_per_currency"),
    "customer_payment_health": _model("customer_payment_health"),
    "merchant_health_daily": _model("merchant_health_daily"),
    "monetization_daily": _model("monetization_daily"),
    "dim_customer": _model("dim_customer"),
    "dim_merchant": _model("dim_merchant"),
    "fact_transactions": _model("fact_transactions"),
    "star_rollup": with_models(STAR_ROLLUP_SQL),
    "payment_overview": with_models(PAYMENT_OVERVIEW_SQL),
    "payment_trend_daily": with_models(PAYMENT_TREND_DAILY_SQL),
    "authorization_by_country": with_models(AUTHORIZATION_BY_COUNTRY_SQL),
    "authorization_by_brand": with_models(AUTHORIZATION_BY_BRAND_SQL),
    "authorization_by_method": with_models(AUTHORIZATION_BY_METHOD_SQL),
    "failure_code_ranking": with_models(FAILURE_CODE_RANKING_SQL),
    "merchant_failed_value_top": with_models(MERCHANT_FAILED_VALUE_TOP_SQL),
    "merchant_auth_rate_histogram": with_models(MERCHANT_AUTH_RATE_HISTOGRAM_SQL),
    "refund_rate_by_category": with_models(REFUND_RATE_BY_CATEGORY_SQL),
    "dispute_rate_by_tier": with_models(DISPUTE_RATE_BY_TIER_SQL),
    "customer_friction_daily": with_models(CUSTOMER_FRICTION_DAILY_SQL),
    "customer_friction_by_segment": with_models(CUSTOMER_FRICTION_BY_SEGMENT_SQL),
    "rolling_failure_distribution": with_models(ROLLING_FAILURE_DISTRIBUTION_SQL),
    "rolling_success_trend": with_models(ROLLING_SUCCESS_TREND_SQL),
    "merchant_health_rate_bounds": with_models(MERCHANT_HEALTH_RATE_BOUNDS_SQL),
    "merchant_health_reconciliation": with_models(MERCHANT_HEALTH_RECONCILIATION_SQL),
    "merchant_health_grain_check": with_models(MERCHANT_HEALTH_GRAIN_CHECK_SQL),
    "not_null_violations": with_models(NOT_NULL_VIOLATIONS_SQL),
    "unique_violations": with_models(UNIQUE_VIOLATIONS_SQL),
    "accepted_values_violations": with_models(ACCEPTED_VALUES_VIOLATIONS_SQL),
    "relationship_violations": with_models(RELATIONSHIP_VIOLATIONS_SQL),
    "range_violations": with_models(RANGE_VIOLATIONS_SQL),
    "length_violations": with_models(LENGTH_VIOLATIONS_SQL),
    "raw_check_suite": RAW_CHECK_SUITE_SQL,
    "staging_check_suite": with_models(STAGING_CHECK_SUITE_SQL),
    "intermediate_check_suite": with_models(INTERMEDIATE_CHECK_SUITE_SQL),
    "mart_check_suite": with_models(MART_CHECK_SUITE_SQL),
    "star_check_suite": with_models(STAR_CHECK_SUITE_SQL),
    "activity_profile": with_models(ACTIVITY_PROFILE_SQL),
    "eligible_entities": with_models(ELIGIBLE_ENTITIES_SQL),
    "snapshot_attributes": with_models(SNAPSHOT_ATTRIBUTES_SQL),
    "refundable_payments": with_models(REFUNDABLE_PAYMENTS_SQL),
    "disputable_payments": with_models(DISPUTABLE_PAYMENTS_SQL),
    "payment_lifecycle_events": PAYMENT_LIFECYCLE_EVENTS_SQL,
    "adjustment_events": ADJUSTMENT_EVENTS_SQL,
    "event_log_daily": with_models(EVENT_LOG_DAILY_SQL),
    "read_raw_tables": READ_RAW_TABLES_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "late_refund_restatement": with_models(LATE_REFUND_RESTATEMENT_SQL),
    "mart_totals_reconciliation": with_models(MART_TOTALS_RECONCILIATION_SQL),
    "event_status_reconciliation": with_models(EVENT_STATUS_RECONCILIATION_SQL),
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "cross_midnight_events": CROSS_MIDNIGHT_EVENTS_SQL,
    "baseline_full_build": with_models(BASELINE_FULL_BUILD_SQL),
    "daily_increment_load": DAILY_INCREMENT_LOAD_SQL,
    "daily_load_retry": DAILY_LOAD_RETRY_SQL,
    "backfill_days": BACKFILL_DAYS_SQL,
    "event_stream_ingest": EVENT_STREAM_INGEST_SQL,
    "streaming_daily_load": STREAMING_DAILY_LOAD_SQL,
    "publish_merchant_health": _model("merchant_health_daily"),
    "incremental_mart_refresh": _model("merchant_health_daily"),
    "payment_status_mix_daily": with_models(PAYMENT_STATUS_MIX_DAILY_SQL),
    "failure_recoverability_mix": with_models(FAILURE_RECOVERABILITY_MIX_SQL),
    "merchant_scorecard": with_models(MERCHANT_SCORECARD_SQL),
    "payment_method_mix_daily": with_models(PAYMENT_METHOD_MIX_DAILY_SQL),
    "latest_payment_versions": with_models(LATEST_PAYMENT_VERSIONS_SQL),
    "payment_exposure": with_models(PAYMENT_EXPOSURE_SQL),
    "merchant_net_proceeds": with_models(MERCHANT_NET_PROCEEDS_SQL),
    "star_subtotals": with_models(STAR_SUBTOTALS_SQL),
    "baseline_drift_report": BASELINE_DRIFT_REPORT_SQL,
    "customer_health_refresh": _model("customer_payment_health"),
    "erase_customers": ERASE_CUSTOMERS_SQL,
    "live_refund_volume": LIVE_REFUND_VOLUME_SQL,
    "overdue_payment_alerts": OVERDUE_PAYMENT_ALERTS_SQL,
}
