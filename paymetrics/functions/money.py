"""Money and rate expressions with exact, engine-independent rounding.

Money is ``decimal`` throughout.  Count ratios are doubles rounded as
``round(v * 100) / 100`` (halves away from zero).  Money percentages are
computed in integer cents so the 9-place intermediate rounding is exact,
whatever precision Spark would give a decimal division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(21,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_major_units(amount_minor: Column | str, raw_currency: Column | str) -> Column:
    """Minor units -> major units as ``decimal(21,2)``.

    Yen has no minor unit, so the amount is taken as is when the *raw*
    currency is exactly ``'JPY'`` (before any cleaning); anything else,
    including a padded or lower-case ``' jpy '``, is divided by 100.
    """
    minor = _col(amount_minor).cast("decimal(19,0)")
    return (
        F.when(_col(raw_currency) == F.lit("JPY"), minor.cast(MONEY))
        .otherwise((minor * F.lit(Decimal("0.01"))).cast(MONEY))
    )


def to_cents(c: Column | str) -> Column:
    """A 2-place money decimal as its unscaled integer (cents) in decimal(38,0)."""
    return (_col(c) * F.lit(100)).cast("decimal(38,0)")


def _sign(c: Column) -> Column:
    return F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))


INTEGER = "decimal(38,0)"


def _round_half_away_div(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, halves away from zero; num, den integral.

    Works in ``decimal(38,0)`` throughout: ``floor(n / d)`` is taken as
    ``(n - n % d) / d``, an exact division, so no step is limited to a long
    or rounded by a decimal division's scale.
    """
    a = F.abs(num.cast(INTEGER))
    b = F.abs(den.cast(INTEGER))
    n = (a * F.lit(2) + b).cast(INTEGER)
    d = (b * F.lit(2)).cast(INTEGER)
    q = ((n - n % d) / d).cast(INTEGER)
    return (q * _sign(num) * _sign(den)).cast(INTEGER)


def exact_pct(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero to ``places``.

    Both arguments are 2-place money decimals; the result is ``decimal(38,2)``
    for ``places == 2``.  Null when the denominator is zero or null.
    """
    a = to_cents(numerator)
    b = F.nullif(to_cents(denominator), F.lit(0))
    scale = 10 ** (places + 2)
    units = _round_half_away_div(a * F.lit(scale).cast("decimal(20,0)"), b)
    return (units / F.lit(10**places)).cast(f"decimal(38,{places})")


def money_share_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Money percentage: exact quotient rounded to 9 places, times 100, to 2 places.

    Both roundings are half away from zero.  Null when the denominator is 0 or
    null.  Result type ``decimal(38,2)``.
    """
    a = to_cents(numerator)
    b = F.nullif(to_cents(denominator), F.lit(0))
    nano = _round_half_away_div(a * F.lit(1_000_000_000).cast("decimal(20,0)"), b)
    hundredths = _round_half_away_div(nano, F.lit(100_000))
    return (hundredths / F.lit(100)).cast("decimal(38,2)")


def with_money_share_pct(df: DataFrame, name: str, numerator: Column | str, denominator: Column | str) -> DataFrame:
    """``df`` plus column ``name`` = :func:`money_share_pct` of the two money columns.

    The intermediate integers (cents, the 9-place quotient) are separate
    projected columns, each computed once; written as one nested expression
    every rounding step would repeat its operands and the generated code
    would grow past what whole-stage code generation compiles.
    """
    staged = (
        df.withColumn("__num_cents", to_cents(numerator))
        .withColumn("__den_cents", F.nullif(to_cents(denominator), F.lit(0)))
        .withColumn(
            "__nano",
            _round_half_away_div(
                F.col("__num_cents") * F.lit(1_000_000_000).cast("decimal(20,0)"), F.col("__den_cents")
            ),
        )
        .withColumn("__hundredths", _round_half_away_div(F.col("__nano"), F.lit(100_000)))
    )
    return staged.withColumn(name, (F.col("__hundredths") / F.lit(100)).cast("decimal(38,2)")).drop(
        "__num_cents", "__den_cents", "__nano", "__hundredths"
    )


def _round2(v: Column) -> Column:
    return F.round(v * F.lit(100.0)) / F.lit(100.0)


def pct_times_first(a: Column | str, b: Column | str) -> Column:
    """``round2((100 * a) / b)`` in double; null when ``b`` is 0 or null.

    Multiplying first: 23 of 160 gives 14.38.
    """
    v = F.try_divide(_col(a).cast("double") * F.lit(100.0), _col(b).cast("double"))
    return F.when(_col(b) != 0, _round2(v))


def pct_divide_first(a: Column | str, b: Column | str) -> Column:
    """``round2((a / b) * 100)`` in double; null when ``b`` is 0 or null.

    Dividing first: 23 of 160 gives 14.37 (0.14375 * 100 is just below .5).
    """
    v = F.try_divide(_col(a).cast("double"), _col(b).cast("double")) * F.lit(100.0)
    return F.when(_col(b) != 0, _round2(v))
