"""Money percentages round exactly like decimal arithmetic done by hand."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from paymetrics.functions import exact_pct, money_share_pct

CENTS = st.integers(min_value=-10**13, max_value=10**13)


def _share(a: Decimal, b: Decimal) -> Decimal:
    nine = (a / b).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    return (nine * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _pct(a: Decimal, b: Decimal) -> Decimal:
    return (a * 100 / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=50))
def test_money_percentages_match_decimal_arithmetic(spark, pairs):
    # Include exact halves and zero denominators on purpose.
    pairs = pairs + [(1, 8), (-1, 8), (1, 200000000000), (3, 0), (0, 5), (2, 3)]
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(31,2), b decimal(31,2)")
    got = df.select(money_share_pct("a", "b"), exact_pct("a", "b")).collect()
    import decimal

    with decimal.localcontext() as ctx:
        ctx.prec = 60
        for (a, b), (share, pct) in zip(rows, got):
            if b == 0:
                assert share is None and pct is None
            else:
                assert share == _share(a, b), (a, b)
                assert pct == _pct(a, b), (a, b)


# Unicode White_Space characters (the set Java's (?U)\s matches), plus letters.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
TEXT = st.text(alphabet=st.sampled_from(list(WHITE_SPACE) + list("aBcDé_ 1")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=40, max_size=40))
def test_cleaning_strips_unicode_white_space_and_is_idempotent(spark, values):
    from pyspark.sql import functions as F

    from paymetrics.functions import clean_lower, strip_unicode

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_unicode("s").alias("a"), clean_lower(clean_lower("s")).alias("b"),
                    F.lower(strip_unicode("s")).alias("c")).collect()
    for v, row in zip(values, got):
        assert row.a == v.strip(WHITE_SPACE)
        assert row.b == row.c
