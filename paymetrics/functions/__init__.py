"""Column expressions shared by the operators.  All run inside the JVM."""

from paymetrics.functions.money import (
    exact_pct,
    money_share_pct,
    pct_divide_first,
    pct_times_first,
    to_cents,
    to_major_units,
)
from paymetrics.functions.text import clean_lower, clean_upper, strip_unicode
from paymetrics.functions.time import floor_div, ns_to_date, ns_to_timestamp, to_instant

__all__ = [
    "clean_lower",
    "clean_upper",
    "exact_pct",
    "floor_div",
    "money_share_pct",
    "ns_to_date",
    "ns_to_timestamp",
    "pct_divide_first",
    "pct_times_first",
    "strip_unicode",
    "to_cents",
    "to_instant",
    "to_major_units",
]
