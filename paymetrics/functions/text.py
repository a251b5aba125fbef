"""String cleaning of codes and categories.

Feeds deliver codes with ASCII spaces, tabs, no-break (U+00A0) and
ideographic (U+3000) spaces and in mixed case.  Spark's default ``trim``
removes only ASCII spaces, so stripping names the full Unicode set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; null stays null.

    ``trim`` with an explicit character set walks the string ends without a
    regular expression, so it stays cheap inside generated code.
    """
    return F.trim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def clean_upper(c: Column | str) -> Column:
    """Strip, then upper-case (countries, currencies)."""
    return F.upper(strip_unicode(c))


def clean_lower(c: Column | str) -> Column:
    """Strip, then lower-case (statuses, codes, categories)."""
    return F.lower(strip_unicode(c))
