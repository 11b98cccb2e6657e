"""Text cleaning expressions: Unicode-aware strip, category normalisation, numeric text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import NULL_TOKENS, UNKNOWN

# Outer white space as Python's str.strip sees it: the Unicode White_Space
# characters (tab, line breaks, no-break space, the U+2000 spaces, ideographic
# space, ...) plus the four ASCII separator controls U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Byte-order marks as they appear in exported headers: the UTF-8 BOM decoded as
# Latin-1 (three characters) and the real U+FEFF.
GARBLED_BOM = "\u00ef\u00bb\u00bf"
REAL_BOM = "\ufeff"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` names it.

    Written out in each place, cleaning rules over many columns make generated
    code too long for the JVM to compile, and it then runs many times slower.
    """
    return F.transform(F.array(value), use)[0]


def normalize_category(c: str | Column) -> Column:
    """Stripped text; null, empty or blank becomes ``Unknown``.  Case is kept."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit(UNKNOWN))


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite (never null)."""
    x = col_(c)
    # Spark orders NaN above +infinity, so abs(NaN) < inf is false.
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(is_finite(x), x)


def text_to_number(c: str | Column) -> Column:
    """Plain decimal text to double; notes, separators, units, inf and nan become null."""
    value = with_value(strip_ws(c), lambda text: F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))
    return with_value(value, finite_or_null)


def null_tokens_to_null(c: str | Column) -> Column:
    """Exact, case-sensitive missing-value tokens of file exports become null."""
    x = col_(c)
    return F.when(~x.isin(*NULL_TOKENS), x)


def clean_header(c: str | Column) -> Column:
    """Drop every garbled BOM, then one leading U+FEFF, then outer white space."""
    no_garbled = F.replace(col_(c), F.lit(GARBLED_BOM), F.lit(""))
    no_bom = F.regexp_replace(no_garbled, "^\\x{feff}", "")
    return strip_ws(no_bom)


def clean_header_name(name: str) -> str:
    """The same rule as :func:`clean_header` for a single Python string."""
    name = name.replace(GARBLED_BOM, "")
    if name.startswith(REAL_BOM):
        name = name[1:]
    return name.strip()
