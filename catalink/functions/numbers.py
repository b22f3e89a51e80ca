"""Lenient number parsing of supplier text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalink.functions.text import utrim

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same with surrounding blanks allowed.
PADDED_DECIMAL_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_decimal_text(col: Column) -> Column:
    return col.rlike(DECIMAL_RE)


def decimal_double(col: Column) -> Column:
    """The double a decimal text holds, else null (words, units, NaN...)."""
    return F.when(col.rlike(DECIMAL_RE), col.try_cast("double"))


def _exact_decimal(col: Column) -> Column:
    """The number with its fraction cut off where it is written out: a cast would round it."""
    plain = F.when(~col.rlike("[eE]"), F.regexp_replace(col, r"\..*$", ".0"))
    return F.coalesce(plain, col).try_cast("decimal(38,18)")


def truncated_long(text: Column) -> Column:
    """Decimal text truncated toward zero to a bigint; null when not a number
    or outside the bigint range."""
    t = utrim(text)
    ok = t.rlike(DECIMAL_RE)
    exact = _exact_decimal(t)
    return F.when(ok, exact.try_cast("bigint"))


def long_out_of_range(text: Column) -> Column:
    """True when the text is a decimal number whose integer part does not fit
    a bigint."""
    t = utrim(text)
    ok = t.rlike(DECIMAL_RE)
    dbl = t.try_cast("double")
    exact = _exact_decimal(t)
    return ok & (exact.try_cast("bigint").isNull()) & dbl.isNotNull()


def toward_zero(x: Column) -> Column:
    """A double truncated toward zero, kept as a double (no overflow)."""
    return x - (x % F.lit(1.0))
