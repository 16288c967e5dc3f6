"""Numeric parsing, casting and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from airshed.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d+)?"


def parse_decimal(text: ColumnOrName, allow_exponent: bool = False) -> Column:
    """Parse a decimal string as a double, ignoring leading and trailing spaces.

    Non-numeric values such as ``NaN`` and ``>500`` return null.
    """
    text = as_column(text)
    pattern = (
        rf"\A *{_DECIMAL_PATTERN}{_EXPONENT_PATTERN if allow_exponent else ''} *\z"
    )
    return when(text.rlike(pattern), text.try_cast("double"))


def to_exact_long(value: ColumnOrName) -> Column:
    """Cast a double to a long, returning null if it has a fractional part or overflows."""
    value = as_column(value)
    return when(value == rint(value), value.try_cast("bigint"))


def round_for_storage(value: ColumnOrName) -> Column:
    """Round a double for storage in the lake: multiply by 100, round half to even, divide by 100.

    Scaling uses double precision, so 1.015 becomes 1.01, whereas ``bround`` returns 1.02.
    """
    return rint(as_column(value) * 100) / 100


def round_for_report(mean: ColumnOrName) -> Column:
    """Round a mean to two decimal places, with ties away from zero.

    Floating-point error depends on summation order. Rounding to nine places first removes it, so
    ties round deterministically.
    """
    return F.round(F.round(mean, 9), 2)


def to_fixed_point(value: ColumnOrName) -> Column:
    """Cast to ``decimal(5,2)``, rounding ties away from zero and returning null on overflow."""
    return as_column(value).try_cast("decimal(5,2)")
