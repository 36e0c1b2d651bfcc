"""Validation and formatting expressions for the text formats.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of ASCII digits only; the JVM regex [0-9] does not match other scripts' digits.
# \z is the very end of the token, while $ also matches before a final line break.
DIGITS = r"^[0-9]+\z"
# A non-negative decimal with optional fraction and exponent, e.g. 0, 0.25, 4.3E-6.
DECIMAL = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def ascii_digits(c: Column) -> Column:
    """True when ``c`` is a non-empty string of ASCII digits."""
    return c.rlike(DIGITS)


def digits_to_long(c: Column) -> Column:
    """``c`` as a bigint when it is ASCII digits within the signed 64-bit range, else null.

    Leading zeros are allowed ('0007' is 7). ``try_cast`` yields null on overflow.
    """
    return F.when(ascii_digits(c), c.try_cast("bigint"))


def finite_decimal(c: Column) -> Column:
    """``c`` as a finite double when it is an unsigned decimal, else null."""
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same double."""
    return c.cast("string")


def is_sink(c: Column, sink_id: int | None) -> Column:
    """True where ``c`` is the sink id; never true when there is no sink."""
    if sink_id is None:
        return F.lit(False)
    return c.eqNullSafe(F.lit(sink_id))
