"""Strict parsers for manually entered text. Invalid input becomes null and never fails a job.

Spark's built-in casts are too permissive for ledger data ('NaN', '1d', '2024'), so each parser
validates the format first. This also keeps invalid input off the casts' slow exception path.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    printf,
    regexp_replace,
    substring,
    try_divide,
    try_make_timestamp_ntz,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
)

AMOUNT_TYPE = DecimalType(29, 2)
TOTAL_TYPE = DecimalType(38, 2)
CENT = Decimal("0.01")

# Accepted formats. A short number has no exponent and fits both a double and AMOUNT_TYPE.
_SHORT_NUMBER_PATTERN = r"^-?[0-9]{1,26}+(?:\.[0-9]++)?\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{1,2}:[0-9]{2}.*)?\z"

# At or above this magnitude, JVMs before version 19 may format a double with redundant digits.
_LARGE_DOUBLE_THRESHOLD = 1e15


def is_number(text: Column) -> Column:
    """Check whether the text is a finite number in ASCII digits. Null input returns null."""
    is_finite = F.abs(text.try_cast("double")) < math.inf
    return text.rlike(_SHORT_NUMBER_PATTERN) | (text.rlike(_NUMBER_PATTERN) & is_finite)


def number(text: Column) -> Column:
    """Parse a double, allowing surrounding spaces, a sign, a decimal point and an exponent."""
    return when(is_number(text), text.try_cast("double"))


def whole_number(text: Column, dtype: DataType | str = "bigint") -> Column:
    """Parse an integer of the given type; return null on a decimal point, exponent or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def date_text(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing time component."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def text_amount(text: Column) -> Column:
    """Parse a decimal with scale 2, rounding half away from zero; return null on overflow."""
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    numeric_text = when(text.rlike(_SHORT_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), when(is_near_zero, "0").otherwise(text)
    )
    return numeric_text.try_cast(AMOUNT_TYPE)


def double_amount(value: Column) -> Column:
    """Convert a double to a scale-2 decimal via its shortest representation: 2.675 gives 2.68."""
    magnitude = F.abs(value)
    return when(magnitude < _LARGE_DOUBLE_THRESHOLD, value.try_cast(AMOUNT_TYPE)).when(
        magnitude < math.inf, _format_shortest_round_trip(value).try_cast(AMOUNT_TYPE)
    )


def amount(value: Column, dtype: DataType) -> Column:
    """Convert a ``dtype`` value to a scale-2 decimal, or null if non-numeric or out of range."""
    if isinstance(dtype, DoubleType):
        return double_amount(value)
    if isinstance(dtype, (IntegralType, DecimalType)):
        return value.try_cast(AMOUNT_TYPE)
    return text_amount(value.cast("string"))


def parse_as(text: Column, dtype: DataType) -> Column:
    """Parse text as ``dtype`` using the strict parser for that type."""
    if isinstance(dtype, IntegralType):
        return whole_number(text, dtype)
    if isinstance(dtype, NumericType):
        return when(is_number(text), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return date_text(text)
    return text.try_cast(dtype)


def truncated_int(value: Column) -> Column:
    """Truncate a double toward zero, returning null on 32-bit overflow."""
    return when((value > -(2.0**31) - 1) & (value < 2.0**31), value.try_cast("int"))


def packed_date(value: Column) -> Column:
    """Parse a numeric ``ddMMyyyy`` date (1022024 is 2024-02-01), returning null if invalid."""
    digits, midnight = floor(value), [lit(0)] * 3
    day = floor(digits / 1_000_000)
    month = floor(digits / 10_000) % 100
    year = digits % 10_000
    is_in_range = value.between(1e6, 32e6) & month.between(1, 12) & (year > 0)
    return when(
        is_in_range, try_make_timestamp_ntz(year, month, day, *midnight).cast("date")
    )


def double_text(value: Column) -> Column:
    """Format a double as the shortest string that round-trips: '12.0', '0.5', '1.0E7'."""
    scientific = regexp_replace(
        _format_shortest_round_trip(value), r"(\.[0-9]+?)0*E\+", "$1E"
    )
    return when(F.abs(value) < _LARGE_DOUBLE_THRESHOLD, value.cast("string")).otherwise(
        scientific
    )


def _format_shortest_round_trip(value: Column) -> Column:
    """Format in scientific notation with the fewest digits (15, 16 or 17) that round-trip."""

    def round_trips(pattern: str) -> Column:
        return format_string(pattern, value).try_cast("double") == value

    pattern = when(round_trips("%.14E"), "%.14E").when(round_trips("%.15E"), "%.15E")
    return printf(pattern.when(value.isNotNull(), "%.16E"), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    operands = (
        col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return try_divide(*(operand.cast("double") for operand in operands))


def month_index(date_col: Column | str) -> Column:
    """Return the number of calendar months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
