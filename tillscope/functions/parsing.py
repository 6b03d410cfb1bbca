"""Strict parsers for numeric and timestamp strings. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, when
from pyspark.sql.types import DataType

from tillscope.schemas import LONG, PRICE, TIMESTAMP

ASCII_WHITESPACE = " \t\n\x0b\f\r"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_YEAR_FIRST_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?\z"
_MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"\A\s*+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\s*+\z"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def parse_integer(text: Column, data_type: DataType = LONG) -> Column:
    """Parse an optionally signed integer within the range of ``data_type``; '7.0' is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_price(text: Column) -> Column:
    """Parse a decimal below 100000 with no exponent, rounded to three places (``HALF_UP``)."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_customer_id(cid: Column) -> Column:
    """Parse a review's ``cid`` as a customer ID: ' 01' yields 1 and '1.0' yields null."""
    return parse_integer(trim_whitespace(cid))


def parse_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' and optional fractional seconds as a timezone-naive timestamp."""
    return when(text.rlike(_YEAR_FIRST_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_invoice_date(text: Column) -> Column:
    """A zone-less timestamp from text such as '4/9/2025 8:05' or '04/09/2025 08:05'.

    The session's time zone plays no role, so clock times that daylight saving skips are kept.
    """
    year_first = regexp_replace(text, _MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4")
    return when(
        text.rlike(_MONTH_FIRST_TIMESTAMP_PATTERN), year_first.try_cast(TIMESTAMP)
    )
