"""Exact monetary arithmetic and the dashboard's spending bins.

Prices have three decimal places, so sums are computed as 64-bit integer thousandths ("mills") and
converted to decimals only for output. This is as exact as summing decimals and about twice as fast.
Mills can represent up to 9.2e15 currency units, roughly the range of the ``decimal(20,4)`` output.
Overflow in a sum or an amount fails the job, whether or not ANSI mode is enabled.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, try_sum, when

from tillscope.schemas import LONG, MONEY

MILLS_PER_UNIT = 1000

# Dashboard spending bins: fixed-width bins starting at zero, followed by one open-ended bin.
BIN_WIDTH = 10_000
NUM_BOUNDED_BINS = 9


def line_mills() -> Column:
    """Return a line item's ``quantity * unit_price`` in mills, or null if either is null."""
    return col("quantity") * (col("unit_price") * MILLS_PER_UNIT).cast(LONG)


def widen_to_decimal(mills: Column) -> Column:
    """Cast mills to decimal for running totals, as ``checked_sum`` does not support windows."""
    return mills.cast("decimal(20,0)")


def to_money(mills: Column, times: Column | None = None) -> Column:
    """Mills, optionally multiplied by a count, as ``decimal(20,4)``."""
    amount = mills * lit(Decimal(1) / MILLS_PER_UNIT)
    amount = amount if times is None else amount * times
    return _raise_on_overflow(amount.cast(MONEY), amount)


def checked_sum(values: Column | str) -> Column:
    """Sum the values, raising on overflow instead of wrapping around when ANSI mode is off."""
    return _raise_on_overflow(try_sum(values), F.sum(values))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(checked_sum(values), lit(0))


def sum_as_money(mills: Column | str) -> Column:
    """Sum the non-null mills as a decimal amount, returning 0 if there are none."""
    return to_money(sum_or_zero(mills))


def spending_bin(
    amount: Column, width: int = BIN_WIDTH, closed_bins: int = NUM_BOUNDED_BINS
) -> Column:
    """Return the bin label for an amount: '0-9999', '10000-19999', ... '90000+'.

    Negative amounts fall into the first bin and null amounts into the last.
    """
    label = when(amount < width, f"0-{width - 1}")
    for lower in range(width, width * closed_bins, width):
        label = label.when(amount < lower + width, f"{lower}-{lower + width - 1}")
    return label.otherwise(f"{width * closed_bins}+")


def _raise_on_overflow(value: Column, source: Column) -> Column:
    """Return ``value``, raising an overflow error if it is null but ``source`` is not."""
    return when(source.isNotNull(), coalesce(value, raise_error("an amount overflows")))
