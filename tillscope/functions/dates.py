"""Date extraction and truncation for timezone-naive timestamps, with no time zone conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, make_dt_interval, trunc

from tillscope.schemas import DATE, TIMESTAMP


def to_day(column: str) -> Column:
    return col(column).cast(DATE)


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(to_day(column), "month")


def truncate_to_day(column: str) -> Column:
    return to_day(column).cast(TIMESTAMP)


def truncate_to_hour(column: str) -> Column:
    """Return the start of the hour. Avoids ``date_trunc``, which shifts times in a DST gap."""
    return truncate_to_day(column) + make_dt_interval(hours=hour(column))
