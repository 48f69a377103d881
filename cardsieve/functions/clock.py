"""Wall-clock arithmetic that is independent of the session time zone.

Timestamps are `timestamp_ntz`. Functions such as `unix_timestamp`, `date_trunc` and `timestampdiff` are avoided
because they first convert to the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def post_month() -> Column:
    """Truncate `post_date` to the first day of the month."""
    return F.trunc("post_date", "month").alias("post_month")
