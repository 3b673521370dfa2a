"""Wall-clock time arithmetic that is independent of the session time zone.

``date_trunc`` is avoided because it converts through the session time zone, which shifts timestamps that fall
in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp + seconds * F.expr("INTERVAL 1 SECOND")


def time_bucket_index(timestamp: Column, seconds: int) -> Column:
    """Return the bucket index of ``timestamp``. Buckets are ``seconds`` wide and bucket 0 starts at the Unix epoch."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    if seconds % DAY_SECONDS == 0:
        return F.floor(days / (seconds // DAY_SECONDS))
    return F.floor(
        (days * DAY_SECONDS + elapsed_seconds(day_start(timestamp), timestamp))
        / seconds
    )


def time_bucket_start(bucket_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), bucket_index * seconds)


def day_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the month."""
    return F.trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")
