"""Strict ISO date and timestamp parsing. Timestamps are `timestamp_ntz` values in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = (
    rf"{_ISO_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?"
)


def to_date(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD` as a date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def to_utc(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]` as a UTC timestamp, or return null if invalid.

    Fractions are truncated to microseconds, and a missing offset means UTC. The offset is subtracted explicitly
    because casting to `timestamp_ntz` ignores it, and casting to `timestamp` would use the session time zone.
    """
    text = as_column(text)
    local_timestamp = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    utc_timestamp = F.when(has_offset, local_timestamp - offset).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(rf"\A{_ISO_TIMESTAMP}\z"), utc_timestamp)


def hour_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    instant = as_column(instant)
    return instant.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(instant)
    )
