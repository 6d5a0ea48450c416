"""Conversions between timestamps, epoch hours and local time.

Spark's built-in `hour`, `to_date` and `date_trunc` interpret timestamps in the session time zone. These
expressions use epoch arithmetic instead, so their results do not depend on that setting.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from wattloom.market import ZONE

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
HOUR_MICROS = HOUR_SECONDS * 1_000_000


def to_epoch_hour(ts: Column | str = "ts") -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(epoch_hour * HOUR_SECONDS)


def floor_to_hour(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(ts))


def floor_datetime_to_hour(dt: datetime) -> datetime:
    """Truncate a Python datetime to the start of its UTC hour. The datetime must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone, so it names no instant.")
    return dt.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def is_in_hour_range(start: datetime, end: datetime) -> Column:
    """Check whether `ts` falls between the hours containing `start` and `end`, including both hours in full."""
    return (col("ts") >= floor_datetime_to_hour(start)) & (
        col("ts") < floor_datetime_to_hour(end) + timedelta(hours=1)
    )


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + lit(hours).cast("long") * HOUR_MICROS)


def to_local_epoch_hour(ts: Column | str = "ts", zone: str = ZONE) -> Column:
    """Return hours since 1970 in local time. DST skips one value in spring and repeats one in autumn."""
    return to_epoch_hour(from_utc_timestamp(ts, zone))


def to_local_hour(ts: Column | str = "ts", zone: str = ZONE) -> Column:
    """Return the local hour of day, 0 to 23."""
    return pmod(to_local_epoch_hour(ts, zone), 24).cast("int")


def local_date(ts: Column | str = "ts", zone: str = ZONE) -> Column:
    """Return the local calendar date."""
    days = floor(unix_seconds(from_utc_timestamp(ts, zone)) / DAY_SECONDS)
    return date_from_unix_date(days.cast("int"))


def to_local_timestamp(ts: Column | str = "ts", zone: str = ZONE) -> Column:
    """Return the local wall-clock time as a TIMESTAMP_NTZ."""
    micros = unix_micros(from_utc_timestamp(ts, zone))
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_midnight(day: Column | str, zone: str = ZONE) -> Column:
    """Return the timestamp at the start of a local date."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS), zone
    )


def format_local_timestamp(ts: Column | str = "ts", zone: str = ZONE) -> Column:
    """Local time to the second with its UTC offset, like `2024-10-27 02:00:00+01:00`."""
    offset_seconds = unix_seconds(from_utc_timestamp(ts, zone)) - unix_seconds(ts)
    offset_minutes = floor(F.abs(offset_seconds) / 60)
    return concat(
        substring(to_local_timestamp(ts, zone).cast("string"), 1, 19),
        when(offset_seconds < 0, "-").otherwise("+"),
        lpad(floor(offset_minutes / 60).cast("string"), 2, "0"),
        lit(":"),
        lpad((offset_minutes % 60).cast("string"), 2, "0"),
    )
