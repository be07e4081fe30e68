"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone.

Spark's `date_trunc`, `unix_micros` and `timestamp_seconds` convert through the session time zone,
which shifts timestamps or loses the hour in a DST gap. Intervals since the Unix epoch avoid this.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.columns import ColumnOrName, as_column, clamp, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_WEEK = WEEK // HOUR

_EPOCH = datetime(1970, 1, 1)
# Exceeds the calendar range, but is small enough that subtracting it cannot overflow a timestamp.
_MAX_LOOKBACK_MICROS = 1e18


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. Naive datetimes are treated as UTC."""
    return F.lit(_to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_epoch_day(dt: datetime) -> int:
    """Convert a datetime to whole days since the Unix epoch."""
    return (_to_naive_utc(dt) - _EPOCH) // DAY


def subtract_hours(dt: datetime, hours: float) -> datetime:
    """Subtract hours from a datetime, clamping to the supported range on overflow."""
    try:
        return _to_naive_utc(dt) - hours * HOUR
    except OverflowError:
        return datetime.min if hours > 0 else datetime.max


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def interval_to_micros(interval: Column) -> Column:
    """Convert an interval to whole microseconds."""
    return integer_divide(interval, F.lit(MICROSECOND))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval_to_micros(interval) / 1e6


def from_posix(epoch_seconds: Column) -> Column:
    """Convert POSIX seconds to a timestamp."""
    return period_start(epoch_seconds, SECOND)


def subtract_interval(
    timestamp: ColumnOrName, amount: ColumnOrName, unit: timedelta
) -> Column:
    """Subtract `amount` units (may be fractional or negative), clamped to avoid overflow."""
    max_micros = _MAX_LOOKBACK_MICROS
    offset_micros = clamp(
        as_column(amount) * (unit / MICROSECOND), -max_micros, max_micros
    )
    return as_column(timestamp) - F.rint(offset_micros).cast("bigint") * F.lit(
        MICROSECOND
    )


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = interval_to_micros(as_column(timestamp) - timestamp_literal(_EPOCH))
    period_micros = period // MICROSECOND
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)), period_micros
    )


def period_start(index: ColumnOrName, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_literal(_EPOCH) + as_column(index) * F.lit(period)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(timestamp) * 24 + F.hour(timestamp)


def to_solar_time(timestamp: ColumnOrName, lon: ColumnOrName) -> Column:
    """Convert UTC to local mean solar time, so daily patterns are comparable across longitudes."""
    degrees_east = F.pmod(as_column(lon).cast("double") + 180, F.lit(360)) - 180
    return as_column(timestamp) + degrees_east * F.lit(DAY / 360)
