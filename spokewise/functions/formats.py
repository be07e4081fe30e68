"""Timestamp and duration formatting for exported records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    to_utc_date,
)
from spokewise.functions.columns import ColumnOrName, as_column, integer_divide


def format_http_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an HTTP date, such as 'Sun, 01 Jun 2025 07:03:04 GMT'."""
    date_part = F.date_format(to_utc_date(timestamp), "EEE, dd MMM yyyy ")
    time_part = F.substring(
        F.substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )
    return F.concat(date_part, time_part, F.lit(" GMT"))


def format_duration(total_micros: ColumnOrName) -> Column:
    """Format microseconds as '0:02:10', '1 day, 3:00:00' or '-1 day, 23:59:50'; null as 'None'."""
    total_micros = as_column(total_micros)
    micros_of_day = F.pmod(total_micros, F.lit(DAY // MICROSECOND)).cast("bigint")
    days = integer_divide(total_micros - micros_of_day, DAY // MICROSECOND)
    hours, minutes, seconds = (
        integer_divide(micros_of_day, unit // MICROSECOND)
        for unit in (HOUR, MINUTE, SECOND)
    )
    micros = micros_of_day % (SECOND // MICROSECOND)
    day_label = F.when(F.abs(days) == 1, "day").otherwise("days")
    formatted = F.concat_ws(
        "",
        F.when(days != 0, F.format_string("%d %s, ", days, day_label)),
        F.format_string("%d:%02d:%02d", hours, minutes % 60, seconds % 60),
        F.when(micros != 0, F.format_string(".%06d", micros)),
    )
    return F.when(total_micros.isNull(), "None").otherwise(formatted)
