"""Time rendering that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

OUTPUT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# English month abbreviations of access-log times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_TIME = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def log_time_to_wallclock(request_time: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss zone`` -> TIMESTAMP_NTZ of the written wall clock, zone ignored.

    Only the first 20 characters are read; a text that does not fit, or a date
    that does not exist, gives null. In a text that fits, every part has its
    place, so the parts are put in the order in which Spark reads a time.
    """
    def part(start: int, length: int = 2) -> Column:
        return F.substring(request_time, start, length)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(4, 3)).cast("string")  # 0 for no month
    text = F.concat(part(8, 4), F.lit("-"), month, F.lit("-"), part(1), F.lit(" "), part(13, 8))
    return F.when(part(1, 20).rlike(LOG_TIME), text.try_cast("timestamp_ntz"))


def normalize_log_time(request_time: Column) -> Column:
    """Access-log time as ``yyyy-MM-dd HH:mm:ss`` wall-clock text (zone offset ignored)."""
    return F.date_format(log_time_to_wallclock(request_time), OUTPUT_FORMAT)


# Epoch milliseconds of the years 1 to 9999, the times that can be written with four digits.
EPOCH_RANGE = (-62135596800000, 253402300799999)


def epoch_millis_to_local(millis: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ wall clock in ``zone``, truncated to the second.

    Times outside ``EPOCH_RANGE`` give null.
    """
    seconds = F.floor(F.when(millis.between(*EPOCH_RANGE), millis) / 1000).cast("decimal(18,6)")
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def normalize_epoch_time(millis: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    return F.date_format(epoch_millis_to_local(millis, zone), OUTPUT_FORMAT)
