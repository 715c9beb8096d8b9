"""Date and timestamp expressions that are independent of the session time zone.

`date_format`, `unix_timestamp` and `timestampdiff` convert a `timestamp_ntz` using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_FRACTION_PATTERN = r"(\.\d{1,9})?"


def parse_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column, fractions: bool = False) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss, or return null. `fractions` allows fractional seconds."""
    pattern = (
        rf"\A{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN if fractions else ''}\z"
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def time_text(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def time_bucket(time: Column, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from a midnight origin."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.floor(seconds_between(origin, time) / seconds)


def seconds_interval(seconds: int) -> Column:
    """Return a fixed day-time interval for timestamp arithmetic and duration comparisons."""
    return F.make_dt_interval(secs=F.lit(seconds))


def month_number(time: Column | str) -> Column:
    """Return a sequential month index, where consecutive calendar months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def date_to_month_number(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def format_month(month_index: Column) -> Column:
    """Format a `month_number` as yyyy-MM."""
    first_day = F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )
    return F.substring_index(first_day.cast("string"), "-", 2)
