"""Calendar expressions on zone-less timestamps.

Every expression here works on TIMESTAMP_NTZ or DATE values and never
passes through the session time zone, so a date or time of day is the same
under any zone, daylight-saving gaps included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("bigint")


def day_name(d: Column) -> Column:
    """Three English letters, 'Sun' to 'Sat'."""
    return F.dayname(d)


def month_name(d: Column) -> Column:
    """Three English letters, 'Jan' to 'Dec'."""
    return F.monthname(d)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number; 2024-12-30 is week 1 (of calendar year 2024)."""
    return F.weekofyear(d).cast("bigint")


def date_attributes(d: Column) -> list[Column]:
    """The eight attributes of the date dimension, in declared order."""
    return [
        F.dayofmonth(d).cast("bigint").alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_of_week_string"),
        iso_week(d).alias("week"),
        F.month(d).cast("bigint").alias("month"),
        month_name(d).alias("month_string"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
    ]


def time_of_day_text(ts: Column) -> Column:
    """Time of day as 'HH:mm:ss.ffffff', 24-hour, six fraction digits.

    Built from its parts: extract(SECOND) keeps the microseconds as a
    decimal(8,6) such as 5.500000, which pads to '05.500000'.
    """
    seconds = F.extract(F.lit("SECOND"), ts).cast("string")
    return F.concat(
        F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(seconds, 9, "0"),
    )


def second_of_day(ts: Column) -> Column:
    """Whole seconds since midnight, 0 to 86,399."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")


def meridiem(ts: Column) -> Column:
    """'AM' before noon, otherwise 'PM'."""
    return F.when(F.hour(ts) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def time_attributes(ts: Column) -> list[Column]:
    """Hour, minute, whole second and AM/PM of a timestamp."""
    return [
        F.hour(ts).cast("bigint").alias("hour"),
        F.minute(ts).cast("bigint").alias("minute"),
        F.second(ts).cast("bigint").alias("second"),
        meridiem(ts).alias("ampm"),
    ]


def _second_of_day_exact(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from earlier to later, fractions kept, as a double.

    Whole calendar days plus the difference of the times of day: both parts
    are read from the zone-less fields, so no daylight-saving shift enters
    (timestamp_diff would route through the session zone).
    """
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("decimal(20,6)")
    tod = _second_of_day_exact(later) - _second_of_day_exact(earlier)
    return (days * 86400 + tod).cast("double")


def days_between(later: Column, earlier: Column) -> Column:
    """Elapsed time in days (seconds / 86,400) as a double."""
    return seconds_between(later, earlier) / 86400.0


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01 00:00, as a long.

    An order-preserving number for a TIMESTAMP_NTZ, read from its fields so
    that no session zone enters; used where a sort key must be numeric.
    """
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    secs = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint")
    frac = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("bigint")
    return days * 86400000000 + secs * 1000000 + frac


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a zone-less timestamp, as a long."""
    whole = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1000000
    return whole + (F.extract(F.lit("SECOND"), ts) * 1000000).cast("bigint")


def micros_of_day_text(full_time: Column) -> Column:
    """Microseconds since midnight of an 'HH:mm:ss.ffffff' time of day, as a long."""
    hours = F.substring(full_time, 1, 2).cast("bigint")
    minutes = F.substring(full_time, 4, 2).cast("bigint")
    seconds = F.substring(full_time, 7, 9).cast("decimal(8,6)")
    return (hours * 3600 + minutes * 60) * 1000000 + (seconds * 1000000).cast("bigint")
