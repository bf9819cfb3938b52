"""Time parsing and day counts as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time is exactly 'yyyy-MM-dd HH:mm:ss' naming a real instant.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ; anything but a real 'yyyy-MM-dd HH:mm:ss' time is null.

    The pattern guard rejects other layouts that a plain cast would accept
    ('2018', ISO 'T' separators, padded text); the cast then rejects
    impossible dates such as 2018-02-30 or 0000-00-00.
    """
    c = _c(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the wall clock of a TIMESTAMP_NTZ.

    Built from the value's own date and time-of-day fields, so it does not
    depend on the session time zone: differences are plain wall-clock
    differences even across daylight-saving changes."""
    t = _c(ts)
    days = F.unix_date(F.to_date(t)).cast("long")
    secs = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    frac = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + secs * 1_000_000 + frac


def from_wall_micros(micros: Column) -> Column:
    """TIMESTAMP_NTZ for wall-clock microseconds from 1970-01-01 00:00:00."""
    us = micros.cast("long")
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")
    rest = us - days.cast("long") * MICROS_PER_DAY
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    midnight = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                    F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest / 1_000_000)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from start to end."""
    return wall_micros(end) - wall_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from start to end, rounded down, as a double.

    One second short of 8 days gives 7; two hours before the start gives -1."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("double")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-date difference: 23:00 to 01:00 the next day counts 1."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from start to end (towards zero)."""
    us = micros_between(start, end)
    return (F.when(us >= 0, F.floor(us / 1_000_000)).otherwise(F.ceil(us / 1_000_000))
            ).cast("long")


def date_key(c: Column | str) -> Column:
    """Calendar date of a timestamp (the star schema's date key)."""
    return F.to_date(_c(c))
