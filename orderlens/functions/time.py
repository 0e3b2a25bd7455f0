"""Calendar helpers on zoneless timestamps.

All of them work on ``timestamp_ntz`` values with built-in functions that
apply no time-zone shift, so results never depend on the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp; null for null."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def day_of(ts: Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return ts.cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """(end - start) in microseconds as a long, with no time-zone conversion.

    Subtracting two zoneless timestamps gives a day-time interval whose parts
    are read directly.  (``timestamp_diff`` converts its arguments through the
    session time zone, so a wall-clock time inside a daylight-saving gap
    would shift the result by an hour.)
    """
    interval = end - start
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("long") * 86_400
        + F.extract(F.lit("HOUR"), interval).cast("long") * 3_600
        + F.extract(F.lit("MINUTE"), interval).cast("long") * 60
        + F.extract(F.lit("SECOND"), interval)
    )
    return (seconds * 1_000_000).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in days as a double; negative when end is earlier."""
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def exact_sum(micros: Column) -> Column:
    """Sum of durations in microseconds as a decimal, which no number of rows overflows."""
    return F.sum(micros.cast("decimal(38,0)"))


def iso_weekday(ts: Column) -> Column:
    """1 = Monday … 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def months_apart(start_month_ts: Column, ts: Column) -> Column:
    """Whole calendar months from the month of `start_month_ts` to the month of `ts`."""
    return ((F.year(ts) - F.year(start_month_ts)) * 12 + F.month(ts) - F.month(start_month_ts)).cast("int")
