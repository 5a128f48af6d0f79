"""Calendar expressions: strict day parsing, period labels and month lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from elevclim.settings import PERIODS, period_label

MICROS_PER_DAY = 86_400_000_000


def parse_day(text: Column) -> Column:
    """The date written in ``text`` as ``yyyyMMdd``, or NULL unless it is a real calendar day.

    The parts are cast as ``yyyy-MM-dd``, about twice as fast as parsing by a pattern. The cast gives
    NULL for impossible days such as ``19270230`` or ``19600600`` and for parts that are not two or four
    digits, but would overlook a blank or ``T`` at the end; the length test rejects ``1988-06-01``.
    """
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when((F.length(text) == 8) & F.substring(text, 8, 1).between("0", "9"), parts.try_cast("date"))


def period_of(year: Column, periods=PERIODS) -> Column:
    """Label such as ``1919_1938`` of the period holding ``year``; NULL outside all periods."""
    expr = None
    for start, end in periods:
        cond = year.between(start, end)
        label = F.lit(period_label(start, end))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def in_periods(year: Column, periods=PERIODS) -> Column:
    """``year`` lies in one of ``periods``: one range test when they are contiguous."""
    ordered = sorted(periods)
    contiguous = all(b[0] == a[1] + 1 for a, b in zip(ordered, ordered[1:]))
    if contiguous:
        return year.between(ordered[0][0], ordered[-1][1])
    return period_of(year, periods).isNotNull()


def days_in_month(year: Column, month: Column) -> Column:
    """Calendar length of a month, 29 for February of a leap year."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of ``day``; independent of the session zone."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
