"""Date and week arithmetic used to line up text with polls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known bad cells of the scraped poll tables and their repairs.
POLL_DATE_FIXES = {"12/1/2/021": "12/1/2021"}

# Date texts seen in poll tables, tried in this order; the whole trimmed text must match.
_MDY4 = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_MDY2 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
# Two-digit years below this pivot are 20yy, the rest 19yy.
CENTURY_PIVOT = 70


def _ymd_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_poll_date(text: Column) -> Column:
    """Parse a poll date cell; blank, junk and impossible dates give NULL."""
    t = F.trim(text)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).cast("int")

    yy = part(_MDY2, 3)
    return (
        F.when(t.rlike(_MDY4), _ymd_date(part(_MDY4, 3), part(_MDY4, 1), part(_MDY4, 2)))
        .when(t.rlike(_ISO), _ymd_date(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3)))
        .when(t.rlike(_MDY2), _ymd_date(
            F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900),
            part(_MDY2, 1), part(_MDY2, 2)))
    )


def repair_start_date(text: Column) -> Column:
    """Replace the exact known bad start-date cells."""
    out = text
    for bad, good in POLL_DATE_FIXES.items():
        out = F.when(text == F.lit(bad), F.lit(good)).otherwise(out)
    return out


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to the UTC wall time as a timestamp without zone, whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def day_of_week(ts: Column) -> Column:
    """'Mon' ... 'Sun'."""
    return F.date_format(ts, "E")


def calendar_year(ts: Column) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(ts)


def iso_week(ts: Column) -> Column:
    """ISO week number; paired with the calendar year it gives the weekly bucket."""
    return F.weekofyear(ts)


def shifted_week(year: Column, week: Column) -> tuple[Column, Column]:
    """One week later on a 52-week calendar: (2020, 52)->(2021, 1); (2020, 53)->(2021, 2)."""
    nxt = week + 1
    wraps = nxt > 52
    return (F.when(wraps, year + 1).otherwise(year).cast("int"),
            F.when(wraps, nxt - 52).otherwise(nxt).cast("int"))


def week_start_date(year: Column, week: Column) -> Column:
    """1 January of ``year`` plus ``(week - 1) * 7`` days; not necessarily a Monday."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (week - 1) * 7)


def week_monday(d: Column) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(d), "week")


def next_week_monday(ts: Column) -> Column:
    """The Monday of the following week; a Monday moves on seven days."""
    return F.date_add(week_monday(ts), 7)
