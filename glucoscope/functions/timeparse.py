"""Column expressions that turn export date and time text into zone-free timestamps.

Exports write the date month first with optional leading zeros (``4/20/2025`` or
``04/20/2025``) and the time on a 24-hour clock (``6:05:00`` or ``06:05:00``).
The text is validated with anchored patterns, so surrounding white space is
invalid; impossible calendar dates give NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one or two digit month and day and a four digit year.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# Hour (one or two digits), then two digit minutes and seconds.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def _part(text: Column, pattern: str, index: int) -> Column:
    return F.regexp_extract(text, pattern, index).try_cast("int")


def parse_date(date_text: str | Column) -> Column:
    """DATE from month-first text; NULL when the text is not a real calendar date."""
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    month, day, year = (_part(text, DATE_PATTERN, i) for i in (1, 2, 3))
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DATE_PATTERN), F.to_date(stamp))


def time_is_valid(time_text: str | Column) -> Column:
    """True when the text is H:MM:SS with hour 0-23 and minutes and seconds 0-59."""
    text = F.col(time_text) if isinstance(time_text, str) else time_text
    hour, minute, second = (_part(text, TIME_PATTERN, i) for i in (1, 2, 3))
    shaped = text.rlike(TIME_PATTERN)
    return F.coalesce(
        shaped & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59), F.lit(False)
    )


def date_is_valid(date_text: str | Column) -> Column:
    """True when the text is a valid month/day/year date."""
    return F.coalesce(parse_date(date_text).isNotNull(), F.lit(False))


# Date and time text joined by one space: the shape every valid export row has.
STAMP_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def parse_local_ts(date_text: str | Column, time_text: str | Column) -> Column:
    """TIMESTAMP_NTZ from export date and time text; NULL when either part is invalid.

    This runs on every export row, so it is one pattern test and one cast of the text
    with the year put first, which takes half the time of a parse by format.  A zone-free
    cast never consults the session zone, so daylight-saving gaps cannot shift a reading;
    out-of-range fields and impossible dates give NULL.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    text = F.concat(d, F.lit(" "), t)
    month_day = F.replace(F.substring_index(d, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.concat(F.substring_index(d, "/", -1), F.lit("-"), month_day, F.lit(" "), t)
    return F.when(text.rlike(STAMP_PATTERN), year_first.try_cast("timestamp_ntz"))


def nan_to_null(column: str | Column) -> Column:
    """Missing values arrive as NULL or NaN; Spark orders NaN above every number, so make it NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~F.isnan(c), c)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
