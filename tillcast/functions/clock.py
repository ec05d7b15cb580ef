"""Timezone-naive (wall-clock) date and time arithmetic.

``date_trunc``, ``date_format``, ``timestamp_diff`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps around daylight saving transitions. The functions in this module do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    dayofmonth,
    lit,
    month,
    nullif,
    regexp_replace,
    to_date,
    trunc,
    weekday,
    window,
)

# Till timestamp format: day-month-year hour:minute, e.g. 25-03-2024 09:58. Leading zeros are optional.
DAY_FIRST_PATTERN = (
    r"([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{1,2})"
)


def parse_day_first(text: Column) -> Column:
    """Parse a till timestamp, returning null unless the entire string is a valid day-first timestamp."""
    # Malformed input matches the second alternative, which leaves only the separators.
    iso_text = regexp_replace(
        text, rf"(?s)\A(?:{DAY_FIRST_PATTERN}|.*)\z", "$3-$2-$1 $4"
    )
    return parse_iso(nullif(iso_text, lit("-- ")))


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp such as 2024-03-25 09:58:00, returning null if it is invalid."""
    return text.try_cast("timestamp_ntz")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in microseconds."""
    return ((end - start).cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole minutes."""
    return call_function("div", (end - start).cast("bigint"), lit(60))


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to midnight."""
    return to_date(timestamp).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its tumbling window of ``minutes``. Rows with a null timestamp are dropped."""
    return window(timestamp, f"{minutes} minutes")["start"]


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour using ``floor_time``."""
    return floor_time(timestamp, 60)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(to_date(timestamp), "month")


def month_day(date: Column | str) -> Column:
    """Encode a date as a year-independent MMDD integer, e.g. 1225 for 25 December."""
    return month(date) * 100 + dayofmonth(date)


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the ``weekday`` (Monday is 0), ``day`` (of the month) and ``month`` columns."""
    return {"weekday": weekday(date), "day": dayofmonth(date), "month": month(date)}
