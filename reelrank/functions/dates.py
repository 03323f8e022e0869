"""Column expressions for timestamps and dates, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    lower,
    regexp_extract,
    timestamp_add,
    when,
)

from reelrank.functions.scores import as_column

# Larger timestamps are assumed to be in the wrong unit, usually milliseconds.
MAX_EPOCH_SECONDS = 2**31 - 1

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Matches release dates like "March 4, 2003". Year 0000 is rejected as an invalid calendar year.
RELEASE_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"


def is_epoch_seconds(ts: Column | str = "ts") -> Column:
    """Check whether a timestamp is in the plausible range for Unix epoch seconds."""
    return as_column(ts).between(0, MAX_EPOCH_SECONDS)


def yearmonth(ts: Column | str = "ts", time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a ``yyyyMM`` integer like 202301, or null if out of range."""
    ts = as_column(ts)
    if time_zone == "UTC":
        date = date_from_unix_date(floor(ts / 86_400).cast("int"))
    else:
        utc_ts = timestamp_add("SECOND", ts, lit("1970-01-01").cast("timestamp_ntz"))
        date = convert_timezone(lit("UTC"), lit(time_zone), utc_ts).cast("date")
    return when(is_epoch_seconds(ts), F.year(date) * 100 + F.month(date))


def release_date(issue: Column | str = "issue") -> Column:
    """Parse a date like ``March 4, 2003``, returning null for other formats and invalid dates."""
    month_name, day, year = (
        regexp_extract(issue, RELEASE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(list(MONTH_NAMES)), lower(month_name))
    return when(month > 0, concat_ws("-", year, month, day).try_cast("date"))
