"""Parsing of customer date formats, and UTC date helpers that ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date formats. Each pattern captures year, month and day.
DATE_PATTERNS = (
    r"(\d{4})-(\d\d?)-(\d\d?)",
    r"(\d{4})/(\d\d?)/(\d\d?)",
    r"(\d{4})\.(\d\d?)\.(\d\d?)",
    r"(\d{4})年(\d\d?)月(\d\d?)日",
    r"(\d{4})(\d\d)(\d\d)",
)
MIN_YEAR = 1900
MICROS_PER_HOUR = 3_600_000_000


def parse_date(text: Column | str) -> Column:
    """Parse the text before the first space as a date; null for unsupported formats and invalid dates."""
    date_text = F.substring_index(text, " ", 1)
    patterns = [rf"\A{pattern}\z" for pattern in DATE_PATTERNS]
    normalized = F.coalesce(
        *(
            F.when(date_text.rlike(p), F.regexp_replace(date_text, p, "$1-$2-$3"))
            for p in patterns
        )
    )
    parsed_date = normalized.try_cast("date")
    return F.when(F.year(parsed_date) >= MIN_YEAR, parsed_date)


def _epoch_hours(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3600)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(_epoch_hours(timestamp) / 24).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(_epoch_hours(timestamp), F.lit(24)).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
