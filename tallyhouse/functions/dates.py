"""Column expressions for dates and UTC `timestamp_ntz` values. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    make_date,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    substr,
    timestamp_add,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from tallyhouse.functions.text import matches

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    zero = lit(0)
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    parts = [part.try_cast("int") for part in (year, month, day)]
    return when(in_range, try_make_timestamp_ntz(*parts, zero, zero, zero).cast("date"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Like `calendar_date`, but a month or day of 0 (unknown) defaults to 1."""
    month, day = (when(part == 0, 1).otherwise(part) for part in (month, day))
    return calendar_date(year, month, day)


def date_from_year(year: Column) -> Column:
    """Return 1 January of an integer year."""
    return make_date(when(year.between(1, 9999), year).cast("int"), lit(1), lit(1))


def parse_year(text: Column) -> Column:
    """Parse a string of exactly four digits as 1 January of that year."""
    return date_from_year(when(matches(text, r"\d{4}"), text.try_cast("int")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(matches(text, _ISO_DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to UTC. A missing offset means UTC.

    A plain cast would either drop the offset or apply the session time zone.
    """
    local_ts = regexp_extract(text, rf"\A(.{{11}}{_ISO_TIME})", 1)
    offset = rpad(replace(substr(text, length(local_ts) + 1), lit(":")), 5, "0")
    minutes = offset.substr(2, 2).try_cast("int") * 60 + offset.substr(4, 2).try_cast(
        "int"
    )
    offset_minutes = when(offset.startswith("-"), -1).otherwise(1) * minutes
    return when(
        matches(text, f"{_ISO_DATE}[ T]{_ISO_TIME}(?:{_ISO_OFFSET})?"),
        local_ts.try_cast("timestamp_ntz") - make_dt_interval(mins=offset_minutes),
    )


def utc_literal(text: str) -> Column:
    """Build a `timestamp_ntz` literal, such as a cutoff to compare with stored timestamps."""
    return lit(text).cast("timestamp_ntz")


def utc_of_instant(instant: Column) -> Column:
    """Convert an instant to a UTC `timestamp_ntz`. A plain cast would use the session time zone."""
    return timestamp_add("MICROSECOND", unix_micros(instant), utc_literal("1970-01-01"))


def epoch_micros(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to microseconds since the Unix epoch."""
    seconds = (time - utc_literal("1970-01-01")).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
