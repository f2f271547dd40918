"""Date parsing and UTC calendar arithmetic independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def parse_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date, returning null if it is invalid."""
    prefix = text.substr(1, 10)
    dmy_as_iso = concat_ws(
        "-", prefix.substr(7, 4), prefix.substr(4, 2), prefix.substr(1, 2)
    )
    return (
        when(prefix.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix)
        .when(prefix.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), dmy_as_iso)
        .try_cast("date")
    )


def period_number(moment: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``moment``."""
    return floor(unix_seconds(moment) / period_seconds)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(moment, _SECONDS_PER_DAY).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(moment, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_week(moment: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(moment), "week")


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return lit(datetime.combine(day, time(), timezone.utc))
