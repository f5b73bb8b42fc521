"""Date and time expressions. Timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    to_date,
    weekday,
    when,
)

from placelake.functions.lookups import typed_literal
from placelake.vocabulary import DAY_NAMES

# Asia/Makassar has no daylight saving time, so a fixed offset is enough and is much cheaper than a time zone lookup.
LOCAL_OFFSET_MINUTES = 8 * 60

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIMESTAMP = rf"\A({_ISO_DATE}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_FORM_TIMESTAMP = rf"\A(\d\d?)/(\d\d?)/({_YEAR}) (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def minutes_interval(n: int) -> Column:
    """Return an interval of ``n`` minutes, for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {n:d} MINUTES")


def instant(dt: datetime) -> Column:
    """Return a UTC timestamp literal. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_local_time(ts: str = "ts", zone: str | None = None) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, which defaults to Asia/Makassar."""
    if zone is None:
        return col(ts) + minutes_interval(LOCAL_OFFSET_MINUTES)
    return convert_timezone(lit("UTC"), lit(zone), ts)


def day_name(day: Column | str) -> Column:
    """Return the weekday name used in the time rules."""
    return get(typed_literal(DAY_NAMES, "array<string>"), weekday(day))


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (col(end) - col(start)).cast("bigint")


def time_bucket(ts: str, length_minutes: int) -> Column:
    """Return the tumbling window index of ``ts``. Timestamps in one window are less than ``length_minutes`` apart."""
    return expr(
        f"({ts} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {length_minutes:d} MINUTES"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string. Return null for other formats and invalid dates."""
    return regexp_extract(text, rf"\A{_ISO_DATE}\z", 0).try_cast("date")


def submission_date(stamp: Column) -> Column:
    """Extract the date from a ``M/d/yyyy H:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` timestamp, or null if it is invalid."""
    form_date = when(
        stamp.rlike(_FORM_TIMESTAMP), regexp_replace(stamp, _FORM_TIMESTAMP, "$3-$1-$2")
    )
    return form_date.otherwise(regexp_extract(stamp, _ISO_TIMESTAMP, 1)).try_cast(
        "date"
    )


def parse_submission_timestamp(stamp: Column) -> Column:
    """Parse a local timestamp and convert it to UTC. Return null if ``submission_date`` cannot parse it."""
    local_ts = concat(
        submission_date(stamp).cast("string"), regexp_extract(stamp, " .*", 0)
    )
    return local_ts.try_cast("timestamp_ntz") - minutes_interval(LOCAL_OFFSET_MINUTES)
