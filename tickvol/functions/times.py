"""UTC time arithmetic in microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from tickvol.functions.numeric import as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Writer options that format timestamps as ISO-8601 in UTC with microsecond precision.
ISO_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}

# Canonical timestamp format, which Spark can cast without normalization.
_FULL_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
# Any ISO-8601 date or timestamp. Groups: year, month, day, hour, minute, second, fraction, zone.
_LENIENT_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Normalize to the canonical format: add separators, default missing fields to 00 and zone to Z.
_ISO_NORMALIZATION_RULES = (
    (_LENIENT_ISO_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
    (r"(?<=[T:])(?=[:.])", "00"),
    (r"(\.\d+)\z", "$1Z"),
)


def floor_to(micros: Column | str, interval: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval``."""
    return as_column(micros) - pmod(micros, lit(interval))


def period_start(ts: Column | str, interval: int) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour or day, as given by ``interval``."""
    return timestamp_micros(floor_to(unix_micros(ts), interval))


def add_micros(ts: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros)


def instant(micros: int | None) -> Column:
    """Create a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(micros).cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date((floor_to(unix_micros(ts), DAY) / DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``, the value used for daily partitions."""
    return utc_date(ts).cast("string")


def utc_hour(ts_col: str) -> Column:
    """Format the UTC hour as ``yyyy-MM-ddTHH``, the value used for hourly partitions."""
    hour = expr(f"lpad(pmod(unix_micros({ts_col}), {DAY}) DIV {HOUR}, 2, '0')")
    return concat(utc_day(ts_col), lit("T"), hour)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def format_iso(ts_col: str) -> Column:
    """Format a timestamp column as ISO-8601 in UTC with microsecond precision."""
    fraction = f"pmod(unix_micros({ts_col}), {SECOND})"
    seconds = f"(unix_micros({ts_col}) - {fraction}) DIV {SECOND}"
    ts_str = (
        f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({seconds}) * INTERVAL 1 SECOND)"
    )
    return expr(
        f"concat(replace({ts_str}, ' ', 'T'), '.', lpad({fraction}, 6, '0'), '+00:00')"
    )


def iso_from_micros(micros: int | None) -> str | None:
    """Format epoch microseconds as an ISO-8601 string for reports."""
    if micros is None:
        return None
    return (
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
    ).isoformat()


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp truncated to microseconds.

    Assumes UTC if there is no offset. Returns null for invalid input.
    """
    normalized = regexp_extract(text, _LENIENT_ISO_PATTERN, 0)
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return (
        when(text.rlike(_FULL_ISO_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp_ltz")
    )
