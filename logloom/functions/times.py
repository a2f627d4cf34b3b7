"""Timestamp helpers that preserve microsecond precision. All timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_format,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_micros,
    to_timestamp_ltz,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_UTC = "+00:00"
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def now() -> Column:
    """Return the start time of the current query or micro-batch. The value is stable across task retries."""
    return current_timestamp().cast("timestamp_ntz")


def timestamp_literal(text: str | None) -> Column:
    """Create a timestamp literal from a string such as ``2025-03-17 00:00:00``."""
    return lit(text).cast("timestamp_ntz")


def to_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return unix_micros(to_timestamp_ltz(time))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return timestamp_micros(micros).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return to_micros(end) - to_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return from_micros(to_micros(time) + seconds * MICROS_PER_SECOND)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    micros = to_micros(time)
    return from_micros(micros - pmod(micros, seconds * MICROS_PER_SECOND))


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the epoch."""
    micros = to_micros(time)
    return from_micros(micros + pmod(-micros, seconds * MICROS_PER_SECOND))


def iso_text(time: Column | str) -> Column:
    """Format as ISO-8601 without a time zone, omitting the six fractional digits when all are zero."""
    return replace(date_format(time, MICROSECOND_FORMAT), lit(".000000"))


def format_iso_utc(time: Column | str) -> Column:
    """Format as `iso_text` with a ``+00:00`` suffix."""
    return concat(iso_text(time), lit(_UTC))


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|±HH:MM]`` to UTC. Other formats and invalid dates return null."""
    local_time = regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    utc_offset = rpad(regexp_extract(text, _ISO_TIME_PATTERN, 2), len(_UTC), _UTC)
    return local_time - utc_offset.cast("interval hour to minute")
