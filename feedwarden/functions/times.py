"""Column expressions for `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_format, expr, lit, when

_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Full years representable as nanosecond timestamps, so that any consumer can load the output.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_EPOCH = datetime(1970, 1, 1)

TIMESTAMP_FORMAT = "%Y%m%dT%H%M%SZ"


def parse_time(text: Column) -> Column:
    """Parse trimmed `yyyy-MM-dd` text with optional `HH:mm:ss`; null if invalid or out of range."""
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return when(in_range & text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds, unaffected by daylight saving time."""
    return _exact_seconds(start, end).cast("double")


def _interval(seconds: float) -> Column:
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def add_seconds(time: Column, seconds: float) -> Column:
    """Add a fixed number of seconds to `time`."""
    return time + _interval(seconds)


def time_literal(time: datetime) -> Column:
    """Create a `timestamp_ntz` literal from `time`, ignoring its time zone."""
    return lit(time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Convert `time`, interpreted as UTC, to microseconds since the Unix epoch."""
    return (_exact_seconds(time_literal(_EPOCH), time) * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz` in UTC."""
    return time_literal(_EPOCH) + _interval(0.000001) * micros


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a `timestamp_ntz` in UTC, floored to microseconds."""
    truncated_micros = call_function("div", nanos, lit(1000))
    return from_epoch_micros(truncated_micros - (nanos % 1000 < 0).cast("int"))


def format_month(time: Column) -> Column:
    """Format `time` as `yyyy-MM`."""
    return date_format(time.cast("date"), "yyyy-MM")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
