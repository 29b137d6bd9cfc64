"""Column expressions for instants, local timestamps and calendar keys.

Air-quality times are instants (``timestamp``) and are bucketed in UTC. Weather times are local wall-clock
times (``timestamp_ntz``), where every day has 24 hours. Nothing here depends on the session time zone,
which is why ``date_trunc`` and ``date_format`` are not used on either type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, first_match

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

# Inclusive hour range of each period of the day; the remaining hours are 'Night'.
DAY_PERIODS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_SECONDS_OFFSET_PATTERN = r":\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def _add_to_epoch(unit: str, amount: ColumnOrName) -> Column:
    return F.timestamp_add(unit, amount, F.lit("1970-01-01").cast("timestamp_ntz"))


# Parsing


def parse_wall_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a local timestamp. Other formats and invalid times yield null."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    )


def parse_utc_minute(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a UTC timestamp. Other formats and invalid times yield null."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN + r"\z"),
        F.concat(text, F.lit(":00Z")).try_cast("timestamp"),
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``. A value with neither is ambiguous and yields null."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN + _ISO_SECONDS_OFFSET_PATTERN + r"\z"),
        text.try_cast("timestamp"),
    )


# Instants


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def period_index(instant: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``instant``."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(as_column(index) * period_seconds)


def floor_timestamp(instant: ColumnOrName, period_seconds: int) -> Column:
    return period_start(period_index(instant, period_seconds), period_seconds)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def valid_timezone_or_null(timezone: ColumnOrName) -> Column:
    """Return the time zone ID if the JVM recognizes it, else null. Spark's built-ins raise an error instead."""
    return F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), as_column(timezone))


def to_local_time(instant: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert an instant to local time in ``timezone``."""
    return F.convert_timezone(
        F.lit("UTC"),
        as_column(timezone),
        _add_to_epoch("MICROSECOND", F.unix_micros(instant)),
    )


def _format_iso_seconds(instant: ColumnOrName, offset_minutes: int) -> Column:
    local_time = _add_to_epoch(
        "SECOND", F.unix_seconds(instant) + offset_minutes * MINUTE
    )
    return F.translate(local_time.cast("string"), " ", "T")


def format_iso_timestamp(instant: ColumnOrName, offset_minutes: int = 0) -> Column:
    """Format an instant like ``2026-09-14T05:42:18.600171+05:30``, omitting the fraction if it is zero."""
    micros = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    hours, minutes = divmod(abs(offset_minutes), 60)
    offset = f"{'-' if offset_minutes < 0 else '+'}{hours:02d}:{minutes:02d}"
    return F.concat(
        _format_iso_seconds(instant, offset_minutes),
        fraction.otherwise(""),
        F.lit(offset),
    )


def run_stamp(instant: ColumnOrName) -> Column:
    """Format an instant like ``20260909T064504Z``."""
    return F.concat(F.translate(_format_iso_seconds(instant, 0), "-:", ""), F.lit("Z"))


# Local timestamps


def to_hour_index(local_time: ColumnOrName) -> Column:
    """Convert a local timestamp to a sequential hour index, counted from 1970-01-01 00:00."""
    return F.unix_date(F.to_date(local_time)).cast("long") * 24 + F.hour(local_time)


def from_hour_index(index: ColumnOrName) -> Column:
    """Convert an hour index to the local timestamp at the start of that hour."""
    return _add_to_epoch("HOUR", index)


def is_on_the_hour(local_time: ColumnOrName) -> Column:
    return (F.minute(local_time) == 0) & (F.extract(F.lit("SECOND"), local_time) == 0)


def day_period(hour: ColumnOrName) -> Column:
    hour = as_column(hour)
    return first_match(
        {name: hour.between(*bounds) for name, bounds in DAY_PERIODS.items()}, "Night"
    )


# Calendar


def month_key(date: ColumnOrName) -> Column:
    """Return the date's month as a ``yyyyMM`` integer."""
    return F.year(date) * 100 + F.month(date)


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return month_key(date) * 100 + F.dayofmonth(date)


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the attributes shared by both date dimensions. Each dimension defines its own weekday numbering."""
    return {
        "date_key": date_key(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": month_name(F.month(date)),
        "day": F.dayofmonth(date),
        "day_name": F.date_format(date, "EEEE"),
    }
