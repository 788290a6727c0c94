"""SQL expressions for wall-clock timestamps and half-open periods.

Timestamps are ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert
such values through the session time zone, which shifts those in a daylight-saving gap, so this module
avoids them.
"""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime) -> str:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval_literal(duration: timedelta) -> str:
    """Convert a timedelta to an interval literal."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def start_of_day(day: str) -> str:
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact duration in seconds. Durations are summed in seconds and converted to days last."""
    return f"CAST(({end}) - ({start}) AS DECIMAL(18, 6))"


def seconds_to_days(seconds: str) -> str:
    return f"(CAST({seconds} AS DOUBLE) / {SECONDS_PER_DAY})"


def micros(moment: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch, for numeric ordering."""
    return f"CAST({seconds_between(timestamp_literal(datetime(1970, 1, 1)), moment)} * 1000000 AS BIGINT)"


def micros_to_timestamp(epoch_micros: str) -> str:
    return f"({timestamp_literal(datetime(1970, 1, 1))} + {epoch_micros} * INTERVAL 1 MICROSECOND)"


def interval_last_day(end: str) -> str:
    """Return the last calendar day of an interval, given its exclusive end."""
    return f"date({end} - INTERVAL 1 MICROSECOND)"


def interval_days(start: str, end: str) -> str:
    """Return an array of the calendar days that a non-empty interval overlaps."""
    return f"sequence(date({start}), {interval_last_day(end)})"


def overlap_seconds_on_day(day: str, start: str, end: str) -> str:
    """Return the overlap in seconds between an interval and one of its calendar days."""
    return seconds_between(
        f"greatest({start}, {start_of_day(day)})",
        f"least({end}, {start_of_day(f'{day} + 1')})",
    )


def format_month(moment: str) -> str:
    return f"left(string(date({moment})), 7)"


def format_day(moment: str) -> str:
    return f"string(date({moment}))"


def format_minute(moment: str) -> str:
    return f"left(string({moment}), 16)"


@dataclass(frozen=True)
class Period:
    """The half-open time range ``[start, end)``.

    Its predicates compare bare columns with literals, so Spark can push them down to the Parquet scan.
    """

    start: datetime
    end: datetime

    @classmethod
    def next_days(cls, as_of: datetime, days: int) -> "Period":
        """Create a period of whole days, starting at midnight on the date of ``as_of``."""
        today = datetime.combine(as_of.date(), time())
        return cls(today, today + timedelta(days=days))

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    @property
    def days(self) -> int:
        """The number of days between the start and end dates, ignoring time of day."""
        return (self.end.date() - self.start.date()).days

    def contains(self, moment: str) -> str:
        return f"({moment} >= {timestamp_literal(self.start)} AND {moment} < {timestamp_literal(self.end)})"

    def touches(self, start: str, end: str) -> str:
        return f"({end} > {timestamp_literal(self.start)} AND {start} < {timestamp_literal(self.end)})"

    def clip(self, start: str, end: str) -> tuple[str, str]:
        """Clip an interval's bounds to the period. A null bound is treated as unbounded."""
        return (
            f"greatest({start}, {timestamp_literal(self.start)})",
            f"least({end}, {timestamp_literal(self.end)})",
        )

    def seconds_of(self, start: str, end: str) -> str:
        """Return the overlap in seconds between an interval and the period, or 0 for a reversed interval."""
        return f"greatest({seconds_between(*self.clip(start, end))}, 0)"


def month_start(moment: datetime, month_offset: int = 0) -> datetime:
    year, month = divmod(moment.year * 12 + moment.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)
