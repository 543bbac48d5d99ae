"""Calendar arithmetic for job parameters. Every ``datetime`` here is naive and represents UTC."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

DAY = timedelta(days=1)
WEEK = timedelta(days=7)


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def ending_on(cls, last_day: date, num_days: int) -> "DateRange":
        """Return the range of ``num_days`` days up to and including ``last_day``."""
        return cls(last_day - (num_days - 1) * DAY, last_day + DAY)

    @property
    def last(self) -> date:
        return self.end - DAY

    def days(self) -> list[date]:
        return [
            self.start + offset * DAY for offset in range((self.end - self.start).days)
        ]


@dataclass(frozen=True)
class LocalClock:
    """Local time in the time zone ``zone`` as of the instant ``now``."""

    zone: str
    now: datetime

    @property
    def today(self) -> date:
        return (self.now + self.offset_at(self.now)).date()

    def offset_at(self, timestamp: datetime) -> timedelta:
        return timestamp.replace(tzinfo=UTC).astimezone(ZoneInfo(self.zone)).utcoffset()

    def midnight(self, day: date) -> datetime:
        """Return the UTC time at which the local ``day`` begins."""
        return to_utc(datetime.combine(day, time(), ZoneInfo(self.zone)))

    def steady_spans(
        self, lookback_days: int = 366
    ) -> list[tuple[datetime, datetime, timedelta]]:
        """Return recent ``(start, end, offset)`` spans of whole UTC days with a constant UTC offset, newest first."""
        spans: list[tuple[datetime, datetime, timedelta]] = []
        for day in reversed(
            DateRange.ending_on(self.now.date() + DAY, lookback_days).days()
        ):
            start = utc_midnight(day)
            end = utc_midnight(day + DAY)
            offset = self.offset_at(start)
            if offset != self.offset_at(end):
                continue
            if spans and spans[-1][0] == end:
                end = spans.pop()[1]
            spans.append((start, end, offset))
        return spans


def to_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def last_complete_week(today: date) -> DateRange:
    """Return the Monday-to-Sunday week before the one containing ``today``."""
    monday = today - today.weekday() * DAY
    return DateRange(monday - WEEK, monday)


def report_ranges(week_end: date, history_days: int) -> tuple[DateRange, DateRange]:
    """Return the traffic history range and the reporting week, both ending on ``week_end``."""
    return DateRange.ending_on(week_end, history_days), DateRange.ending_on(week_end, 7)


def shard_suffix(day: date) -> str:
    return day.isoformat().replace("-", "")
