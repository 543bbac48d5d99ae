"""Configuration shared by all analyses and jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from inkmeter.periods import DAY, DateRange, LocalClock, last_complete_week, to_utc

# Post types for structural and promotional content rather than articles.
NON_ARTICLE_TYPES = ("page", "hub-page", "promo_grid", "contest", "content_module")


@dataclass(frozen=True)
class Settings:
    """Run configuration. Library code never reads the system clock, so every run is reproducible.

    Attributes:
        run_time: Run timestamp in UTC. All time windows and report periods are derived from it.
        time_zone: Time zone that defines day and week boundaries in reports.
        tracking_start: First local date with tracked traffic.
        sites: Sites to include. ``None`` means all sites or, for ROI, those flagged ``in_roi``.
        rates: Revenue per 1,000 paid impressions by site. ``None`` reads them from ``site_settings``.
        default_rate: Fallback rate for sites without a configured rate.
        roi_days: Length of the ROI window, in 24-hour periods before the run time.
        excluded_post_types: Post types to exclude from ROI.
        keep_unmatched: Whether ROI includes posts with no metadata or no post type.
        history_days: Days of traffic that the weekly report reads, including the report week.
        lookback: Number of preceding weeks averaged into a baseline.
        threshold_pct: Percent change from the baseline beyond which a trend is classified as high or low.
        sessions_by_user: Whether to identify engaged sessions by user as well as by session ID.
        measure_engagement_trend: Whether the weekly report computes its engaged-time trend or always shows "high".
        min_rows: Minimum number of ROI rows per site required for a validated export.
    """

    run_time: datetime = datetime(2025, 11, 4, 11)
    time_zone: str = "America/Toronto"
    tracking_start: date = date(2025, 9, 15)
    sites: Sequence[str] | None = None
    rates: Mapping[str, float] | None = None
    default_rate: float = 0.0
    roi_days: int = 14
    excluded_post_types: Sequence[str] = NON_ARTICLE_TYPES
    keep_unmatched: bool = False
    history_days: int = 28
    lookback: int = 4
    threshold_pct: float = 10.0
    sessions_by_user: bool = False
    measure_engagement_trend: bool = False
    min_rows: int = 1000

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", to_utc(self.run_time))
        if isinstance(self.sites, str):
            object.__setattr__(self, "sites", (self.sites,))
        for name, minimum in (
            ("roi_days", 1),
            ("history_days", 7),
            ("lookback", 1),
            ("threshold_pct", 0),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")

    @property
    def clock(self) -> LocalClock:
        return LocalClock(self.time_zone, self.run_time)

    @property
    def run_date(self) -> date:
        return self.clock.today

    @property
    def roi_start(self) -> datetime:
        return self.run_time - self.roi_days * DAY

    @property
    def report_week(self) -> DateRange:
        return last_complete_week(self.run_date)

    @property
    def report_day(self) -> date:
        return self.run_date - DAY


DEFAULTS = Settings()
