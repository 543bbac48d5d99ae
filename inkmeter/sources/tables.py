"""Read input tables from a data directory, where each is a Parquet file or directory named ``NAME.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right
from pyspark.sql.types import StructType

from inkmeter.functions.dates import in_date_range, utc_day, in_time_range
from inkmeter.keys import SITE
from inkmeter.operators.filters import filter_sites
from inkmeter.periods import DateRange, shard_suffix
from inkmeter.sources.schemas import TABLES, SourceValidationError, conform_to_schema
from inkmeter.storage import get_modification_time


@lru_cache(maxsize=64)
def _get_cached_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Infer a table's schema. Inference runs a Spark job, so the result is cached until ``modified`` changes."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        raise SourceValidationError(
            f"{path} holds no readable Parquet table"
        ) from error


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


@dataclass(frozen=True)
class Tables:
    """Reads input tables and conforms them to their declared schemas, optionally filtering to ``sites``."""

    spark: SparkSession
    data_dir: str
    sites: Sequence[str] | None = None

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, including any partition columns."""
        path = self.path(name)
        modified = get_modification_time(self.spark, path)
        if modified is None:
            raise SourceValidationError(f"the table {name} was not found at {path}")
        return self.spark.read.schema(
            _get_cached_schema(self.spark, path, modified)
        ).parquet(path)

    def declared(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Conform a table, or ``df`` if given, to the table's declared schema and apply the site filter."""
        df = conform_to_schema(
            self.stored(name) if df is None else df, TABLES[name], self.path(name)
        )
        return filter_sites(df, self.sites) if SITE in TABLES[name] else df

    def client_events(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read client events in an event-time range, pruning ``event_date`` partitions if present."""
        events = self.stored("client_events")
        if since is None and until is None:
            return self.declared("client_events", events)
        if "event_date" in events.columns:
            first_date = (since or datetime.min).date()
            last_date = (until or datetime.max).date()
            events = events.filter(
                col("event_date").between(first_date.isoformat(), last_date.isoformat())
            )
        return self.declared("client_events", events).filter(
            in_time_range("timestamp", since, until)
        )

    def client_events_on(self, days: Sequence[date]) -> DataFrame:
        """Read client events for the given UTC dates, which need not be consecutive."""
        events = self.stored("client_events")
        if "event_date" in events.columns:
            return self.declared(
                "client_events", events.filter(col("event_date").isin(list(days)))
            )
        return self.declared("client_events", events).filter(utc_day().isin(list(days)))

    def arrivals(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read client events received in a time range, pruning earlier loads if the daily load wrote the table."""
        events = self.stored("client_events")
        if start and "arrived" in events.columns:
            last_arrival_date = right(
                col("arrived").cast("string"), lit(len("YYYY-MM-DD"))
            )
            events = events.filter(last_arrival_date >= start.date().isoformat())
        return self.declared("client_events", events).filter(
            in_time_range("received_at", start, end)
        )

    def analytics_events(self, days: DateRange | None = None) -> DataFrame:
        """Read third-party analytics events for ``days``, or for all days, pruning daily shards if present."""
        analytics = self.stored("analytics_events")
        if days is None:
            return self.declared("analytics_events", analytics)
        if "table_suffix" in analytics.columns:
            suffix = col("table_suffix").cast("string")
            analytics = analytics.filter(
                suffix.between(shard_suffix(days.start), shard_suffix(days.last))
            )
        return self.declared("analytics_events", analytics).filter(
            in_date_range("event_date", days)
        )

    def post_metadata(self) -> DataFrame:
        """Read post metadata, with one row per site and post."""
        return self.declared("post_metadata")

    def post_revisions(self) -> DataFrame:
        return self.declared("post_revisions")

    def event_lines(self) -> DataFrame:
        return self.declared("event_lines")

    def site_settings(self) -> DataFrame:
        """Read site settings, with one row per configured site."""
        return self.declared("site_settings")
