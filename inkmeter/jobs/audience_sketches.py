"""Maintain compact daily audience sketches that can be rolled up to any longer period."""

from pyspark.sql import DataFrame, SparkSession

from inkmeter.keys import SITE
from inkmeter.periods import DateRange
from inkmeter.plans.audience.estimates import roll_up_sketches, build_daily_sketches
from inkmeter.settings import DEFAULTS, Settings
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.tables import Tables
from inkmeter.storage import create_scratch_dir


def audience_sketch_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Upsert a reader sketch per site and day, then estimate daily, weekly and monthly unique readers.

    If ``days`` or ``settings.sites`` is set, only those sketches are recomputed. The result covers the whole table.
    """
    tables = Tables(spark, data_dir, settings.sites)
    sketches = build_daily_sketches(
        tables.client_events_on(days.days()) if days else tables.client_events()
    )
    sketch_table = VersionedTable(
        spark,
        output_dir or create_scratch_dir(spark, "audience"),
        sketches.schema,
        [SITE, "day"],
    )
    sketch_table.update(sketches, mark=settings.run_time.isoformat())
    return roll_up_sketches(sketch_table.read())
