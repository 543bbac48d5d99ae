"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from inkmeter import Settings, Tables, catalog, storage
from inkmeter.functions.dates import time_bucket
from inkmeter.operators.cooccurrence import top_cooccurring_posts
from inkmeter.operators.joins import broadcast_if_small, salted_join, skew_join
from inkmeter.operators.ordered import max_before, with_running_aggregates
from inkmeter.session import session_options
from inkmeter.sqltext import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal

ANALYSES = catalog.get_analyses()
NO_BROADCAST_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df: DataFrame) -> str:
    with session_options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(df: DataFrame, table: str) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("content_roi", "client_events"),
        ("daily_traffic", "client_events"),
        ("engagement_summary", "analytics_events"),
        ("weekly_summary", "client_events"),
        ("weekly_summary", "analytics_events"),
        ("roi_snapshot_changes", "client_events"),
        ("rolling_active_users", "client_events"),
        ("site_audience_overlap", "client_events"),
        ("approx_heavy_urls", "client_events"),
        ("unflagged_bot_screen", "client_events"),
        ("weekly_summary_history", "analytics_events"),
        ("deduplicated_content_roi", "client_events"),
        ("weekly_revenue_trend", "client_events"),
        ("post_metadata_audit", "client_events"),
    ],
)
def test_fact_table_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_data, name, table
):
    result_df = ANALYSES[name](spark, small_data)
    assert len(find_table_scans(result_df, table)) == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", get_physical_plan(result_df)
    )


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("roi_history_upsert", "client_events"),
        ("roi_morning_refresh", "client_events"),
        ("session_revenue_attribution", "client_events"),
        ("weekly_trend_confidence", "client_events"),
        ("event_param_audit", "analytics_events"),
    ],
)
def test_fact_table_is_scanned_once_across_all_queries(spark, small_data, name, table):
    with plans_run(spark) as plans:
        (ANALYSES | catalog.jobs())[name](spark, small_data).collect()
    assert sum(plan.count(f"{small_data}/{table}.parquet") for plan in plans) == 1


def test_deduplication_reads_only_stored_digests(spark, small_data, tmp_path):
    with plans_run(spark) as plans:
        catalog.jobs()["stream_event_dedupe"](
            spark, small_data, output_dir=str(tmp_path)
        )
    read_schemas = re.findall(
        rf"Location: [^\n]*{tmp_path}/table/version.*?ReadSchema: ([^\n]*)",
        "".join(plans),
        re.DOTALL,
    )
    assert set(read_schemas) == {"struct<digest:binary,_removed:boolean>"}


def test_cooccurrence_shuffle_scales_linearly_with_distinct_crawler_sessions(spark):
    sc = spark.sparkContext
    shuffle_records = Counter()
    for num_posts in (2000, 4000):
        columns = (
            "'a' AS property_name",
            "string(id % 30) AS session_id",
            "id div 30 AS wp_post_id",
        )
        views_df = spark.range(num_posts * 30).selectExpr(*columns)
        sc.setJobGroup(f"crawlers-{num_posts}", "")
        result_df = top_cooccurring_posts(
            views_df.where("pmod(xxhash64(session_id, wp_post_id), 10) < 6"),
            partners=5,
            min_shared=2,
        )
        assert result_df.count() == 5 * num_posts
        sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo,
            sc.statusTracker().getJobIdsForGroup(f"crawlers-{num_posts}"),
        )
        for stage_id in {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if sc.statusTracker().getStageInfo(stage_id)
        }:
            shuffle_records[num_posts] += (
                sc._jsc.sc()
                .statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
    assert 0 < shuffle_records[4000] < min(2.5 * shuffle_records[2000], 10 * 4000 * 18)


def test_roi_filters_are_pushed_down(spark, small_data):
    (scan,) = find_table_scans(
        ANALYSES["content_roi"](spark, small_data, Settings(sites=["a", "b"])),
        "client_events",
    )
    pushed_filters, read_schema = scan.partition("PushedFilters")[2].split("ReadSchema")
    for predicate in (
        "GreaterThanOrEqual(timestamp",
        "In(property_name",
        "EqualTo(is_bot",
        "Not(EqualTo(wp_post_id,0",
    ):
        assert predicate in pushed_filters
    assert "session_start" not in read_schema and "received_at" not in read_schema


def test_engagement_scan_prunes_string_parameters(spark, small_data):
    (scan,) = find_table_scans(
        ANALYSES["engagement_summary"](spark, small_data), "analytics_events"
    )
    assert "int_value" in scan and "string_value" not in scan


def test_sketching_and_salting_prune_unused_columns(spark, small_data):
    with session_options(spark, NO_BROADCAST_OPTIONS):
        for name in ("approx_heavy_urls", "article_lifetime_value"):
            (scan,) = find_table_scans(
                ANALYSES[name](spark, small_data), "client_events"
            )
            assert "user_id" not in scan and "EqualTo(is_bot" in scan


def test_top_n_limit_is_applied_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(ANALYSES["weekly_article_movers"](spark, small_data)),
    )


def test_bucketed_lag_reuses_exchange(spark, small_data):
    events_df = (
        Tables(spark, small_data).client_events().select("property_name", "timestamp")
    )
    previous_ts = max_before(col("timestamp"))
    lagged_df = with_running_aggregates(
        events_df,
        ["property_name"],
        ["timestamp"],
        time_bucket("timestamp"),
        previous=previous_ts,
    )
    lagged_df.collect()
    assert "ReusedExchange" in get_physical_plan(lagged_df)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("load")
    )
    skew_options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_options(spark, {**NO_BROADCAST_OPTIONS, **skew_options}):
        joined_df = (
            skew_join(facts_df, facts_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("load", "count")
        )
        assert len(joined_df.collect()) == 1000
        assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_duplicate_rows_evenly(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    events_df = spark.range(90_000, numPartitions=32).select(
        key, lit(1).alias("timestamp")
    )
    lookup_df = spark.range(0, 90_000, 2).select(
        col("id").cast("int").alias("key"), lit(1).alias("found")
    )
    with session_options(
        spark, {**NO_BROADCAST_OPTIONS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(events_df, lookup_df, ["key"], "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)
        assert_rows_equal(joined_df, events_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(
    "name",
    [
        "enriched_events",
        "author_roi",
        "category_roi_rollup",
        "article_lifetime_value",
        "author_revenue_as_of",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_data, name):
    with session_options(spark, NO_BROADCAST_OPTIONS):
        assert_matches_sql(
            ANALYSES[name](spark, awkward_data), awkward_data, load_sql(name)
        )


def test_broadcast_if_small_respects_threshold(spark, small_data):
    tables = Tables(spark, small_data)
    with session_options(spark, NO_BROADCAST_OPTIONS):
        for threshold, expected in ((10**6, True), (10, False)):
            joined_df = tables.client_events().join(
                broadcast_if_small(tables.site_settings(), threshold), "property_name"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        storage.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        storage.get_checkpoint_dir(spark)
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_OPTION", "spark.inkmeter.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.create_scratch_dir(spark, "test")
