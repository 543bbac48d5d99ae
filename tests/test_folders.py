"""Check that a rerun replaces its output without deleting data from earlier runs or other writers."""

import pytest
from pyspark.sql.functions import raise_error

from inkmeter.sinks.documents import write_report_documents
from inkmeter.sinks.folders import replacing_folder, superseded_folders
from inkmeter.sinks.partitions import replace_partitions
from tests.compare import assert_rows_equal

PARTITION_COLUMNS = ["site", "day"]


def make_readings_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS readings(site, day, value)"
    )


def with_failing_column(df):
    return df.withColumn("value", raise_error("stopped by the test").cast("string"))


def test_archives_replaced_partitions_and_preserves_others(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_partitions(
        make_readings_df(
            spark, ("a: 1%", 1, "old"), ("a: 1%", 2, "old"), ("b", 1, "old")
        ),
        path,
        PARTITION_COLUMNS,
    )
    assert superseded_folders(spark, path) == []

    replace_partitions(
        make_readings_df(spark, ("a: 1%", 2, "new"), ("c", 1, "new")),
        path,
        PARTITION_COLUMNS,
    )
    expected = [
        ("old", "a: 1%", 1),
        ("new", "a: 1%", 2),
        ("old", "b", 1),
        ("new", "c", 1),
    ]
    assert_rows_equal(spark.read.parquet(path), expected)
    assert_rows_equal(
        spark.read.parquet(*superseded_folders(spark, path)), [("old", "a: 1%", 2)]
    )
    assert not list(tmp_path.rglob("_draft-*"))


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    df = make_readings_df(spark, ("a", 1, "old"))
    replace_partitions(df, str(tmp_path), PARTITION_COLUMNS)
    with pytest.raises(Exception, match="stopped by the test"):
        replace_partitions(with_failing_column(df), str(tmp_path), PARTITION_COLUMNS)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("old", "a", 1)])


def test_orphaned_staging_dir_is_not_read_as_partition(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/day=1")
    with pytest.raises(InterruptedError), replacing_folder(
        spark, f"{tmp_path}/day=1"
    ) as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        raise InterruptedError
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 1)])


@pytest.mark.parametrize("keep_other_sites", [False, True])
def test_failed_report_run_preserves_previous_documents(
    spark, tmp_path, keep_other_sites
):
    reports_df = make_readings_df(spark, ("a", 1, "old")).withColumnRenamed(
        "site", "property_name"
    )
    write_report_documents(reports_df, f"{tmp_path}/day=1", "value", keep_other_sites)
    with pytest.raises(Exception, match="stopped by the test"):
        write_report_documents(
            with_failing_column(reports_df),
            f"{tmp_path}/day=1",
            "value",
            keep_other_sites,
        )
    assert (tmp_path / "day=1/site=a/report.value").read_text() == "old\n"
