"""Tests for VersionedTable upserts, using a plain dictionary as the reference model."""

import random
from datetime import date
from unittest.mock import Mock

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from inkmeter import storage
from inkmeter.sinks import versions
from inkmeter.sinks.versions import VersionedTable, superseded
from tests.compare import assert_rows_equal
from tests.stored import delete_last_commit, count_latest_version_rows

MONDAY = date(2025, 10, 27)
TUESDAY = date(2025, 10, 28)


def open_table(spark, path) -> VersionedTable:
    return VersionedTable(
        spark,
        str(path),
        StructType.fromDDL("day date, key long, n int"),
        ["day", "key"],
        "day",
    )


def rows(spark, day: date, keys: range, n: int):
    return (
        spark.range(keys.start, keys.stop, 1, 1)
        .select(lit(day), "id", lit(n))
        .toDF("day", "key", "n")
    )


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS_PER_DAY", 3)
    table = open_table(spark, tmp_path)
    rng = random.Random(1)
    table.update(rows(spark, MONDAY, range(20_000), 0), 0)
    base_files, expected = table.read().inputFiles(), {
        (MONDAY, key): 0 for key in range(20_000)
    }
    for step in range(1, 11):
        day, start_key = (MONDAY, TUESDAY)[step % 2], rng.randrange(6)
        upserted_keys, deleted_keys = range(start_key, start_key + 3), range(
            start_key + 3, start_key + 5
        )
        table.update(
            rows(spark, day, upserted_keys, step),
            step,
            removed=rows(spark, day, deleted_keys, 0),
        )
        expected |= {(day, key): step for key in upserted_keys} | {
            (day, key): None for key in deleted_keys
        }
    assert_rows_equal(
        table.read(), [(*key, n) for key, n in expected.items() if n is not None]
    )
    assert table.mark() == 10 and set(base_files) < set(
        table.read([MONDAY]).inputFiles()
    )
    assert len(table.read().inputFiles()) <= 6
    assert all("2025-10-28" in file for file in table.read([TUESDAY]).inputFiles())
    expired_dirs = superseded(spark, str(tmp_path))
    assert expired_dirs and not any(
        path in file for path in expired_dirs for file in table.read().inputFiles()
    )


def test_update_is_visible_only_after_commit_and_does_not_list_old_versions(
    spark, tmp_path, monkeypatch
):
    table = open_table(spark, tmp_path)
    assert table.mark() is None and table.read().isEmpty()
    table.update(rows(spark, MONDAY, range(3), 1), "first")
    table.update(rows(spark, MONDAY, range(3), 2), "stopped")
    delete_last_commit(tmp_path)
    assert table.mark() == "first"

    monkeypatch.setattr(
        storage, "list_paths", list_paths_spy := Mock(wraps=storage.list_paths)
    )
    table.restate(table.read(), rows(spark, MONDAY, range(1, 4), 1), "second")
    assert_rows_equal(table.read(), [(MONDAY, key, 1) for key in (1, 2, 3)])
    assert count_latest_version_rows(tmp_path) == 2
    assert all("/version=2-" in call.args[1] for call in list_paths_spy.call_args_list)
