"""Merge-on-read Parquet tables with append-only upserts, so write cost is proportional to the size of the change.

An update writes only changed rows and tombstones to a new directory. It becomes visible once a commit file in
``_commits`` records the directories of each day partition, so updates are atomic and old data is never listed.
Readers keep the latest row per key. Nothing is deleted here: :func:`superseded` lists what a retention job may expire.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, row_number, struct
from pyspark.sql.types import StructType

from inkmeter import storage
from inkmeter.sinks.partitions import (
    append_without_shuffle,
    read_folders,
    write_partitions,
)

# Compaction threshold: a day partition with more directories than this has its newer ones compacted.
MAX_FOLDERS_PER_DAY = 8

_METADATA_SCHEMA = StructType().add("_version", "integer").add("_removed", "boolean")

# Maps each day partition to its directories and their sizes in bytes, oldest first.
Folders = dict[str, dict[str, int]]


def _find_latest_commit(spark: SparkSession, path: str) -> dict:
    """Find the latest commit by exponential search, which relies on versions being contiguous from 1."""

    def is_missing(version: int) -> bool:
        return not storage.exists(spark, f"{path}/_commits/{version}.json")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    if version == 0:
        return {"version": 0, "mark": None, "days": {}}
    return json.loads(storage.read_text(spark, f"{path}/_commits/{version}.json"))


def _select_folders_to_compact(sizes: dict[str, int]) -> dict[str, int]:
    """Select the two newest directories, then older ones while each is at most twice the total size selected."""
    names, start = list(sizes), len(sizes) - 2
    while start and sizes[names[start - 1]] <= 2 * sum(
        sizes[name] for name in names[start:]
    ):
        start -= 1
    return {name: sizes[name] for name in names[start:]}


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per non-null primary key ``keys``. Without keys, the table is append-only.

    ``day_column`` is a key column holding a date, timestamp or ``YYYY-MM-DD`` string. Rows are partitioned by its
    date, so reads can prune other days. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    day_column: str | None = None

    def mark(self) -> int | str | None:
        """Return the progress marker of the latest commit, such as a batch ID, or ``None`` if there are no commits."""
        return _find_latest_commit(self.spark, self.path)["mark"]

    def read(
        self,
        days: Collection[date] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows for ``days``, or for all days. ``narrow`` filters by key before the shuffle."""
        folders: Folders = _find_latest_commit(self.spark, self.path)["days"]
        if days is not None:
            folders = {day: folders[day] for day in map(str, days) if day in folders}
        return (
            self._newest(folders, narrow)
            .filter(~col("_removed"))
            .select(self.schema.names)
        )

    def update(
        self,
        rows: DataFrame,
        mark: int | str,
        removed: DataFrame | None = None,
        regroup: bool = True,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed``. The two sets of keys must be disjoint.

        Pass ``regroup=False`` to skip the shuffle by day when the input files are roughly time-ordered.
        """
        commit = _find_latest_commit(self.spark, self.path)
        changes = self._live(rows)
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit = self._commit(
            {**commit, "mark": mark}, [changes], replaced={}, regroup=regroup
        )
        days = commit["days"]
        if to_compact := {
            day: _select_folders_to_compact(sizes)
            for day, sizes in days.items()
            if len(sizes) > MAX_FOLDERS_PER_DAY
        }:
            self._commit(commit, [self._newest(to_compact)], replaced=to_compact)

    def restate(
        self,
        existing: DataFrame,
        desired: DataFrame,
        mark: int | str,
        stage: storage.StageFn = storage.scratch_table,
    ) -> None:
        """Diff the given ``existing`` rows against ``desired`` and write only the resulting upserts and deletes."""
        old, new = (
            df.select(*self.keys, struct(self.schema.names))
            for df in (existing, desired)
        )
        joined = old.toDF(*self.keys, "old").join(
            new.toDF(*self.keys, "new"), list(self.keys), "full"
        )
        changes = stage(
            joined.filter(~col("old").eqNullSafe(col("new"))).drop("old"), "differences"
        )
        self.update(
            changes.dropna(subset="new").select("new.*"),
            mark,
            changes.filter(isnull("new")),
        )

    def rewrite_days(
        self,
        days: Collection[date],
        rows: DataFrame | Sequence[DataFrame],
        mark: int | str,
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, superseding their previous directories.

        Multiple DataFrames are written sequentially and committed atomically.
        """
        batches = [rows] if isinstance(rows, DataFrame) else rows
        commit = _find_latest_commit(self.spark, self.path)
        replaced = {day: commit["days"].get(day, {}) for day in map(str, days)}
        self._commit(
            {**commit, "mark": mark},
            [self._live(batch) for batch in batches],
            replaced,
            regroup,
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, lit(False).alias("_removed"))

    def _newest(
        self,
        folders: Folders,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        def read_partitions(needs_dedup: bool) -> DataFrame:
            partitions = [
                sizes
                for sizes in folders.values()
                if needs_dedup == bool(self.keys and len(sizes) > 1)
            ]
            paths = [f"{self.path}/{name}" for sizes in partitions for name in sizes]
            return narrow(
                read_folders(
                    self.spark,
                    paths,
                    StructType([*self.schema.toNullable(), *_METADATA_SCHEMA]),
                )
            )

        if not self.keys or all(len(sizes) == 1 for sizes in folders.values()):
            return read_partitions(needs_dedup=False)
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        deduplicated = (
            read_partitions(needs_dedup=True)
            .withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
        return read_partitions(needs_dedup=False).unionByName(deduplicated)

    def _commit(
        self,
        base_commit: dict,
        batches: Sequence[DataFrame],
        replaced: Folders,
        regroup: bool = True,
    ) -> dict:
        version = base_commit["version"] + 1
        folder = f"version={version}-{uuid.uuid4().hex[:8]}"
        day = col(self.day_column).cast("date") if self.day_column else lit("all")
        for batch in batches:
            versioned = batch.withColumns({"_version": lit(version), "for_day": day})
            if regroup:
                write_partitions(
                    versioned, f"{self.path}/{folder}", ["for_day"], "append"
                )
            else:
                append_without_shuffle(versioned, f"{self.path}/{folder}", ["for_day"])

        days: Folders = {
            day: {
                name: size
                for name, size in sizes.items()
                if name not in replaced.get(day, ())
            }
            for day, sizes in base_commit["days"].items()
        }
        for path in storage.list_paths(self.spark, f"{self.path}/{folder}/for_day=*"):
            day = path.rpartition("=")[2]
            days.setdefault(day, {})[f"{folder}/for_day={day}"] = (
                storage.get_size_bytes(self.spark, path)
            )
        commit = {
            **base_commit,
            "version": version,
            "days": {day: sizes for day, sizes in days.items() if sizes},
        }
        storage.write_text(
            self.spark, f"{self.path}/_commits/{version}.json", json.dumps(commit)
        )
        return commit


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the directories that new readers will never open: compacted, overwritten or orphaned by failed updates."""
    commit = _find_latest_commit(spark, path)
    referenced = {name for sizes in commit["days"].values() for name in sizes}
    all_folders = (
        "/".join(folder.split("/")[-2:])
        for folder in storage.list_paths(spark, f"{path}/version=*/for_day=*")
    )
    candidates = (
        name
        for name in all_folders
        if int(name.removeprefix("version=").partition("-")[0]) <= commit["version"]
    )
    return [f"{path}/{name}" for name in candidates if name not in referenced]
