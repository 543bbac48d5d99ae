"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable, so the
scheduler needs only a histogram of group sizes, which has fewer than ``sqrt(2 * total size)`` entries regardless
of the number of groups. It produces a round-robin schedule, such as "assign groups of size 90, starting at rank 7,
to shards 3, 0, 3, 0 ...". Spark ranks the groups and applies the schedule. The resulting shard loads are identical
to those from scheduling each group individually.
"""

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, pmod, shiftright, xxhash64

from inkmeter.llm.rows import materialize_packed_rows, pack_row
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.operators.ordered import sum_before, with_running_aggregates
from inkmeter.storage import scratch_table

SCHEDULE_SCHEMA = pa.schema(
    [
        ("load", pa.int64()),
        ("first", pa.int64()),
        ("stop", pa.int64()),
        ("takers", pa.list_(pa.int32())),
    ]
)


def schedule_round_robin(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield (size, start rank, exclusive end rank, round-robin shards) from group counts in descending size order."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in size_counts:
        num_assigned = 0
        while num_assigned < count:
            # Shards popped before the least-loaded one is due again keep the same order in every round.
            batch = [heapq.heappop(heap)]
            requeued_entry = (batch[0][0] + size, batch[0][1])
            while (
                heap and len(batch) < count - num_assigned and heap[0] < requeued_entry
            ):
                batch.append(heapq.heappop(heap))
            num_rounds = (count - num_assigned) // len(batch)
            if heap and size:
                num_rounds = min(
                    num_rounds, max((heap[0][0] - batch[-1][0]) // size, 1)
                )
            yield size, num_assigned, num_assigned + num_rounds * len(batch), [
                shard for _, shard in batch
            ]
            num_assigned += num_rounds * len(batch)
            for load, shard in batch:
                heapq.heappush(heap, (load + num_rounds * size, shard))


def _with_row_numbers(
    df: DataFrame, partition_col: str, hash_col: str, output_col: str
) -> DataFrame:
    """Add 0-based row numbers per partition, ordered by a 64-bit hash whose leading bits distribute the work."""
    prefix_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    return with_running_aggregates(
        df,
        [partition_col],
        [hash_col],
        shiftright(hash_col, 64 - prefix_bits),
        **{output_col: sum_before(lit(1))}
    )


def _assign_group_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group`` based on its ``load``."""
    counts = groups.groupBy("load").count().toArrow().sort_by([("load", "descending")])
    schedule = schedule_round_robin(
        zip(counts["load"].to_pylist(), counts["count"].to_pylist()), num_shards
    )
    schedule = pa.Table.from_struct_array(
        pa.array(schedule, pa.struct(SCHEDULE_SCHEMA))
    )
    schedule = broadcast_if_small(
        scratch_table(groups.sparkSession.createDataFrame(schedule), "turns")
    )
    offset = col("rank") - col("first")
    return (
        skew_join(
            _with_row_numbers(groups, "load", "group", "rank"), schedule, ["load"]
        )
        .filter((offset >= 0) & (col("rank") < col("stop")))
        .select(
            "group",
            get("takers", pmod(offset, F.size("takers")).cast("int")).alias("shard"),
        )
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's consecutive 0-based position within its shard.

    Rows with the same ``group``, including null, share a shard. A null or negative ``size`` counts as 0. Groups are
    never split, and shard sizes differ by at most the size of the largest group. Results are deterministic: ties
    are broken by group hash and lowest shard number, and slots are ordered by a hash of the id. Duplicate rows
    and rows with a null id each get their own slot. Empty input returns no rows. All columns of ``df`` are
    shuffled, so drop unneeded columns first.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(
        pack_row(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(group).alias("group"),
        xxhash64(id_column, group).alias("ticket"),
    )
    packed = materialize_packed_rows(packed, "shard-items")
    groups = scratch_table(
        packed.groupBy("group").agg(F.sum("size").alias("load")), "shard-groups"
    )
    assigned = _with_row_numbers(
        skew_join(packed, _assign_group_shards(groups, num_shards), ["group"]),
        "shard",
        "ticket",
        "slot",
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Within a shard, file name order matches slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
