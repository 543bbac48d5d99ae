import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from inkmeter.llm.queries import NUM_SHARDS, shard_layout
from inkmeter.llm.sharding import assign_shards, schedule_round_robin, write_shards
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    with_conflicting_columns,
)


def assign_shards_sequentially(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    heap = [(0, shard) for shard in range(num_shards)]
    assignments = []
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments.append((size, shard))
    return assignments


def assert_contiguous_slots(rows) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 12) | st.integers(0, 500), st.integers(1, 60)),
    st.integers(1, 7),
)
def test_round_robin_schedule_matches_sequential_assignment(size_counts, num_shards):
    schedule = schedule_round_robin(
        sorted(size_counts.items(), reverse=True), num_shards
    )
    assignments = [
        (size, shard_ids[i % len(shard_ids)])
        for size, start, stop, shard_ids in schedule
        for i in range(stop - start)
    ]
    assert assignments == assign_shards_sequentially(
        list(Counter(size_counts).elements()), num_shards
    )


def test_schedule_length_does_not_grow_with_group_count():
    assert (
        len(
            list(
                schedule_round_robin(
                    [(10**13, 1), (10**6, 5), (90, 10**10), (7, 10**10)], 16
                )
            )
        )
        < 60
    )


def test_sample_data_matches_sequential_assignment(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored_rows(medium_data, "documents")
    }
    rows = shard_layout(spark, medium_data).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        [(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows], expected
    )
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        group_sizes[texts[row.doc_id]] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert_rows_equal(
        [(size, *shards_by_text[text]) for text, size in group_sizes.items()],
        assign_shards_sequentially(group_sizes.values(), NUM_SHARDS),
    )
    assert_contiguous_slots(rows)


def test_assigns_and_writes_shards_for_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, "x" * 2_000_000, "a")])
    )
    sharded_df = assign_shards(docs_df, 3, size=length("text"), group=col("text"))
    rows = sharded_df.collect()
    assert (
        sharded_df.columns == [*docs_df.columns, "slot"]
        and len(rows) == len(EDGE_CASE_ROWS) + 1
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert [row.doc_id for row in rows if row.shard == 0] == [6]
    assert_contiguous_slots(rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in rows).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_empty_table(spark):
    assert (
        assign_shards(
            documents(spark, []), 4, size=length("text"), group=col("text")
        ).collect()
        == []
    )
