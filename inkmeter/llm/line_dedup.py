"""Deduplicate lines across documents by probing a sharded minimal perfect hash index.

One pass computes the document frequency of every distinct line hash. Duplicate hashes are partitioned into shards,
and each shard's perfect hash indexes three flat arrays: fingerprints, document counts and owners. Documents then
probe these arrays, so line text is never joined or shuffled. The index is broadcast if it fits within the broadcast
limit. Otherwise the 16-byte probes are shuffled to the index shards, with the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from inkmeter.llm.batches import (
    list_array,
    map_column,
    lengths_to_offsets,
    python_values,
    offsets_to_segment_ids,
)
from inkmeter.llm.perfect_hash import PerfectHash
from inkmeter.llm.rows import join_decisions, null_to_empty, row_key, pack_row
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.storage import scratch_table

# A line's 128-bit hash is split in two: ``probe`` selects the slot; ``fingerprint`` selects the shard and verifies hits.
LINES_SCHEMA = "lines array<struct<position: int, probe: long, fingerprint: long>>"
SHARD_SCHEMA = (
    "shard long, documents long, bytes long, bits binary, level_words array<long>,"
    " fingerprints binary, counts binary, owners binary"
)
# Counts are stored as uint16 and saturate at this value.
MAX_COUNT = np.iinfo(np.uint16).max
# Approximate number of probes per stored key that one replica of a full shard serves.
PROBES_PER_KEY = 4


def _build_shard(lines: pa.Table) -> pa.Table:
    probes = lines["probe"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(probes)
    lines = lines.take(np.argsort(perfect_hash.slots(probes)))
    counts = lines["documents"].to_numpy()
    arrays = {
        "bits": perfect_hash.bits,
        "fingerprints": lines["fingerprint"].to_numpy(),
        "counts": counts.clip(max=MAX_COUNT).astype(np.uint16),
        "owners": lines["owner"].to_numpy(),
    }
    metadata = {
        "shard": lines["shard"][0].as_py(),
        "documents": counts.sum(),
        "bytes": sum(values.nbytes for values in arrays.values()),
        "level_words": perfect_hash.level_words,
    }
    return pa.Table.from_pylist(
        [metadata | {name: values.tobytes() for name, values in arrays.items()}]
    )


class IndexShard:
    """An index shard deserialized for lookups."""

    def __init__(self, shard_row: dict):
        self.function = PerfectHash(
            np.frombuffer(shard_row["bits"], "<u8"), shard_row["level_words"]
        )
        self.fingerprints = np.frombuffer(shard_row["fingerprints"], np.int64)
        self.counts = np.frombuffer(shard_row["counts"], np.uint16)
        self.owners = np.frombuffer(shard_row["owners"], np.int64)

    def belongs_elsewhere(self, probes: pa.Table, min_documents: int) -> np.ndarray:
        """Return a mask of lines found in at least ``min_documents`` documents and not owned by the probing ``id``."""
        slots = self.function.slots(probes["probe"].to_numpy().view(np.uint64))
        is_indexed = (slots >= 0) & (
            self.fingerprints[slots] == probes["fingerprint"].to_numpy()
        )
        has_other_owner = (
            pc.not_equal(probes["id"], self.owners[slots]).fill_null(True).to_numpy()
        )
        return is_indexed & (self.counts[slots] >= min_documents) & has_other_owner


@dataclass(frozen=True)
class LineDedup:
    """Keeps each duplicate line only in its owner, the document with the smallest integer id that contains it.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. A key is a duplicate if it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents.

    A null or empty text is one empty line, and texts and lines are never truncated. Rows with the same id count as
    one document, but each gets its own output row. The same applies to rows with a null id, which never own a line.
    Empty input produces no rows, and other columns pass through. ``shard_keys`` and ``broadcast_bytes`` only bound
    memory use. About once per 500 million full shards, two lines collide on the 64-bit probe hash. The job then
    fails and must be rerun with a different ``seed``.
    """

    min_length: int = 10
    min_documents: int = 2
    shard_keys: int = 1 << 18
    broadcast_bytes: int = 64 << 20
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 2 <= self.min_documents <= MAX_COUNT:
            raise ValueError(f"min_documents must lie between 2 and {MAX_COUNT}")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from every row's text, adding or overwriting ``n_lines`` and ``n_dropped``."""
        text = null_to_empty(self.text_column)
        keyed_df = docs.select(
            pack_row(), row_key(self.id_column, text), text.alias("text")
        )
        index, num_shards = self._index(self._probes(keyed_df))
        if (index.agg(F.sum("bytes")).first()[0] or 0) <= self.broadcast_bytes:
            flagged_df = self._probe_in_place(keyed_df, index, num_shards)
        else:
            flagged_df = self._probe_at_shards(keyed_df, index, num_shards)

        lines = col("lines")
        dropped_positions = coalesce("dropped", array())
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped_positions),
            lambda i: lines[i],
        )
        output_row = (
            col("row")
            .withField(self.text_column, array_join(retained_lines, "\n"))
            .withField("n_lines", size(lines).cast("long"))
            .withField("n_dropped", size(dropped_positions).cast("long"))
        )
        return (
            flagged_df.withColumn("lines", split("text", "\n"))
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _hash_lines(self, texts: pa.Array) -> list[pa.Array]:
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
        offsets = lines.offsets.to_numpy()
        eligible_indices = np.flatnonzero(
            pc.utf8_length(keys).to_numpy() >= self.min_length
        )
        encoded_keys = python_values(keys.take(eligible_indices).cast(pa.binary()))
        digests = b"".join(
            [xxhash.xxh3_128_digest(key, self.seed) for key in encoded_keys]
        )
        positions = (
            eligible_indices
            - offsets[offsets_to_segment_ids(offsets)[eligible_indices]]
        ).astype(np.int32)
        fields = [positions, *np.frombuffer(digests, np.int64).reshape(-1, 2).T]
        line_hashes = pa.StructArray.from_arrays(
            fields, ["position", "probe", "fingerprint"]
        )
        return [list_array(np.searchsorted(eligible_indices, offsets), line_hashes)]

    def _probes(self, keyed_df: DataFrame) -> DataFrame:
        hashed_df = map_column(
            keyed_df.select("key", "text"), "text", self._hash_lines, LINES_SCHEMA
        )
        return hashed_df.select(
            "key", col("key.id").cast("long").alias("id"), inline("lines")
        )

    def _index(self, probes: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized index and its shard count.

        Lines that occur in only one document need no slot, because the fingerprint check rejects them.
        """
        line_counts = probes.groupBy("probe", "fingerprint").agg(
            (count_distinct("id") + F.max(isnull("id").cast("int"))).alias("documents"),
            F.min("id").alias("owner"),
        )
        duplicate_lines = scratch_table(
            line_counts.filter(col("documents") > 1), "recurring-lines"
        )
        num_shards = duplicate_lines.count() // self.shard_keys + 1
        sharded_lines = duplicate_lines.withColumn(
            "shard", pmod("fingerprint", lit(num_shards))
        )
        return (
            scratch_table(
                sharded_lines.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA),
                "line-index",
            ),
            num_shards,
        )

    def _probe_in_place(
        self, keyed_df: DataFrame, index: DataFrame, num_shards: int
    ) -> DataFrame:
        """Add the ``dropped`` line positions by broadcasting the index."""
        broadcast_index = keyed_df.sparkSession.sparkContext.broadcast(
            index.toArrow().to_pylist()
        )

        @arrow_udf("array<int>")
        def find_dropped_positions(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            shards_by_id = {
                shard_row["shard"]: IndexShard(shard_row)
                for shard_row in broadcast_index.value
            }
            for ids, texts in batches:
                (lines,) = self._hash_lines(texts)
                offsets = lines.offsets.to_numpy()
                probes = pa.Table.from_struct_array(lines.values).append_column(
                    "id", ids.take(offsets_to_segment_ids(offsets))
                )
                shard_ids = probes["fingerprint"].to_numpy() % num_shards
                is_duplicate = np.zeros(len(probes), bool)
                for shard_id, shard in shards_by_id.items():
                    is_duplicate[shard_ids == shard_id] = shard.belongs_elsewhere(
                        probes.filter(shard_ids == shard_id), self.min_documents
                    )
                yield list_array(
                    lengths_to_offsets(is_duplicate)[offsets],
                    probes["position"].to_numpy()[is_duplicate],
                )

        return keyed_df.withColumn(
            "dropped", find_dropped_positions(col("key.id").cast("long"), "text")
        )

    def _probe_at_shards(
        self, keyed_df: DataFrame, index: DataFrame, num_shards: int
    ) -> DataFrame:
        """Add the ``dropped`` line positions by shuffling probes to the index. Hot shards are replicated to limit skew."""
        probes = self._probes(keyed_df).withColumn(
            "shard", pmod("fingerprint", lit(num_shards))
        )
        probes = scratch_table(probes, "line-probes")
        num_replicas = ceil(count("*") / (PROBES_PER_KEY * self.shard_keys))
        replica_counts = probes.groupBy("shard").agg(num_replicas.alias("replicas"))
        replica_counts = broadcast_if_small(
            scratch_table(
                replica_counts.join(index, "shard", "left_semi"), "shard-demand"
            )
        )
        salt = pmod(xxhash64("key", "position"), col("replicas"))
        salted_probes = skew_join(probes, replica_counts, ["shard"]).select(
            *probes.columns, salt.alias("replica")
        )
        replica_ids = explode(sequence(lit(0), col("replicas") - 1))
        replicated_index = index.join(replica_counts, "shard").select(
            *index.columns, replica_ids.alias("replica")
        )

        def find_duplicates(shard_probes: pa.Table, shard_table: pa.Table) -> pa.Table:
            is_duplicate = IndexShard(shard_table.to_pylist()[0]).belongs_elsewhere(
                shard_probes, self.min_documents
            )
            return shard_probes.select(["key", "position"]).filter(is_duplicate)

        cogrouped = salted_probes.groupBy("shard", "replica").cogroup(
            replicated_index.groupBy("shard", "replica")
        )
        duplicates = cogrouped.applyInArrow(
            find_duplicates, probes.select("key", "position").schema
        )
        return join_decisions(
            keyed_df,
            duplicates.groupBy("key").agg(collect_set("position").alias("dropped")),
            "left",
        )
