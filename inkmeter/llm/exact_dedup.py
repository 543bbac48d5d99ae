"""Exact deduplication using a 128-bit content hash, verified by comparing the full text.

The first pass shuffles only hashes. Texts whose hash occurs more than once are then compared by grouping on
the text itself. Map-side partial aggregation means each task shuffles a text once, however many duplicates it has.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
    xxhash64,
)

from inkmeter.llm.rows import (
    lower_ascii,
    null_to_empty,
    materialize_packed_rows,
    pack_row,
)
from inkmeter.operators.joins import distinct_key_hashes, skew_join, split_by_key_hash
from inkmeter.storage import scratch_table


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates identical texts, keeping the row with the smallest id (the largest with ``keep_largest``).

    ``fold_case`` ignores ASCII case. Null text is treated as empty, and texts of any length are compared in full.
    A row with a null id is kept only if no duplicate has an id. Repeated rows count as duplicates. Empty input
    gives empty output. Collisions in ``content_hash`` affect performance but never the result.
    """

    fold_case: bool = False
    keep_largest: bool = False
    id_column: str = "doc_id"
    text_column: str = "text"
    content_hash: Callable[[Column], Column] = md5_bytes

    def content(self) -> Column:
        """Return the normalised text used for comparison."""
        text = null_to_empty(self.text_column)
        return lower_ascii(text) if self.fold_case else text

    def _split(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those known to be unique and candidate duplicates."""
        rows = docs.select(
            pack_row(),
            col(self.id_column).alias("id"),
            xxhash64(self.id_column, self.text_column).alias("tag"),
            self.content().alias("content"),
        ).withColumn("hash", self.content_hash(col("content")))
        hashes = scratch_table(rows.select("tag", "hash"), "content-hashes")
        duplicate_hashes = (
            hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        candidate_keys = distinct_key_hashes(
            skew_join(hashes, duplicate_hashes, ["hash"]), ["tag"]
        )
        candidates, unique = split_by_key_hash(
            rows, ["tag"], scratch_table(candidate_keys, "suspects")
        )
        return unique, candidates

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return all rows, adding or replacing the ``keep_id``, ``group_size`` and ``kept`` columns.

        ``kept`` is true when the row's id equals ``keep_id``, so it is also true for repeats of the retained row.
        """
        unique, candidates = self._split(docs)
        agg_func = F.max if self.keep_largest else F.min
        candidates = materialize_packed_rows(candidates, "possible-copies")
        groups = candidates.groupBy("hash", "content").agg(
            agg_func("id").alias("keep_id"), count("*").alias("size")
        )
        joined = skew_join(candidates, groups, ["hash", "content"]).select(
            "row", "id", "keep_id", "size"
        )
        annotated_row = (
            col("row")
            .withField("keep_id", col("keep_id"))
            .withField("group_size", col("size"))
            .withField("kept", col("id").eqNullSafe(col("keep_id")))
        )
        return (
            joined.union(unique.select("row", "id", "id", lit(1)))
            .select(annotated_row.alias("row"))
            .select("row.*")
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per distinct text, preserving all columns."""
        unique, candidates = self._split(docs)
        if self.keep_largest:
            retained_row = max_by("row", struct(isnotnull("id"), "id", "tag"))
        else:
            retained_row = min_by("row", struct(isnull("id"), "id", "tag"))
        deduplicated = candidates.groupBy("hash", "content").agg(
            retained_row.alias("row")
        )
        return unique.select("row.*").union(deduplicated.select("row.*"))
