"""Mix sources to target weights by balanced sampling: the cube method of Deville and Tillé (2004).

If a source's target is 2.3 times its size, each document is sampled twice, and a third time with probability 0.3.
Independent draws would miss the target due to sampling variance. The flight phase instead runs a random walk on
the inclusion probabilities within the null space of two constraints, the source's token and document totals,
until nearly all are 0 or 1. It runs on hash-partitioned blocks, whose few undecided documents are merged for the
next round (Chauvet, 2009), so no task has to load a whole source. A small landing phase per source decides the rest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from inkmeter.llm.rows import join_decisions, null_to_empty, row_key, pack_row
from inkmeter.operators.joins import broadcast_if_small, skew_join
from inkmeter.storage import scratch_table

# The flight phase leaves at most this many undecided documents, few enough to enumerate all outcomes.
MAX_LANDING_UNITS = 12
PROBABILITY_TOLERANCE = 1e-9
# The landing phase penalises a size error of this fraction of the median document as much as a count error of one.
SIZE_TOLERANCE = 0.02


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but a few ``probs`` to 0 or 1, preserving their expectations and ``probs @ balancing_vars``.

    For three units under two constraints, the cross product of the constraint rows lies in the null space. Each
    iteration moves all triples along that direction, forwards or backwards, until one unit of each reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > MAX_LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        doc_counts = balancing_vars[triples, 0]
        sizes = balancing_vars[triples, 1]
        direction = np.cross(doc_counts, sizes)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.rint(updated)) < PROBABILITY_TOLERANCE,
            np.rint(updated),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the remaining units by sampling an outcome by likelihood, penalised by its deviation from the totals."""
    probs, undecided = probs.copy(), _undecided_indices(probs)
    if len(undecided):
        current, (doc_counts, sizes) = probs[undecided], balancing_vars[undecided].T
        outcomes = (
            np.arange(1 << len(current))[:, None] >> np.arange(len(current))
        ) & 1
        log_likelihood = outcomes @ np.log(current) + (1 - outcomes) @ np.log1p(
            -current
        )
        tolerance = max(SIZE_TOLERANCE * np.median(sizes), 0.1)
        penalty = ((outcomes - current) @ doc_counts) ** 2 + (
            (outcomes - current) @ sizes / tolerance
        ) ** 2
        probs[undecided] = outcomes[
            np.argmax(log_likelihood - penalty + rng.gumbel(size=len(outcomes)))
        ]
    return probs


@dataclass(frozen=True)
class SourceMix:
    """Samples each document an integer number of times, so that source sizes are proportional to their weights.

    The output is ``scale`` times the size of the corpus. No document is sampled more than ``max_repeats`` times;
    a small source's shortfall is redistributed to the others by weight. Sizes are word counts, unless
    ``size_column`` provides other counts, such as tokens. ``weights`` has the source column and a ``weight``.

    The result is deterministic regardless of row order or partitioning. A null source is treated as its own
    source. Null text has size 0, and sources with size 0 or without a positive weight are not sampled.
    A source misses its target only when a few very long documents make a closer total impossible. Duplicate rows
    (same id, source and text) all count and share one sampling decision. Ids may be null. Empty input returns no rows.
    """

    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_rows: int = 4096
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    size_column: str | None = None

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's id, source, ``size``, ``source_size``, ``target`` and number of sampled ``copies``."""
        return (
            self._decide(docs, weights)
            .withColumn("repeat", explode(sequence(lit(1), "rows")))
            .select("key.id", "source.name", "size", "source_size", "target", "copies")
            .toDF(
                self.id_column,
                self.source_column,
                "size",
                "source_size",
                "target",
                "copies",
            )
        )

    def apply(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, repeated once per copy."""
        sampled_keys = (
            self._decide(docs, weights)
            .filter(col("copies") > 0)
            .select("key", "copies")
        )
        sampled_rows = join_decisions(
            docs.select(pack_row(), self._key()), sampled_keys
        )
        return sampled_rows.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        ).select("row.*")

    def _key(self) -> Column:
        return row_key(
            self.id_column, self.source_column, self.size_column or self.text_column
        )

    def _source(self) -> Column:
        """Wrap the source in a struct to make it a null-safe join key."""
        return struct(col(self.source_column).cast("string").alias("name")).alias(
            "source"
        )

    def _targets(self, units: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute target sizes by water-filling: raise the size per unit weight until capped sources fill the mix."""
        weights = weights.groupBy(self._source()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = units.groupBy("source").agg(
            F.sum(col("size") * col("rows")).alias("source_size"),
            count("*").alias("units"),
        )
        sources = scratch_table(sources.join(weights, "source", "left"), "sources")
        weight = greatest("weight", lit(0.0))
        cap = col("source_size") * self.max_repeats
        level = 0.0
        while True:
            is_capped = cap <= weight * level
            remaining_size = F.sum("source_size") * self.scale - F.sum(
                when(is_capped, cap).otherwise(0)
            )
            next_level = sources.agg(
                try_divide(remaining_size, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level:
                return sources.withColumn(
                    "target", least(cap.cast("double"), weight * level)
                )
            level = next_level

    def _decide(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        size = (
            zeroifnull(self.size_column).cast("long")
            if self.size_column
            else count_words(self.text_column)
        )
        doc_sizes = docs.select(self._key(), self._source(), size.alias("size"))
        units = scratch_table(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")),
            "mix-units",
        )
        sources = self._targets(units, weights).withColumn(
            "blocks", ceil(col("units") / self.block_rows)
        )
        rate = zeroifnull(try_divide("target", "source_size"))
        pending = skew_join(units, broadcast_if_small(sources), ["source"]).select(
            *units.columns,
            "source_size",
            "target",
            floor(rate).alias("certain"),
            (rate - floor(rate)).alias("chance"),
            xxhash64("key", lit(self.seed)).alias("ticket"),
            "blocks",
        )
        max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
        return self._settle(pending, max_blocks).withColumn(
            "copies", col("certain") + col("chance").cast("long")
        )

    def _settle(self, pending: DataFrame, max_blocks: int) -> DataFrame:
        """Run the flight phase per block, then merge the undecided units into fewer blocks and recurse.

        The landing phase runs once a source is down to a single block.
        """
        results = (
            pending.withColumn("block", pmod("ticket", "blocks"))
            .groupBy("source", "block")
            .applyInArrow(_run_block_flight_phase, pending.schema)
        )
        if max_blocks == 1:
            return results
        results = scratch_table(results, "flights")
        is_decided = col("chance").isin(0.0, 1.0)
        fan_in = max(self.block_rows // MAX_LANDING_UNITS, 2)
        undecided = results.filter(~is_decided).withColumn(
            "blocks", ceil(col("blocks") / fan_in)
        )
        return results.filter(is_decided).unionByName(
            self._settle(undecided, -(-max_blocks // fan_in))
        )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    """Run the flight phase on one block, followed by the landing phase if it is the source's only block.

    The RNG is seeded from the block's own rows, so task retries are deterministic.
    """
    block = block.drop_columns("block").sort_by("ticket")
    num_blocks = block["blocks"][0].as_py()
    row_counts = block["rows"].to_numpy()
    rng = np.random.default_rng([abs(block["ticket"][0].as_py()), num_blocks])
    balancing_vars = np.column_stack(
        [row_counts, row_counts * block["size"].to_numpy()]
    ).astype(np.float64)
    probs = run_flight_phase(block["chance"].to_numpy(), balancing_vars, rng)
    if num_blocks == 1:
        probs = run_landing_phase(probs, balancing_vars, rng)
    return block.set_column(
        block.schema.get_field_index("chance"),
        block.field("chance"),
        pa.array(np.abs(probs)),
    )
