"""Window computations over groups that may be far too large for one task.

A plain window sends a whole group to one task. Here each group is split into consecutive blocks, windows run
within each block, and only one summary row per block is combined across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    when,
    zeroifnull,
)

from inkmeter.functions.dates import MICROSECOND, epoch_micros
from inkmeter.functions.numbers import log_bucket

SPANS_PER_BLOCK = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows; 0 for the first row."""
    return RunningAggregate(
        F.sum,
        lambda in_block, cross_block: zeroifnull(in_block) + zeroifnull(cross_block),
        value,
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of the preceding rows. For a struct that starts with the sort columns, this is ``lag``."""
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum of the following rows. For a struct that starts with the sort columns, this is ``lead``."""
    return RunningAggregate(F.min, least, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` within each group of non-null ``keys``, sorted ascending by ``order_by``.

    ``block`` must be non-decreasing in that order. It affects only the partitioning, never the result.
    """
    block_keys = [*keys, "_block"]
    # Spark would infer this filter for the summary branch only. Applying it to both lets them reuse one shuffle.
    keys_not_null = reduce(and_, map(isnotnull, block_keys))
    partitioned = (
        rows.withColumn("_block", block).filter(keys_not_null).repartition(*block_keys)
    )
    cross_block_names = {name: f"_far_{name}" for name in measures}
    cross_block_aggs = (
        partitioned.groupBy(*block_keys)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *block_keys,
            *(
                measure.over(col(name), keys, ["_block"]).alias(cross_block_names[name])
                for name, measure in measures.items()
            ),
        )
        .dropna(how="all", subset=list(cross_block_names.values()))
    )
    in_block_cols = {
        name: measure.over(measure.value, block_keys, order_by)
        for name, measure in measures.items()
    }
    combined_cols = [
        measure.combine(col(name), col(cross_block_names[name])).alias(name)
        for name, measure in measures.items()
    ]
    return (
        partitioned.withColumns(in_block_cols)
        .join(cross_block_aggs, block_keys, "left")
        .select(*rows.columns, *combined_cols)
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a greater ``value``. Ties are grouped first."""
    rank_keys = [*keys, "_level"]
    with_sort_key = rows.withColumn("_level", -value)
    value_counts = with_sort_key.groupBy(*rank_keys).count()
    running_counts = with_running_aggregates(
        value_counts,
        keys,
        ["_level"],
        log_bucket(col("_level")),
        above=sum_before(col("count")),
    )
    ranks = running_counts.select(
        *rank_keys, (col("above") + 1).cast("int").alias(output_col)
    )
    return with_sort_key.join(ranks, rank_keys).select(*rows.columns, output_col)


def with_forward_window(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    sums: Mapping[str, Column],
    first_times: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add measures over the group's rows from each row's ``time_col`` to ``span`` later, inclusive.

    ``sums`` are integer expressions to sum. ``first_times`` are conditions, each yielding the earliest timestamp
    at which it holds. Time is split into blocks, and rows within one span of a block's start are replicated to
    the previous block, so every window fits inside one block. Totals are differences of running sums,
    which keeps the cost linear regardless of how many rows a window holds.
    """
    window_width = span // MICROSECOND + 1
    micros = col("_micros")
    block_width = lit(window_width * SPANS_PER_BLOCK).cast("long")
    offset_in_block = pmod(micros, block_width)
    replicated = (
        rows.withColumn("_micros", epoch_micros(time_col))
        .withColumn(
            "_lent",
            explode(
                when(offset_in_block < window_width, lit([0, 1])).otherwise(lit([0]))
            ),
        )
        .withColumn("_block", micros - offset_in_block - col("_lent") * block_width)
    )
    latest_first = Window.partitionBy(*keys, "_block").orderBy(micros.desc())
    from_current = latest_first.rangeBetween(Window.unboundedPreceding, 0)
    after_span = latest_first.rangeBetween(Window.unboundedPreceding, -window_width)

    measure_cols = {
        name: zeroifnull(F.sum(value).over(from_current))
        - zeroifnull(F.sum(value).over(after_span))
        for name, value in sums.items()
    }
    for name, condition in (first_times or {}).items():
        is_in_window = (
            F.min(when(condition, micros)).over(from_current) < micros + window_width
        )
        measure_cols[name] = when(
            is_in_window, F.min(when(condition, col(time_col))).over(from_current)
        )
    return (
        replicated.withColumns(measure_cols)
        .filter(col("_lent") == 0)
        .select(*rows.columns, *measure_cols)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)
