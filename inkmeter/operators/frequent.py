"""Find the most frequent values in one scan that shuffles only sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 128


def find_heavy_hitters(df: DataFrame, value: Column, one_in: int) -> DataFrame:
    """Return each ``value`` with frequency at least ``1 / one_in`` as ``item``, with its ``count`` and the row ``total``.

    A frequent-items sketch never undercounts, and overcounts by at most ``3.5 * total / sketch_size``. With a size
    of ``10 * one_in``, there are no false negatives, and no false positives below half the frequency threshold. The
    result has at most ``2 * one_in`` rows.
    """
    sketch_size = lit(10 * one_in)
    merged = (
        df.select(
            value.alias("item"),
            (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("item"), sketch_size).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows. A global aggregate would fail on the empty sketch.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    frequent_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    )
    return merged.select(frequent_items, "total").filter(
        col("count") * one_in >= col("total")
    )
