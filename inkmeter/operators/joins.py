"""Joins that handle key skew on the left side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from inkmeter.functions.dates import time_bucket
from inkmeter.operators.frequent import find_heavy_hitters
from inkmeter.operators.ordered import max_before, with_running_aggregates
from inkmeter.storage import StageFn, scratch_table

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# A key is hot if it accounts for at least one in this many rows.
HOT_KEY_ONE_IN = 2000

# Salts are hash-partitioned, so several small salt buckets per partition balance better than one large bucket.
SALTS_PER_PARTITION = 4


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame within ``limit_bytes``; a larger one is left to shuffle."""
    return broadcast(df) if _estimate_size_bytes(df) <= limit_bytes else df


def salted_join(
    events: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join skewed raw events to a lookup table, salting the hot keys.

    A lookup under the session's broadcast threshold is left for Spark to broadcast. Otherwise a scan of the
    key columns finds the hot keys. Each is salted in proportion to its frequency, and only the lookup rows for
    those keys are replicated. The hot keys are materialised first, as both sides must see the same list.
    """
    sql_conf = events.sparkSession._jsparkSession.sessionState().conf()
    if _estimate_size_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold():
        return events.join(lookup, list(keys), how)

    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    salts_per_hot_key = ceil(
        col("count")
        / col("total")
        * sql_conf.numShufflePartitions()
        * SALTS_PER_PARTITION
    )
    hot_keys = (
        find_heavy_hitters(events, key_hash, HOT_KEY_ONE_IN)
        .select("item", salts_per_hot_key)
        .toDF("_hot_key", "_salts")
    )
    hot_keys = broadcast_if_small(scratch_table(hot_keys, "hot-keys"))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key_hash == col("_hot_key"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted_events = with_salt(
        events, pmod(xxhash64("timestamp", spark_partition_id()), num_salts)
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_events.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. A lookup that was just grouped by the join keys fails the first
    condition, and a later ``groupBy`` on them fails the second. Adding a hash of the keys to the join keys
    forces dedicated shuffles. A side that turns out to be small is still broadcast.
    """
    if mismatched_keys := [
        key for key in keys if dict(facts.dtypes)[key] != dict(lookup.dtypes)[key]
    ]:
        raise TypeError(
            f"the keys {mismatched_keys} differ in type between the two sides, so their hashes would too"
        )
    key_hash = F.hash(*keys)
    joined = facts.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def distinct_key_hashes(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the distinct 64-bit hashes of ``keys``. Materialise them before use so that Spark knows their size."""
    return df.select(xxhash64(*keys).alias("_digest")).distinct()


def split_by_key_hash(
    df: DataFrame, keys: Sequence[Column | str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, using ``key_hashes`` from :func:`distinct_key_hashes`.

    At eight bytes per key, the hashes can often be broadcast when the keys could not, which avoids shuffling
    ``df``. A hash collision adds all rows of an extra key to the matches, so use this to prefilter an exact step.
    """
    key_hashes = broadcast_if_small(key_hashes)
    join_condition = xxhash64(*keys) == col("_digest")
    return df.join(key_hashes, join_condition, "left_semi"), df.join(
        key_hashes, join_condition, "left_anti"
    )


def make_key_prefilter(
    keys_df: DataFrame, keys: Sequence[Column | str], stage: StageFn = scratch_table
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose keys occur in ``keys_df``. :func:`split_by_key_hash` allows false positives."""
    key_hashes = stage(distinct_key_hashes(keys_df, keys), "wanted-keys")
    return lambda df: split_by_key_hash(df, keys, key_hashes)[0]


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` to each fact, holding the latest change for its key at or before ``time_col``.

    ``order_by`` lists the change timestamp followed by any tiebreakers. The struct holds all non-key columns
    of ``changes`` and is null before the first change. Both sides are unioned into one timeline, which
    avoids joining each fact to every change for its key.
    """
    payload_cols = [
        column for column in changes.columns if column not in (*keys, *order_by)
    ]
    change_events = changes.select(
        *keys,
        col(order_by[0]).alias(time_col),
        struct(*order_by, *payload_cols).alias("_change"),
    )
    timeline = facts.unionByName(change_events, allowMissingColumns=True).withColumn(
        "_is_fact", isnull("_change")
    )
    latest_change = {output_col: max_before(col("_change"))}
    matched = with_running_aggregates(
        timeline, keys, [time_col, "_is_fact"], time_bucket(time_col), **latest_change
    )
    return matched.filter("_is_fact").select(*facts.columns, output_col)
