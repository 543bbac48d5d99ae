"""Apply vectorized NumPy and Arrow functions to a column in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20
SLICE_ROWS = 2048
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_SIZE

BatchTransform = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices unless already configured. The JVM and Python both hold copies of a batch."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of up to ``SLICE_SIZE`` bytes or list elements. An oversized value gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right") - 1 - start
        )
        length = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
        yield slice(start, start + length)
        start += length


def map_column(
    df: DataFrame, column: str, transform: BatchTransform, result_ddl: str
) -> DataFrame:
    """Replace ``column`` with the columns ``transform`` computes from it, whose schema is given by ``result_ddl``."""
    set_default_arrow_batch_size(df.sparkSession)
    # Rename columns by position because ``mapInArrow`` cannot handle duplicate names or names with dots or backticks.
    aliased_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    input_col = f"_{df.columns.index(column)}"
    passthrough_schema = aliased_df.drop(input_col).schema
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*passthrough_schema, *result_schema])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, _iter_slices(batch[input_col])):
                yield pa.record_batch(
                    [
                        *chunk.select(passthrough_schema.names).columns,
                        *transform(chunk[input_col]),
                    ],
                    schema.names,
                )

    passthrough_names = [
        name
        for name, alias in zip(df.columns, aliased_df.columns)
        if alias != input_col
    ]
    return aliased_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_names, *result_schema.names
    )


def compute_column(
    values: Column, func: Callable[[pa.Array], np.ndarray], data_type: str
) -> Column:
    """Compute one number per row with an Arrow UDF. Unlike :func:`map_column`, only ``values`` is sent to Python."""

    @arrow_udf(data_type)
    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(batch[row_slice]) for row_slice in _iter_slices(batch)]
            )
        )

    return apply_in_slices(values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes and the offsets into it. Strings must be non-null."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Whitespace-tokenized, dictionary-encoded texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each lowercased word."""
        lowercase_words = python_values(pc.utf8_lower(self.distinct).cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words),
            np.uint64,
            len(lowercase_words),
        )[self.codes]
