"""Synthetic test data and readers for the sample tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row tag hash content size node copies digest spans shard score lines _digest".split()

# Null IDs, null and blank texts, a duplicate ID, and a fully duplicated row.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t ", "b"),
    (None, "a text without an id that goes on for a while", "a"),
    (None, None, None),
    (4, "one of two texts that share an id", "b"),
    (4, "the other of them, which is not like it at all", "b"),
    (5, "this whole row comes twice in the table", "a"),
    (5, "this whole row comes twice in the table", "a"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from tuples or plain texts. Plain texts use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row, "a")
        for index, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def table(spark, rows, schema: str):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def brute_force_components(ids: list[int], has_edge) -> dict[int, tuple[int, int]]:
    """Compute each ID's degree and the minimum ID in its connected component by brute force."""
    neighbors = {
        a: [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    }
    component_ids = {}
    for start in sorted(neighbors, key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[start]
                stack += neighbors[node]
    return {ids[a]: (len(neighbors[a]), component_ids[a]) for a in neighbors}
