"""Test that operators returning full rows preserve passthrough columns, regardless of name or type."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, expr, length, lit

from inkmeter.llm import bpe
from inkmeter.llm.exact_dedup import ExactDedup
from inkmeter.llm.extraction.features import PRIOR_WEIGHTS
from inkmeter.llm.extraction.main_text import extract_main_text
from inkmeter.llm.jaccard_join import JaccardJoin
from inkmeter.llm.line_dedup import LineDedup
from inkmeter.llm.mixing import SourceMix
from inkmeter.llm.pii.detection import mask_personal_data
from inkmeter.llm.quality import QualityModel
from inkmeter.llm.queries import build_cyclic_weights, load_vocabulary
from inkmeter.llm.sharding import assign_shards
from tests.llm.samples import documents, generate_text

# (column name, SQL expression, expected value)
EDGE_CASE_COLUMNS = [
    ("meta.lang", "'en'", "en"),
    ("back`tick", "1.50", Decimal("1.50")),
    ("ROW", "map('a', array(1))", {"a": [1]}),
    ("_0", "NULL", None),
    ("twice", "1", 1),
    ("twice", "2", 2),
]

OPERATORS = {
    "decode": lambda df: bpe.decode(
        df.withColumn("token_ids", array(lit(1))), load_vocabulary()
    ),
    "near copies": lambda df: JaccardJoin().drop_near_copies(df),
    "personal data": mask_personal_data,
    "exact copies": lambda df: ExactDedup().drop_copies(df),
    "exact groups": lambda df: ExactDedup().groups(df),
    "mixing": lambda df: SourceMix().apply(df, build_cyclic_weights(df)),
    "extraction": lambda df: extract_main_text(df, PRIOR_WEIGHTS, html_column="text"),
    "sharding": lambda df: assign_shards(df, 3, length("text"), col("text")),
    "lines": lambda df: LineDedup().apply(df),
    "quality": lambda df: QualityModel.fit(
        df, df.withColumn("quality", lit(1))
    ).keep_good(df),
}


@pytest.fixture(scope="module")
def results(spark):
    docs_df = documents(
        spark,
        [generate_text(1, 30), generate_text(1, 30), generate_text(2, 30)],
        partitions=1,
    )
    docs_df = docs_df.select(
        "*", *(expr(sql).alias(name) for name, sql, _ in EDGE_CASE_COLUMNS)
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda transform: transform(docs_df).collect(), transform)
            for name, transform in OPERATORS.items()
        }


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_edge_case_columns(results, operator):
    expected = [(name, value) for name, _, value in EDGE_CASE_COLUMNS]
    assert (rows := results[operator].result())
    for row in rows:
        assert [
            (name, value)
            for name, value in zip(row.__fields__, row)
            if name in dict(expected)
        ] == expected
