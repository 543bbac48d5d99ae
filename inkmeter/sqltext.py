"""Load the reference SQL queries for the analyses, written in DuckDB's dialect for the default settings.

Each ``NAME.sql`` file is an independent implementation of the Spark code next to it, so tests can compare
their results. A ``${other}`` placeholder expands to the query in ``other.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql(template: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)


def load_sql(name: str) -> str:
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))
