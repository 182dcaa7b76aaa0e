"""Shared test helpers: small synthetic corpora and brute-force reference implementations."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key found node doc spot words bucket component both numbers before after _salt Key label_ draw".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS if name != "key"]
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    columns = [name for name in CONFLICTING_COLUMNS if name != "key"]
    assert {value for row in df.select(columns).collect() for value in row} == {"mine"}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def meets_jaccard_threshold(left: set, right: set, threshold: str = "0.8") -> bool:
    return bool(left and right) and Fraction(
        len(left & right), len(left | right)
    ) >= Fraction(threshold)


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"é{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return words
