"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counterweight.workspace import small_table

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "_key _rule _salt bucket col component_id count digest epoch fingerprint fold found host ids "
    "keep_id kept key language length licence_id mask node offset other path paths piece pos row "
    "score sequence_id signatures size spans start toxic variant"
).split()

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()


def prose(
    draw: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that clash with internal ones."""
    df = small_table(spark, rows, schema_ddl).coalesce(3)
    extras = [
        lit("extra").alias(name) for name in COLLIDING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extras)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
