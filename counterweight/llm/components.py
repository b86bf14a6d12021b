"""Connected components over a graph of document ids, used to cluster near-duplicates.

Two steps alternate until every component is a star rooted at its smallest id (Kiveris et al.,
2014). First, edges are contracted within each partition, which resolves most small components
immediately. Then every node connects its larger neighbours to its smallest one. Neither step adds
edges, and each iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from counterweight.llm.hot_keys import with_group_aggregates
from counterweight.workspace import frees_scratch, materialize

EDGE_SCHEMA = "node long, other long"
LINKS_AT_ONCE = 500_000


def contract_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into stars with the same connectivity, in bounded memory."""
    buffer, n_edges = [], 0
    for batch in links:
        buffer.append(batch)
        n_edges += batch.shape[1]
        if n_edges >= LINKS_AT_ONCE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


@frees_scratch
def spanning_stars(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``other``."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            np.stack([col.to_numpy() for col in b.columns]) for b in batches
        )

    larger_id = greatest("node", "other")
    smaller_id = least("node", "other")
    links = links.select(larger_id.alias("node"), smaller_id.alias("other")).distinct()
    while True:
        partitioned = links.repartition("node").sortWithinPartitions("node")
        links = materialize(partitioned.mapInArrow(contract, EDGE_SCHEMA))
        symmetric = links.union(links.select("other", "node"))
        degrees = symmetric.groupBy("node").agg(
            count("*").alias("n"), F.min("other").alias("to")
        )
        if (
            degrees.filter((F.col("n") > 1) & (F.col("to") < F.col("node"))).count()
            == 0
        ):
            return links
        min_id = least(F.min("other"), F.min("node")).alias("smallest")
        with_min_id = with_group_aggregates(
            symmetric, ["node"], [min_id], spread_by="other"
        )
        links = (
            with_min_id.filter("other > node")
            .select("other", "smallest")
            .toDF("node", "other")
        )


def with_components(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id in the ``node``'s component, or its own if isolated."""
    joined = df.join(star_edges.toDF("node", "component_id"), "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))
