"""Cluster a corpus by the Jaccard similarity of its documents' spot signatures.

Two sets can meet the threshold only if they are in the same or adjacent length partitions and share
one of their rarest signatures (prefix filtering). A *bucket* holds all sets with such a signature
in two adjacent partitions. Members with too many rarer signatures to match within the bucket are
pruned (the positional filter of Xiao et al., 2008), so texts that merely share a long passage never
become candidate pairs.

Each remaining member is first compared with its bucket's representative, which connects clusters of
near-duplicates in linear time. A second pass compares only members outside a bucket's largest
component against the others, so no edge between components is missed and no component is expanded
into all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    min_by,
    struct,
    when,
    xxhash64,
)

from counterweight.llm.components import spanning_stars, with_components
from counterweight.llm.hot_keys import with_group_aggregates
from counterweight.llm.spot_signatures import SpotSigs, length_partition, pruned_jaccard
from counterweight.operators.lookups import salted_join
from counterweight.workspace import frees_scratch, materialize

_BUCKET_KEYS = ["signature", "partition"]
# Prevents floating-point error from dropping pairs that are exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@frees_scratch
def find_similar_documents(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigs | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures`` and ``component_id`` for every row.

    Pairs with a Jaccard similarity of at least ``threshold`` form connected components, each
    identified by its minimum id. Null texts and texts with no words all match each other. Rows with
    the same id belong to the same component, and rows with a null id have a null component.
    """
    signatures = (spots or SpotSigs()).signatures("text").alias("signatures")
    signatures_df = materialize(
        docs.select(col("doc_id").cast("long").alias("node"), signatures)
    )
    min_node = F.min("node").alias("other")
    exact_matches_df = with_group_aggregates(
        signatures_df.dropna(), ["signatures"], [min_node], "node"
    )
    representative_set = when(col("node") == col("other"), col("signatures"))
    exact_matches_df = materialize(
        exact_matches_df.withColumn("signatures", representative_set)
    )
    sets_df = exact_matches_df.dropna().select("node", "signatures")

    index_df = materialize(_filter_candidates(materialize(_index(sets_df, threshold))))
    stars_df = spanning_stars(
        _verified(index_df, sets_df, threshold).union(
            exact_matches_df.select("node", "other")
        )
    )
    stars_df = spanning_stars(
        stars_df.union(
            _verified(_find_cross_group_pairs(index_df, stars_df), sets_df, threshold)
        )
    )

    sizes_df = signatures_df.select(
        "node", array_size("signatures").alias("n_signatures")
    )
    return with_components(sizes_df, stars_df).withColumnRenamed("node", "doc_id")


def _index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its prefix: enough of its rarest signatures that any match must share one.

    The overlap of two sets is at most the number of signatures from their rarest shared one onward.
    ``reach`` is the size of the largest set for which that overlap still meets the threshold.
    """
    size = col("size")
    postings_df = sets.select(
        "node",
        xxhash64("signatures").alias("variant"),
        array_size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies_df = with_group_aggregates(
        postings_df, ["signature"], [count("*").alias("n_sets")], "node"
    )
    frequency_window = Window.partitionBy("node", "variant").orderBy(
        desc("n_sets"), "signature"
    )
    max_overlap = dense_rank().over(frequency_window)
    max_match_size = (
        floor(max_overlap * (1 + 1 / threshold) + _ROUNDING_TOLERANCE) - size
    )
    shared_df = frequencies_df.filter("n_sets > 1").withColumn("reach", max_match_size)
    prefix_df = shared_df.filter(col("reach") + _ROUNDING_TOLERANCE >= threshold * size)
    base_partition = length_partition(size, threshold)
    partition = explode(array(base_partition, base_partition + 1)).alias("partition")
    return prefix_df.select("node", "size", "reach", "signature", partition)


def _filter_candidates(index: DataFrame) -> DataFrame:
    """Keep members that could match in their bucket, adding its most central member as ``other``.

    In a matching pair, the smaller set's ``reach`` is at least its own size and at least the size
    of the larger set.
    """
    size = col("size")
    max_match_size = col("reach")
    aggregates = [
        F.min(when(max_match_size >= size, size)).alias("smallest"),
        F.max(max_match_size).alias("largest"),
        min_by("node", struct(size - max_match_size, "node")).alias("other"),
    ]
    bounds_df = with_group_aggregates(index, _BUCKET_KEYS, aggregates, "node")
    return bounds_df.filter("reach >= smallest AND size <= largest").drop(
        "smallest", "largest"
    )


def _find_cross_group_pairs(index: DataFrame, stars_df: DataFrame) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    At least one member of each pair is outside the bucket's largest component.
    """
    members_df = materialize(with_components(index.drop("other"), stars_df))
    sizes_df = members_df.groupBy(*_BUCKET_KEYS, "component_id").count()
    largest_component_df = sizes_df.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "component_id")).alias("largest")
    )
    probes_df = (
        salted_join(members_df, largest_component_df, _BUCKET_KEYS, "node")
        .filter("component_id <> largest.component_id")
        .selectExpr(
            *_BUCKET_KEYS,
            "node AS other",
            "struct(component_id, size, reach) AS visitor",
        )
    )
    return salted_join(members_df, materialize(probes_df), _BUCKET_KEYS, "node").filter(
        "component_id <> visitor.component_id AND reach >= visitor.size AND size <= visitor.reach"
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    pairs_df = materialize(
        candidates.filter("node <> other").select(*endpoints).distinct()
    )
    with_node_set_df = salted_join(pairs_df, sets, ["node"], "other")
    with_both_sets_df = salted_join(
        with_node_set_df, sets.toDF("other", "others"), ["other"], "node"
    )
    is_similar = pruned_jaccard("signatures", "others", threshold) >= threshold
    return with_both_sets_df.filter(is_similar).select("node", "other")
