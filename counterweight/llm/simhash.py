"""Near-duplicate detection using SimHash and covering LSH (Pagh, 2016).

A Hamming radius of r uses 2^(r+1) - 1 hash tables, each keyed on about half of the fingerprint's
bits. Any set of r bits is excluded by at least one mask, so every pair within the radius shares a
bucket in some table and there are no false negatives.

Identical fingerprints are deduplicated before the search. Buckets that are still oversized are not
compared directly but split with new covering masks over the bits in which their members can differ,
which preserves the guarantee. Tasks emit a spanning forest of the edges they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    struct,
)

from counterweight.functions.columns import nested_literal
from counterweight.llm.arrays import enumerate_parts
from counterweight.llm.components import (
    EDGE_SCHEMA,
    contract_edges,
    spanning_stars,
    with_components,
)
from counterweight.llm.hot_keys import broadcast_if_small, with_group_aggregates
from counterweight.llm.texts import text_bytes
from counterweight.workspace import frees_scratch, materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
# Maximum number of fingerprints in a bucket that is compared pairwise.
MAX_BUCKET_SIZE = 512

_BUCKET_KEYS = ["mask", "key"]


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including repeats, as a signed long.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(text_bytes(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while hashes := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks such that any ``radius`` bits outside ``fixed_mask`` are excluded by some mask.

    Masks are signed longs. Each free bit is labelled with a non-zero binary vector of length
    ``radius + 1``, and the mask for vector v keeps the bits whose label has an odd dot product with
    v. The labels of ``radius`` bits cannot span the space, so some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Assign odd-weight labels first: even a few of them give every mask about half of the bits.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = [
        bit
        for bit in [*(1 << i for i in range(63)), -(1 << 63)]
        if not bit & fixed_mask
    ]
    labelled_bits = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    return [
        fixed_mask
        + sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


@frees_scratch
def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    input_df = materialize(
        fingerprints.select(col("doc_id").cast("long"), "fingerprint")
    )
    valid_df = input_df.dropna()
    min_doc_id = F.min("doc_id").alias("other")
    members_df = materialize(
        with_group_aggregates(valid_df, ["fingerprint"], [min_doc_id], "doc_id")
    )
    distinct_df = (
        members_df.filter("doc_id = other").select("fingerprint", "doc_id").distinct()
    )
    duplicate_edges_df = members_df.filter("doc_id <> other").select(
        col("doc_id").alias("node"), "other"
    )
    stars_df = spanning_stars(
        _build_edges(distinct_df, max_distance).union(duplicate_edges_df)
    )
    components_df = with_components(
        input_df.withColumnRenamed("doc_id", "node"), stars_df
    )
    return components_df.withColumnRenamed("node", "doc_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Near-duplicates are grouped into connected components, each identified by its minimum id. Null
    and empty texts have fingerprint 0 and are matched like any other text. Rows with the same id
    belong to the same component. Rows with a null id are never matched and have a null component.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return group_fingerprints(docs.select("doc_id", fingerprint), max_distance)


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep rows whose id is null or the minimum in their component, preserving all columns."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    duplicates_df = broadcast_if_small(
        components_df.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _build_edges(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Build edges that give the same components as all fingerprint pairs within ``radius``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for b in batches
            for pairs in _find_pairs_within_radius(b["members"], radius)
        )

    # A bucket above this size has more free bits than the radius, so every refined mask splits it.
    is_oversized = col("count") > max(MAX_BUCKET_SIZE, 2 ** (radius + 1))
    edges_df, pending_df, masks = (
        None,
        distinct_df.withColumn("mask", lit(0).cast("long")),
        [0],
    )
    while masks:
        refined_masks = nested_literal(
            [covering_masks(radius, mask) for mask in masks], "array<array<long>>"
        )
        mask_index = array_position(
            nested_literal(masks, "array<long>"), col("mask")
        ).cast("int")
        keyed_df = pending_df.withColumn(
            "mask", explode(element_at(refined_masks, mask_index))
        )
        keyed_df = keyed_df.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        collisions_df = materialize(
            keyed_df.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
        )

        buckets = keyed_df.join(
            collisions_df.filter(~is_oversized), _BUCKET_KEYS, "left_semi"
        ).groupBy(*_BUCKET_KEYS)
        members = collect_list(struct("fingerprint", "doc_id")).alias("members")
        new_edges_df = (
            buckets.agg(members).select("members").mapInArrow(find_edges, EDGE_SCHEMA)
        )
        edges_df = new_edges_df if edges_df is None else edges_df.union(new_edges_df)

        masks = [
            row.mask
            for row in collisions_df.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if masks:
            oversized_df = keyed_df.join(
                collisions_df.filter(is_oversized), _BUCKET_KEYS, "left_semi"
            )
            pending_df = materialize(oversized_df.distinct())
    return edges_df


def _find_pairs_within_radius(
    buckets: pa.ListArray, radius: int
) -> Iterator[np.ndarray]:
    """Yield id pairs within ``radius``, comparing bucket members at lag 1, then 2, and so on."""
    fingerprints, doc_ids = (field.to_numpy() for field in buckets.flatten().flatten())
    fingerprints = fingerprints.view(np.uint64)
    positions = enumerate_parts(buckets.value_lengths().to_numpy())[1]
    indices, lag = np.flatnonzero(positions), 1
    while len(indices):
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices - lag])
            <= radius
        ]
        yield doc_ids[[matches, matches - lag]]
        indices = indices[positions[indices] > lag]
        lag = lag + 1
