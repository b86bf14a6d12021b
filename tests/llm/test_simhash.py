"""Tests for SimHash fingerprints, mask coverage, and clustering against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from counterweight.llm import components, jobs, simhash
from counterweight.llm.components import spanning_stars
from counterweight.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpus import sorted_rows, prose, connected_components, read_rows, table


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= 4]
    return connected_components(fingerprints, edges)


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_any_four_free_bits_are_excluded_by_some_mask(depth):
    fixed_mask = 0
    for _ in range(depth):
        fixed_mask = covering_masks(4, fixed_mask)[6]
    masks = np.array(covering_masks(4, fixed_mask)).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert (np.bitwise_count(masks) > 64 - len(free_bits)).all()


@pytest.mark.parametrize("max_bucket_size", [simhash.MAX_BUCKET_SIZE, 1])
def test_dense_clusters_and_chains_match_reference(spark, monkeypatch, max_bucket_size):
    monkeypatch.setattr(simhash, "MAX_BUCKET_SIZE", max_bucket_size)
    rng, values = random.Random(0), [-1]
    excluded_bits = [bit for bit in range(63) if not covering_masks(4)[0] >> bit & 1]
    for step in range(200):
        values.append(
            values[-1] ^ sum(1 << i for i in rng.sample(range(63), 4 + step % 9 // 8))
        )
    values += [
        sum(1 << i for i in rng.sample(excluded_bits, 5)) for _ in range(300)
    ] + [7] * 200
    fingerprints = dict(zip(rng.sample(range(5000), len(values)), values, strict=True))
    result_df = group_fingerprints(
        table(spark, fingerprints.items(), "doc_id long, fingerprint long")
    )
    assert dict(
        result_df.select("doc_id", "component_id").collect()
    ) == reference_components(fingerprints)


@pytest.mark.usefixtures("many_ranges")
def test_connected_components_of_chains_and_hubs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 20)
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, n) for n in range(800, 1000)),
        (77, 77),
    ]
    stars = spanning_stars(table(spark, edges * 2, "node long, other long")).collect()
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(stars) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = prose(random.Random(0), 40_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two WORDS"),
        (4, "two\twords"),
        (5, "É\xa0b c d e"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + " more"),
        (7, long_text + " more"),
        (None, long_text),
    ]
    docs_df = table(spark, rows)
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicates(docs_df).collect()
    ]
    groups = zip(rows, [1, 1, 3, 3, 5, 6, 6, 6, None], strict=True)
    expected = [
        (doc_id, reference_simhash(text), group) for (doc_id, text), group in groups
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    expected_df = docs_df.filter("doc_id IN (1, 3, 5, 6) OR doc_id IS NULL")
    assert sorted_rows(drop_near_duplicates(docs_df).collect()) == sorted_rows(
        expected_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_near_duplicate_groups_job_matches_reference(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in read_rows(small_dir)
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in reference_components(fingerprints).items()
    ]
    assert sorted(jobs.near_duplicate_groups(spark, small_dir).collect()) == sorted(
        expected
    )
