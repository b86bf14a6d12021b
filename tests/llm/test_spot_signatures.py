"""Tests for spot signatures, pruned Jaccard, and clustering against an all-pairs reference."""

import random
from itertools import combinations

import pytest

from counterweight.llm import jobs, spot_matching
from counterweight.llm.spot_matching import find_similar_documents
from counterweight.llm.spot_signatures import (
    SpotSigs,
    serialize_signatures,
    pruned_jaccard,
)
from tests.llm.corpus import sorted_rows, prose, connected_components, read_rows, table


def signature_sets(spark, texts, spot_sigs):
    signatures_df = table(spark, enumerate(texts)).select(spot_sigs.signatures("text"))
    return [set(row[0]) for row in signatures_df.collect()]


def duplicate_clusters(spark, texts, threshold):
    pairs = combinations(enumerate(signature_sets(spark, texts, SpotSigs())), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x == y or len(x & y) / len(x | y) >= threshold
    ]
    return connected_components(range(len(texts)), edges)


def test_signature_combines_anchor_and_following_content_words(spark):
    texts = [
        "the red fox ran past a tall old tree",
        "The RED, (and) fox sat by A tall old wall!",
        "the red fox",
        "a tall old",
        "the tall old",
        "the fox red",
    ]
    full, variant, first, second, *others = signature_sets(
        spark, texts, SpotSigs(chain_length=2)
    )
    assert full == variant == first | second
    assert len(full) == 2
    assert not any(full & other for other in others)


def test_signatures_span_entire_text_without_anchors(spark):
    long_text = prose(random.Random(0), 50_000, ["xo", "yi", "zu", "語"])
    texts = [
        None,
        "",
        "?!",
        "the",
        "word",
        long_text,
        "new start " + long_text,
        long_text[: len(long_text) // 2],
    ]
    null, empty, punctuation, anchor, word, full, shifted, half = signature_sets(
        spark, texts, SpotSigs()
    )
    assert null == empty == punctuation == set()
    assert len(anchor) == len(word) == 1
    assert len(full ^ shifted) < 10
    assert len(full & half) / len(full) == pytest.approx(0.5, abs=0.05)


def test_length_filter_prunes_only_pairs_that_cannot_reach_threshold(spark):
    pairs = [
        ([], []),
        ([], [1]),
        ([1, 2], [2, 3]),
        ([-1, 2], [-1, 2, 3, 4]),
        ([1], [1, 2, 3]),
    ]
    pairs_df = table(spark, pairs, "a array<long>, b array<long>")
    actual = pairs_df.select(
        pruned_jaccard("a", "b", 0.5), serialize_signatures("a")
    ).collect()
    assert [row[0] for row in actual] == [1.0, 0.0, 1 / 3, 0.5, 0.0]
    assert [actual[0][1], actual[3][1]] == ["", "f" * 16 + "0" * 15 + "2"]


def test_clusters_match_reference_near_threshold(spark):
    rng = random.Random(1)
    sentences = [f"the {prose(rng, 5, ['xo', 'yi', 'zu'])}." for _ in range(60)]
    texts = [
        " ".join(rng.sample(sentences[:14], rng.randint(4, 9))) for _ in range(150)
    ]
    texts += [" ".join(rng.sample(sentences[20:], 38)) for _ in range(80)] + [
        None,
        "",
        texts[0],
    ]
    expected = duplicate_clusters(spark, texts, 0.8)
    assert 20 < len(set(expected.values())) < len(texts) - 50
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    actual = (
        find_similar_documents(table(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows([*expected.items(), (0, 0), (None, None)])


def test_shared_passage_alone_does_not_create_candidate_pairs(spark, monkeypatch):
    def make_sentences(prefix, count):
        return " ".join(f"the {prefix}x{i} xo yi zu wo." for i in range(count))

    # Two texts that share 40 sentences match if they have at most 10 unique sentences combined.
    unique_counts = [5, 5, *[7] * 300]
    texts = [
        f"{make_sentences('all', 40)} {make_sentences(i, n)}"
        for i, n in enumerate(unique_counts)
    ]
    original_verified = spot_matching._verified
    compared_pairs = set()

    def spy_verified(candidates_df, *args):
        compared_pairs.update(
            candidates_df.filter("node <> other").select("node", "other").collect()
        )
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(spot_matching, "_verified", spy_verified)
    result_df = find_similar_documents(table(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert result_df.filter("doc_id <> component_id").collect() == [(1, 0)]
    assert compared_pairs == {(1, 0)}


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(table(spark, [])).isEmpty()


def test_spot_signature_groups_job_matches_reference(spark, small_dir):
    rows = sorted(read_rows(small_dir), key=lambda row: row["doc_id"])
    groups = duplicate_clusters(spark, [row["text"] for row in rows], 0.8)
    actual = (
        jobs.spot_signature_groups(spark, small_dir)
        .select("doc_id", "component_id")
        .collect()
    )
    ids = [row["doc_id"] for row in rows]
    assert sorted(actual) == [(ids[n], ids[group]) for n, group in groups.items()]
