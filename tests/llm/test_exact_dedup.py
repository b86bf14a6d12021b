"""Tests for polynomial fingerprints and exact deduplication."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import exact_dedup, jobs
from counterweight.llm.exact_dedup import (
    MODULUS,
    PolynomialHash,
    drop_exact_copies,
    find_exact_copies,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import sorted_rows, prose, table

LONG_TEXT = prose(random.Random(0), 40_000)

# Input doc_id and text, then the expected keep_id, group size and whether the row is retained.
DEDUP_CASES = [
    (5, "a  b\r\n\tc", 2, 2, False),
    (2, "a b\vc", 2, 2, True),
    (3, "a b c ", 3, 1, True),
    (4, "A b\N{NO-BREAK SPACE}c", 4, 1, True),
    (6, None, 6, 2, True),
    (7, "", 6, 2, False),
    (8, LONG_TEXT, 8, 2, True),
    (9, LONG_TEXT.replace(" ", " \n "), 8, 2, False),
    (10, LONG_TEXT[:-1] + "!", 10, 1, True),
    (11, "twice", 11, 2, True),
    (11, "twice", 11, 2, False),
    (11, "same id", 11, 1, True),
    (None, "twice", None, 1, True),
]


@settings(deadline=None, derandomize=True, database=None)
@given(st.binary(max_size=60), st.binary(max_size=60), st.integers(1, MODULUS - 1))
def test_combined_chunk_hashes_match_full_hash(prefix, suffix, base):
    hasher, expected = PolynomialHash(base, 60), 0
    for byte in prefix + suffix:
        expected = (expected * base + byte) % MODULUS
    assert (
        hasher.shifted(prefix, len(suffix)) + hasher.shifted(suffix, 0)
    ) % MODULUS == expected


def test_handles_whitespace_long_texts_nulls_and_duplicate_ids(spark):
    result_df = find_exact_copies(
        table(spark, [row[:2] for row in DEDUP_CASES]), chunk_bytes=1000
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (r[0], *r[2:]) for r in DEDUP_CASES
    )


def test_dedup_keeps_one_full_row_per_group(spark):
    docs_df = table(spark, [row[:2] for row in DEDUP_CASES])
    expected_df = table(spark, [row[:2] for row in DEDUP_CASES if row[-1]])
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.collect()) == sorted_rows(expected_df.collect())


def test_resolves_fingerprint_collisions(spark, monkeypatch):
    # With base 1, the fingerprint is the sum of the bytes, so all anagrams collide.
    monkeypatch.setattr(exact_dedup, "_bases", lambda: iter([1, 257]))
    rows = enumerate(["xx ab", "xx ba", "xx ab", "xx ba", "other", "other"])
    actual = sorted(find_exact_copies(table(spark, rows), chunk_bytes=2).collect())
    assert [row.keep_id for row in actual] == [0, 1, 0, 1, 4, 4]


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_handles_empty_input(spark, operator):
    assert operator(table(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(jobs.EXACT_DUPLICATES_SQL, medium_dir)
    assert_same_rows(jobs.exact_copies(spark, medium_dir).toArrow(), expected)
