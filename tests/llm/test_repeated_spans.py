"""Tests for suffix arrays and repeated span removal against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import jobs, repeated_spans, suffix_buckets, suffix_sort
from counterweight.llm.repeated_spans import remove_repeated_spans
from counterweight.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import sorted_rows, prose, read_rows, table


def remove_spans_brute_force(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (ngram := data[start : start + min_length]) in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(ngram)
        deduped = bytes(
            byte for byte, is_repeat in zip(data, mask, strict=True) if not is_repeat
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            deduped,
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def run_span_removal(spark, rows, min_length):
    actual = remove_repeated_spans(table(spark, rows), min_length).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from([b"\0", b"ab", b"abc\xff", b"b"]), st.integers(1, 90))
    ),
    copies=st.integers(1, 3),
    length=st.sampled_from([8, 13, 64, 65, 100]),
)
def test_sorted_blocks_concatenate_to_suffix_array(runs, copies, length):
    data = b"".join(pattern * count for pattern, count in runs) * copies
    starts = np.arange(max(len(data) - length + 1, 0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "SUFFIXES_PER_BLOCK", 50)
        blocks = list(
            SuffixSorter(np.frombuffer(data, np.uint8)).sorted_blocks(starts, length)
        )
    expected = sorted(starts.tolist(), key=lambda start: data[start:])
    prefixes = [data[start : start + length] for start in expected]
    assert [start for block, _ in blocks for start in block] == expected
    assert [flag for _, repeat_flags in blocks for flag in repeat_flags] == [
        i > 0 and prefix == prefixes[i - 1] for i, prefix in enumerate(prefixes)
    ]


@pytest.mark.parametrize("length", [100, 20])
def test_handles_overlaps_boundaries_and_edge_case_rows(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 200_000)
    monkeypatch.setattr(suffix_buckets, "EXCERPT_BYTES_AT_ONCE", 300_000)
    rng = random.Random(length)
    passage = "".join(rng.choices("pqrs", k=length))
    long_text = prose(rng, 25_000)
    rows = [
        (5, f"<{passage}>"),
        (-3, passage),
        (7, f"[{passage[1:]}]"),
        (8, passage[:10]),
    ]
    rows += [
        (9, passage[10:]),
        (10, None),
        (11, ""),
        (12, "a" * 70_000),
        (13, "é€" * length),
    ]
    rows += [
        (2**62, long_text[50_000:150_000]),
        (14, long_text),
        *[(15, prose(rng, 99))] * 2,
    ]
    rows += [(20 + n, prose(rng, n) * (2 + 40 // n)) for n in range(1, 40)]
    assert run_span_removal(spark, rows, length) == sorted_rows(
        remove_spans_brute_force(rows, length)
    )


def test_oversized_buckets_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_spans, "MAX_BUCKET_BYTES", 40_000)
    monkeypatch.setattr(repeated_spans, "FREQUENT_COUNT", 10**6)
    calls = []
    original_fn = repeated_spans._deal_and_sort
    monkeypatch.setattr(
        repeated_spans,
        "_deal_and_sort",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    rng = random.Random(0)
    shared_text = prose(rng, 40)[:90]
    rows = [(n, f"{prose(rng, 2)} {shared_text} {prose(rng, 2)}") for n in range(900)]
    rows += [(1000 + n, "=" * (500 - n)) for n in range(450)]
    assert run_span_removal(spark, rows, 100) == sorted_rows(
        remove_spans_brute_force(rows, 100)
    )
    assert len(calls) > 1


def test_handles_null_and_duplicate_doc_ids(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=120))
    rows = [(None, text), (1, text), (2, text), (2, "other"), (3, "short")]
    assert run_span_removal(spark, rows, 100) == sorted_rows(
        [
            (None, 120, [], text.encode()),
            (1, 120, [], text.encode()),
            (2, 120, [(0, 120)], b""),
            (2, 5, [(0, 5)], b""),
            (3, 5, [], b"short"),
        ]
    )


def test_handles_empty_input(spark):
    assert run_span_removal(spark, [], 100) == []


def test_span_report_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir)]
    assert sorted(jobs.repeated_span_report(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in remove_spans_brute_force(rows, 100)
    )
