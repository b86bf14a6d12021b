"""Tests that tokenization and packing preserve all tokens with a near-minimal sequence count."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from counterweight.llm import jobs
from counterweight.llm.packing import assemble_sequences, pack_pieces
from counterweight.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_pattern_counts,
    plan_sequences,
)
from counterweight.llm.tokenization import tokenize_into_pieces
from tests.llm.corpus import sorted_rows, prose, read_rows, table

EDGE_CASE_FRAGMENTS = [
    *"aZéßİΣя語😀19'.,!<|>-_ \t\n\v\x1c\x85\xa0\0",
    *[
        "\N{COMBINING ACUTE ACCENT}",
        "'s",
        "'LL",
        "word",
        " ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def tokenizer_file(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def n_sequences(layouts):
    return sum(layout.n_sequences for layout in layouts)


def assert_contiguous(packed_df, capacity):
    sorted_df = packed_df.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_df.groupby("sequence_id").length.cumsum()
    assert (end_offsets == sorted_df.offset + sorted_df.length).all()
    assert end_offsets.max() <= capacity


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 40))) for n in range(3000)
    ]
    rows += [(None, None), (1, prose(rng, 20_000)), rows[7]]
    actual = tokenize_into_pieces(
        table(spark, rows), tokenizer_file(name), max_length=16
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        expected_chunks(rows, tokenizer_file(name), 16)
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    histogram = np.array([0, *counts])
    assigned_counts = np.zeros_like(histogram)
    for layout in plan_sequences(histogram):
        assert sum(length * count for length, count in layout.runs) <= len(counts)
        for length, count in layout.runs:
            assigned_counts[length] += layout.n_sequences * count
    assert assigned_counts.tolist() == histogram.tolist()


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    patterns = enumerate_patterns(histogram)
    assert patterns.T.tolist() == [[4, 3, 3]]
    assert fit_pattern_counts(patterns, histogram) == pytest.approx([600])
    assert n_sequences(plan_sequences(histogram)) == 600
    assert n_sequences(best_fit_decreasing(histogram)) == 700


def test_least_squares_fit_satisfies_optimality_conditions():
    histogram = np.append(
        0, np.random.default_rng(0).integers(1, 500, 30) // np.arange(1, 31) + 1
    )
    patterns = enumerate_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    pattern_matrix = np.stack(
        [np.bincount(pattern, minlength=31)[1:] for pattern in patterns.T]
    )
    gradient = pattern_matrix @ (pattern_counts @ pattern_matrix / histogram[1:] - 1)
    assert pattern_counts.min() >= 0
    assert gradient.min() > -1e-3
    assert np.abs(gradient[pattern_counts > 0]).max() < 1e-3


@pytest.mark.usefixtures("many_ranges")
def test_sequences_contain_each_chunk_at_its_offset(spark):
    rng = random.Random(1)
    rows = [(n, prose(rng, rng.randint(0, 30)) if n % 3 else None) for n in range(300)]
    rows += [*rows[:9], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, rows), tokenizer_file(), 32), 32
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous(packed_df.toPandas(), 32)
    assert sorted_rows(expected_chunks(rows, tokenizer_file(), 32)) == sorted_rows(
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )


def test_handles_extra_columns_empty_input_and_invalid_lengths(spark):
    schema_ddl = "doc_id long, piece int, length long"
    packed_df = pack_pieces(table(spark, [(1, 0, 3), (1, 0, 3)], schema_ddl), 6)
    assert sorted(packed_df.select("sequence_id", "offset", "row").collect()) == [
        (0, 0, "extra"),
        (0, 3, "extra"),
    ]
    assert jobs.build_packing_manifest(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 6"):
        pack_pieces(table(spark, [(1, 0, 0), (2, 0, 7), (3, 0, None)], schema_ddl), 6)


def test_job_packs_documents_with_near_minimal_sequence_count(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir)]
    packed_df = jobs.packed_pieces(spark, medium_dir).toPandas()
    chunks = expected_chunks(rows, tokenizer_file(), 2048)
    expected = [[*chunk[:4], zlib.crc32(chunk[4])] for chunk in chunks]
    assert sorted(packed_df.iloc[:, :5].values.tolist()) == sorted(expected)
    assert_contiguous(packed_df, 2048)
    assert packed_df.sequence_id.nunique() <= 1.01 * packed_df.length.sum() / 2048
