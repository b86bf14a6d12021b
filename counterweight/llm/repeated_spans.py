"""Suffix-array deduplication: remove every long substring that occurs earlier in the corpus.

Spark partitions all suffixes of the corpus into buckets (``suffix_buckets``), and tasks build the
suffix array of one bucket at a time using a difference cover (``suffix_sort``). Suffixes that share
a prefix of ``min_length`` bytes are adjacent in that array, and all but the earliest are repeats.

Three techniques limit bucket skew from very common passages: tasks deduplicate identical excerpts
before the shuffle, frequent substrings are skipped as anchors, and buckets that are still oversized
are repartitioned with longer anchors instead of being sorted. None of them changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from counterweight.functions.randomness import DEFAULT_SEED, uniform
from counterweight.llm.arrays import enumerate_parts, sizes_to_offsets, mark_run_starts
from counterweight.llm.suffix_buckets import (
    FREQUENT_SLOTS,
    SuffixPartitioner,
    Excerpts,
    ShuffleCompressor,
    frequent_slot,
    estimate_expansion_factor,
    substring_hashes,
)
from counterweight.llm.suffix_sort import SuffixSorter
from counterweight.llm.texts import select_id_and_bytes
from counterweight.workspace import materialize

# Mean excerpt bytes per bucket, and the maximum that a task sorts at once.
BUCKET_BYTES = 2 << 20
MAX_BUCKET_BYTES = 6 << 20
BUCKETS_PER_TASK = 64
INITIAL_ANCHOR_SIZE = 24
MAX_LENGTH = 1000
# Sample size for tuning compression and bucket balance, and the minimum number of occurrences in
# that sample for a substring to count as frequent.
PROFILE_BYTES = 4 << 20
FREQUENT_COUNT = 8
DOCUMENTS_PER_BATCH = 512

# Each row is either a payload of excerpts to be sorted or a detected repeated span.
_WORK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "size": pa.int64(),
        "places": pa.binary(),
        "data": pa.binary(),
    }
    | {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _CorpusProfile:
    """Tuning data derived from a corpus sample. Affects performance only, never the result."""

    dictionary: bytes
    frequent: np.ndarray


def remove_repeated_spans(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input, may overlap and never cross documents.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``, in UTF-8 bytes) and the ``kept`` bytes. A span boundary may split a
    multi-byte character.

    Nothing is removed from null, empty or short texts. Rows with the same id are treated as one
    document: they do not count as repeats of each other and get the same spans. Rows with a null id
    are excluded from the search and keep their full text.
    """
    if not 8 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be from 8 to {MAX_LENGTH}")
    texts = select_id_and_bytes(docs)
    eligible_df = texts.where(
        col("doc_id").isNotNull() & (F.length("text") >= min_length)
    )
    n_bytes = eligible_df.agg(F.sum(F.length("text"))).first()[0] or 0
    profile = _profile_corpus(eligible_df, n_bytes)
    return _apply_span_removal(
        texts,
        _find_repeated_spans(eligible_df, n_bytes, min_length, profile),
        profile.dictionary,
    )


def _profile_corpus(texts: DataFrame, n_bytes: int) -> _CorpusProfile:
    def profile_sample(batches: Batches) -> Batches:
        sample = bytearray()
        for batch in batches:
            sample += (
                Excerpts.of_documents(batch)
                .data[: PROFILE_BYTES - len(sample)]
                .tobytes()
            )
        hashes = np.sort(
            substring_hashes(np.frombuffer(sample, np.uint8), INITIAL_ANCHOR_SIZE)
        )
        shifted = hashes[FREQUENT_COUNT - 1 :]
        is_frequent = np.zeros(FREQUENT_SLOTS, bool)
        is_frequent[frequent_slot(shifted[shifted == hashes[: len(shifted)]])] = True
        dictionary = b""
        with suppress(
            zstandard.ZstdError
        ):  # The sample may be too small to train a dictionary.
            chunks = [bytes(sample[i : i + 4096]) for i in range(0, len(sample), 4096)]
            dictionary = zstandard.train_dictionary(
                1 << 16, chunks, k=256, d=8
            ).as_bytes()
        yield pa.record_batch(
            {"dictionary": [dictionary], "frequent": [is_frequent.tobytes()]}
        )

    is_sampled = uniform("profile", DEFAULT_SEED, "doc_id") * n_bytes < PROFILE_BYTES
    sample_df = texts.where(is_sampled).repartition(1)
    profile_rows = sample_df.mapInArrow(
        profile_sample, "dictionary binary, frequent binary"
    ).collect()
    dictionary, frequent_flags = (
        profile_rows[0] if profile_rows else (b"", bytes(FREQUENT_SLOTS))
    )
    return _CorpusProfile(bytes(dictionary), np.frombuffer(frequent_flags, bool))


def _find_repeated_spans(
    texts: DataFrame, n_bytes: int, length: int, profile: _CorpusProfile
) -> DataFrame:
    """Return repeated spans as ``doc_id``, ``start`` and ``end``. Spans may overlap."""

    def read_documents(batches: Batches) -> Iterator[Excerpts]:
        return map(Excerpts.of_documents, batches)

    def read_payloads(batches: Batches) -> Iterator[Excerpts]:
        rows = (row for batch in batches for row in batch.to_pylist())
        compressor = ShuffleCompressor(profile.dictionary)
        return (
            compressor.unpack(payloads)[0]
            for payloads in _batch_payloads(rows, BUCKET_BYTES)
        )

    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    spans_df = None
    pending_df = texts
    read = read_documents
    anchor_size = INITIAL_ANCHOR_SIZE
    while spans_df is None or n_bytes:
        anchor_size = min(anchor_size, length)
        n_buckets = max(
            math.ceil(
                n_bytes * estimate_expansion_factor(length, anchor_size) / BUCKET_BYTES
            ),
            1,
        )
        n_tasks = max(
            min(n_buckets, shuffle_partitions), math.ceil(n_buckets / BUCKETS_PER_TASK)
        )
        partitioner = SuffixPartitioner(
            length, anchor_size, n_buckets, profile.frequent
        )
        result_df = materialize(
            _deal_and_sort(pending_df, read, partitioner, profile.dictionary, n_tasks)
        )
        new_spans_df = result_df.where(col("size").isNull()).select(
            "doc_id", "start", "end"
        )
        spans_df = (
            new_spans_df if spans_df is None else spans_df.unionByName(new_spans_df)
        )
        pending_df = result_df.where(col("size").isNotNull())
        read = read_payloads
        n_bytes = pending_df.agg(F.sum("size")).first()[0]
        anchor_size = 2 * anchor_size
    return spans_df


def _deal_and_sort(
    rows: DataFrame,
    read: Callable[[Batches], Iterator[Excerpts]],
    dealer: SuffixPartitioner,
    dictionary: bytes,
    n_tasks: int,
) -> DataFrame:
    """Shuffle and sort suffixes once, returning repeated spans and oversized buckets' payloads."""

    def partition_suffixes(batches: Batches) -> Batches:
        compressor = ShuffleCompressor(dictionary)
        for excerpts in read(batches):
            for chunk in excerpts.slices(dealer.length, dealer.bytes_at_once):
                *bucketed, repeated_spans = dealer.deal(chunk)
                yield pa.RecordBatch.from_pylist(
                    list(compressor.pack(*bucketed)), _WORK_SCHEMA
                )
                yield _spans_to_batch(repeated_spans)

    def sort_buckets(batches: Batches) -> Batches:
        compressor = ShuffleCompressor(dictionary)
        # Span rows have a null bucket, so they sort first. Pass them through unchanged.
        for batch in batches:
            n_spans = batch["bucket"].null_count
            yield batch.slice(0, n_spans)
            if n_spans < len(batch):
                break
        else:
            return
        payloads = (
            row for b in chain([batch[n_spans:]], batches) for row in b.to_pylist()
        )
        for _, bucket in groupby(payloads, itemgetter("bucket")):
            payload_batches = _batch_payloads(bucket, MAX_BUCKET_BYTES)
            first = next(payload_batches)
            second = next(payload_batches, None)
            if second is None:
                excerpts, tags = compressor.unpack(first)
                yield _spans_to_batch(
                    _find_repeats_in_excerpts(
                        excerpts.with_shared_anchors(tags), dealer.length
                    )
                )
            else:
                for payload_batch in chain([first, second], payload_batches):
                    yield pa.RecordBatch.from_pylist(payload_batch, _WORK_SCHEMA)

    schema = from_arrow_schema(_WORK_SCHEMA)
    partition_id = pmod(
        coalesce("bucket", xxhash64("doc_id", "start")), lit(n_tasks)
    ).cast("int")
    partitioned_df = rows.mapInArrow(partition_suffixes, schema).repartitionById(
        n_tasks, partition_id
    )
    return partitioned_df.sortWithinPartitions(asc_nulls_first("bucket")).mapInArrow(
        sort_buckets, schema
    )


def _batch_payloads(payloads: Iterable[dict], max_bytes: int) -> Iterator[list[dict]]:
    """Group consecutive payloads into batches of at most ``max_bytes`` uncompressed bytes.

    A payload that exceeds the limit gets its own batch.
    """
    batch, batch_bytes = [], 0
    for payload in payloads:
        if batch and batch_bytes + payload["size"] > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(payload)
        batch_bytes += payload["size"]
    if batch:
        yield batch


def _find_repeats_in_excerpts(excerpts: Excerpts, length: int) -> np.ndarray:
    """Return spans of substrings with an earlier occurrence among their suffix array neighbours."""
    offsets = sizes_to_offsets(excerpts.sizes)
    excerpt_ids, local_offsets = enumerate_parts(excerpts.sizes - length + 1)
    byte_to_excerpt = np.repeat(
        np.arange(len(excerpts.sizes), dtype=np.int32), excerpts.sizes
    )
    doc_ranks = np.unique(excerpts.doc_ids, return_inverse=True)[1]
    # Adding a position in the bucket gives a key that sorts suffixes by document and offset.
    sort_key_bases = (doc_ranks << 32) + excerpts.starts - offsets[:-1]

    is_repeated = np.zeros(len(excerpts.data) + 1, bool)
    suffixes = offsets[excerpt_ids] + local_offsets
    for starts, matches_previous in SuffixSorter(excerpts.data).sorted_blocks(
        suffixes, length
    ):
        has_match = matches_previous | np.append(matches_previous[1:], False)
        starts = starts[has_match]
        is_run_start = ~matches_previous[has_match]
        sort_keys = sort_key_bases[byte_to_excerpt[starts]] + starts
        min_keys = np.minimum.reduceat(sort_keys, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        is_repeated[starts[sort_keys > min_keys]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    excerpt_ids = byte_to_excerpt[run_starts]
    shifts = excerpts.starts[excerpt_ids] - offsets[excerpt_ids]
    return np.stack(
        [
            excerpts.doc_ids[excerpt_ids],
            run_starts + shifts,
            run_ends + shifts + length - 1,
        ]
    )


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    """Convert spans to a record batch, merging each span that continues the previous one."""
    doc_ids, starts, ends = spans
    is_run_start = mark_run_starts(doc_ids)
    is_run_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    run_starts = np.flatnonzero(is_run_start)
    columns = [pa.nulls(len(run_starts), dtype) for dtype in _WORK_SCHEMA.types[:-3]]
    columns += [
        doc_ids[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    ]
    return pa.record_batch(columns, _WORK_SCHEMA)


def _apply_span_removal(
    texts: DataFrame, spans_df: DataFrame, dictionary: bytes
) -> DataFrame:
    """Compress each text, join it to its repeated spans, and remove those spans."""

    def compress_texts(batches: Batches) -> Batches:
        compressor = ShuffleCompressor(dictionary)
        for batch in batches:
            compressed = (
                compressor.compress(text.as_buffer()) for text in batch["text"]
            )
            yield batch.set_column(
                1, "text", pa.array(compressed, pa.binary(), size=len(batch))
            )

    def remove_spans(batches: Batches) -> Batches:
        compressor = ShuffleCompressor(dictionary)
        for batch in batches:
            for offset in range(0, len(batch), DOCUMENTS_PER_BATCH):
                rows = batch.slice(offset, DOCUMENTS_PER_BATCH).to_pylist()
                results = [
                    {"doc_id": row["doc_id"]}
                    | _strip_spans(
                        compressor.decompress(row["text"]), row["spans"] or []
                    )
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    # Texts are always under 2 GiB, so a span's start and end fit in a single long.
    encoded_span = shiftleft("start", 32) + col("end")
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        collect_set(encoded_span).alias("spans")
    )
    compressed_df = texts.mapInArrow(compress_texts, "doc_id long, text binary")
    return compressed_df.join(doc_spans_df, "doc_id", "left").mapInArrow(
        remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _strip_spans(text: bytes, spans: list[int]) -> dict:
    merged_spans, segments, cursor = [], [], 0
    for span in sorted(spans):
        start, end = divmod(span, 1 << 32)
        if start >= len(text):
            break
        if start > cursor or not merged_spans:
            segments.append(text[cursor:start])
            merged_spans.append({"start": start})
        merged_spans[-1]["end"] = cursor = max(cursor, min(end, len(text)))
    return {
        "n_bytes": len(text),
        "spans": merged_spans,
        "kept": b"".join([*segments, text[cursor:]]),
    }
