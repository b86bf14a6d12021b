"""Partition a corpus's suffixes so that those with a long common prefix share a bucket.

A suffix is bucketed by its *anchor* (minimizer): the short substring with the smallest hash in its
first ``length`` bytes. Suffixes that match in those bytes have the same anchor, regardless of
position. Adjacent suffixes usually do too, so they are shuffled as one *excerpt* of the text, which
keeps the shuffle at a few times the corpus size rather than ``length`` times. Each excerpt has a
*tag* derived from its anchor's hash. If the tag is unique, its suffixes match no other excerpt's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from counterweight.llm.arrays import (
    to_binary_array,
    enumerate_parts,
    flatten_bytes,
    gather_byte_ranges,
    sizes_to_offsets,
    mark_run_starts,
    slice_by_size,
)
from counterweight.llm.suffix_sort import sliding_uint64_view

# Batch sizes: bytes of excerpts that a task builds at once, and bytes of text it hashes at once.
EXCERPT_BYTES_AT_ONCE = 14 << 20
STRIDE_BYTES = 1 << 15
# Number of slots in the hash table that flags frequent substrings.
FREQUENT_SLOTS = 1 << 19
# Tag bit that is set when the anchor occurs more than once within the same excerpt.
_RECURS = 1
_TAG_BITS = 24
# The low bits of an anchor hold its position within the stride.
_POSITION_BITS = np.uint64(16)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Excerpts:
    """Byte ranges of documents, stored as ids, start offsets, sizes and concatenated bytes."""

    doc_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    data: np.ndarray

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> Excerpts:
        """Create one excerpt per whole document from the ``doc_id`` and ``text`` columns."""
        data, offsets = flatten_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        return cls(doc_ids, np.zeros_like(doc_ids), np.diff(offsets), data)

    def parts(
        self, parents: np.ndarray, rel_starts: np.ndarray, sizes: np.ndarray
    ) -> Excerpts:
        """Extract sub-excerpts of the given sizes, with starts relative to their parents."""
        data = gather_byte_ranges(
            self.data, sizes_to_offsets(self.sizes)[parents] + rel_starts, sizes
        )
        return Excerpts(
            self.doc_ids[parents], self.starts[parents] + rel_starts, sizes, data
        )

    def take(self, indices: np.ndarray) -> Excerpts:
        """Return the excerpts at the given indices."""
        data, _ = flatten_bytes(to_binary_array(self.data, self.sizes).take(indices))
        return Excerpts(
            self.doc_ids[indices], self.starts[indices], self.sizes[indices], data
        )

    def with_shared_anchors(self, tags: np.ndarray) -> Excerpts:
        """Filter a complete bucket to the excerpts whose anchor may occur more than once."""
        _, anchor_ids, counts = np.unique(
            tags | _RECURS, return_inverse=True, return_counts=True
        )
        return self.take(
            np.flatnonzero((counts[anchor_ids] > 1) | (tags & _RECURS > 0))
        )

    def slices(self, length: int, size: int) -> Iterator[Excerpts]:
        """Yield chunks of about ``size`` bytes that cover each ``length``-byte substring once."""
        n_substrings = np.maximum(self.sizes - length + 1, 0)
        parents, part_indices = enumerate_parts(-(-n_substrings // size))
        rel_starts = part_indices * size
        sizes = np.minimum(n_substrings[parents] - rel_starts, size) + length - 1
        for rows in slice_by_size(sizes, size):
            yield self.parts(parents[rows], rel_starts[rows], sizes[rows])

    def spans(self) -> np.ndarray:
        """Return a ``(3, n)`` array of document ids, start offsets and end offsets."""
        return np.stack([self.doc_ids, self.starts, self.starts + self.sizes])


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``size``-byte substring. ``size`` must be at least 8."""
    count = max(len(data) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    if count:
        words = sliding_uint64_view(data, "<").copy()
        for offset in [*range(0, size - 8, 8), size - 8]:
            hashes += words[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
    return hashes


def frequent_slot(hashes: np.ndarray) -> np.ndarray:
    """Map substring hashes to slots in the frequent-substring table."""
    return (hashes & np.uint64(FREQUENT_SLOTS - 1)).view(np.int64)


def estimate_expansion_factor(length: int, anchor_size: int) -> float:
    """Estimate the number of excerpt bytes produced per byte of input text."""
    return min(1 + 2 * (length - 1) / (length - anchor_size + 2), length)


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns suffixes to buckets by their first ``length`` bytes.

    A substring flagged in ``frequent`` is used as an anchor only if there is no other candidate.
    This limits skew: suffixes that partly overlap boilerplate are bucketed by the surrounding text.
    """

    length: int
    anchor_size: int
    n_buckets: int
    frequent: np.ndarray

    @property
    def bytes_at_once(self) -> int:
        """The number of input bytes to partition per batch."""
        return int(
            EXCERPT_BYTES_AT_ONCE
            / estimate_expansion_factor(self.length, self.anchor_size)
        )

    def deal(
        self, texts: Excerpts
    ) -> tuple[Excerpts, np.ndarray, np.ndarray, np.ndarray]:
        """Split texts and return the distinct excerpts, their buckets and tags, and duplicate spans.

        Excerpts are deduplicated before the shuffle: only the earliest occurrence is needed, as the
        others are already known to be duplicates.
        """
        parents, rel_starts, sizes, buckets, tags = self._runs(texts)
        excerpts = texts.parts(parents, rel_starts, sizes)
        content_ids = pc.dictionary_encode(
            to_binary_array(excerpts.data, sizes)
        ).indices.to_numpy()
        dup_indices = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
        sort_keys = [
            key[dup_indices] for key in (excerpts.starts, excerpts.doc_ids, content_ids)
        ]
        dup_indices = dup_indices[np.lexsort(sort_keys)]
        is_repeat = ~mark_run_starts(content_ids[dup_indices])
        is_new_position = mark_run_starts(
            excerpts.doc_ids[dup_indices], excerpts.starts[dup_indices]
        )
        dup_spans = excerpts.spans()[
            :, np.sort(dup_indices[is_repeat & is_new_position])
        ]
        unique_indices = np.delete(np.arange(len(sizes)), dup_indices[is_repeat])
        unique_indices = unique_indices[
            np.argsort(buckets[unique_indices], kind="stable")
        ]
        return (
            excerpts.take(unique_indices),
            buckets[unique_indices],
            tags[unique_indices],
            dup_spans,
        )

    def _runs(self, texts: Excerpts) -> tuple[np.ndarray, ...]:
        """Return the parent, relative start, size, bucket and tag of each same-anchor suffix run."""
        run_starts, hashes, recurs = [], [], []
        for stride_start in range(0, len(texts.data) - self.length + 1, STRIDE_BYTES):
            anchors = self._anchors(
                texts.data[stride_start : stride_start + STRIDE_BYTES + self.length - 1]
            )
            anchor_changes = np.flatnonzero(mark_run_starts(anchors))
            hash_changes = np.flatnonzero(
                mark_run_starts(anchors[anchor_changes] >> _POSITION_BITS)
            )
            run_starts.append(anchor_changes[hash_changes] + stride_start)
            hashes.append(anchors[anchor_changes[hash_changes]] >> _POSITION_BITS)
            recurs.append(np.diff(hash_changes, append=len(anchor_changes)) > 1)
        run_starts, hashes, recurs = map(np.concatenate, (run_starts, hashes, recurs))

        offsets = sizes_to_offsets(texts.sizes)
        splits = np.sort(np.concatenate([run_starts, offsets[:-1]]))
        parents = np.searchsorted(offsets, splits, "right") - 1
        start_limits = offsets[parents + 1] - self.length + 1
        n_suffixes = np.maximum(
            np.minimum(np.append(splits[1:], offsets[-1]), start_limits) - splits, 0
        )
        # Periodic text produces long same-anchor runs. Equal-sized parts of them can be deduplicated.
        segments, part_indices = enumerate_parts(-(-n_suffixes // self.length))
        splits = splits[segments] + part_indices * self.length
        parents = parents[segments]
        sizes = (
            np.minimum(n_suffixes[segments] - part_indices * self.length, self.length)
            + self.length
            - 1
        )

        run_indices = np.searchsorted(run_starts, splits, "right") - 1
        mixed_hashes = (hashes[run_indices] * _HASH_MULTIPLIER >> np.uint64(1)).view(
            np.int64
        )
        buckets, tags = np.divmod(mixed_hashes, 1 << _TAG_BITS)
        tags = tags & ~_RECURS | recurs[run_indices]
        return parents, splits - offsets[parents], sizes, buckets % self.n_buckets, tags

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the minimum substring hash in each ``length``-byte window by window doubling."""
        hashes = substring_hashes(data, self.anchor_size)
        min_hashes = self.frequent.take(frequent_slot(hashes)).astype(
            np.uint64
        ) << np.uint64(63)
        min_hashes |= hashes >> (_POSITION_BITS + np.uint64(1)) << _POSITION_BITS
        min_hashes |= np.arange(len(hashes), dtype=np.uint64)
        width = 1
        target_width = self.length - self.anchor_size + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        return min_hashes


class ShuffleCompressor:
    """Compresses text for a shuffle. A corpus dictionary helps short records compress well too."""

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self.compress = zstandard.ZstdCompressor(
            3, zstd_dict, write_dict_id=False
        ).compress
        self.decompress = zstandard.ZstdDecompressor(zstd_dict).decompress
        self._compress_numbers = zstandard.ZstdCompressor(1).compress

    def pack(
        self, excerpts: Excerpts, buckets: np.ndarray, tags: np.ndarray
    ) -> Iterator[dict]:
        """Yield one compressed record per bucket. The excerpts must be sorted by bucket."""
        offsets = sizes_to_offsets(excerpts.sizes)
        metadata = np.stack(
            [excerpts.doc_ids, excerpts.starts, excerpts.sizes, tags], axis=1
        )
        # Split into byte planes: the high bytes of adjacent values are similar and compress well.
        planes = metadata.astype("<i8").view(np.uint8).T.copy()
        bucket_starts = np.flatnonzero(mark_run_starts(buckets)).tolist()
        for start, end in zip(
            bucket_starts, [*bucket_starts[1:], len(buckets)], strict=True
        ):
            data = excerpts.data[offsets[start] : offsets[end]]
            yield {
                "bucket": int(buckets[start]),
                "size": len(data),
                "places": self._compress_numbers(planes[:, start:end].copy()),
                "data": self.compress(data),
            }

    def unpack(self, records: Sequence[dict]) -> tuple[Excerpts, np.ndarray]:
        """Decompress records and return their concatenated excerpts and tags."""
        planes = [
            np.frombuffer(self.decompress(record["places"]), np.uint8)
            for record in records
        ]
        metadata = (
            np.hstack([plane.reshape(32, -1) for plane in planes]).T.copy().view("<i8")
        )
        data = b"".join(self.decompress(record["data"]) for record in records)
        doc_ids, starts, sizes, tags = metadata.T.copy()
        return Excerpts(doc_ids, starts, sizes, np.frombuffer(data, np.uint8)), tags
