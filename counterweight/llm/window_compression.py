"""Measure how well zstandard dictionaries compress the windows of a text.

A window is one word. Abuse is often a few words in thousands, and in a wider window the noise
between two dictionaries outweighs the few bytes saved on such a word. Text without spaces is
split into overlapping fixed-size windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import zstandard

from counterweight.llm.memo import BoundedCache
from counterweight.llm.texts import split_normalised_words

MAX_WINDOW_BYTES = 32
WINDOW_CACHE_SIZE = 400_000

# A window is a hit if the toxic dictionary compresses it to at most max_length bytes and saves at
# least min_saving bytes over the ordinary one. Calibration selects a (max_length, min_saving) pair.
MAX_TOXIC_LENGTHS = (3, 4, 5, 6, 7)
MIN_SAVINGS = (2, 4, 6, 9, 12)
THRESHOLDS = tuple(product(MAX_TOXIC_LENGTHS, MIN_SAVINGS))

# Zstandard stores incompressible input raw. This padding ensures the input is always compressible.
_PADDING_BYTES = bytes(16)
# The trainer ends a dictionary at the last new bytes. This sentinel avoids truncating real windows.
_END_MARKER = bytes(range(1, 17))
# Each window gets a one-byte score code: the toxic length in the high nibble and the saving, capped
# at 15, in the low nibble. The lookup table maps each code to the thresholds it meets.
_NON_TOXIC_CODE = 255
_SCORE_CODES = np.arange(256)
_MEETS_THRESHOLDS = np.array(
    [
        (_SCORE_CODES >> 4 <= max_length) & (_SCORE_CODES & 15 >= min_saving)
        for max_length, min_saving in THRESHOLDS
    ]
).T


def extract_windows(text: bytes) -> list[bytes]:
    """Return all windows of a text, in order."""
    words = split_normalised_words(text)
    if max(map(len, words), default=0) <= MAX_WINDOW_BYTES:
        return words
    stride = MAX_WINDOW_BYTES // 2
    return [
        word[start : start + MAX_WINDOW_BYTES]
        for word in words
        for start in range(0, max(len(word) - stride, 1), stride)
    ]


def _expand_to_ngrams(window: bytes) -> bytes:
    """Expand a window into its concatenated, overlapping 4-byte n-grams.

    A match costs zstandard about as much as three literal bytes, so an unexpanded word would barely
    compress better than a similar one. After expansion, each unmatched byte costs several bytes.
    """
    padded = b"  " + window + b"  "
    return b"".join([padded[start : start + 4] for start in range(len(padded) - 3)])


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, including entropy tables, sized to hold all given windows."""
    samples = [*map(_expand_to_ngrams, windows), _END_MARKER]
    size = sum(map(len, samples))
    # Repeat the samples, as the trainer learns from repetition. One segment avoids splitting any.
    zstd_dict = zstandard.train_dictionary(
        2 * size + 1024, samples * 8, k=size, d=6, split_point=1.0
    )
    return zstd_dict.as_bytes()


class _Compressor:
    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        zstd_dict.precompute_compress(
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                6, source_size=64, dict_size=len(dictionary), min_match=6, search_log=7
            )
        )
        self._compress = zstandard.ZstdCompressor(dict_data=zstd_dict).compress
        self._overhead = len(self._compress(_PADDING_BYTES))

    def length(self, data: bytes) -> int:
        return max(len(self._compress(data + _PADDING_BYTES)) - self._overhead, 0)


class HitCounter:
    """Counts windows that compress better with the toxic dictionary than with the ordinary one."""

    def __init__(self, toxic_dictionary: bytes, ordinary_dictionary: bytes) -> None:
        toxic_compressor = _Compressor(toxic_dictionary)
        ordinary_compressor = _Compressor(ordinary_dictionary)

        def score_window(window: bytes) -> int:
            ngrams = _expand_to_ngrams(window)
            toxic_length = toxic_compressor.length(ngrams)
            if toxic_length > MAX_TOXIC_LENGTHS[-1]:
                return _NON_TOXIC_CODE
            return toxic_length << 4 | min(
                max(ordinary_compressor.length(ngrams) - toxic_length, 0), 15
            )

        self._notes = BoundedCache(score_window, WINDOW_CACHE_SIZE)

    def count(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return a text's hit count for each pair in ``THRESHOLDS``, and its window count."""
        codes = bytes(map(self._notes.__getitem__, extract_windows(text)))
        candidate_codes = np.frombuffer(
            codes.translate(None, bytes([_NON_TOXIC_CODE])), np.uint8
        )
        return _MEETS_THRESHOLDS[candidate_codes].sum(axis=0), len(codes)
