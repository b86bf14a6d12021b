"""SpotSigs document fingerprints (Theobald et al., 2008).

Common words serve as anchors because they occur in prose but not in boilerplate such as menus and
adverts. A *spot signature* is an anchor plus the chain of content words that follows it, and a
document's fingerprint is its set of signatures. Documents are compared by the Jaccard similarity of
these sets.

Jaccard similarity is bounded by the ratio of the set sizes. Sets are therefore partitioned by size
and compared only if they are in the same or adjacent partitions and the ratio meets the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_union,
    arrow_udf,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    transform,
    when,
)

from counterweight.llm.texts import split_normalised_words, text_bytes

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHOR_WORDS = frozenset(
    "a an the is are was were be has have had "
    "der die das den dem ein eine ist sind war hat "
    "le la les un une est sont était "
    "el los las una es son era".split()
)
# Conjunctions, prepositions and pronouns in the same languages, skipped when building a chain.
STOPWORDS = frozenset(
    "and as at by for from in it of on or that this to with "
    "als auf für im mit nicht sich und von zu "
    "au avec dans de des du en et pour que qui "
    "con del lo no para por se su y".split()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor with configurable anchor words, stopwords and chain length.

    Fallback anchors ensure that tables and unlisted languages also get signatures: the first word
    is always an anchor, and after ``max_gap`` words without an anchor word, one word in eight is
    selected by hash.
    """

    anchors: frozenset[str] = ANCHOR_WORDS
    skipped: frozenset[str] = STOPWORDS
    chain_length: int = 4
    max_gap: int = 16

    def signatures(self, text: Column | str) -> Column:
        """Return a text's signatures as sorted, distinct 64-bit hashes.

        Case and punctuation are ignored, and chains are truncated at the end of the text. Null
        texts and texts with no words yield an empty set; all others have at least one signature.
        """

        @arrow_udf("array<long>")
        def spot_signatures(texts: pa.Array) -> pa.Array:
            roles = dict.fromkeys(self.skipped, 1) | dict.fromkeys(self.anchors, 2)
            roles = {word.encode(): role for word, role in roles.items()}
            signature_sets = [
                self._of_words(split_normalised_words(value.as_py()), roles)
                for value in texts
            ]
            return pa.array(signature_sets, pa.list_(pa.int64()))

        return spot_signatures(text_bytes(text))

    def _of_words(self, words: list[bytes], roles: dict[bytes, int]) -> np.ndarray:
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
        role_codes = np.frombuffer(
            bytes([roles.get(word, 0) for word in words]), np.uint8
        )
        is_content = role_codes == 0
        is_anchor = role_codes == 2
        positions = np.arange(len(words))
        gaps = positions - np.maximum.accumulate(positions * is_anchor)
        is_chain_start = (
            is_anchor | (positions == 0) | ((gaps > self.max_gap) & (hashes % 8 == 0))
        )

        content_hashes = np.append(
            hashes[is_content], np.zeros(self.chain_length, np.uint64)
        )
        next_content_idx = np.cumsum(is_content)[is_chain_start]
        chain_hashes = hashes[is_chain_start]
        for i in range(self.chain_length):
            chain_hashes = (
                chain_hashes * _HASH_MULTIPLIER + content_hashes[next_content_idx + i]
            )
        return np.unique(chain_hashes.view(np.int64))


def serialize_signatures(signatures: Column | str) -> Column:
    """Serialize signatures to one string, 16 hex digits each, for storage and comparison."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_partition(size: Column, threshold: float) -> Column:
    """Return the length partition for a set of the given size.

    Sets that are two or more partitions apart cannot meet the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / (1e-9 - math.log(threshold)))


def pruned_jaccard(left: Column | str, right: Column | str, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes alone rule out a match.

    Two empty sets are considered equal and have similarity 1.
    """
    sizes = array_size(left), array_size(right)
    min_size = least(*sizes)
    max_size = greatest(*sizes)
    is_nonadjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        > 1
    )
    union_size = array_size(array_union(left, right))
    return (
        when(max_size == 0, 1.0)
        .when(is_nonadjacent | (min_size / max_size < threshold), 0.0)
        .otherwise((min_size + max_size - union_size) / union_size)
    )
