"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from counterweight.llm.arrays import (
    to_binary_array,
    enumerate_parts,
    flatten_bytes,
    slice_by_size,
)
from counterweight.llm.memo import BoundedCache
from counterweight.llm.texts import select_id_and_bytes

WORD_CACHE_SIZE = 500_000
SLICE_BYTES = 8 << 20

# Latin, Greek and Cyrillic letters: none of them merges with a neighbour under normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXTS = [
    " It's  <|endoftext|>A1\tb\nC.\r\v\f Été, ok?!)",
    string.ascii_letters,
    *(f"x{char}" for char in _LETTERS + string.punctuation),
]

# Maps a binary array of texts to a binary array of packed token ids.
Encode = Callable[[pa.Array], pa.Array]


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


def _encode_batch(encode_one: Callable[[bytes], bytes], texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(encode_one, texts.to_numpy(zero_copy_only=False))), pa.large_binary()
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Encode:
    """Build an encoder that encodes each distinct word once.

    Only valid for tokenizers that ignore case and whitespace. Alphabetic words are split from any
    trailing punctuation and passed directly to the tokenizer's model. All other words go through
    the full tokenizer pipeline.
    """
    normalisation_table = {}
    tokenize = tokenizer.model.tokenize
    for letter in _LETTERS:
        normalised = tokenizer.normalizer.normalize_str(letter)
        (first_token, _), *extra_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            f"a{normalised}a"
        )
        if not extra_tokens:
            normalisation_table[ord(letter)] = first_token[1:-1]
    letters = frozenset(map(chr, normalisation_table))
    alpha_pattern = f"^[{''.join(sorted(letters))}]+$"

    def encode_part(part: bytes) -> bytes:
        text = part.decode("utf-8", "replace")
        if not part.isalpha():
            if not letters.issuperset(text):
                return _encode_text(tokenizer, part)
            text = text.translate(normalisation_table)
        return array("I", [token.id for token in tokenize(text)]).tobytes()

    encode_parts = partial(
        _encode_batch, BoundedCache(encode_part, WORD_CACHE_SIZE).__getitem__
    )

    def encode_words(words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_alpha = pc.match_substring_regex(stripped, alpha_pattern)
        data, offsets = flatten_bytes(
            pc.if_else(is_alpha, pc.ascii_lower(words), words)
        )
        prefix_sizes = pc.binary_length(
            pc.if_else(is_alpha, stripped, words)
        ).to_numpy()
        parts = to_binary_array(
            data,
            np.stack([prefix_sizes, np.diff(offsets) - prefix_sizes], axis=1).ravel(),
        )
        return _encode_groups(encode_parts, parts, np.arange(0, len(parts) + 1, 2))

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        return _encode_groups(encode_words, words.values, words.offsets.to_numpy())

    return encode


def _encode_groups(
    encode: Encode, parts: pa.Array, group_offsets: np.ndarray
) -> pa.Array:
    """Encode each distinct part once, then concatenate the token ids within each group."""
    dict_encoded = pc.dictionary_encode(parts)
    token_ids, offsets = flatten_bytes(
        encode(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    return to_binary_array(token_ids, np.diff(offsets[group_offsets]))


def _make_text_encoder(tokenizer: Tokenizer) -> Encode:
    return partial(_encode_batch, partial(_encode_text, tokenizer))


def _select_encoder(tokenizer: Tokenizer) -> Callable[[Tokenizer], Encode]:
    """Select per-word encoding if it matches the tokenizer on probe texts, otherwise per-text."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return _make_text_encoder
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array(
        [*_PROBE_TEXTS, *(f"x{text} {text.upper()}." for text in added_tokens)],
        pa.binary(),
    )
    ids_match = _make_word_encoder(tokenizer)(probes) == _make_text_encoder(tokenizer)(
        probes
    )
    return _make_word_encoder if ids_match else _make_text_encoder


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``max_length``.

    Returns one row per piece with ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length``
    in tokens, and ``ids`` packed as little-endian uint32. Only a document's last piece can be
    shorter than ``max_length``. Null or empty text yields only the EOS token. Every input row is
    tokenized, including duplicates and rows with a null id.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and shipped with the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    make_encoder = _select_encoder(_load_tokenizer(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder(_load_tokenizer(tokenizer_json))
            for rows in slice_by_size(
                np.diff(flatten_bytes(batch["text"])[1]), SLICE_BYTES
            ):
                data, offsets = flatten_bytes(encode(batch["text"][rows]))
                token_ids = np.insert(
                    data.view(np.uint32), offsets[1:] // 4, eos_token_id
                )
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    token_ids,
                    np.diff(offsets) // 4 + 1,
                    max_length,
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_bytes(docs).mapInArrow(tokenize_partition, schema)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = enumerate_parts(-(-doc_lengths // max_length))
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), 4 * lengths
            ).cast(pa.binary()),
        }
    )
