"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. Inference runs over every byte of every text inside
Spark tasks, without a shuffle. Per-byte language probabilities are mean-pooled over each document's
letter bytes. Texts are split into segments of at most ``SEGMENT_BYTES`` and processed in batches,
so the hidden state resets for each segment and the network's memory use is independent of text
length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    sqrt,
    substring,
    when,
)

from counterweight.functions.columns import nested_literal
from counterweight.functions.randomness import DEFAULT_SEED, uniform
from counterweight.llm import byte_gru
from counterweight.llm.arrays import (
    enumerate_parts,
    flatten_bytes,
    sizes_to_offsets,
    mark_run_starts,
)
from counterweight.llm.byte_gru import PADDING, ByteGru
from counterweight.llm.texts import text_bytes, text_or_empty
from counterweight.workspace import materialize

UNDETERMINED = "und"
SEGMENT_BYTES = 64
SEGMENTS_PER_BATCH = 512
# Maximum length of the training excerpt taken from each sampled document.
EXCERPT_CHARACTERS = 512

_LETTER_PATTERN = r"\p{L}"
_LOWERCASE_TABLE = np.array(list(bytes(range(256)).lower()))
# Pooling includes ASCII letters and all non-ASCII bytes. Other bytes and padding are masked out.
_LETTER_MASK = np.array(
    [b > 127 or chr(b).isalpha() for b in range(256)] + [False], np.float32
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language labels of its output classes."""

    languages: tuple[str, ...]
    network: ByteGru | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 6000,
        units: int = 12,
        steps: int = 400,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Train on ``text`` excerpts and ``lang`` labels from at most ``max_documents`` rows.

        Each language is sampled in proportion to the square root of its row count to reduce class
        imbalance. Rows with no language or no letters are ignored. Training is deterministic for
        the same rows, regardless of partitioning.
        """
        sample = _sample_excerpts(
            docs.select("text", "lang").dropna(subset="lang"), max_documents, seed
        )
        languages = tuple(sorted({row.lang for row in sample}))
        if not languages:
            return cls((), None)

        data, offsets = flatten_bytes(
            pa.array([row.excerpt for row in sample], pa.binary())
        )
        text_indices, starts, ends = _split_into_segments(offsets)
        labels = np.array([languages.index(row.lang) for row in sample])[text_indices]
        symbols = _encode_segments(data, starts, ends)
        train_params = {"units": units, "steps": steps, "seed": seed}
        return cls(
            languages, byte_gru.train(symbols, labels, len(languages), **train_params)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted ``language`` and its probability as ``score``.

        The result also has two maps keyed by language: the pooled ``probabilities``, and
        ``shares``, the fraction of letter bytes assigned to each language, which helps detect
        mixed-language documents. Ties resolve to the language that sorts first. Texts that are null
        or have no letters get ``und``, a score of 0 and null maps, as do all texts if the training
        set was empty.
        """
        network = self.network
        n_languages = len(self.languages)
        languages = nested_literal(self.languages, "array<string>")
        is_valid = text_or_empty("text").rlike(_LETTER_PATTERN) & lit(n_languages > 0)

        @arrow_udf("probabilities array<double>, shares array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            offsets = sizes_to_offsets(np.full(len(texts), n_languages)).astype(
                np.int32
            )
            outputs = _pool_predictions(network, n_languages, texts)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, output.ravel()) for output in outputs
            ]
            return pa.StructArray.from_arrays(list_arrays, ["probabilities", "shares"])

        pooled = docs.select(
            "doc_id", when(is_valid, predict(text_bytes("text"))).alias("pooled")
        )
        score = array_max("pooled.probabilities")
        best_index = array_position("pooled.probabilities", score).cast("int") - 1
        return pooled.select(
            "doc_id",
            coalesce(get(languages, best_index), lit(UNDETERMINED)).alias("language"),
            coalesce(score, lit(0.0)).alias("score"),
            map_from_arrays(languages, "pooled.probabilities").alias("probabilities"),
            map_from_arrays(languages, "pooled.shares").alias("shares"),
        )


def _pool_predictions(
    network: ByteGru | None, n_languages: int, texts: pa.Array
) -> np.ndarray:
    """Compute the mean probability and the share of predicted labels per text and language."""
    totals = np.zeros((2, len(texts), n_languages))
    if network is None:
        return totals
    data, offsets = flatten_bytes(texts)
    text_indices, starts, ends = _split_into_segments(offsets)
    for batch_start in range(0, len(text_indices), SEGMENTS_PER_BATCH):
        batch = slice(batch_start, batch_start + SEGMENTS_PER_BATCH)
        symbols = _encode_segments(data, starts[batch], ends[batch])
        probabilities = network.probabilities(symbols)
        labels = probabilities == probabilities.max(axis=1, keepdims=True)
        letter_mask = _LETTER_MASK.take(symbols)[:, None]
        run_starts = np.flatnonzero(mark_run_starts(text_indices[batch]))
        for total, per_byte in zip(totals, (probabilities, labels), strict=True):
            per_segment = (per_byte * letter_mask).sum(axis=0).T.astype(float)
            total[text_indices[batch][run_starts]] += np.add.reduceat(
                per_segment, run_starts
            )
    return totals / np.maximum(totals.sum(axis=2, keepdims=True), 1e-30)


def _sample_excerpts(
    labelled_docs: DataFrame, max_documents: int, seed: int
) -> list[Row]:
    """Collect a stratified sample of distinct rows with ``lang`` and ``excerpt``.

    Tasks pre-filter the input to roughly the requested sample size.
    """
    weights = materialize(
        labelled_docs.groupBy("lang").agg(sqrt(count("*")).alias("root"))
    )
    (total_weight,) = weights.agg(F.sum("root")).first()
    sample_key = (
        uniform("language sample", seed, "text") * col("root") * (total_weight or 0.0)
    )
    sampled = labelled_docs.join(weights, "lang").filter(
        sample_key < 1.25 * max_documents
    )
    max_offset = greatest(length("text") - EXCERPT_CHARACTERS, lit(0))
    start = (uniform("excerpt", seed, "text") * max_offset).cast("int") + 1
    excerpt = text_bytes(substring("text", start, EXCERPT_CHARACTERS)).alias("excerpt")
    excerpts = sampled.filter(col("text").rlike(_LETTER_PATTERN)).select(
        sample_key.alias("lot"), "lang", excerpt
    )
    return excerpts.distinct().orderBy("lot", "lang").limit(max_documents).collect()


def _split_into_segments(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text evenly, returning each segment's text index, start offset and end offset."""
    sizes = np.diff(offsets)
    n_segments = -(-sizes // SEGMENT_BYTES)
    text_idx, seg_idx = enumerate_parts(n_segments)
    bounds = [
        offsets[text_idx] + sizes[text_idx] * i // n_segments[text_idx]
        for i in (seg_idx, seg_idx + 1)
    ]
    return text_idx, *bounds


def _encode_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends,
        _LOWERCASE_TABLE.take(data.take(positions, mode="clip")),
        PADDING,
    )
