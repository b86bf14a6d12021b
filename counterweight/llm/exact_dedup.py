"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A fingerprint is a polynomial hash of a text's bytes modulo a prime. It equals the sum of the chunk
hashes, each shifted by the number of bytes after it, so the chunks of a very large document can be
hashed in separate tasks and summed by Spark.

Matching fingerprints only identify candidate duplicates. Each candidate group is verified by
aggregating the min and max chunk at each offset. Map-side partial aggregation prevents a hot key,
even for a text with a billion duplicates. Groups with a hash collision are fingerprinted again
with a different base.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    sequence,
    struct,
    xxhash64,
)

from counterweight.functions.columns import unique_column_name
from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.llm.arrays import (
    to_binary_array,
    enumerate_parts,
    flatten_bytes,
    slice_by_size,
)
from counterweight.llm.hot_keys import broadcast_if_small, with_group_aggregates
from counterweight.llm.texts import WHITE_SPACE, text_bytes, text_or_empty
from counterweight.workspace import frees_scratch, materialize

MODULUS = 2**61 - 1
CHUNK_BYTES = 1 << 16
SLICE_BYTES = 4 << 20

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")
# Ids may not be unique, so the key includes a hash of the raw text. Identical rows are counted.
_ROW_KEYS = ["doc_id", "variant"]


def normalise_whitespace(text: Column | str) -> Column:
    """Normalise text for comparison by collapsing each run of ASCII whitespace to one space."""
    # Match only runs that change, to avoid replacing the single space after almost every word.
    pattern = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"
    return regexp_replace(text_or_empty(text), pattern, " ")


class PolynomialHash:
    """Fixed-base hasher for byte strings of up to ``max_bytes``, which must be below 2^24."""

    def __init__(self, base: int, max_bytes: int) -> None:
        powers = [1]
        while len(powers) < max_bytes:
            powers.append(powers[-1] * base % MODULUS)
        # Split the powers into 32-bit halves so their dot product with the bytes fits in 64 bits.
        self._halves = np.stack(
            np.divmod(np.array(powers[::-1], np.uint64), np.uint64(1 << 32))
        )
        self._base = base

    def shifted(self, chunk: bytes, bytes_after: int) -> int:
        """Return a chunk's fingerprint term, shifted by the number of bytes that follow it."""
        halves = self._halves[:, self._halves.shape[1] - len(chunk) :]
        high, low = (halves @ np.frombuffer(chunk, np.uint8)).tolist()
        return ((high << 32) + low) * pow(self._base, bytes_after, MODULUS) % MODULUS


@frees_scratch
def find_exact_copies(
    docs: DataFrame, *of_text: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size`` and ``kept`` for every row.

    Rows are grouped by their text after ``normalise_whitespace``; null is treated as empty. Exactly
    one row per group is kept, one with the smallest id, even if that row is repeated. A row with a
    null id forms its own group. Aliased expressions over the text in ``of_text``, such as a digest,
    are appended as columns.
    """
    keyed = docs.select("doc_id", _variant_hash("text").alias("variant"), *of_text)
    counts = keyed.groupBy(*keyed.columns).agg(count("*").alias("n_rows"))
    joined = counts.join(
        _find_duplicate_groups(docs, chunk_bytes).drop("n_rows"), _ROW_KEYS, "left"
    )
    is_kept = (struct(*_ROW_KEYS) == col("keeper")) & (col("row") == 1) | col(
        "doc_id"
    ).isNull()
    return joined.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_kept.alias("kept"),
        *keyed.columns[len(_ROW_KEYS) :],
    )


@frees_scratch
def drop_exact_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Drop the duplicates identified by ``find_exact_copies``, preserving all columns."""

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        cond = (docs["doc_id"] == keys["doc_id"]) & (
            _variant_hash(docs["text"]) == keys["variant"]
        )
        return docs.join(keys, cond, how)

    groups = _find_duplicate_groups(docs, chunk_bytes)
    is_canonical = struct(*_ROW_KEYS) == col("keeper")
    is_repeated = col("n_rows") > 1
    unique_docs = join_docs(
        broadcast_if_small(
            groups.filter(~is_canonical | is_repeated).select(*_ROW_KEYS)
        ),
        "left_anti",
    )
    repeated_keys = groups.filter(is_canonical & is_repeated).select(*_ROW_KEYS)
    if repeated_keys.isEmpty():
        return unique_docs
    hash_col = unique_column_name(docs, "variant")
    repeated_docs = join_docs(repeated_keys, "left_semi").withColumn(
        hash_col, _variant_hash("text")
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def _variant_hash(text: Column | str) -> Column:
    return xxhash64(text_or_empty(text))


def _bases() -> Iterator[int]:
    rng = random.Random(DEFAULT_SEED)
    while True:
        yield rng.randrange(256, MODULUS)


def _find_duplicate_groups(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return each distinct row's count, with its verified group's canonical row key and size."""
    if not 0 < chunk_bytes < 1 << 24:
        raise ValueError("chunk_bytes must be positive and below 16 MiB")
    pending = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        _variant_hash("text").alias("variant"),
        text_bytes("text").alias("text"),
    )
    group_aggs = [
        F.min(struct(*_ROW_KEYS)).alias("keeper"),
        F.sum("n_rows").alias("group_size"),
    ]
    verified, bases = None, _bases()
    while True:
        fingerprints = materialize(
            _compute_fingerprints(pending, next(bases), chunk_bytes)
        )
        grouped = with_group_aggregates(
            fingerprints, ["n_bytes", "fingerprint"], group_aggs, "doc_id"
        )
        candidates = materialize(
            grouped.select("keeper", *_ROW_KEYS, "n_rows", "group_size")
        )
        members = pending.join(candidates.filter("group_size > 1"), _ROW_KEYS).select(
            "keeper", "text"
        )
        collisions = materialize(_find_collision_groups(members, chunk_bytes))
        if collisions.isEmpty():
            return candidates if verified is None else verified.union(candidates)
        newly_verified = candidates.join(collisions, "keeper", "left_anti")
        verified = (
            newly_verified if verified is None else verified.union(newly_verified)
        )
        pending = pending.join(
            candidates.join(collisions, "keeper", "left_semi"), _ROW_KEYS, "left_semi"
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalise and split ``text``, replacing it with ``n_bytes``, ``start`` and ``chunk``."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(flatten_bytes(batch["text"])[1]), SLICE_BYTES
        ):
            texts = batch["text"][row_slice].to_pylist()
            texts = [_SPACES.sub(b" ", text.translate(_TO_SPACE)) for text in texts]
            sizes = np.fromiter(map(len, texts), np.int64)
            row_idx, chunk_idx = enumerate_parts(
                np.maximum(-(-sizes // chunk_bytes), 1)
            )
            starts = chunk_idx * chunk_bytes
            chunks = to_binary_array(
                b"".join(texts), np.minimum(sizes[row_idx] - starts, chunk_bytes)
            )
            rows = batch[row_slice].drop_columns("text").take(row_idx)
            columns = [*rows.columns, sizes[row_idx], starts, chunks.cast(pa.binary())]
            yield pa.record_batch(
                columns, [*rows.column_names, "n_bytes", "start", "chunk"]
            )


def _compute_fingerprints(texts: DataFrame, base: int, chunk_bytes: int) -> DataFrame:
    """Fingerprint texts, hashing each first chunk map-side and shuffling the rest across tasks."""

    def hash_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PolynomialHash(base, chunk_bytes)
        for batch in _split_into_chunks(batches, chunk_bytes):
            rows = batch.to_pylist()
            for row in rows:
                if row["start"] == 0:
                    row["term"] = hash_chunk(hasher, row)
                    del row["chunk"]
            yield pa.RecordBatch.from_pylist(
                rows, batch.schema.append(pa.field("term", "int64"))
            )

    def hash_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for batch in batches:
            yield batch.filter(batch["term"].is_valid()).drop_columns("chunk")
            if pending := batch.filter(batch["term"].is_null()):
                hasher = hasher or PolynomialHash(base, chunk_bytes)
                terms = pa.array(
                    [hash_chunk(hasher, row) for row in pending.to_pylist()], pa.int64()
                )
                yield pending.drop_columns(["chunk", "term"]).append_column(
                    "term", terms
                )

    def hash_chunk(hasher: PolynomialHash, row: dict) -> int:
        return hasher.shifted(
            row["chunk"], row["n_bytes"] - row["start"] - len(row["chunk"])
        )

    key_schema = "doc_id long, variant long, n_bytes long, start long"
    chunks = texts.mapInArrow(hash_first, f"{key_schema}, chunk binary, term long")
    terms = chunks.repartition("doc_id", "start").mapInArrow(
        hash_rest, f"{key_schema}, term long"
    )
    term_counts = terms.groupBy(*terms.columns).count()
    fingerprint = F.sum(col("term").cast("decimal(28, 0)")) % lit(MODULUS)
    return term_counts.groupBy(*_ROW_KEYS, "n_bytes").agg(
        fingerprint.cast("long").alias("fingerprint"), F.max("count").alias("n_rows")
    )


def _find_collision_groups(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the ``keeper`` key of each candidate group whose texts are not all identical."""
    chunks = members.mapInArrow(
        lambda batches: _split_into_chunks(batches, chunk_bytes),
        "keeper struct<doc_id: long, variant: long>, n_bytes long, start long, chunk binary",
    )
    mismatch = (F.min("chunk") != F.max("chunk")).alias("differ")
    return (
        chunks.groupBy("keeper", "start")
        .agg(mismatch)
        .filter("differ")
        .select("keeper")
        .distinct()
    )
