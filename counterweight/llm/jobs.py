"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from counterweight.llm.exact_dedup import find_exact_copies, normalise_whitespace
from counterweight.llm.html_extraction import extract_main_text
from counterweight.llm.language_id import LanguageIdentifier
from counterweight.llm.licences import scan_licences
from counterweight.llm.mixing import MixtureLevel, Mixture, word_count
from counterweight.llm.packing import pack_pieces
from counterweight.llm.repeated_spans import remove_repeated_spans
from counterweight.llm.simhash import find_near_duplicates
from counterweight.llm.spot_matching import find_similar_documents
from counterweight.llm.tokenization import tokenize_into_pieces
from counterweight.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from counterweight.sources.tables import read_table
from counterweight.workspace import materialize

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Training mixture configuration: the sources in each domain and the target weights.
DOMAIN_SOURCES = {
    "web": [f"src{i}" for i in range(0, 12)],
    "books": [f"src{i}" for i in range(12, 17)],
    "manuals": [f"src{i}" for i in range(17, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.27, "manuals": 0.18}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
DEFAULT_GROUP_WEIGHT = 0.05
CORPUS_SHARE = 0.9
MAX_EPOCHS = 2

# DuckDB equivalent of `exact_copies`, used as a reference in tests.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW copies AS (PARTITION BY plain)
"""


def held_out() -> Column:
    """Flag documents in the 25% holdout split, which must be excluded from all model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the holdout split."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def domain() -> Column:
    """Map a document's source to its domain, or null if the source is not listed."""
    cases = [
        when(col("source").isin(sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*cases)


def build_training_mixture() -> Mixture:
    """Build a mixture weighted by domain, then by language, then uniformly by source."""
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS, DEFAULT_GROUP_WEIGHT),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, DEFAULT_GROUP_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, corpus_share=CORPUS_SHARE, max_epochs=MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out(), col("language").alias("lang_pred"), "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, along with its character count and content path."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated spans of 100+ bytes and hash the remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, returning the retained id, group size and text digest per document."""
    digest = sha2(normalise_whitespace("text"), 256).alias("text_sha256")
    return find_exact_copies(read_table(spark, data_dir, "documents"), digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score().alias("score")
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int")
    return docs.select("doc_id", held_out(), score).withColumn("predicted", predicted)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "lang", "source", word_count().alias("n_tokens"))
    )
    sampled = replace(build_training_mixture(), tokens=col("n_tokens")).draw(
        doc_sizes, "epoch"
    )
    return sampled.select(
        "doc_id", domain().alias("domain"), "lang", "source", "epoch", "n_tokens"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and single-line licence notices."""
    findings = scan_licences(read_table(spark, data_dir, "documents"))
    return findings.withColumn("notices", array_join("notices", ","))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group based on spot signature similarity of at least 80%."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
