"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the ``documents`` schema. Every result is materialized as Parquet on shared storage, so
losing an executor only recomputes part of the current stage, never the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterweight.llm import jobs
from counterweight.llm.exact_dedup import drop_exact_copies
from counterweight.llm.simhash import drop_near_duplicates
from counterweight.sources.tables import read_table
from counterweight.workspace import frees_scratch, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3. Keep all if the labels are uninformative."""
    return jobs.train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_copies(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Each document appears once per epoch: 0, 1 or 2 times."""
    return jobs.build_training_mixture().draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 2,048-token sequences."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
