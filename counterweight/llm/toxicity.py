"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a
document is compressed with both, and those that compress significantly better with the toxic
dictionary are *hits*. Calibration selects the hit thresholds and maps hit counts to a probability.

Labels are per document, and most of a toxic document is harmless. Spark therefore first counts
windows in both classes, and the toxic dictionary is trained only on the windows that distinguish
toxic documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    substring,
)

from counterweight.functions.randomness import DEFAULT_SEED, random_bits, uniform
from counterweight.llm.hot_keys import broadcast_if_small
from counterweight.llm.texts import text_bytes
from counterweight.llm.window_compression import (
    THRESHOLDS,
    HitCounter,
    train_dictionary,
    extract_windows,
)
from counterweight.workspace import materialize

REJECT_THRESHOLD = 0.3
N_FOLDS = 3
DICTIONARY_WINDOWS = 3000
MAX_BUFFERED_COUNTS = 300_000
# A window is toxic if it is at least MIN_ODDS_RATIO times as frequent in toxic documents as in
# others, and it or one of its stems meets that ratio with a log-likelihood ratio >= MIN_EVIDENCE.
MIN_ODDS_RATIO = 10
MIN_EVIDENCE = 10
STEM_BYTES = (4, 5, 6, 7)


class CalibrationCurve(NamedTuple):
    """Logistic regression weights and the baseline per-window hit rate in ordinary documents."""

    weights: np.ndarray
    chance_rate: float

    def features(self, hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Build features: intercept, hit indicator and, given a hit, log actual and expected hits."""
        log_hits = np.log2(np.maximum(hits, 1))
        log_expected = np.log2(1 + self.chance_rate * n_windows)
        return np.stack(
            [np.ones(len(hits)), hits > 0, log_hits, (hits > 0) * log_expected], axis=1
        )

    def probability(self, hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Predict the probability that each text is toxic from its hit and window counts."""
        return np.exp(
            -np.logaddexp(0, -(self.features(hits, n_windows) @ self.weights))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier made of two dictionaries, one pair from ``THRESHOLDS`` and a calibration curve."""

    dictionaries: tuple[bytes, bytes] | None
    thresholds: tuple[int, int] = THRESHOLDS[0]
    curve: CalibrationCurve | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Fit on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

        The dictionaries are trained on at most ``max_documents`` labelled documents. Calibration
        uses all of them, scoring each without the toxic windows that only its own fold supplied.

        Null labels are ignored, and the highest label is used if an id has several. If no window is
        discriminative, for example when a class is missing, the model scores every text as 0.
        """
        labels_by_id = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
        doc_labels = broadcast_if_small(
            labels_by_id.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        )
        texts = docs.select("doc_id", text_bytes("text").alias("text")).withColumn(
            "fold", pmod(random_bits("toxicity fold", seed, "text"), lit(N_FOLDS))
        )
        sample_key = uniform("toxicity sample", seed, "doc_id") * doc_labels.count()
        sample = (
            doc_labels.filter(sample_key < 1.25 * max_documents)
            .orderBy(sample_key)
            .limit(max_documents)
        )
        counts = materialize(_count_windows(texts.join(broadcast(sample), "doc_id")))
        toxic_rows = _select_toxic_windows(counts)
        if not toxic_rows:
            return cls(None)

        ranked_ordinary = counts.filter("ordinary > toxic").orderBy(
            desc("ordinary"), "window"
        )
        ordinary_windows = {
            bytes(row.window)
            for row in ranked_ordinary.limit(DICTIONARY_WINDOWS).collect()
        }
        ordinary_dict = train_dictionary(
            sorted(ordinary_windows - {bytes(row.window) for row in toxic_rows})
        )
        *out_of_fold_dicts, full_dicts = [
            (
                train_dictionary(
                    [
                        bytes(row.window)
                        for row in toxic_rows
                        if row.folds != holdout_mask
                    ]
                ),
                ordinary_dict,
            )
            for holdout_mask in [*(1 << fold for fold in range(N_FOLDS)), 0]
        ]
        return cls(
            full_dicts,
            *_calibrate(
                _build_hit_histogram(
                    texts.join(doc_labels, "doc_id"), out_of_fold_dicts
                )
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts count as zero hits."""
        if self.dictionaries is None:
            return lit(0.0)
        dictionaries = self.dictionaries
        curve = self.curve
        threshold_index = THRESHOLDS.index(self.thresholds)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = HitCounter(*dictionaries)
            for texts in batches:
                results = (counter.count(value.as_py()) for value in texts)
                counts = np.array(
                    [(hits[threshold_index], n) for hits, n in results]
                ).reshape(-1, 2)
                yield pa.array(curve.probability(*counts.T))

        return toxicity(text_bytes(text))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score() < threshold)


def _count_windows(labelled_docs: DataFrame) -> DataFrame:
    """Aggregate per window: ordinary count, distinct toxic contexts, and a bitmask of their folds.

    Counting contexts keeps a heavily duplicated toxic document from making all its words look toxic.
    """
    schema = pa.schema(
        {"window": "binary", "context": "int64", "folds": "int64", "n": "int64"}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary_counts, toxic_by_fold = Counter(), {}
        for batch in batches:
            for text, fold, is_toxic in zip(*batch.columns, strict=True):
                windows = extract_windows(text.as_py())
                if is_toxic.as_py():
                    contexts = map(
                        b" ".join,
                        zip([b"", *windows], [*windows[1:], b""], strict=False),
                    )
                    window_contexts = zip(
                        windows, map(zlib.crc32, contexts), strict=False
                    )
                    toxic_by_fold.setdefault(1 << fold.as_py(), set()).update(
                        window_contexts
                    )
                else:
                    ordinary_counts.update(windows)
                if (
                    len(ordinary_counts) + sum(map(len, toxic_by_fold.values()))
                    >= MAX_BUFFERED_COUNTS
                ):
                    yield from to_batches(ordinary_counts, toxic_by_fold)
                    ordinary_counts, toxic_by_fold = Counter(), {}
        yield from to_batches(ordinary_counts, toxic_by_fold)

    def to_batches(
        ordinary_counts: Counter, toxic_by_fold: dict
    ) -> Iterator[pa.RecordBatch]:
        nulls = pa.nulls(len(ordinary_counts), pa.int64())
        yield pa.record_batch(
            [list(ordinary_counts), nulls, nulls, list(ordinary_counts.values())],
            schema,
        )
        for fold_mask, pairs in toxic_by_fold.items():
            columns = [
                [window for window, _ in pairs],
                [context for _, context in pairs],
            ]
            yield pa.record_batch(
                [*columns, [fold_mask] * len(pairs), [0] * len(pairs)], schema
            )

    partial_counts = labelled_docs.select("text", "fold", "toxic").mapInArrow(
        count_partition, "window binary, context long, folds long, n long"
    )
    aggs = [bit_or("folds").alias("folds"), F.sum("n").alias("n")]
    per_window = (
        partial_counts.groupBy("window", "context").agg(*aggs).groupBy("window")
    )
    return per_window.agg(*aggs, count("context")).toDF(
        "window", "folds", "ordinary", "toxic"
    )


def _select_toxic_windows(counts: DataFrame) -> list[Row]:
    """Collect the most frequent windows that distinguish toxic documents, with their fold masks."""
    total_toxic, total_ordinary = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not (total_toxic and total_ordinary):
        return []
    toxic_prior = total_toxic / (total_toxic + total_ordinary)
    toxic = col("toxic")
    ordinary = col("ordinary")
    meets_odds_ratio = (
        toxic * (1 - toxic_prior) >= MIN_ODDS_RATIO * ordinary * toxic_prior
    )
    log_likelihood_ratio = sum(
        coalesce(n * log(n / (toxic + ordinary) / prior), lit(0.0))
        for n, prior in [(toxic, toxic_prior), (ordinary, 1 - toxic_prior)]
    )
    is_discriminative = meets_odds_ratio & (log_likelihood_ratio >= MIN_EVIDENCE)

    stems = array_distinct(
        array(*[substring("window", 1, size) for size in STEM_BYTES])
    )
    by_stem = counts.withColumn("stem", explode(stems))
    aggs = [F.sum(name).alias(name) for name in ("toxic", "ordinary")]
    toxic_stems = by_stem.groupBy("stem").agg(*aggs).filter(is_discriminative)
    stem_matches = (
        by_stem.filter(meets_odds_ratio)
        .join(toxic_stems, "stem", "left_semi")
        .drop("stem")
    )
    toxic_windows = (
        counts.filter(is_discriminative).unionByName(stem_matches).distinct()
    )
    return (
        toxic_windows.orderBy(desc("toxic"), "window")
        .limit(DICTIONARY_WINDOWS)
        .collect()
    )


def _build_hit_histogram(
    labelled_docs: DataFrame, dictionaries: Sequence[tuple[bytes, bytes]]
) -> np.ndarray:
    """Count documents by threshold pair, binned hit and window counts, and label.

    Binning bounds the size of the result, which is collected to the driver.
    """
    columns = ["thresholds", "hits", "windows", "toxic"]

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [HitCounter(*pair) for pair in dictionaries]
        for batch in batches:
            values = np.empty((4, len(batch), len(THRESHOLDS)), np.int64)
            values[0] = np.arange(len(THRESHOLDS))
            for row, (text, fold, is_toxic) in enumerate(
                zip(*batch.columns, strict=True)
            ):
                values[1, row], values[2, row] = counters[fold.as_py()].count(
                    text.as_py()
                )
                values[3, row] = is_toxic.as_py()
            # Bin the counts on a log scale, with eight bins per power of two.
            values[1:3] = np.rint(2 ** (np.rint(8 * np.log2(1 + values[1:3])) / 8)) - 1
            yield pa.record_batch(list(values.reshape(4, -1)), columns)

    schema = ", ".join(f"{name} long" for name in columns)
    hit_counts = labelled_docs.select("text", "fold", "toxic").mapInArrow(
        count_hits, schema
    )
    return np.array(sorted(hit_counts.groupBy(*columns).count().collect()))


def _calibrate(histogram: np.ndarray) -> tuple[tuple[int, int], CalibrationCurve]:
    """Fit a curve per threshold pair and return the first pair and curve with the lowest loss."""
    fits = [
        _fit_curve(*histogram[histogram[:, 0] == i, 1:].T)
        for i in range(len(THRESHOLDS))
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return THRESHOLDS[best_index], fits[best_index][1]


def _fit_curve(
    hits: np.ndarray, n_windows: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, CalibrationCurve]:
    ordinary_counts = counts * (1.0 - labels)
    curve = CalibrationCurve(
        np.zeros(4), float(ordinary_counts @ hits / max(ordinary_counts @ n_windows, 1))
    )
    # A small L2 penalty keeps the weights finite when the classes are perfectly separable.
    features = curve.features(hits, n_windows)
    l2_penalty = 0.1 * np.eye(4)
    for _ in range(40):
        probs = curve.probability(hits, n_windows)
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty @ curve.weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features + l2_penalty
        step = np.linalg.solve(hessian, gradient)
        curve = curve._replace(
            weights=curve.weights - step / max(1, np.abs(step).max())
        )
    return (
        counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ curve.weights)),
        curve,
    )
