"""Compare tree ensembles with logistic regression on the same rows and features."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from counterweight.layout import Layout
from counterweight.operators.balancing import N_COPIES
from counterweight.operators.binning import cached_bins
from counterweight.operators.experiment import Assessment, LeakFreeData, no_scores
from counterweight.operators.joint_fits import fit_penalties
from counterweight.operators.logistic import (
    NO_PENALTY,
    LogisticModel,
    fit_logistic,
    prediction,
)
from counterweight.operators.matrices import cached_blocks, to_training_rows
from counterweight.operators.sampling import Split
from counterweight.operators.tree_passes import Ensemble, fit_boosted, fit_forest
from counterweight.workspace import cached, materialize

LOGISTIC = "logistic"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

FOREST_TREES, FOREST_DEPTH = 40, 9
BOOST_TREES, BOOST_DEPTH, STEP = 20, 3, 0.25

# Minority-class rows carry about 12x the weight of others, so each leaf needs enough distinct rows.
MIN_LEAF_ROWS = 40

# MLlib stores several objects per row and iterates over them for every tree and level. Above this
# many training rows, block-based training is faster despite its higher startup cost.
MAX_MLLIB_ROWS = 250_000


def build_ensembles(seed: int) -> dict[str, RandomForestClassifier | GBTClassifier]:
    """Build the random forest and GBT estimators, keyed by name. Both weight rows by copy count."""
    params = {"weightCol": "weight", "minInstancesPerNode": MIN_LEAF_ROWS, "seed": seed}
    return {
        FOREST: RandomForestClassifier(
            numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, **params
        ),
        BOOSTED: GBTClassifier(
            maxIter=BOOST_TREES, maxDepth=BOOST_DEPTH, stepSize=STEP, **params
        ),
    }


def compare_with_trees(
    distinct_df: DataFrame, layout: Layout, split: Split
) -> tuple[Assessment | None, DataFrame]:
    """Fit unregularized logistic regression and both ensembles on the balanced training set.

    Returns the assessment and each model's scores for all labelled rows. Models are fitted
    sequentially so each is timed in isolation. If the training set is missing a class, the
    assessment is ``None`` and the scores are empty.
    """
    data = LeakFreeData.of(distinct_df, layout, split)
    if data is None:
        return None, no_scores(distinct_df, layout)

    fit = _fit_with_mllib if data.n_training <= MAX_MLLIB_ROWS else _fit_on_blocks
    wide_df, fit_seconds = fit(data, layout, split.seed)
    id_columns = [layout.key, "label", "data_split"]
    materialized = materialize(wide_df.select(*id_columns, *fit_seconds))
    scored = materialized.unpivot(id_columns, list(fit_seconds), "model_name", "score")
    scored = scored.select("model_name", *id_columns, "score", prediction("score"))
    return Assessment.of(scored, fit_seconds), scored


def _fit_with_mllib(
    data: LeakFreeData, layout: Layout, seed: int
) -> tuple[DataFrame, dict[str, float]]:
    """Return the non-resampled rows with one score column per model, and fit times in seconds."""
    weight = col(N_COPIES).cast("double").alias("weight")
    vector = array_to_vector("features")
    with cached(data.training.select("label", "features", weight)) as train_df:
        train_df.count()
        start_time = time.perf_counter()
        logistic = fit_logistic(train_df, layout.features, col("weight"))
        fit_seconds = {LOGISTIC: time.perf_counter() - start_time}
        wide_df = data.untouched.withColumn(LOGISTIC, logistic.probability())
        wide_df = wide_df.withColumn("features", vector)
        for name, estimator in build_ensembles(seed).items():
            start_time = time.perf_counter()
            model = estimator.fit(train_df.withColumn("features", vector))
            fit_seconds[name] = time.perf_counter() - start_time
            score = vector_to_array(col("probability"))[1].alias(name)
            wide_df = model.transform(wide_df).select(*wide_df.columns, score)
    return wide_df, fit_seconds


def _fit_on_blocks(
    data: LeakFreeData, layout: Layout, seed: int
) -> tuple[DataFrame, dict[str, float]]:
    """Fit and score like :func:`_fit_with_mllib`, with the same settings, using packed blocks."""
    scores, fit_seconds = {}, {}

    def fit(name: str, train_fn: Callable[[], LogisticModel | Ensemble]) -> None:
        start_time = time.perf_counter()
        scores[name] = train_fn().probability()
        fit_seconds[name] = time.perf_counter() - start_time

    with cached_blocks(to_training_rows(data.training, weight=col(N_COPIES))) as blocks:
        blocks.count()
        fit(
            LOGISTIC,
            lambda: fit_penalties(blocks, layout.features, [NO_PENALTY])[NO_PENALTY],
        )
        with cached_bins(blocks, data.n_training, seed) as bins:
            fit(
                FOREST,
                lambda: fit_forest(
                    bins, FOREST_TREES, FOREST_DEPTH, MIN_LEAF_ROWS, seed
                ),
            )
            fit(
                BOOSTED,
                lambda: fit_boosted(
                    bins, BOOST_TREES, BOOST_DEPTH, MIN_LEAF_ROWS, STEP
                ),
            )
    return data.untouched.withColumns(scores), fit_seconds
