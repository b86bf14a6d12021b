"""Tests for hierarchical token budget allocation and document sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit

from counterweight.functions.randomness import DEFAULT_SEED, random_bits
from counterweight.llm import hot_keys, jobs
from counterweight.llm.mixing import MixtureLevel, Mixture
from tests.llm.corpus import read_rows, table

COLUMNS = "doc_id long, domain string, lang string, source string, n long"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source", {"big": 2}),
]
AVAILABLE_BY_GROUP = {
    ("web", "en", "big"): 5000,
    ("web", "en", "small"): 40,
    ("web", "en", None): 5000,
    ("web", "de", "big"): 700,
    ("books", "en", "big"): 5000,
    ("spam", "en", "big"): 5000,
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (320, [60, 30, 30, 120, 80]),
        (1200, [274, 40, 136, 450, 300]),
        (4000, [1507, 40, 753, 700, 1000]),
        (15_000, [5000, 40, 5000, 700, 4260]),
        (99_000, [5000, 40, 5000, 700, 5000]),
    ],
    ids=["by weight", "source short", "language short", "domain short", "corpus short"],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, total, expected
):
    docs_df = table(
        spark, [(1, *path, n) for path, n in AVAILABLE_BY_GROUP.items()], COLUMNS
    )
    budgets = Mixture(LEVELS, col("n"), total, max_epochs=1).budgets(docs_df).collect()
    actual = {tuple(row.path): row.budget for row in budgets}
    assert actual == dict(zip(AVAILABLE_BY_GROUP, expected, strict=False))


@pytest.mark.parametrize("broadcast_bytes", [hot_keys.MAX_BROADCAST_BYTES, 0])
@pytest.mark.usefixtures("many_ranges")
def test_samples_each_leaf_in_epoch_order_until_budget_is_met(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    paths = rng.choices(list(AVAILABLE_BY_GROUP), [30, 1, 4, 9, 9, 3], k=600)
    df = table(
        spark, [(n, *path, rng.randint(0, 50)) for n, path in enumerate(paths)], COLUMNS
    )
    mixture = Mixture(LEVELS, col("n"), corpus_share=1.2, max_epochs=3)
    sort_keys = [
        random_bits("epoch", DEFAULT_SEED, lit(n).cast("long"), "doc_id")
        for n in range(3)
    ]
    rows = df.select("doc_id", "n", array(*sort_keys).alias("places")).collect()

    expected = []
    for path, _, remaining_budget in mixture.budgets(df).collect():
        leaf_rows = [row for row in rows if paths[row.doc_id] == tuple(path)]
        for epoch, _, row in sorted(
            (n, row.places[n], row) for row in leaf_rows for n in range(3)
        ):
            expected += [(row.doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= row.n
    sampled_df = mixture.draw(df, "epoch")
    assert sampled_df.columns == df.columns
    nonempty_ids = {row.doc_id for row in rows if row.n}
    actual = sorted(sampled_df.where("n > 0").select("doc_id", "epoch").collect())
    assert actual == sorted(pair for pair in expected if pair[0] in nonempty_ids)
    assert {epoch for _, epoch in actual} == {0, 1, 2}


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "word " * 99_999, None),
        (2, None, "x"),
    ]
    df = table(
        spark, [*rows, (3, "", "only empty")], "doc_id long, text string, source string"
    )
    mixture = Mixture([MixtureLevel("source")], corpus_share=9, max_epochs=2)
    assert Counter(row[:3] for row in mixture.draw(df).collect()) == Counter(rows * 2)
    assert mixture.draw(df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"x": -1})


def test_training_mixture_matches_domain_weights(spark, medium_dir):
    sampled_df = jobs.mixed_documents(spark, medium_dir).toPandas()
    budget = jobs.CORPUS_SHARE * sum(
        len(row["text"].split()) for row in read_rows(medium_dir)
    )
    max_overshoot = sampled_df.groupby(["lang", "source"]).n_tokens.max().sum()
    assert 0 <= sampled_df.n_tokens.sum() - int(budget) < max_overshoot
    domain_shares = (
        sampled_df.groupby("domain").n_tokens.sum() / sampled_df.n_tokens.sum()
    )
    assert domain_shares.to_dict() == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.02)
    assert not sampled_df.duplicated(["doc_id", "epoch"]).any()
