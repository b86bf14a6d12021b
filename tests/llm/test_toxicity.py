"""Tests for compression-based toxicity scoring. All insults are synthetic."""

import random

import pandas as pd
import pytest

from counterweight.llm import jobs
from counterweight.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from counterweight.llm.window_compression import (
    THRESHOLDS,
    HitCounter,
    train_dictionary,
    extract_windows,
)
from tests.llm.corpus import sorted_rows, prose, read_rows, table

INSULTS = ["blorg", "snarfwit", "quux", "drümp"]
LABEL_COLUMNS = "doc_id long, toxic int"


def abusive(draw, n_words):
    words = prose(draw, n_words).split() + draw.choices(INSULTS, k=3)
    return " ".join(draw.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (prose if n % 8 else abusive)(rng, rng.choice([5, 50, 500])) for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    texts += ["a harmless teapot in a blorg quux text"] * 200 + [None, "", "quux blorg"]
    labels += [(n, 1) for n in range(400, 600)]
    labels += [(600, 0), (601, 0), (602, None), (0, 0), (None, 1)]
    return ToxicityModel.fit(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_COLUMNS)
    )


def test_windows_cover_all_words_and_text_without_spaces():
    assert extract_windows("«Été», no_way!".encode()) == ["été".encode(), b"no", b"way"]
    token = bytes(random.Random(0).choices(b"abcdef", k=205))
    windows = extract_windows(token)
    assert all(
        any(token[i : i + 16] in window for window in windows)
        for i in range(len(token))
    )


def test_only_toxic_windows_compress_much_better_with_toxic_dictionary():
    clean = extract_windows(prose(random.Random(0), 500).encode())
    toxic = [word.encode() for word in INSULTS]
    counter = HitCounter(train_dictionary(toxic), train_dictionary(clean))
    hits, n_windows = counter.count(b" ".join([*toxic, *clean, b"blorgish", b"unseen"]))
    assert (hits[THRESHOLDS.index((4, 6))], n_windows) == (4, 506)


def test_drop_toxic_handles_unseen_long_and_edge_case_texts(spark, model):
    rng = random.Random(1)
    clean = [(1, None), (2, ""), (None, prose(rng, 50)), (3, prose(rng, 50_000))]
    clean += [(4, "a harmless teapot in a text")] * 2
    toxic = [(5, abusive(rng, 20)), (6, prose(rng, 50_000) + " BLORG!! Quux, (Drümp)")]
    filtered_df = model.drop_toxic(table(spark, clean + toxic))
    assert sorted_rows(filtered_df.collect()) == sorted_rows(
        table(spark, clean).collect()
    )
    assert model.drop_toxic(table(spark, [])).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_with_insufficient_training_data(spark, marks):
    docs_df = table(spark, [(1, "one text"), (2, "another")])
    model = ToxicityModel.fit(docs_df, table(spark, marks, LABEL_COLUMNS))
    assert docs_df.select(model.score()).collect() == [(0.0,), (0.0,)]


def test_held_out_predictions_agree_with_labels(spark, medium_dir):
    scores = jobs.toxicity_scores(spark, medium_dir).toPandas()
    assert len(scores) == len(read_rows(medium_dir))
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= REJECT_THRESHOLD)).all()
    held_out = scores[scores.held_out].merge(
        pd.DataFrame(read_rows(medium_dir, "labels"))
    )
    rejection_rates = held_out.groupby("toxic").predicted.mean()
    assert rejection_rates[0] < 0.05
    assert rejection_rates[1] > 0.7
