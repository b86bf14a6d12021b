"""Test jobs against hand-computed results, covering ties, missing values and boundary values."""

import math
from datetime import datetime

import pandas as pd
import pytest

from counterweight.plans.catalog import jobs
from counterweight.plans.questionnaire import LAYOUT
from tests import samples


def make_score_record(
    case_id, label, score, split="test", model="m", sex="f", prediction=None
):
    return {
        "case_id": case_id,
        "model_name": model,
        "data_split": split,
        "sex": sex,
        "label": label,
        "prediction": float(score > 0.5) if prediction is None else prediction,
        "probability": [1 - score, score],
    }


# Model m's valid test rows have scores 1, 1 and 0.5 for label 1, and 0.5, 0.3 and 0 for label 0.
SCORE_LOG = [
    make_score_record(1, 1, 1.0),
    make_score_record(1, 1, 1.0),
    make_score_record(2, 1, 0.5),
    make_score_record(3, 0, 0.5),
    make_score_record(4, 0, 0.3, sex=None),
    make_score_record(5, 0, 0.0, sex=None),
    make_score_record(6, None, 0.9),
    make_score_record(7, 1, math.nan),
    make_score_record(1, 1, 0.8, "train"),
    make_score_record(6, 0, 0.6, "train"),
    make_score_record(8, 1, 0.4, "train"),
    make_score_record(9, 0, 0.2, "train"),
    make_score_record(1, 0, 0.1, model="n"),
    make_score_record(2, 0, 0.1, model="n"),
    make_score_record(3, 0, 0.1, model="n"),
    make_score_record(3, 0, 0.1, model="n", prediction=1),
]


def form(response_id, target, state, sex, bmi, **overrides):
    answers = {"had_heart_attack": target, "state_name": state, "sex": sex, "bmi": bmi}
    return samples.make_response(response_id, **answers, **overrides)


# Response 6 duplicates response 1 after sex is recoded, and response 5 is an outlier.
RESPONSES = [
    form(1, "No", "A", "f", 20.0),
    form(2, "No", "A", "f", 22.0),
    form(3, "No", "A", "m", 24.0),
    form(4, "Yes", "A", "m", 24.0),
    form(5, "Yes", "A", "m", 60.0),
    form(6, "No", "B", "female", 20.0),
    form(7, "No", "B", None, 20.0),
    form(8, "yes", None, "f", math.nan),
]
RULES = [(1, "sex", "female", "f"), (2, "sex", "woman", "female")]

# The champion model's log odds are -2 + the index of sex in [f, m] + 2 * (bmi - 20) / 4.
CHAMPION = {
    "intercept": {"coefficient": -2.0},
    "sex": {"coefficient": 1.0, "answers": ["f", "m"]},
    "bmi": {"coefficient": 2.0, "scale_min": 20.0, "scale_max": 24.0},
}


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    default_term = {"model_name": "champion", "coefficient": 0.0, "answers": []}
    default_term |= {"scale_min": 0.0, "scale_max": 1.0}
    metadata = {"received_at": datetime(2025, 2, 3)}
    feed = [(1, "female"), (1, "female"), (2, "x"), (3, None)]
    rule_columns = ["rule_id", "column_name", "old_value", "new_value"]
    return samples.write_tables(
        tmp_path_factory.mktemp("worked"),
        scored_cases=SCORE_LOG,
        survey_responses=RESPONSES,
        survey_feed=[
            samples.make_response(9, sex=sex, message_id=n, **metadata)
            for n, sex in feed
        ],
        recode_rules=[dict(zip(rule_columns, rule, strict=True)) for rule in RULES],
        saved_model_terms=[
            default_term | {"term_id": term_id, "term": name} | CHAMPION.get(name, {})
            for term_id, name in enumerate(["intercept", *LAYOUT.features])
        ],
    )


def test_top_risk_breaks_ties_by_id_and_limits_to_100_rows(spark, tmp_path):
    responses = [
        samples.make_response(response_id) for response_id in range(101, 0, -1)
    ]
    data_dir = samples.write_tables(tmp_path, survey_responses=responses)
    top_risk_df = jobs()["top_risk_by_state"](spark, data_dir)
    assert sorted(row[1:3] for row in top_risk_df.collect()) == [
        (n, n) for n in range(1, 101)
    ]


def test_attributions_sum_to_log_odds_minus_mean(spark, data_dir, tmp_path):
    jobs()["shapley_feature_importance"](spark, data_dir, str(tmp_path))
    grouped = (
        pd.read_parquet(tmp_path / "attributions").groupby("response_id").attribution
    )
    assert grouped.size().tolist() == [33] * 7
    assert grouped.sum().tolist() == pytest.approx(
        [z - 16 / 7 for z in (-2, -1, 1, 1, 19, -2, 0)]
    )
