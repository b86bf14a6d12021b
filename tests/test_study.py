"""Test the study end to end through the library and the CLI."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from counterweight.cli import main
from counterweight.plans.catalog import jobs
from tests.brute_force import sql_result

TABLES = [
    "schema",
    "stage_counts",
    "outlier_fences",
    "imbalance",
    "class_counts",
    "correlations",
    "histograms",
    "densities",
    "box_stats",
    "box_points",
    "metrics",
    "search",
    "confusion_matrices",
    "roc_curves",
    "models",
    "vocabularies",
]


def test_cli_runs_study_on_csv_with_custom_schema_and_no_key(spark, tmp_path, capsys):
    # Synthetic customers whose churn probability rises with the number of support calls.
    rng = np.random.default_rng(0)
    calls = rng.integers(0, 10, 2000)
    customers = {
        "Region": rng.choice(["North", "South"], 2000),
        "Plan Name": rng.choice(["Basic, monthly", "Basic", "Plus"], 2000),
        "Left": np.where(rng.random(2000) < calls**2 / 200, "gone", "stayed"),
        "Support Calls": calls,
        "Spend": rng.normal(50, 10, 2000).round(3),
    }
    pd.DataFrame(customers).to_csv(tmp_path / "customers.csv", index=False)
    rules = tmp_path / "rules.csv"
    rules.write_text(
        'column_name,old_value,new_value\nPlan Name,"Basic, monthly",Basic\n'
    )

    options = (
        "--target Left --positive gone --negative stayed --unused Region --components 2"
    )
    paths = [
        str(tmp_path / "customers.csv"),
        str(tmp_path / "out"),
        "--rules",
        str(rules),
    ]
    main(["study", *paths, *options.split(), "--no-penalty", "--rank-error", "0.05"])

    metrics = pd.read_parquet(tmp_path / "out" / "metrics").set_index("model_name")
    assert metrics.n_features.to_dict() == {"raw": 3, "scaled": 3, "pca_2": 2}
    assert metrics.test_auc.raw == pytest.approx(metrics.test_auc.scaled)
    assert metrics.test_auc.raw > 0.7
    roles = pd.read_parquet(tmp_path / "out" / "schema").role.tolist()
    assert roles == ["key", "unused", "categorical", "target", "numeric", "numeric"]
    assert "pca_2" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    main(["run", "saved_model_revalidation", small_dir, str(tmp_path)])
    for row in pd.read_parquet(tmp_path / "result").itertuples():
        (report,) = (tmp_path / "reports" / f"model_name={row.model_name}").glob(
            "*.txt"
        )
        lines = report.read_text().splitlines()
        assert (len(lines), lines[-2:]) == (
            36,
            [f"Accuracy: {row.accuracy}", f"AUC: {row.auc}"],
        )


def test_docs_list_all_jobs():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in jobs() if f"| `{name}` |" not in text] == []
