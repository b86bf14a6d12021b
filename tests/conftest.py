"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from counterweight.operators import ordering
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with implicit cross joins disabled and a time zone far from UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_ranges(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force small tables through the multi-partition ranking path used for large tables."""
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 0)
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with about 2,000 responses."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with about 20,000 responses and enough minority-class rows to evaluate a model."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case dataset with ties, hot keys, missing data and invalid values."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset with no responses, CSV lines, messages or scores."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset with only negative-class responses and the standard edge-case feed."""
    responses = [samples.make_response(i, bmi=20.0 + i) for i in range(8)]
    return samples.write_tables(
        tmp_path_factory.mktemp("one_class"),
        survey_responses=responses,
        survey_csv_lines=samples.csv_lines(
            {1: [samples.to_csv_line(row) for row in responses]}
        ),
        survey_feed=samples.edge_case_feed(),
    )
