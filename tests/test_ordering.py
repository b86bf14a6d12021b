"""Tests that running totals and row numbers match window functions regardless of partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from counterweight.operators.ordering import with_row_numbers, running_totals
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Build rows with half on one hot key, a quarter on a null key and the rest in tiny groups."""
    return spark.range(4000, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id div 8) END AS team",
        "xxhash64(id) AS at",
        "id % 7 AS n",
    )


@pytest.mark.parametrize("groups", [["team"], []])
@pytest.mark.parametrize("spread", [False, True])
def test_running_totals_match_window_function(request, skewed, groups, spread):
    if spread:
        request.getfixturevalue("many_ranges")
    window = Window.partitionBy(*groups)
    expected_df = skewed.select(
        "*",
        F.sum("n").over(window.orderBy(desc("at"))).alias("n_through"),
        F.sum("n").over(window).alias("n_total"),
    )
    result_df = running_totals(skewed, groups, [desc("at")], ["n"])
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())


@pytest.mark.usefixtures("many_ranges")
def test_row_numbers_match_window_function(skewed):
    row_num = row_number().over(Window.partitionBy("team").orderBy(desc("n"), "at"))
    result_df = with_row_numbers(skewed, ["team"], [desc("n"), "at"], "place")
    assert_same_rows(
        result_df.toArrow(), skewed.withColumn("place", row_num.cast("long")).toArrow()
    )


@pytest.mark.usefixtures("many_ranges")
def test_hot_key_is_split_across_partitions(spark, skewed):
    paths = running_totals(skewed, ["team"], ["at"], ["n"]).inputFiles()
    file_dfs = [spark.read.parquet(path) for path in paths]
    row_counts = [df.count() for df in file_dfs if "at" in df.columns]
    assert sum(row_counts) == 4000
    assert max(row_counts) < 1000
