"""Tests for the sales cube, using synthetic data."""

import re

from pyspark.sql import functions as F

from playledger.analytics.market import CUBE_DIMENSIONS, cube
from playledger.plans.sales import REGIONS
from tests.compare import assert_same_rows, rows_of
from tests.shuffles import get_final_plan


def test_distinct_game_count_is_exact_without_grouping_by_name(spark):
    def nullable_hash_bucket(num_buckets: int):
        return F.nullif(
            F.pmod(F.hash("id", F.lit(num_buckets)), F.lit(num_buckets)), F.lit(0)
        )

    sales_df = spark.range(2_000).select(
        (F.col("id") % 300).cast("string").alias("game_name"),
        nullable_hash_bucket(3).alias("release_year"),
        nullable_hash_bucket(4).cast("string").alias("genre_name"),
        nullable_hash_bucket(5).cast("string").alias("manufacturer"),
        *(F.lit(1.0).alias(name) for name in [*REGIONS.values(), "global_sales"]),
    )
    expected_df = sales_df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id(), F.count_distinct("game_name")
    )
    result_df = cube(sales_df).select(*CUBE_DIMENSIONS, "rolled_up", "game_count")
    assert_same_rows(rows_of(result_df), rows_of(expected_df))
    assert not re.search(
        r"^Keys \[\d+\]: .*game_name", get_final_plan(result_df), re.MULTILINE
    )
