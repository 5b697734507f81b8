import random
import statistics
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playledger.operators import checks
from playledger.operators.history import build_validity_periods
from playledger.operators.joins import salted_join
from playledger.operators.merge import (
    filter_above_high_water_mark,
    high_water_mark_literal,
    filter_newer_than_stored,
    upsert,
)
from playledger.operators.ordering import OrderedRows, with_rank
from playledger.operators.rows import explode_to_child_table, with_children
from playledger.operators.statistics import (
    fit_linear_regressions,
    pearson,
    spearman,
    with_median,
)
from playledger.reports import create_report_df
from tests.compare import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 101)
    return spark.range(4_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_report_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (500, "d"), (None, "e")],
        "key bigint, label string",
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", how, hot_rows=500)
    assert rows_of(joined_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        skewed,
        create_report_df(spark, [(0,)], "key bigint"),
        ["key"],
        "id",
        hot_rows=500,
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_upsert_replaces_whole_rows_evolves_schema_and_is_idempotent(spark):
    target_df = create_report_df(spark, [(1, "old"), (2, "old")], "id int, name string")
    batch_df = create_report_df(
        spark, [(2, None, 5), (3, "new", 6)], "id int, name string, score int"
    )
    merged_df = upsert(target_df, batch_df, ["id"])
    assert rows_of(merged_df) == [(1, "old", None), (2, None, 5), (3, "new", 6)]
    assert rows_of(upsert(merged_df, batch_df, ["id"])) == rows_of(merged_df)


@pytest.mark.parametrize(
    ("stored", "passed"), [([5], [6]), ([], [4, 5, 6, None]), ([None], [4, 5, 6, None])]
)
def test_high_water_mark_is_exclusive_and_keeps_all_rows_when_missing(
    spark, stored, passed
):
    source_df, target_df = (
        create_report_df(spark, zip(values), "at int")
        for values in ([4, 5, 6, None], stored)
    )
    assert rows_of(
        filter_above_high_water_mark(
            source_df, "at", high_water_mark_literal(target_df, "at")
        )
    ) == list(zip(passed))


def test_null_is_treated_as_oldest_version(spark):
    schema = "id int, major int, minor int"
    stored_df = create_report_df(
        spark, [(1, None, 9), (2, 1, None), (3, 1, 1), (4, 1, 1)], schema
    )
    batch_df = create_report_df(
        spark, [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, None, 9), (5, None, None)], schema
    )
    assert [
        row[0]
        for row in rows_of(
            filter_newer_than_stored(batch_df, stored_df, ["id"], ["major", "minor"])
        )
    ] == [1, 2, 5]


def test_arrays_round_trip_through_child_tables(spark):
    parent_df = create_report_df(
        spark, [(1, ["b", None, "a", "b"]), (2, [])], "id int, tags array<string>"
    )
    child_df = explode_to_child_table(parent_df, "id", "tags", "tag")
    assert rows_of(
        with_children(parent_df.select("id"), child_df, "id", "tag", "tags")
    ) == rows_of(parent_df)


def test_running_sums_carry_across_range_partitions(spark):
    amounts = [random.Random(index).randrange(-5, 9) for index in range(500)]
    ordered = OrderedRows.of(
        create_report_df(spark, enumerate(amounts), "at int, amount int"), ["at"]
    )
    running_sums_df = ordered.with_running_sums({"so_far": F.col("amount")}).rows
    assert ordered.sliced.drop("at", "amount").distinct().count() > 1
    assert [row.so_far for row in sorted(running_sums_df.collect())] == list(
        accumulate(amounts)
    )


def test_ties_share_a_rank(spark):
    amounts = [random.Random(index).choice([0, 0, index % 40]) for index in range(300)]
    ranked_df = with_rank(
        create_report_df(spark, enumerate(amounts), "id int, amount int"),
        "amount",
        "id",
    )
    expected = [
        (index, amount, 1 + sum(other > amount for other in amounts))
        for index, amount in enumerate(amounts)
    ]
    assert_same_rows(rows_of(ranked_df), expected)


def test_validity_periods_for_key_spanning_multiple_partitions(spark):
    rng = random.Random(2)
    versions = [
        ("hot", ts, None if 150 < ts < 450 else rng.choice([1, 2, None]))
        for ts in range(600)
    ]
    versions += [(key, ts, 1) for key in ("a", "z") for ts in range(3)]
    changes = [
        row
        for index, row in enumerate(versions)
        if index == 0 or row[::2] != versions[index - 1][::2]
    ]
    expected = [
        (
            key,
            ts,
            next_change[1] if next_change and next_change[0] == key else None,
            value,
        )
        for (key, ts, value), next_change in zip(
            changes, [*changes[1:], None], strict=True
        )
    ]
    periods_df = build_validity_periods(
        create_report_df(spark, versions, "key string, at int, value int"),
        "key",
        "at",
        ["value"],
    )
    assert_same_rows(rows_of(periods_df), expected)


def test_checks_count_duplicate_values_nulls_and_orphans(spark):
    tables = {
        "child": create_report_df(
            spark, zip(["a", "a", "a", "A", "A", "", None, None]), "key string"
        ),
        "parent": create_report_df(
            spark, zip(["a", "a", "unused", None]), "code string"
        ),
    }
    expected = {
        checks.unique("child", "key"): 2,
        checks.not_null("child", "key"): 2,
        checks.relationship("child", "key", "parent", "code"): 3,
        checks.relationship("parent", "code", "parent"): 0,
    }
    assert checks.count_failures(tables.get, list(expected)) == expected


@pytest.mark.parametrize("method", [pearson, spearman])
def test_histogram_correlation_matches_row_level_correlation(spark, method):
    rng = random.Random(3)
    varied_bins = [
        ("varied", 1e9 + x, float(y), rng.randrange(1, 4) + x * y)
        for x in range(12)
        for y in range(9)
    ]
    constant_bins = [("flat", 0.1, 1.0, 3), ("flat", 0.1, 2.0, 7)]
    expanded_pdf = pd.DataFrame(
        [(x - 1e9, y) for _, x, y, weight in varied_bins for _ in range(weight)]
    )
    expected = (
        (expanded_pdf.rank() if method is spearman else expanded_pdf).corr().iloc[0, 1]
    )
    correlations_df = method(
        create_report_df(
            spark,
            varied_bins + constant_bins,
            "series string, x double, y double, weight bigint",
        ),
        "series",
    )
    assert_same_rows(
        rows_of(correlations_df),
        [("flat", 10, None), ("varied", len(expanded_pdf), float(expected))],
    )


def test_histogram_median_matches_row_level_median(spark):
    groups = {
        "odd": [1, 2, 9],
        "even": [1, 2, 4, 9],
        "tied": [1, 3, 3, 9],
        "single": [5],
    }
    bins = [
        (name, value, values.count(value))
        for name, values in groups.items()
        for value in set(values)
    ]
    medians_df = with_median(
        create_report_df(spark, bins, "name string, value int, weight int"),
        "name",
        "value",
        "median",
    )
    assert {row.name: row.median for row in medians_df.collect()} == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_linear_regressions_match_least_squares_and_are_null_when_degenerate(spark):
    a, b, noise = np.random.default_rng(4).normal(size=(3, 50))
    y = 1 + 2 * a - b + noise
    groups = {
        "fine": (y, a, b),
        "collinear": (y, a, 0.3 * a + 1),
        "constant": (0 * y + 0.1, a, b),
    }
    rows = [
        (name, *values)
        for name, columns in groups.items()
        for values in zip(*columns, strict=True)
    ]
    fits_df = fit_linear_regressions(
        create_report_df(spark, rows, "name string, y double, a double, b double"),
        "name",
        "y",
        ["a", "b"],
    )
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), a, b]), y
    )
    expected_fit = (
        "fine",
        50,
        *coefficients.tolist(),
        float(1 - residual_ss / (50 * y.var())),
    )
    assert_same_rows(
        rows_of(fits_df),
        [expected_fit, ("collinear", 50, *[None] * 4), ("constant", 50, *[None] * 4)],
    )
