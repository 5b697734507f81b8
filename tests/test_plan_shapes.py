"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from playledger.analytics import queries as analytics
from playledger.analytics.scores import pair_scores_with_sales
from playledger.functions.keys import surrogate_key
from playledger.plans.catalog import catalog_fact, fact_increment, stage_catalog
from playledger.plans.dataset import Dataset
from playledger.plans.enriched import with_best_match
from playledger.plans.sales import REVIEW_COLUMNS
from playledger.sources import exports
from playledger.sources import queries as sources
from tests.rows import HEADER, csv_line, create_df, game


def paired_scores(spark, data_dir):
    data = Dataset(spark, data_dir)
    return pair_scores_with_sales(data.sales, data.catalog)


QUERIES_SCANNING_SALES_TWICE = [
    analytics.sales_genre_share,
    analytics.genre_crosswalk,
    analytics.platform_exclusivity,
    paired_scores,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data(spark, small_dir) -> Dataset:
    return Dataset(spark, small_dir)


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_sales_fact_uses_one_shuffle_with_map_side_deduplication(data, plan_of):
    operators = [
        op
        for op in extract_plan_operators(plan_of(data.sales))
        if op in ("Exchange", "WindowGroupLimit")
    ]
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_catalog_staging_pushes_down_filters_and_prunes_columns_without_shuffle(
    data, plan_of
):
    plan = plan_of(data.catalog.select("game_name"))
    assert "Exchange" not in extract_plan_operators(plan)
    assert "GreaterThan(playtime,0)" in plan
    assert "slug" not in plan


def test_high_water_mark_is_pushed_down_to_raw_games_scan(spark, data, plan_of):
    fact_df = catalog_fact(
        stage_catalog(
            create_df(spark, "raw_games", [game(1, updated="2024-06-01T00:00:00Z")])
        )
    )
    assert "GreaterThan(updated,2024-05-31)" in plan_of(
        fact_increment(data.table("raw_games"), fact_df)
    )


def test_export_lines_are_parsed_once_without_shuffle(data, plan_of):
    plan = plan_of(
        exports.accepted_rows(
            exports.parse_lines(exports.extract_archive_lines(data.table("sales_csv")))
        )
    )
    assert "Exchange" not in extract_plan_operators(plan)
    assert plan.count("regexp_extract_all") == 1


def test_export_files_are_parsed_once_without_materialization_or_shuffle(
    spark, at_scale, tmp_path, plan_of
):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{csv_line()}")
    plan = plan_of(exports.parse_lines(exports.read_file_lines(spark, str(tmp_path))))
    assert "Exchange" not in extract_plan_operators(plan)
    assert (
        len(re.findall(r"^\(\d+\) Scan text", plan, re.MULTILINE))
        == plan.count("regexp_extract_all")
        == 1
    )


def test_unit_sales_scan_prunes_review_columns(data, plan_of):
    (read_schema,) = re.findall(r"ReadSchema: struct<name:.*", plan_of(data.unit_sales))
    assert "na_sales" in read_schema
    assert not any(column in read_schema for column in REVIEW_COLUMNS)


@pytest.mark.parametrize(
    "query",
    [
        sources.api_records,
        analytics.score_sales_correlation,
        *QUERIES_SCANNING_SALES_TWICE,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, small_dir, at_scale, plan_of, query
):
    operators = " ".join(extract_plan_operators(plan_of(query(spark, small_dir))))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Broadcast", operators)


@pytest.mark.parametrize("query", QUERIES_SCANNING_SALES_TWICE)
def test_queries_reusing_sales_scan_raw_sales_once(
    spark, small_dir, settings, plan_of, query
):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert plan_of(query(spark, small_dir)).count("raw_sales.parquet") == 1


def test_skewed_game_name_triggers_aqe_skew_join(
    spark, data, at_scale, settings, plan_of
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    game_name = F.when(F.col("id") % 3 == 0, "Untitled").otherwise(
        F.col("id").cast("string")
    )
    columns = {
        "game_name": game_name,
        "platform_code": surrogate_key("id"),
        "release_year": F.lit(2000),
    }
    matched_df = with_best_match(
        spark.range(30_000, numPartitions=8).withColumns(columns), data.catalog
    )
    matched_df.collect()
    assert "skew=true" in plan_of(matched_df)
