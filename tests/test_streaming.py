"""Test streaming jobs with out-of-order input, duplicate rows and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playledger.analytics.market import totals_by
from playledger.functions.dates import hour_start, to_utc
from playledger.jobs.catalog import read_games_with_children, load_feed, update_fact
from playledger.operators.ranking import first_row_per_group
from playledger.plans.build import build_unchecked
from playledger.plans.catalog import FACT_COLUMNS, catalog_fact, stage_catalog
from playledger.plans.dataset import Dataset
from playledger.plans.enriched import ENRICHED_COLUMNS, enriched_fact
from playledger.sources.feed import records_with_id
from playledger.sources.tables import table_path
from playledger.sources.warehouse import Warehouse
from playledger.streaming import catalog, monitoring, sales
from playledger.streaming.streams import read_landing_stream, await_queries
from tests.compare import assert_same_rows, rows_of
from tests.rows import PLATFORMS, arrow_table, create_df, sale
from tests.shuffles import count_shuffled_rows
from tests.stops import FailBeforeCommitWarehouse

RAW_CATALOG_TABLES = ("raw_games", "raw_game_genres", "raw_game_platforms")


@pytest.fixture
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    def stream_table(
        table: str, job, warehouse: Warehouse, fail_on_table: str | None = None
    ) -> None:
        def run_job(target: Warehouse) -> None:
            await_queries(job(read_landing_stream(spark, str(tmp_path), table), target))

        rows = pq.read_table(table_path(odd_dir, table))
        indices = random.Random(1).sample(range(len(rows)), len(rows))
        pq.write_table(
            rows.take(indices[: len(indices) // 2]), tmp_path / "first.parquet"
        )
        run_job(warehouse)
        pq.write_table(
            rows.take(indices[len(indices) // 3 :]), tmp_path / "second.parquet"
        )
        if fail_on_table:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_job(FailBeforeCommitWarehouse(warehouse, fail_on_table))
        run_job(Warehouse(spark, warehouse.location, partition_bytes=20_000))

    return stream_table


def assert_dataframes_equal(actual, expected) -> None:
    assert_same_rows(rows_of(actual), rows_of(expected))


def get_latest_games(data: Dataset):
    versions_df = records_with_id(data.table("game_feed")).unionByName(
        data.table("raw_games"), True
    )
    staged_df = catalog_fact(stage_catalog(versions_df, keep=["record_id"]))
    return first_row_per_group(
        staged_df, ["game_id"], [F.desc("updated_at"), F.desc("record_id")]
    ).select(*FACT_COLUMNS)


def get_timestamped_records(data: Dataset):
    return (
        data.table("game_feed")
        .withColumn("updated_at", to_utc("updated"))
        .dropna(subset=["id", "updated_at"])
    )


def test_streamed_raw_tables_match_batch_merge(data, deliver):
    stream_warehouse = data.new_warehouse(*RAW_CATALOG_TABLES)
    batch_warehouse = data.new_warehouse(*RAW_CATALOG_TABLES)
    deliver(
        "game_feed",
        catalog.merge_raw_games,
        stream_warehouse,
        fail_on_table="raw_games",
    )
    load_feed(batch_warehouse, data.table("game_feed"))
    assert_dataframes_equal(
        read_games_with_children(stream_warehouse),
        read_games_with_children(batch_warehouse),
    )


def test_catalog_fact_upsert_keeps_latest_record_per_game(data, deliver):
    warehouse = data.new_warehouse("raw_games")
    update_fact(warehouse)
    deliver(
        "game_feed",
        catalog.upsert_catalog_fact,
        warehouse,
        fail_on_table="catalog_fact",
    )
    assert_dataframes_equal(
        warehouse.read("catalog_fact").select(*FACT_COLUMNS), get_latest_games(data)
    )


def test_enriched_fact_reflects_renamed_games(data, deliver):
    warehouse = data.new_warehouse("raw_sales", "platform_mapping", "raw_games")
    build_unchecked(warehouse)
    deliver(
        "game_feed",
        catalog.maintain_enriched_fact,
        warehouse,
        fail_on_table="catalog_fact",
    )
    expected = enriched_fact(data.sales, get_latest_games(data))
    assert_dataframes_equal(
        warehouse.read("enriched_fact").select(*ENRICHED_COLUMNS), expected
    )


def test_sales_totals_retract_superseded_rows(data, deliver):
    warehouse = data.new_warehouse("platform_mapping")
    deliver(
        "raw_sales",
        sales.maintain_sales_totals,
        warehouse,
        fail_on_table="counted_sales",
    )
    assert_dataframes_equal(
        warehouse.read("sales_totals"), totals_by(data.sales, *sales.GROUP_KEYS)
    )


def test_sales_micro_batch_avoids_full_shuffle_of_counted_sales(
    spark, at_scale, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse.replace("raw_platforms", create_df(spark, "platform_mapping", PLATFORMS))
    updates = [
        sale("Game 0", genre="Racing", global_sales=9.0),
        sale("Game 1", global_sales=0.1),
        sale("New"),
    ]
    for batch_id, rows in enumerate(
        [[sale(f"Game {i}") for i in range(3_000)], updates]
    ):
        pq.write_table(
            arrow_table("raw_sales", rows), landing_dir / f"{batch_id}.parquet"
        )
        await_queries(
            sales.maintain_sales_totals(
                read_landing_stream(spark, str(landing_dir), "raw_sales"), warehouse
            )
        )
    expected = [("Pico", "Puzzle", 3_000, 5_400.0), ("Pico", "Racing", 1, 1.8)]
    assert_same_rows(rows_of(warehouse.read("sales_totals")), expected)
    assert warehouse.read("counted_sales").count() == 3_001
    keys_df = (
        create_df(spark, "raw_sales", updates)
        .select("name", "platform")
        .toDF(*sales.GRAIN)
    )
    assert (
        0 < count_shuffled_rows(warehouse.read_matching("counted_sales", keys_df)) < 100
    )


def test_emits_each_game_version_once(data, deliver):
    warehouse = data.new_warehouse()
    deliver("game_feed", monitoring.pass_on_new_versions, warehouse)
    versions_df = warehouse.read("game_versions")
    records_df = get_timestamped_records(data)
    assert_dataframes_equal(
        versions_df.select("id", "updated_at"),
        records_df.select("id", "updated_at").distinct(),
    )
    assert set(rows_of(versions_df)) <= set(
        rows_of(records_df.select(versions_df.columns))
    )


def test_late_records_update_daily_aggregates(data, deliver):
    warehouse = data.new_warehouse()
    deliver(
        "game_feed",
        monitoring.count_daily_updates,
        warehouse,
        fail_on_table="daily_updates",
    )
    records_by_day = get_timestamped_records(data).groupBy(
        F.col("updated_at").cast("date")
    )
    expected = records_by_day.agg(
        F.count_distinct("record_id"), F.count_distinct("id"), F.max("landed_at")
    )
    assert_dataframes_equal(warehouse.read("daily_updates"), expected)


def test_validation_counts_all_rows_and_quarantines_invalid_rows(
    spark, data, deliver, tmp_path
):
    warehouse = data.new_warehouse()
    deliver(
        "game_feed",
        monitoring.validate_records,
        warehouse,
        fail_on_table="quality_counts",
    )
    validated_df = monitoring.with_validation_status(spark.read.parquet(str(tmp_path)))
    assert_dataframes_equal(
        warehouse.read("quality_counts"),
        validated_df.groupBy(hour_start("landed_at"), "verdict").count(),
    )
    assert_dataframes_equal(
        warehouse.read("quarantined_records"), validated_df.where("verdict != 'ok'")
    )
