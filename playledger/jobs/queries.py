"""Queries that run a job in a new warehouse. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.jobs import catalog
from playledger.jobs.dashboard import refresh_dashboard
from playledger.operators.rows import union_all
from playledger.plans.build import build, build_unchecked
from playledger.plans.dataset import CHILD_INPUTS, MODEL_INPUTS, SALES_INPUTS, Dataset
from playledger.reports import create_report_df
from playledger.sources.tables import GAME_COLUMNS


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled pages into the raw tables and return the games with their array columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("raw_games", *CHILD_INPUTS)
    catalog.load_pages(warehouse, dataset.table("api_pages"))
    return catalog.read_games_with_children(warehouse)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue job against an existing ratings fact table and return the updated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("raw_games", *CHILD_INPUTS)
    catalog.update_fact(warehouse)
    catalog.refresh_catalog(warehouse, dataset.table("api_pages"))
    return warehouse.read("catalog_fact")


def catalog_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled pages, adding two new fields to the `raw_games` schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    warehouse.replace("raw_games", dataset.table("raw_games"))
    new_fields = {"reviews_count": "bigint", "tba": "boolean"}
    catalog.load_pages(warehouse, dataset.table("api_pages"), new_fields, children=())
    return warehouse.read("raw_games")


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed loads into `raw_games` and return each game with the last load that wrote it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("raw_games")
    catalog.load_feed(warehouse, dataset.table("game_feed"), children=())
    return warehouse.read("raw_games").select(*GAME_COLUMNS, "load_no")


def feed_merge_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed loads and return the union of both child tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(*CHILD_INPUTS)
    catalog.load_feed(warehouse, dataset.table("game_feed"))
    return union_all(
        warehouse.read(child.table).select(
            "id",
            F.lit(child.array).alias("list_name"),
            "list_pos",
            F.col(child.value).alias("list_value"),
        )
        for child in catalog.CHILD_TABLES
    )


def catalog_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ratings fact table incrementally for each load and return its final state."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse("raw_games")
    catalog.apply_loads(warehouse, dataset.table("game_feed"), children=())
    return warehouse.read("catalog_fact")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, upsert the feed, run a full refresh and compare the models' row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse(*MODEL_INPUTS)
    rows_before = {
        name: result.row_count for name, result in build(warehouse).models.items()
    }
    catalog.load_feed(warehouse, dataset.table("game_feed"), children=())
    rows = [
        (
            name,
            result.status,
            rows_before[name],
            rows_before[name] if result.row_count is None else result.row_count,
        )
        for name, result in build(warehouse, full_refresh=True).models.items()
    ]
    return create_report_df(
        spark,
        rows,
        "model_name string, status string, rows_before bigint, rows_after bigint",
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales marts and compute the dashboard metrics from them."""
    warehouse = Dataset(spark, data_dir).new_warehouse(*SALES_INPUTS)
    build_unchecked(warehouse, ["sales_fact"])
    return refresh_dashboard(warehouse)
