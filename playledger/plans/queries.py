"""Queries that build models. Each takes a SparkSession and the directory of the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playledger.plans import games, sales
from playledger.plans.build import build, build_unchecked, check_warehouse, run_checks
from playledger.plans.catalog import games_with_invalid_dates
from playledger.plans.dataset import MODEL_INPUTS, SALES_INPUTS, Dataset
from playledger.plans.enriched import ENRICHED_COLUMNS
from playledger.plans.models import MODELS
from playledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_warehouse(
    spark: SparkSession, data_dir: str, model_name: str, *input_tables: str
) -> Warehouse:
    warehouse = Dataset(spark, data_dir).new_warehouse(*input_tables)
    build_unchecked(warehouse, [model_name])
    return warehouse


def sales_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned sales, one row per game and platform, as the view `sales_stage`."""
    return _build_warehouse(spark, data_dir, "sales_stage", "raw_sales").read(
        "sales_stage"
    )


def catalog_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned catalogue as the view `catalog_stage`, and report games with invalid dates."""
    warehouse = _build_warehouse(spark, data_dir, "catalog_stage", "raw_games")
    invalid_df = warehouse.publish_view(
        "catalog_invalid_dates", games_with_invalid_dates(warehouse.read("raw_games"))
    )
    if count := invalid_df.count():
        log.warning(
            "Staging leaves out %d games with invalid dates; see catalog_invalid_dates",
            count,
        )
    return warehouse.read("catalog_stage")


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre dimension."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored("dim_genre", sales.dim_genre(dataset.staged_up_to("genre")))


def dim_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the publisher dimension."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored(
        "dim_publisher", sales.dim_publisher(dataset.staged_up_to("publisher"))
    )


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dimensions and the sales fact."""
    return _build_warehouse(spark, data_dir, "sales_fact", *SALES_INPUTS).read(
        "sales_fact"
    )


def catalog_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load of the ratings fact."""
    return _build_warehouse(spark, data_dir, "catalog_fact", "raw_games").read(
        "catalog_fact"
    )


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales joined to catalogue scores by name, and log any failed checks."""
    warehouse = _build_warehouse(spark, data_dir, "enriched_fact", *MODEL_INPUTS)
    run_checks(warehouse, [MODELS["enriched_fact"]])
    return warehouse.read("enriched_fact")


def enriched_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched fact with one catalogue game per name, to avoid double-counting sales."""
    return Dataset(spark, data_dir).matched_sales.select(
        *ENRICHED_COLUMNS, "catalog_game_id"
    )


def game_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per game, merged from all its sales rows and its catalogue entry."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored(
        "game_master", games.game_master(dataset.unit_sales, dataset.catalog)
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all nine models in an empty warehouse, and return the build report."""
    return build(Dataset(spark, data_dir).new_warehouse(*MODEL_INPUTS)).to_frame(spark)


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models regardless of failures, then count the failures of every declared check."""
    return check_warehouse(
        _build_warehouse(spark, data_dir, "enriched_fact", *MODEL_INPUTS)
    ).to_frame(spark)
