"""Incrementally update the catalogue tables from a stream of nested records.

Each row stores the version of its source record, and an incoming record is only applied if it is newer. The
table holding those versions is written last, so an interrupted batch is reapplied in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions import ColumnOrName
from playledger.jobs.catalog import merge_games
from playledger.operators.merge import filter_newer_than_stored
from playledger.operators.ranking import first_row_per_group
from playledger.plans.catalog import catalog_fact, stage_catalog
from playledger.plans.enriched import matched_pairs
from playledger.scratch import cached
from playledger.sources.feed import records_with_id, record_version, get_latest_records
from playledger.sources.warehouse import Warehouse
from playledger.streaming.streams import apply_batches


def _get_updates(
    warehouse: Warehouse,
    table: str,
    latest: DataFrame,
    key: str,
    version_columns: list[ColumnOrName],
) -> DataFrame:
    """Return the rows newer than their stored version. Rows written by a batch job may lack some version columns."""
    if not warehouse.exists(table):
        return latest
    stored = warehouse.read_matching(table, latest.select(key)).unionByName(
        latest.limit(0), allowMissingColumns=True
    )
    return filter_newer_than_stored(latest, stored, [key], version_columns)


def _get_fact_updates(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    version_columns = ["updated_at", "record_id"]
    staged = catalog_fact(stage_catalog(records_with_id(records), keep=["record_id"]))
    latest = first_row_per_group(
        staged, ["game_id"], [F.desc_nulls_last(column) for column in version_columns]
    )
    return _get_updates(warehouse, "catalog_fact", latest, "game_id", version_columns)


def merge_raw_games(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert into `raw_games` and both child tables, giving the same result as a batch merge of all records so far."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest = get_latest_records(batch_df).drop("landed_at")
        updates = _get_updates(warehouse, "raw_games", latest, "id", record_version())
        with cached(updates):
            merge_games(warehouse, updates)

    return [apply_batches(records, warehouse, "raw_games", process_batch, every)]


def upsert_catalog_fact(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each game into `catalog_fact`.

    Unlike the batch job, this needs no high-water mark, so a late record is applied if it is the newest for its game.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = _get_fact_updates(warehouse, batch_df)
        with cached(updates):
            warehouse.merge("catalog_fact", updates, ["game_id"])

    return [apply_batches(records, warehouse, "catalog_fact", process_batch, every)]


def maintain_enriched_fact(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert like `upsert_catalog_fact`, and keep `enriched_fact` in sync by joining to the stored `sales_fact`.

    All matched pairs of an updated game are replaced together, so a rename removes the matches on its old name. This
    requires `catalog_game_id` on each pair, and the table is rebuilt once if that column is missing. Each batch scans
    the sales fact but shuffles little more than the rows matching the batch's game names.
    """
    if (
        not warehouse.exists("enriched_fact")
        or "catalog_game_id" not in warehouse.read("enriched_fact").columns
    ):
        warehouse.replace(
            "enriched_fact",
            matched_pairs(warehouse.read("sales_fact"), warehouse.read("catalog_fact")),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = _get_fact_updates(warehouse, batch_df)
        with cached(updates):
            pairs = matched_pairs(warehouse.read("sales_fact"), updates)
            changed_keys = updates.select(F.col("game_id").alias("catalog_game_id"))
            with cached(pairs):
                warehouse.merge(
                    "enriched_fact", pairs, ["catalog_game_id"], replacing=changed_keys
                )
            warehouse.merge("catalog_fact", updates, ["game_id"])

    return [apply_batches(records, warehouse, "enriched_fact", process_batch, every)]
