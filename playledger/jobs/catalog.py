"""Catalogue job: upsert crawled pages or a record feed into the raw tables and update the ratings fact table."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.functions.dates import to_utc
from playledger.operators.ranking import first_row_per_group
from playledger.operators.rows import explode_to_child_table, with_children
from playledger.plans.build import BuildReport, build, build_unchecked
from playledger.reports import create_report_df
from playledger.scratch import materialize, materialize_observed
from playledger.sources.feed import get_latest_records
from playledger.sources.inference import infer_scalar_fields
from playledger.sources.pages import (
    crawl_outcomes,
    decode_records,
    extract_json_records,
)
from playledger.sources.tables import GAME_COLUMNS, TABLES
from playledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOADS_SCHEMA = "load_no int, game_rows bigint, genre_rows bigint, platform_rows bigint, fact_rows bigint, mark timestamp_ntz"


@dataclass(frozen=True)
class ChildTable:
    """Mapping from a record's array column to a child table and its value column."""

    table: str
    array: str
    value: str


CHILD_TABLES = (
    ChildTable("raw_game_genres", "genres", "genre"),
    ChildTable("raw_game_platforms", "platforms", "platform"),
)


@dataclass(frozen=True)
class CatalogLoad:
    games: int
    records_without_id: int
    failed_crawls: int = 0


def merge_games(
    warehouse: Warehouse,
    games: DataFrame,
    children: Sequence[ChildTable] = CHILD_TABLES,
    notes: Mapping[str, object] | None = None,
) -> None:
    """Upsert flat records, one per id, into `raw_games`, and replace all child rows for those ids.

    `raw_games` is written last, so any game it contains is already in the child tables, and an
    interrupted job finds the same games pending on restart.
    """

    def merge_child(child: ChildTable) -> None:
        warehouse.merge(
            child.table,
            explode_to_child_table(games, "id", child.array, child.value),
            ["id"],
            replacing=games,
        )

    run_concurrently(
        warehouse.spark, [partial(merge_child, child) for child in children]
    )
    warehouse.merge(
        "raw_games",
        games.drop(*(child.array for child in CHILD_TABLES)),
        ["id"],
        notes=notes,
    )


def read_games_with_children(warehouse: Warehouse) -> DataFrame:
    """Read the stored games with their child rows collected into array columns."""
    games = warehouse.read("raw_games").select(*GAME_COLUMNS)
    for child in CHILD_TABLES:
        games = with_children(
            games, warehouse.read(child.table), "id", child.value, child.array
        )
    return games


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    extra_fields: Mapping[str, str] | None = None,
    children: Sequence[ChildTable] = CHILD_TABLES,
    infer_fields: bool = False,
) -> CatalogLoad:
    """Upsert records from successful, unprocessed crawls into the raw tables.

    Games are deduplicated by latest crawl, then by latest update. The `crawls` table records each crawl's outcome.
    It is written last, so an interrupted job finds the same crawls pending on restart.

    `extra_fields` maps additional record fields to their types and adds them to the `raw_games` schema. With
    `infer_fields`, any other field with a consistent scalar type across the records is added too.
    """
    loaded_runs = (
        warehouse.read("crawls").select("run_id")
        if warehouse.exists("crawls")
        else None
    )
    if loaded_runs is not None:
        (min_pending_id,) = (
            pages.select("run_id")
            .distinct()
            .join(loaded_runs, "run_id", "left_anti")
            .agg(F.min("run_id"))
            .first()
        )
        if min_pending_id is None:
            return CatalogLoad(0, 0)
        # Keep loaded crawls only if they are newer than a late-arriving crawl, which must not overwrite their records.
        pages = pages.where(F.col("run_id") >= min_pending_id)

    def filter_pending(df: DataFrame) -> DataFrame:
        return (
            df if loaded_runs is None else df.join(loaded_runs, "run_id", "left_anti")
        )

    crawls = materialize(crawl_outcomes(pages))
    json_records = extract_json_records(pages, crawls)
    inferred_fields = (
        _infer_extra_fields(warehouse, json_records) if infer_fields else {}
    )
    records = materialize(
        decode_records(json_records, {**inferred_fields, **(extra_fields or {})})
    )
    newest_first = [
        F.desc("run_id"),
        to_utc("updated").desc(),
        F.desc("page_no"),
        F.desc("record_pos"),
    ]
    latest_records = filter_pending(
        first_row_per_group(records.where(F.isnotnull("id")), ["id"], newest_first)
    )
    load_stats = CatalogLoad(
        *run_concurrently(
            warehouse.spark,
            [
                lambda: _merge_and_count(
                    warehouse,
                    latest_records.drop("run_id", "page_no", "record_pos"),
                    children,
                ),
                filter_pending(records.where(F.isnull("id"))).count,
                filter_pending(crawls.where(~F.col("succeeded"))).count,
            ],
        )
    )
    warehouse.merge("crawls", filter_pending(crawls), ["run_id"])
    log.log(
        logging.WARNING if load_stats.failed_crawls else logging.INFO,
        "Loaded pages: %s",
        load_stats,
    )
    return load_stats


def _infer_extra_fields(warehouse: Warehouse, records: DataFrame) -> dict[str, str]:
    """Infer the types of undeclared scalar fields. Fields already in `raw_games` keep their stored type."""
    reserved = {*decode_records(records).columns, *TABLES["game_feed"]}
    stored_types = (
        dict(warehouse.read("raw_games").dtypes)
        if warehouse.exists("raw_games")
        else {}
    )
    return {
        name: stored_types.get(name, dtype)
        for name, dtype in infer_scalar_fields(records).items()
        if name not in reserved
    }


def refresh_catalog(
    warehouse: Warehouse, pages: DataFrame, infer_fields: bool = False
) -> tuple[CatalogLoad, BuildReport]:
    """Load crawled pages, stage the games and upsert those above the fact table's high-water mark, with validation."""
    return load_pages(warehouse, pages, infer_fields=infer_fields), build(
        warehouse, ["catalog_fact"]
    )


def load_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    children: Sequence[ChildTable] = CHILD_TABLES,
    notes: Mapping[str, object] | None = None,
) -> CatalogLoad:
    """Upsert any number of loads into the raw tables in one pass, as if they were applied sequentially.

    Each merged game keeps the `load_no` and `record_id` of its source record.
    """
    latest_records = get_latest_records(feed).drop("landed_at")
    load_stats = CatalogLoad(
        *run_concurrently(
            warehouse.spark,
            [
                lambda: _merge_and_count(warehouse, latest_records, children, notes),
                feed.where(F.isnull("id")).count,
            ],
        )
    )
    log.info("Loaded feed: %s", load_stats)
    return load_stats


def _merge_and_count(
    warehouse: Warehouse,
    latest_records: DataFrame,
    children: Sequence[ChildTable],
    notes: Mapping[str, object] | None = None,
) -> int:
    games, metrics = materialize_observed(latest_records)
    merge_games(warehouse, games, children, notes)
    return metrics["rows"]


def update_fact(
    warehouse: Warehouse, notes: Mapping[str, object] | None = None
) -> None:
    """Build the ratings fact table from `raw_games`: in full at first, then incrementally above its high-water mark."""
    build_unchecked(warehouse, ["catalog_fact"], notes)


def apply_loads(
    warehouse: Warehouse, feed: DataFrame, children: Sequence[ChildTable] = CHILD_TABLES
) -> None:
    """Process pending feed loads in order: upsert each into the raw tables, then update the fact table.

    `raw_games` and `catalog_fact` each commit their load number together with their data, so an
    interrupted job can resume from the warehouse state alone.
    """
    if warehouse.exists("raw_games") and not warehouse.exists("catalog_fact"):
        update_fact(warehouse)
    for load_no in _pending_loads(warehouse, feed, "catalog_fact"):
        notes = {"load_no": load_no}
        if _last_load(warehouse, "raw_games") < load_no:
            load_feed(
                warehouse, feed.where(F.col("load_no") == load_no), children, notes
            )
        update_fact(warehouse, notes)


def apply_and_log_loads(warehouse: Warehouse, feed: DataFrame) -> None:
    """Run `apply_loads`, recording the `catalog_status` in `catalog_loads` after each load."""
    if not warehouse.exists("catalog_loads"):
        warehouse.replace(
            "catalog_loads", create_report_df(warehouse.spark, [], _LOADS_SCHEMA)
        )
    for load_no in _pending_loads(warehouse, feed, "catalog_loads"):
        apply_loads(warehouse, feed.where(F.col("load_no") == load_no))
        status = catalog_status(warehouse).withColumn("load_no", F.lit(load_no))
        warehouse.merge(
            "catalog_loads", status, ["load_no"], notes={"load_no": load_no}
        )


def _last_load(warehouse: Warehouse, table: str) -> float:
    return warehouse.notes(table).get("load_no", -math.inf)


def _pending_loads(warehouse: Warehouse, feed: DataFrame, table: str) -> list[int]:
    pending_records = feed.where(F.col("load_no") > _last_load(warehouse, table))
    return sorted(
        load_no for (load_no,) in pending_records.select("load_no").distinct().collect()
    )


def catalog_status(warehouse: Warehouse) -> DataFrame:
    """Return one row with the catalogue tables' current row counts and the fact table's high-water mark."""

    def count_rows(table: str) -> Column:
        return warehouse.read(table).agg(F.count("*")).scalar()

    fact_stats = warehouse.read("catalog_fact").agg(
        F.count("*").alias("fact_rows"), F.max("updated_at").alias("mark")
    )
    return fact_stats.select(
        count_rows("raw_games").alias("game_rows"),
        count_rows("raw_game_genres").alias("genre_rows"),
        count_rows("raw_game_platforms").alias("platform_rows"),
        "fact_rows",
        "mark",
    )
