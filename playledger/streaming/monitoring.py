"""Monitoring for the record stream: version history, daily update counts and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.dates import hour_start, to_utc
from playledger.operators.rows import first_matching_label
from playledger.plans.catalog import drop_reason_conditions, with_parsed_dates
from playledger.sources.warehouse import Warehouse
from playledger.streaming.streams import (
    append_to_folder,
    deduplicate_stream,
    upsert_aggregates,
)


def _records_with_timestamp(records: DataFrame) -> DataFrame:
    return records.withColumn("updated_at", to_utc("updated")).dropna(
        subset=["id", "updated_at"]
    )


def pass_on_new_versions(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append game versions to `game_versions`, deduplicated by id and update timestamp."""
    versions = _records_with_timestamp(records).select(
        "id", "updated_at", "record_id", "load_no"
    )
    return [
        append_to_folder(
            deduplicate_stream(versions, ["id", "updated_at"]),
            warehouse,
            "game_versions",
            every,
        )
    ]


def count_daily_updates(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain distinct record and game counts per update day in `daily_updates`. Late records correct past days."""
    # Streaming does not support distinct aggregations, so explode each record into one row for its record id
    # and one for its game id, then deduplicate and count.
    exploded_ids = _records_with_timestamp(records).select(
        F.col("updated_at").cast("date").alias("update_day"),
        F.explode(
            F.create_map(F.lit("record"), "record_id", F.lit("game"), "id")
        ).alias("kind", "number"),
        "landed_at",
    )
    daily_counts = (
        deduplicate_stream(exploded_ids, ["update_day", "kind", "number"])
        .groupBy("update_day")
        .agg(
            F.count_if(F.col("kind") == "record").alias("record_count"),
            F.count_if(F.col("kind") == "game").alias("game_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return [
        upsert_aggregates(
            daily_counts, warehouse, "daily_updates", ["update_day"], every
        )
    ]


def with_validation_status(records: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first failed validation check for the ratings fact, or 'ok'."""
    reject_rules = {
        "null_id": F.isnull("id"),
        **drop_reason_conditions(),
        "undated": F.isnull("updated"),
    }
    return with_parsed_dates(records).select(
        *records.columns, first_matching_label(reject_rules, "ok").alias("verdict")
    )


def validate_records(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append invalid records to `quarantined_records`, and maintain `quality_counts` by hour and `verdict`."""
    validated = with_validation_status(records)
    hourly_groups = validated.groupBy(
        hour_start("landed_at").alias("landed_hour"), "verdict"
    )
    counts = hourly_groups.agg(F.count("*").alias("row_count"))
    return [
        append_to_folder(
            validated.where(F.col("verdict") != "ok"),
            warehouse,
            "quarantined_records",
            every,
        ),
        upsert_aggregates(
            counts, warehouse, "quality_counts", ["landed_hour", "verdict"], every
        ),
    ]
