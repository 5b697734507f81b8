"""Audit queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.audits import catalog, deliveries, exports, marks, names, sales
from playledger.operators import checks
from playledger.operators.rows import union_all
from playledger.plans.build import build_unchecked
from playledger.plans.dataset import MODEL_INPUTS, Dataset
from playledger.plans.models import MODELS

INPUT_RELATIONSHIPS = (
    checks.relationship("raw_game_genres", "id", "raw_games"),
    checks.relationship("raw_game_platforms", "id", "raw_games"),
    checks.relationship("sales_stage", "platform", "platform_mapping", "platform_code"),
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate a uniqueness check on any model."""
    warehouse = Dataset(spark, data_dir).new_warehouse(*MODEL_INPUTS)
    build_unchecked(warehouse)
    unique_checks = [
        check
        for model in MODELS.values()
        for check in model.checks
        if check.kind == checks.UNIQUE
    ]
    violations = checks.find_violations(warehouse.read, unique_checks)
    return violations.select(
        "table_name",
        "column_name",
        "bad_value",
        F.col("row_count").alias("occurrences"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of both raw tables."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        checks.count_missing_values(dataset.table(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("raw_sales", "raw_games")
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations: orphaned child rows and unmapped platform codes."""
    dataset = Dataset(spark, data_dir)
    violations = checks.find_violations(
        lambda name: (
            dataset.staged_up_to("platform")
            if name == "sales_stage"
            else dataset.table(name)
        ),
        INPUT_RELATIONSHIPS,
    )
    return violations.select(
        "table_name",
        "column_name",
        "bad_value",
        F.col("row_count").alias("orphan_rows"),
    )


def sales_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and units that each cleaning rule removes from the raw sales."""
    return sales.staging_outcomes(Dataset(spark, data_dir).table("raw_sales"))


def sales_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (game, platform) keys in the raw sales."""
    return sales.duplicate_groups(Dataset(spark, data_dir).table("raw_sales"))


def sales_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose source total differs from the sum of their regional sales."""
    return sales.total_mismatches(Dataset(spark, data_dir).table("raw_sales"))


def split_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose surrogate key differs across platforms."""
    return sales.split_game_ids(Dataset(spark, data_dir).staged_up_to("platform"))


def sales_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose genre, publisher, developer or age rating differs across platforms."""
    return sales.attribute_conflicts(Dataset(spark, data_dir).unit_sales)


def unmapped_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List platform codes missing from the lookup table, with their sales and a suggested match."""
    dataset = Dataset(spark, data_dir)
    return sales.unmapped_platforms(
        dataset.unit_sales, dataset.table("platform_mapping")
    )


def csv_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted rows of each archived export and report its file, line and column counts."""
    dataset = Dataset(spark, data_dir)
    archive = dataset.table("sales_csv")
    return exports.load_summary(
        archive, dataset.stored("archived_sales", exports.parse_archived_rows(archive))
    )


def sales_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed by each export."""
    return exports.snapshot_diff(Dataset(spark, data_dir).table("sales_csv"))


def sales_export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between consecutive exports."""
    return exports.value_drift(Dataset(spark, data_dir).table("sales_csv"))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the games rejected by staging and list the data quality issues of all games."""
    dataset = Dataset(spark, data_dir)
    games = dataset.table("raw_games")
    dataset.stored("rejected_games", catalog.dropped_games(games))
    return catalog.staging_issues(games)


def api_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data fetched by each successful crawl."""
    dataset = Dataset(spark, data_dir)
    return catalog.crawl_summary(dataset.table("api_pages"), dataset.table("raw_games"))


def api_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily catalogue API timeouts, errors and pages recovered by retries."""
    return deliveries.request_health(Dataset(spark, data_dir).table("api_pages"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival latency of the updates in each load."""
    return deliveries.feed_lateness(Dataset(spark, data_dir).table("game_feed"))


def feed_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, rejected, superseded, inserted, changed and unchanged records per load."""
    dataset = Dataset(spark, data_dir)
    return catalog.feed_summary(dataset.table("raw_games"), dataset.table("game_feed"))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue history that upserts overwrite, as validity intervals (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored(
        "catalog_history",
        catalog.history(dataset.table("raw_games"), dataset.table("game_feed")),
    )


def high_water_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's high-water mark and the number of games applied or skipped."""
    dataset = Dataset(spark, data_dir)
    return marks.audit_watermarks(
        dataset.table("raw_games"), dataset.table("game_feed")
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that differ between the incremental ratings fact and a full rebuild."""
    dataset = Dataset(spark, data_dir)
    return marks.drift_after_loads(
        dataset.table("raw_games"), dataset.table("game_feed")
    )


def name_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of sales matched to a catalogue game by name, per release year."""
    dataset = Dataset(spark, data_dir)
    return names.join_coverage(dataset.unit_sales, dataset.catalog)


def name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales overcounted due to fan-out in the name join."""
    dataset = Dataset(spark, data_dir)
    return names.join_fanout(dataset.unit_sales, dataset.catalog)
