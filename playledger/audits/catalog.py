"""Catalogue audits: staging issues, crawl and feed load summaries, and change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.history import build_validity_periods
from playledger.operators.ranking import first_row_per_group
from playledger.plans import catalog
from playledger.scratch import materialize
from playledger.sources.feed import records_with_id, get_latest_records
from playledger.sources.pages import (
    crawl_outcomes,
    decode_records,
    extract_json_records,
)
from playledger.sources.tables import GAME_COLUMNS

TRACKED_COLUMNS = (
    "game_name",
    "metacritic_score",
    "user_rating",
    "average_playtime_hours",
)

_COLUMN_OF_ISSUE = {
    "blank_name": "name",
    "no_playtime": "playtime",
    "bad_released": "released",
    "bad_updated": "updated",
    "score_out_of_range": "metacritic",
    "playtime_over_cap": "playtime",
}


def staging_issues(games: DataFrame) -> DataFrame:
    """Return one row per raw game and issue that causes staging to drop the game or set a value to null."""
    drop_rules = catalog.drop_reason_conditions()
    nullify_rules = {
        "score_out_of_range": F.isnotnull("metacritic")
        & catalog.plausible_press_score().isNull(),
        "playtime_over_cap": F.isnotnull("playtime")
        & catalog.plausible_playtime().isNull(),
    }

    def build_issue_struct(issue: str, condition: Column) -> Column:
        return F.struct(
            F.lit(issue), _COLUMN_OF_ISSUE[issue], F.lit(issue in drop_rules), condition
        ).cast(
            "struct<issue string, raw_value string, drops_row boolean, applies boolean>"
        )

    issues = F.array(
        *(build_issue_struct(*rule) for rule in (drop_rules | nullify_rules).items())
    )
    return (
        catalog.with_parsed_dates(games)
        .select("id", F.inline(issues))
        .where("applies")
        .drop("applies")
    )


def dropped_games(games: DataFrame) -> DataFrame:
    """Return the full raw rows that staging rejects, with the rejection reasons in `issues`."""
    issues = F.array_compact(
        F.array(
            *(
                F.when(condition, issue)
                for issue, condition in catalog.drop_reason_conditions().items()
            )
        )
    )
    return (
        catalog.with_parsed_dates(games)
        .select(*games.columns, issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def crawl_summary(pages: DataFrame, games: DataFrame) -> DataFrame:
    """Count records, distinct games, games duplicated across pages and new games for each successful crawl."""
    crawls = materialize(crawl_outcomes(pages))
    crawled_games = materialize(
        decode_records(extract_json_records(pages, crawls))
        .groupBy("run_id", "id")
        .agg(
            F.count("*").alias("records"),
            (F.min("page_no") < F.max("page_no")).alias("is_repeated"),
        )
    )
    has_id = F.isnotnull("id")
    crawl_counts = crawled_games.groupBy("run_id").agg(
        F.sum("records").alias("record_count"),
        F.sum(F.when(~has_id, F.col("records"))).alias("null_ids"),
        F.count("id").alias("game_count"),
        F.count_if(has_id & F.col("is_repeated")).alias("repeated_games"),
    )
    first_seen = (
        crawled_games.where(has_id).groupBy("id").agg(F.min("run_id").alias("run_id"))
    )
    new_game_counts = (
        first_seen.join(games, "id", "left_anti")
        .groupBy("run_id")
        .agg(F.count("*").alias("new_games"))
    )
    successful_runs = crawls.where("succeeded").select("run_id")
    return (
        successful_runs.join(crawl_counts, "run_id", "left")
        .join(new_game_counts, "run_id", "left")
        .fillna(0)
    )


def feed_summary(games: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each load's records by merge outcome, computing all loads in a single query."""
    records = feed.groupBy("load_no", "record_id", "id").agg(
        F.count("*").alias("copies")
    )
    load_counts = records.groupBy("load_no").agg(
        F.sum("copies").alias("delivered_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.isnull("id")).alias("rejected_rows"),
        F.count("id").alias("identified"),
    )
    row = F.struct(*GAME_COLUMNS).alias("row")
    latest_records = get_latest_records(feed, per_load=True).select(
        "id", "load_no", row
    )
    # Each game has at most one version per load. Its stored version has a null `load_no`, so it sorts first.
    versions = latest_records.unionByName(
        games.select("id", row), allowMissingColumns=True
    )
    previous_row = F.lag("row").over(Window.partitionBy("id").orderBy("load_no"))
    merge_counts = (
        versions.withColumn("is_same", previous_row == F.col("row"))
        .groupBy("load_no")
        .agg(
            F.count("*").alias("winners"),
            F.count_if(F.isnull("is_same")).alias("inserted_rows"),
            F.count_if(~F.col("is_same")).alias("changed_rows"),
            F.count_if("is_same").alias("unchanged_rows"),
        )
    )
    return (
        load_counts.join(merge_counts, "load_no", "left")
        .fillna(0)
        .select(
            "load_no",
            "delivered_rows",
            "repeated_rows",
            "rejected_rows",
            (F.col("identified") - F.col("winners")).alias("superseded_rows"),
            "inserted_rows",
            "changed_rows",
            "unchanged_rows",
        )
    )


def history(games: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each game's name, scores and playtime from its source update timestamps."""
    records = records_with_id(feed).unionByName(games, allowMissingColumns=True)
    staged = catalog.stage_catalog(records, keep=["record_id"]).where(
        F.isnotnull("updated_at")
    )
    versions = first_row_per_group(
        staged, ["game_id", "updated_at"], [F.desc_nulls_last("record_id")]
    )
    return build_validity_periods(versions, "game_id", "updated_at", TRACKED_COLUMNS)
