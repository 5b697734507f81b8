"""One example query per function or operator. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import json_values
from playledger.functions.dates import to_date, to_utc
from playledger.functions.keys import surrogate_key
from playledger.functions.nested import get_field, pluck
from playledger.functions.numbers import (
    null_outside,
    rounded_total,
    row_total,
    to_double_or_null,
    to_int,
)
from playledger.functions.text import blank_to_null, match_key
from playledger.operators import joins, merge, rows
from playledger.operators.ranking import first_row_per_group
from playledger.plans import sales
from playledger.plans.build import build_unchecked
from playledger.plans.catalog import MAX_PLAYTIME_HOURS, MAX_PRESS_SCORE
from playledger.plans.dataset import Dataset
from playledger.plans.enriched import LAST_SALES_YEAR
from playledger.reports import create_report_df
from playledger.sources import exports
from playledger.sources.pages import decode_records
from playledger.sources.tables import RECORD_FIELDS


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).table(name)


def fn_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from names."""
    return _table(spark, data_dir, "raw_sales").select(
        "name", F.trim("name").alias("trimmed")
    )


def fn_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names into the join key used to match the two sources."""
    return _table(spark, data_dir, "raw_games").select(
        "id", match_key("name").alias("match_key")
    )


def fn_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank publishers with null."""
    return _table(spark, data_dir, "raw_sales").select(
        "publisher", blank_to_null("publisher").alias("cleaned")
    )


def fn_cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast critic scores to integers, rounding half away from zero."""
    return _table(spark, data_dir, "raw_sales").select(
        "critic_score", to_int("critic_score").alias("rounded")
    )


def fn_try_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast user scores to doubles, returning null for non-numeric values such as 'tbd'."""
    raw_sales = _table(spark, data_dir, "raw_sales")
    return raw_sales.select(
        "user_score", to_double_or_null("user_score").alias("number")
    )


def fn_cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates, returning null for invalid dates."""
    return _table(spark, data_dir, "raw_games").select(
        "id", to_date("released").alias("release_date")
    )


def fn_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse update timestamps and convert them from any offset to UTC."""
    return _table(spark, data_dir, "raw_games").select(
        "id", to_utc("updated").alias("updated_at")
    )


def fn_extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each release date."""
    return _table(spark, data_dir, "raw_games").select(
        "id", F.year(to_date("released")).alias("release_year")
    )


def fn_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four regional sales columns, returning null if any is missing."""
    raw_sales = _table(spark, data_dir, "raw_sales")
    return raw_sales.select(
        "name", "platform", row_total(*sales.REGIONS.values()).alias("total")
    )


def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four regional sales columns and round to two places using decimal arithmetic."""
    raw_sales = _table(spark, data_dir, "raw_sales")
    return raw_sales.select(
        "name", "platform", rounded_total(*sales.REGIONS.values()).alias("total")
    )


def fn_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a null-safe surrogate key from each raw name and platform."""
    raw_sales = _table(spark, data_dir, "raw_sales")
    return raw_sales.select(
        "name", "platform", surrogate_key("name", "platform").alias("game_platform_id")
    )


def json_explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the `results` array of each API response and extract each record's name."""
    records = _explode_results(_table(spark, data_dir, "api_pages"))
    return records.select(
        "fetch_id",
        "record_pos",
        json_values.scalar_at("record", "name", "string").alias("name"),
    )


def json_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten scalar fields from each `results` element of every API response."""
    records = _explode_results(_table(spark, data_dir, "api_pages"))
    return decode_records(records).select("fetch_id", "record_pos", *RECORD_FIELDS)


def _explode_results(pages: DataFrame) -> DataFrame:
    results = json_values.array_at(
        json_values.parse(pages.sparkSession, "body"), "results"
    )
    return pages.select("fetch_id", F.posexplode(results).alias("record_pos", "record"))


def struct_field_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's ESRB rating name, or null if it has none."""
    feed = _table(spark, data_dir, "game_feed")
    return feed.select(
        "record_id", get_field("esrb_rating", "name").alias("esrb_rating")
    )


def array_pluck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's genre names."""
    return _table(spark, data_dir, "game_feed").select(
        "record_id", pluck("genres", "name").alias("genres")
    )


def array_pluck_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's parent platform names from the nested `platform.name` field."""
    feed = _table(spark, data_dir, "game_feed")
    return feed.select(
        "record_id", pluck("parent_platforms", "platform.name").alias("platforms")
    )


def unnest_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's genres into a child table."""
    return rows.explode_to_child_table(
        array_pluck(spark, data_dir), "record_id", "genres", "genre"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of catalogue columns and rename them to match the warehouse schema."""
    column_mapping = {
        "game_slug": "slug",
        "user_rating": "rating",
        "max_user_rating": "rating_top",
    }
    return rows.conform_columns(_table(spark, data_dir, "raw_games"), column_mapping)


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw sales rows with a blank name or platform."""
    return rows.drop_blank(_table(spark, data_dir, "raw_sales"), "name", "platform")


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to games with a known (positive) playtime."""
    return rows.keep_positive(_table(spark, data_dir, "raw_games"), "playtime")


def filter_year_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw sales to the release years covered by the exports."""
    return rows.keep_at_most(
        _table(spark, data_dir, "raw_sales"), "year_of_release", LAST_SALES_YEAR
    )


def null_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-range Metacritic scores with null."""
    games = _table(spark, data_dir, "raw_games")
    return games.select(
        "id", null_outside("metacritic", 0, MAX_PRESS_SCORE).alias("metacritic_score")
    )


def null_above_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace playtimes longer than a year with null."""
    games = _table(spark, data_dir, "raw_games")
    return games.select(
        "id",
        null_outside("playtime", high=MAX_PLAYTIME_HOURS).alias(
            "average_playtime_hours"
        ),
    )


def _update_times(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _table(spark, data_dir, table).select(
        "id", to_utc("updated").alias("updated_at")
    )


def agg_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-water mark: the latest update time among the stored games."""
    return merge.high_water_mark(
        _update_times(spark, data_dir, "raw_games"), "updated_at"
    )


def filter_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to updates above the high-water mark of the stored games."""
    feed, existing = (
        _update_times(spark, data_dir, table) for table in ("game_feed", "raw_games")
    )
    return merge.filter_above_high_water_mark(
        feed, "updated_at", merge.high_water_mark_literal(existing, "updated_at")
    )


def dedupe_best_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the last record received for each game."""
    records = _table(spark, data_dir, "game_feed").select("id", "record_id", "name")
    return first_row_per_group(records, ["id"], [F.desc("record_id")])


def distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a developer dimension with surrogate keys."""
    staged = Dataset(spark, data_dir).staged_up_to("developer")
    return rows.build_dimension(
        staged, "developer", "developer_name", key="developer_id"
    )


def join_seed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw sales to the platform lookup on the exact code, adding platform name and manufacturer."""
    dataset = Dataset(spark, data_dir)
    sales_df = rows.conform_columns(
        dataset.table("raw_sales"), {"platform_code": "platform", "name": "name"}
    )
    return joins.lookup(sales_df, dataset.table("platform_mapping"), "platform_code")


def join_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored sales fact to the genre and publisher dimensions to resolve foreign keys to names."""
    warehouse = Dataset(spark, data_dir).new_warehouse("raw_sales", "platform_mapping")
    build_unchecked(warehouse, ["sales_fact"])
    dimensions = {
        "genre_id": warehouse.read("dim_genre"),
        "publisher_id": warehouse.read("dim_publisher"),
    }
    joined = joins.join_dimensions(
        warehouse.read("sales_fact"), dimensions, spread_by="game_name"
    )
    return joined.select(
        *sales.GRAIN, "manufacturer", "genre_name", "publisher_name", "global_sales"
    )


def join_normalized_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct raw sales name to the ids of all raw games with the same normalized name."""
    dataset = Dataset(spark, data_dir)
    sales_names = rows.build_dimension(dataset.table("raw_sales"), "name", "sales_name")
    matches = joins.join_on_name(
        sales_names, dataset.table("raw_games"), "sales_name", "name", right_key="id"
    )
    return matches.select("sales_name", "id")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw table from a warehouse by name."""
    return Dataset(spark, data_dir).new_warehouse("raw_games").read("raw_games")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per release year by querying the registered view with Spark SQL."""
    build_unchecked(
        Dataset(spark, data_dir).new_warehouse("raw_sales"), ["sales_stage"]
    )
    return spark.sql(
        "SELECT release_year, count(*) AS sales_rows FROM sales_stage GROUP BY release_year"
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged catalogue to a table and read it back."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored(
        "games", dataset.catalog.select("id", "game_name", "release_date", "updated_at")
    )


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived exports, fully overwrite them with the raw sales and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    archived = exports.parse_lines(
        exports.extract_archive_lines(dataset.table("sales_csv"))
    )
    warehouse.replace("raw_sales", exports.accepted_rows(archived))
    warehouse.replace("raw_sales", dataset.table("raw_sales"))
    return warehouse.read("raw_sales")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts of a load, counting rows during the write."""
    dataset = Dataset(spark, data_dir)
    raw_sales = dataset.table("raw_sales")
    rows_written = dataset.new_warehouse().replace("raw_sales", raw_sales)
    return create_report_df(
        spark,
        [(rows_written, len(raw_sales.columns))],
        "row_count bigint, column_count int",
    )
