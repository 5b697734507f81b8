"""Catalogue staging and the ratings fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import to_date, to_utc
from playledger.functions.keys import surrogate_key
from playledger.functions.numbers import finite, null_outside
from playledger.functions.text import is_blank
from playledger.operators.merge import (
    filter_above_high_water_mark,
    high_water_mark_literal,
)
from playledger.operators.rows import (
    with_columns_computed_once,
    conform_columns,
    drop_blank,
    keep_positive,
)

MAX_PRESS_SCORE = 100
MAX_PLAYTIME_HOURS = 8760

FACT_COLUMNS = (
    "game_id",
    "game_name",
    "game_slug",
    "esrb_rating",
    "release_date",
    "release_year",
    "metacritic_score",
    "user_rating",
    "max_user_rating",
    "ratings_count",
    "average_playtime_hours",
    "updated_at",
)


def with_parsed_dates(games: DataFrame) -> DataFrame:
    """Add `release_date` and `updated_at` to raw games. Missing or invalid date strings parse to null."""
    return with_columns_computed_once(
        games, release_date=to_date("released"), updated_at=to_utc("updated")
    )


def drop_reason_conditions() -> dict[str, Column]:
    """Map each staging drop reason to its predicate on the output of `with_parsed_dates`."""
    return {
        "blank_name": is_blank("name"),
        # The catalogue uses 0 for an unknown playtime.
        "no_playtime": F.isnull("playtime") | (F.col("playtime") <= 0),
        "bad_released": F.isnotnull("released") & F.isnull("release_date"),
        "bad_updated": F.isnotnull("updated") & F.isnull("updated_at"),
    }


def plausible_press_score() -> Column:
    return null_outside("metacritic", 0, MAX_PRESS_SCORE)


def plausible_playtime() -> Column:
    return null_outside("playtime", high=MAX_PLAYTIME_HOURS)


def stage_catalog(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop invalid games, add keys, cast types and nullify outliers. `keep` lists raw columns to pass through."""
    drop_reasons = drop_reason_conditions()
    parsed_df = with_parsed_dates(keep_positive(drop_blank(games, "name"), "playtime"))
    columns = {
        "game_id": surrogate_key("id"),
        "game_name": F.trim("name"),
        "game_slug": "slug",
        "esrb_rating": F.trim("esrb_rating"),
        "metacritic_score": plausible_press_score(),
        "user_rating": finite("rating"),
        "max_user_rating": "rating_top",
        "ratings_count": "ratings_count",
        "average_playtime_hours": plausible_playtime(),
        "release_date": "release_date",
        "updated_at": "updated_at",
        **{name: name for name in keep},
    }
    return conform_columns(
        parsed_df.where(~drop_reasons["bad_released"] & ~drop_reasons["bad_updated"]),
        columns,
    )


def games_with_invalid_dates(games: DataFrame) -> DataFrame:
    """Return the raw games that staging drops for a non-null but unparseable release date or update time."""
    reasons = drop_reason_conditions()
    return (
        with_parsed_dates(games)
        .where(reasons["bad_released"] | reasons["bad_updated"])
        .select(games.columns)
    )


def catalog_fact(stage: DataFrame) -> DataFrame:
    """Return one row per staged game, with its release year. Passthrough columns come last."""
    passthrough_columns = [name for name in stage.columns if name not in FACT_COLUMNS]
    return stage.withColumn("release_year", F.year("release_date")).select(
        *FACT_COLUMNS, *passthrough_columns
    )


def fact_increment(games: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return fact rows for the raw games updated after the existing fact table's high-water mark.

    UTC offsets are under a day, so the raw date of such an update is at most one day before the mark's date.
    That string predicate is pushed down to Parquet, which skips older files without scanning them.
    """
    high_water_mark = high_water_mark_literal(fact_df, "updated_at")
    recent_df = filter_above_high_water_mark(
        games, "updated", F.date_sub(high_water_mark.cast("date"), 1).cast("string")
    )
    return filter_above_high_water_mark(
        catalog_fact(stage_catalog(recent_df)), "updated_at", high_water_mark
    )
