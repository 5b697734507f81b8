"""Enrich sales with catalogue scores. The two sources share no key, so they are joined on game name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import match_key
from playledger.operators.joins import lookup, join_on_name
from playledger.operators.ranking import first_row_per_group
from playledger.operators.rows import keep_at_most
from playledger.plans.sales import REGIONS

# The last year fully covered by the sales exports.
LAST_SALES_YEAR = 2016

CATALOG_SCORES = (
    "metacritic_score",
    "user_rating",
    "ratings_count",
    "average_playtime_hours",
)

ENRICHED_COLUMNS = (
    "game_platform_id",
    "game_id",
    "game_name",
    "platform_code",
    "platform_name",
    "manufacturer",
    "release_year",
    "esrb_rating",
    "genre_id",
    "publisher_id",
    "developer",
    *REGIONS.values(),
    "global_sales",
    *CATALOG_SCORES,
)


def filter_covered_years(sales: DataFrame) -> DataFrame:
    """Filter sales to the release years covered by the exports."""
    return keep_at_most(sales, "release_year", LAST_SALES_YEAR)


def with_match_name(df: DataFrame) -> DataFrame:
    """Add `match_name`, the join key between sales and the catalogue."""
    return df.withColumn("match_name", match_key("game_name"))


def matched_pairs(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the enriched fact rows, each with the `catalog_game_id` of its matched catalogue game."""
    scores_df = catalog.select(
        "game_id", "game_name", *CATALOG_SCORES
    ).withColumnsRenamed({"game_id": "catalog_game_id", "game_name": "catalog_name"})
    pairs_df = join_on_name(
        filter_covered_years(sales),
        scores_df,
        "game_name",
        "catalog_name",
        "catalog_game_id",
    )
    return pairs_df.select(*ENRICHED_COLUMNS, "catalog_game_id")


def enriched_fact(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per sales row and catalogue game of the same name. Remakes cause join fan-out."""
    return matched_pairs(sales, catalog).drop("catalog_game_id")


def most_rated_games(catalog: DataFrame, **extra_columns: str) -> DataFrame:
    """Return the scores and `catalog_game_id` of the game with the most ratings for each `match_name`.

    `extra_columns` selects additional catalogue columns, given as `alias="source_column"`.
    """
    top_df = first_row_per_group(
        with_match_name(catalog),
        ["match_name"],
        [F.desc_nulls_last("ratings_count"), "game_id"],
    )
    renamed = (
        F.col(column).alias(alias)
        for alias, column in {"catalog_game_id": "game_id", **extra_columns}.items()
    )
    return top_df.select("match_name", *CATALOG_SCORES, *renamed)


def with_best_match(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join sales in the covered years to the scores of their most-rated name match, without fan-out."""
    matched_df = lookup(
        with_match_name(filter_covered_years(sales)),
        most_rated_games(catalog),
        "match_name",
        how="inner",
    )
    return matched_df.drop("match_name")
