"""Merge sales and the catalogue into one master record per game, for game-level analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import surrogate_key
from playledger.functions.numbers import sum_hundredths
from playledger.plans.enriched import CATALOG_SCORES, most_rated_games, with_match_name
from playledger.plans.sales import GRAIN

ATTRIBUTES = ("genre_name", "publisher_name", "developer", "esrb_rating")


def game_master(sales_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per `match_name` in either source, across all years.

    Each attribute comes from the best-selling row where it is populated, so other platforms fill in missing values.
    The scores and the spelling of the name come from the most-rated catalogue match, if there is one.
    """
    sales_order = F.struct(-F.ifnull("global_sales", F.lit(0.0)), *GRAIN)

    def pick_best_seller_value(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column) != "", sales_order)).alias(column)

    game_sales_df = (
        with_match_name(sales_df)
        .groupBy("match_name")
        .agg(
            *map(pick_best_seller_value, ["game_name", *ATTRIBUTES]),
            F.min("release_year").alias("first_sales_year"),
            F.count("*").alias("sales_rows"),
            sum_hundredths("global_sales").alias("units"),
        )
    )
    most_rated_df = most_rated_games(
        catalog_df, catalog_name="game_name", catalog_year="release_year"
    )
    return game_sales_df.join(most_rated_df, "match_name", "full").select(
        surrogate_key("match_name").alias("game_key"),
        F.coalesce("catalog_name", "game_name").alias("game_name"),
        F.least("first_sales_year", "catalog_year").alias("release_year"),
        *ATTRIBUTES,
        F.ifnull("sales_rows", F.lit(0)).alias("sales_rows"),
        "units",
        "catalog_game_id",
        *CATALOG_SCORES,
    )
