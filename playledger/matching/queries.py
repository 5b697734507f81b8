"""Name matching queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.matching import franchises, groups, model
from playledger.plans.dataset import Dataset


def title_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue games that could collide in a join on name, including former names."""
    data = Dataset(spark, data_dir)
    return groups.group_confusable_games(
        data.table("raw_games"), data.table("game_feed")
    )


def publisher_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspellings and case variants of publisher names to a canonical name."""
    return groups.resolve_publisher_aliases(Dataset(spark, data_dir).unit_sales)


def franchise_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank franchises by total units sold, including sequels, editions and spin-offs."""
    data = Dataset(spark, data_dir)
    return franchises.franchise_sales(data.unit_sales, data.catalog)


def sequel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales of second, third and later instalments with those of their predecessors."""
    return franchises.sequel_sales(Dataset(spark, data_dir).unit_sales)


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sales row to its most likely catalogue game, accounting for remakes and spelling variants."""
    data = Dataset(spark, data_dir)
    genres = data.table("raw_game_genres")
    platforms = data.table("raw_game_platforms")
    return model.match_titles(
        data.sales_in_place(), data.catalog, genres, platforms
    ).rows
