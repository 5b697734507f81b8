"""Franchise sales analysis. Games are grouped with their sequels, editions and spin-offs by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.analytics.market import units
from playledger.functions.numbers import percent, sum_hundredths
from playledger.functions.titles import instalment, series_key, series_name
from playledger.operators.joins import lookup
from playledger.operators.ordering import with_rank
from playledger.scratch import materialize

MIN_PARENT_WORDS = 2


def _find_spin_off_parents(titles: DataFrame) -> DataFrame:
    """Map each spin-off `series` to its `parent`: the shortest series from the same publisher that prefixes it."""
    publisher_series = titles.select("series", "publisher_id").dropna().distinct()
    prefixes = (
        publisher_series.withColumn("words", F.split("series", " "))
        .select("*", F.posexplode("words").alias("length", "next_word"))
        .where(F.col("length") >= MIN_PARENT_WORDS)
        .select(
            "series",
            "publisher_id",
            F.array_join(F.slice("words", 1, F.col("length")), " ").alias("parent"),
        )
    )
    matches = lookup(
        prefixes,
        publisher_series.withColumnRenamed("series", "parent"),
        "parent",
        "publisher_id",
        how="inner",
    )
    return matches.groupBy("series").agg(F.min("parent").alias("parent"))


def franchise_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank all franchises with sales by units sold, and add their catalogue statistics."""
    titles = sales.groupBy("game_name", "publisher_id").agg(
        units(),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )
    titles = materialize(titles.withColumn("series", series_key("game_name")))
    parents = materialize(_find_spin_off_parents(titles))

    def with_franchise_key(df: DataFrame) -> DataFrame:
        return lookup(df, parents, "series").withColumn(
            "franchise_key", F.coalesce("parent", "series")
        )

    aggregations = [
        sum_hundredths("units").alias("units"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    games = (
        with_franchise_key(titles)
        .groupBy("franchise_key", "series", "game_name")
        .agg(*aggregations)
    )
    sales_sort_key = F.struct(-F.col("units"), "game_name")
    sales_stats = games.groupBy("franchise_key").agg(
        series_name(F.min_by("game_name", F.struct("series", sales_sort_key))).alias(
            "franchise_name"
        ),
        F.min_by("game_name", sales_sort_key).alias("best_seller"),
        F.count("*").alias("title_count"),
        *aggregations,
    )
    catalog_stats = (
        with_franchise_key(catalog.withColumn("series", series_key("game_name")))
        .groupBy("franchise_key")
        .agg(
            F.count("*").alias("catalog_games"),
            F.avg("metacritic_score").alias("mean_press_score"),
        )
    )
    franchises = sales_stats.join(catalog_stats, "franchise_key", "left").fillna(
        {"catalog_games": 0}
    )
    return with_rank(franchises, "units", spread_by="franchise_key")


def sequel_sales(sales: DataFrame) -> DataFrame:
    """Compare sequel sales with the previous instalment's, by instalment number, where both have sales.

    `typical_ratio` is the geometric mean of sequel units divided by predecessor units. Editions are rolled up into
    their base game, and titles with no instalment number are excluded.
    """
    titles = sales.groupBy("game_name").agg(units())
    instalments = materialize(
        titles.select(
            series_key("game_name").alias("series"),
            instalment("game_name").alias("instalment"),
            "units",
        )
        .groupBy("series", "instalment")
        .agg(sum_hundredths("units").alias("units"))
        .where(F.col("units") > 0)
    )
    predecessors = instalments.select("series", F.col("instalment") + 1, "units").toDF(
        "series", "instalment", "before"
    )
    ratio = F.col("units") / F.col("before")
    return (
        instalments.join(predecessors, ["series", "instalment"])
        .groupBy("instalment")
        .agg(
            F.count("*").alias("sequel_count"),
            sum_hundredths("units").alias("units"),
            percent(F.count_if(ratio > 1), F.count("*")).alias("outsold_pct"),
            F.exp(F.avg(F.ln(ratio))).alias("typical_ratio"),
        )
    )
