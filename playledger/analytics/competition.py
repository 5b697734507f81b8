"""Market competition metrics for publishers and platforms.

`sales` is the sales fact table with genre and publisher names, as in `market`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.analytics.market import totals_by, units
from playledger.functions.numbers import percent, sum_hundredths
from playledger.operators.rows import with_optimizer_barrier


def publisher_concentration(sales: DataFrame) -> DataFrame:
    """Return the top publisher and market concentration per release year and genre, among publishers with sales.

    `herfindahl` is the sum of squared percentage shares: 10,000 for a monopoly, near 0 for a fragmented market.
    """
    keys = ["release_year", "genre_name"]
    units_sold = F.col("units")
    publishers = totals_by(
        sales.where(F.isnotnull("publisher_name")), *keys, "publisher_name"
    ).where(units_sold > 0)
    total_units = sum_hundredths(units_sold)
    return publishers.groupBy(*keys).agg(
        F.count("*").alias("publisher_count"),
        total_units.alias("units"),
        F.min_by("publisher_name", F.struct(-units_sold, "publisher_name")).alias(
            "leader"
        ),
        percent(F.max(units_sold), total_units).alias("leader_share_pct"),
        (10_000 * F.sum(units_sold * units_sold) / (total_units * total_units)).alias(
            "herfindahl"
        ),
    )


def publisher_cohorts(sales: DataFrame) -> DataFrame:
    """Compute cohort retention: the publishers releasing a game each year, grouped by their first release year."""
    keys = ["publisher_name", "release_year"]
    publisher_years = totals_by(sales.dropna(subset=keys), *keys)
    debut_year = F.min("release_year").over(Window.partitionBy("publisher_name"))
    cohorts = (
        publisher_years.withColumn("debut_year", debut_year)
        .groupBy("debut_year", "release_year")
        .agg(
            F.count("*").alias("active_publishers"),
            sum_hundredths("units").alias("units"),
        )
    )
    cohort_size = F.max("active_publishers").over(Window.partitionBy("debut_year"))
    return cohorts.withColumn("active_pct", percent("active_publishers", cohort_size))


def platform_exclusivity(sales: DataFrame) -> DataFrame:
    """Count each platform's exclusive games and compute their share of its sales."""
    platform_sales = with_optimizer_barrier(
        sales.select("game_name", "platform_code", "global_sales")
    )
    games = platform_sales.groupBy("game_name").agg(
        F.count("*").alias("platforms"),
        F.min("platform_code").alias("platform_code"),
        units(),
    )
    exclusives = (
        games.where(F.col("platforms") == 1)
        .groupBy("platform_code")
        .agg(
            F.count("*").alias("exclusive_games"),
            sum_hundredths("units").alias("exclusive_units"),
        )
    )
    return (
        totals_by(platform_sales, "platform_code")
        .withColumnRenamed("sales_rows", "game_count")
        .join(exclusives, "platform_code", "left")
        .fillna(0)
        .withColumn("exclusive_pct", percent("exclusive_units", "units"))
    )
