"""Units sold, by game, genre, platform, publisher, region and year.

`sales` is the sales fact table. Functions that use genre or publisher names require those columns, as provided by
`plans.sales.sales_with_dimension_names`. Units are in millions, and a null total counts as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.functions.numbers import (
    to_hundredths,
    percent,
    row_total,
    sum_amounts,
    sum_hundredths,
)
from playledger.operators.ordering import OrderedRows, with_rank
from playledger.operators.ranking import top_n, top_n_per_group
from playledger.operators.rows import with_optimizer_barrier
from playledger.operators.totals import with_share
from playledger.plans.sales import REGIONS
from playledger.session import shuffle_partitions

NICHE_GENRES = ("Puzzle", "Adventure", "Strategy")
CUBE_DIMENSIONS = ("release_year", "genre_name", "manufacturer")


def units() -> Column:
    return sum_hundredths("global_sales").alias("units")


def _row_count(alias: str = "sales_rows") -> Column:
    return F.count("*").alias(alias)


def _game_count() -> Column:
    return F.count_distinct("game_name").alias("game_count")


def _units_desc_order() -> list[ColumnOrName]:
    return [F.desc("units"), "game_name"]


def _region_units() -> list[Column]:
    return [sum_amounts(column).alias(region) for region, column in REGIONS.items()]


def totals_by(sales: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate `sales_rows` and `units` by the given columns."""
    return sales.groupBy(*group_cols).agg(_row_count(), units())


def grand_total(sales: DataFrame) -> DataFrame:
    """Aggregate the entire sales fact table into one summary row."""
    null_total_count = F.count_if(F.isnull("global_sales")).alias("rows_without_total")
    return sales.agg(units(), _row_count(), null_total_count, _game_count())


def top_games(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best-selling games, with units summed across platforms."""
    games = sales.groupBy("game_name").agg(units(), _row_count("platform_count"))
    return top_n(games, _units_desc_order(), limit).select(
        "game_name", "place", "units", "platform_count"
    )


def top_games_per_genre_year(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best-selling games per genre and release year."""
    keys = ["release_year", "genre_name"]
    games = sales.groupBy(*keys, "game_name").agg(units())
    return top_n_per_group(games, keys, _units_desc_order(), limit).select(
        *keys, "game_name", "place", "units"
    )


def market_share_by(sales: DataFrame, group_col: ColumnOrName) -> DataFrame:
    """Compute units and market share per group."""
    return with_share(totals_by(sales, group_col), "units")


def niche_share(
    sales: DataFrame, niche_genres: Sequence[str] = NICHE_GENRES
) -> DataFrame:
    """Compare the combined market share of `niche_genres` with that of all other genres."""
    genre_group = F.when(F.col("genre_name").isin(*niche_genres), "niche").otherwise(
        "other"
    )
    return market_share_by(sales, genre_group.alias("genre_group"))


def by_manufacturer(sales: DataFrame) -> DataFrame:
    """Aggregate units by console manufacturer. Unmapped platforms are grouped under null."""
    return (
        totals_by(sales, "manufacturer", "platform_code")
        .groupBy("manufacturer")
        .agg(
            _row_count("platform_count"),
            F.sum("sales_rows").alias("sales_rows"),
            sum_hundredths("units").alias("units"),
        )
    )


def by_region(sales: DataFrame) -> DataFrame:
    """Compute units and market share per region. A row with a null in one region still counts toward the others."""
    totals = sales.agg(*_region_units()).withColumn("world", row_total(*REGIONS))
    regions = totals.unpivot("world", list(REGIONS), "region", "units")
    return regions.select(
        "region", "units", percent("units", "world").alias("share_pct")
    )


def by_publisher(sales: DataFrame) -> DataFrame:
    """Return each publisher's game count, units and rank."""
    publishers = sales.groupBy("publisher_name").agg(
        _game_count(), _row_count(), units()
    )
    return with_rank(publishers, "units", spread_by="publisher_name")


def genre_trends(sales: DataFrame) -> DataFrame:
    """Compute each genre's market share per release year, along with its share in the previous calendar year."""
    shares = with_share(
        sales.groupBy("release_year", "genre_name").agg(units()),
        "units",
        ["release_year"],
    )
    window = Window.partitionBy("genre_name").orderBy("release_year")
    is_consecutive_year = (
        F.lag("release_year").over(window) == F.col("release_year").cast("bigint") - 1
    )
    return shares.withColumn(
        "previous_share_pct",
        F.when(is_consecutive_year, F.lag("share_pct").over(window)),
    )


def platform_dominance(sales: DataFrame) -> DataFrame:
    """Compute each platform's market share and rank per release year."""
    totals = sales.groupBy("release_year", "platform_code", "manufacturer").agg(units())
    rank = F.rank().over(Window.partitionBy("release_year").orderBy(F.desc("units")))
    return with_share(totals, "units", ["release_year"]).withColumn("place", rank)


def platform_lifecycle(sales: DataFrame) -> DataFrame:
    """Aggregate each platform's sales by years since its first release, and flag its peak year."""
    totals = totals_by(
        sales.where(F.isnotnull("release_year")), "platform_code", "release_year"
    )
    platform_window = Window.partitionBy("platform_code")
    cumulative_window = platform_window.orderBy("release_year")
    return totals.select(
        "platform_code",
        "release_year",
        (
            F.col("release_year").cast("bigint")
            - F.min("release_year").over(cumulative_window)
        ).alias("age_years"),
        "sales_rows",
        "units",
        sum_amounts("units", over=cumulative_window).alias("cumulative_units"),
        (
            F.row_number().over(
                platform_window.orderBy(F.desc("units"), "release_year")
            )
            == 1
        ).alias("is_peak"),
    )


def regional_preferences(sales: DataFrame) -> DataFrame:
    """Compute each genre's market share per region and across all four regions combined."""
    genres = (
        sales.groupBy("genre_name")
        .agg(*_region_units())
        .withColumn("world", row_total(*REGIONS))
    )
    unpivoted = genres.unpivot(
        ["genre_name", "world"], list(REGIONS), "region", "units"
    )
    shares = with_share(
        with_share(unpivoted, "units", ["region"]),
        "world",
        ["region"],
        "world_share_pct",
    )
    return shares.select(
        "region", "genre_name", "units", "share_pct", "world_share_pct"
    )


def concentration(sales: DataFrame) -> DataFrame:
    """Rank all games by units sold and compute the cumulative market share."""
    games = OrderedRows.of(sales.groupBy("game_name").agg(units()), _units_desc_order())
    running_totals = games.with_running_sums(
        {"place": F.lit(1), "so_far": to_hundredths("units")}
    ).rows
    cumulative_units = F.col("so_far") / 100
    return running_totals.select(
        "game_name",
        "place",
        "units",
        cumulative_units.alias("cumulative_units"),
        percent(
            cumulative_units, games.rows.agg(sum_hundredths("units")).scalar()
        ).alias("cumulative_pct"),
    )


def cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over every grouping set of year, genre and manufacturer.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for year, 2 for genre and 1 for manufacturer.
    """
    measures = [*REGIONS.values(), "global_sales"]
    sums = [sum_amounts(measure).alias(measure) for measure in measures]
    sales = with_optimizer_barrier(
        sales.select("game_name", *CUBE_DIMENSIONS, *measures)
    )
    base_totals = sales.groupBy(*CUBE_DIMENSIONS).agg(_row_count(), *sums)
    totals = (
        _explode_grouping_sets(base_totals)
        .groupBy("group")
        .agg(F.sum("sales_rows").alias("sales_rows"), *sums)
    )
    # Count distinct games by summing first-occurrence flags. Sets of names would store each name eight times.
    flag_counts = F.array(
        *(
            F.sum(F.bit_get("firsts", F.lit(bit)))
            for bit in range(2 ** len(CUBE_DIMENSIONS))
        )
    )
    flagged = _with_first_occurrence_mask(sales.select("game_name", *CUBE_DIMENSIONS))
    base_counts = flagged.groupBy(*CUBE_DIMENSIONS).agg(flag_counts.alias("marks"))
    game_counts = (
        _explode_grouping_sets(base_counts)
        .groupBy("group")
        .agg(F.sum(F.get("marks", "rolled_up")).alias("game_count"))
    )
    return totals.join(game_counts, "group").select(
        "group.*", "sales_rows", "game_count", *measures
    )


def _with_first_occurrence_mask(sales: DataFrame) -> DataFrame:
    """Add the `firsts` bitmask, where bit `rolled_up` flags a game's first row in each group of that grouping set.

    Every subset of three dimensions is a prefix of one of their rotations, so three sort orders cover all eight.
    """
    num_dims = len(CUBE_DIMENSIONS)
    # Each task sorts its partition once per rotation, so scale up the partition count by the same factor.
    num_partitions = num_dims * shuffle_partitions(sales.sparkSession)
    flagged = sales.repartition(num_partitions, "game_name").withColumn(
        "firsts", F.lit(0)
    )
    for rotation in range(num_dims):
        sort_cols = [*CUBE_DIMENSIONS[rotation:], *CUBE_DIMENSIONS[:rotation]]
        game_window = Window.partitionBy("game_name").orderBy(*sort_cols)
        mask = F.col("firsts")
        for prefix_len in range(1, num_dims) if rotation else range(num_dims + 1):
            grouping_id = sum(
                2 ** (num_dims - 1 - CUBE_DIMENSIONS.index(name))
                for name in sort_cols[prefix_len:]
            )
            group_key = F.struct("game_name", *sort_cols[:prefix_len])
            mask += F.when(
                F.lag(group_key).over(game_window) == group_key, 0
            ).otherwise(2**grouping_id)
        flagged = flagged.withColumn("firsts", mask)
    return flagged


def _explode_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set of the cube, adding its grouping key as `group`."""
    grouping_id = F.col("rolled_up")
    bits = reversed(range(len(CUBE_DIMENSIONS)))
    group_cols = [
        F.when(F.bit_get(grouping_id, F.lit(bit)) == 0, F.col(name)).alias(name)
        for name, bit in zip(CUBE_DIMENSIONS, bits, strict=True)
    ]
    grouping_ids = F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    return df.withColumn("rolled_up", grouping_ids).withColumn(
        "group", F.struct(grouping_id, *group_cols)
    )
