"""Analytics on the catalogue and its genre and platform family child tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import surrogate_key
from playledger.functions.numbers import finite, percent
from playledger.functions.text import blank_to_null
from playledger.operators.ranking import top_n, top_n_per_group
from playledger.operators.rows import conform_columns, with_optimizer_barrier
from playledger.sources.pages import MAX_PAGES, PAGE_SIZE

PRIOR_VOTES = 50


def get_top_rated_games(
    games: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the top-rated raw games, paginated as in a full crawl."""
    ratings = games.select("id", "name", finite("rating").alias("rating"))
    page_no = F.ceil(F.col("place") / page_size).cast("int")
    top_rated = top_n(
        ratings, [F.desc_nulls_last("rating"), "id"], page_size * max_pages
    )
    return top_rated.select("id", "place", page_no.alias("page_no"), "name", "rating")


def best_rated_per_year(
    catalog: DataFrame, limit: int = 10, prior_votes: int = PRIOR_VOTES
) -> DataFrame:
    """Return the top games per release year, ranked by Bayesian average user rating.

    A plain mean favours games with few votes, so each rating is smoothed with `prior_votes` additional votes at
    the mean rating of all rated games.
    """
    rating = F.col("user_rating")
    votes = F.col("ratings_count").cast("double")
    rated = catalog.where(rating.isNotNull() & (votes > 0))
    prior_mean = rated.agg(F.avg(rating)).scalar()
    weighted = rated.select(
        "release_year", "game_id", "game_name", "user_rating", "ratings_count"
    ).withColumn(
        "weighted_rating",
        (rating * votes + prior_mean * prior_votes) / (votes + prior_votes),
    )
    return top_n_per_group(
        weighted, ["release_year"], [F.desc("weighted_rating"), "game_id"], limit
    )


def get_distinct_child_values(child_df: DataFrame, value_col: str) -> DataFrame:
    """Return each game's distinct non-null values from a child table."""
    return child_df.select("id", value_col).dropna().distinct()


def ratings_by_genre_and_platform(
    catalog: DataFrame, genres: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Aggregate scores and playtime by genre and platform family. `catalog` must include the raw `id`."""
    rating = F.col("user_rating")
    votes = F.when(
        (F.col("ratings_count") > 0) & rating.isNotNull(),
        F.col("ratings_count").cast("double"),
    )
    return (
        catalog.join(get_distinct_child_values(genres, "genre"), "id")
        .join(get_distinct_child_values(platforms, "platform"), "id")
        .groupBy("genre", "platform")
        .agg(
            F.count("*").alias("game_count"),
            F.avg("metacritic_score").alias("mean_press_score"),
            F.avg("average_playtime_hours").alias("mean_playtime_hours"),
            (F.sum(rating * votes) / F.sum(votes)).alias("weighted_rating"),
        )
    )


def _crosswalk(sales_labels: DataFrame, catalog_labels: DataFrame) -> DataFrame:
    """Count games per (sales label, catalogue label) pair, with each pair's share of the sales label's games.

    Each input has two columns: the label, followed by `catalog_game_id`.
    """
    sales_col = sales_labels.columns[0]
    catalog_col = catalog_labels.columns[0]
    games = with_optimizer_barrier(sales_labels.dropna().distinct())
    return (
        games.join(catalog_labels.dropna().distinct(), "catalog_game_id")
        .groupBy(sales_col, catalog_col)
        .agg(F.count("*").alias("game_count"))
        .join(games.groupBy(sales_col).agg(F.count("*").alias("all_games")), sales_col)
        .select(
            sales_col,
            catalog_col,
            "game_count",
            percent("game_count", "all_games").alias("share_pct"),
        )
    )


def genre_crosswalk(matched_sales: DataFrame, genres: DataFrame) -> DataFrame:
    """Cross-tabulate matched games by sales genre and catalogue genre."""
    return _crosswalk(
        conform_columns(
            matched_sales,
            {"sales_genre": "genre_name", "catalog_game_id": "catalog_game_id"},
        ),
        conform_columns(
            genres, {"catalog_genre": "genre", "catalog_game_id": surrogate_key("id")}
        ),
    )


def platform_crosswalk(matched_sales: DataFrame, platforms: DataFrame) -> DataFrame:
    """Cross-tabulate matched games by sales platform and catalogue platform family."""
    return _crosswalk(
        matched_sales.select("platform_code", "catalog_game_id"),
        conform_columns(
            platforms,
            {"catalog_platform": "platform", "catalog_game_id": surrogate_key("id")},
        ),
    )


def age_rating_crosswalk(matched_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross-tabulate matched games by their ESRB ratings in the sales exports and the catalogue."""
    rating = blank_to_null("esrb_rating")
    return _crosswalk(
        conform_columns(
            matched_sales,
            {"sales_rating": rating, "catalog_game_id": "catalog_game_id"},
        ),
        conform_columns(
            catalog, {"catalog_rating": rating, "catalog_game_id": "game_id"}
        ),
    )
