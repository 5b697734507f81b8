"""Analytics query entry points. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import catalog, competition, estimates, market, scores
from playledger.operators.statistics import pearson, spearman
from playledger.plans.dataset import Dataset
from playledger.plans.enriched import with_best_match


def sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold worldwide."""
    return market.grand_total(Dataset(spark, data_dir).unit_sales)


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling games."""
    return market.top_games(Dataset(spark, data_dir).unit_sales)


def top_games_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling games per genre and release year."""
    return market.top_games_per_genre_year(Dataset(spark, data_dir).unit_sales)


def sales_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and market share per genre."""
    return market.market_share_by(Dataset(spark, data_dir).unit_sales, "genre_name")


def sales_genre_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the market share of niche genres with that of all other genres."""
    return market.niche_share(Dataset(spark, data_dir).unit_sales)


def sales_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units by console manufacturer."""
    return market.by_manufacturer(Dataset(spark, data_dir).unit_sales)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and market share for each of the four regions."""
    return market.by_region(Dataset(spark, data_dir).unit_sales)


def sales_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's game count, units and rank."""
    return market.by_publisher(Dataset(spark, data_dir).unit_sales)


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's market share per release year, along with its share in the previous year."""
    return market.genre_trends(Dataset(spark, data_dir).unit_sales)


def platform_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's market share and rank per release year."""
    return market.platform_dominance(Dataset(spark, data_dir).unit_sales)


def platform_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's yearly and cumulative sales, with its peak year flagged."""
    return market.platform_lifecycle(Dataset(spark, data_dir).unit_sales)


def regional_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's regional market share with its worldwide share."""
    return market.regional_preferences(Dataset(spark, data_dir).unit_sales)


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games by units sold, with cumulative market share as a measure of concentration."""
    return market.concentration(Dataset(spark, data_dir).unit_sales)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales cube used by the dashboard's year, genre and manufacturer filters."""
    dataset = Dataset(spark, data_dir)
    return dataset.stored("sales_cube", market.cube(dataset.unit_sales))


def publisher_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top publisher and market concentration per genre and year."""
    return competition.publisher_concentration(Dataset(spark, data_dir).unit_sales)


def publisher_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly publisher retention, with cohorts defined by first release year."""
    return competition.publisher_cohorts(Dataset(spark, data_dir).unit_sales)


def platform_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each platform's sales that comes from exclusive games."""
    return competition.platform_exclusivity(Dataset(spark, data_dir).unit_sales)


def score_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each score with units sold."""
    dataset = Dataset(spark, data_dir)
    return scores.correlations(dataset.sales, dataset.catalog, pearson)


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of each score with units sold, which is robust to sales outliers."""
    dataset = Dataset(spark, data_dir)
    return scores.correlations(dataset.sales, dataset.catalog, spearman)


def score_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median sales and the million-seller count per press score band."""
    return scores.sales_by_score_band(Dataset(spark, data_dir).matched_sales)


def source_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of matched games across the two sources."""
    dataset = Dataset(spark, data_dir)
    return scores.source_agreement(with_best_match(dataset.sales, dataset.catalog))


def score_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log units sold on press and player scores for each genre."""
    return scores.regression_by_genre(Dataset(spark, data_dir).matched_sales)


def top_rated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 top-rated catalogue games as 250 pages of 40."""
    return catalog.get_top_rated_games(Dataset(spark, data_dir).table("raw_games"))


def best_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated games per year by Bayesian average, which discounts ratings with few votes."""
    return catalog.best_rated_per_year(Dataset(spark, data_dir).catalog)


def catalog_genre_platform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and playtime by catalogue genre and platform family."""
    dataset = Dataset(spark, data_dir)
    genres = dataset.table("raw_game_genres")
    platforms = dataset.table("raw_game_platforms")
    return catalog.ratings_by_genre_and_platform(dataset.catalog, genres, platforms)


def genre_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sales export genres to catalogue genres."""
    dataset = Dataset(spark, data_dir)
    return catalog.genre_crosswalk(
        dataset.matched_sales, dataset.table("raw_game_genres")
    )


def platform_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sales export platform codes to catalogue platform families."""
    dataset = Dataset(spark, data_dir)
    return catalog.platform_crosswalk(
        dataset.matched_sales, dataset.table("raw_game_platforms")
    )


def age_rating_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sales export ESRB ratings to catalogue ESRB ratings."""
    dataset = Dataset(spark, data_dir)
    return catalog.age_rating_crosswalk(dataset.matched_sales, dataset.catalog)


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct game and publisher counts per manufacturer and year."""
    return estimates.estimate_distinct_titles(Dataset(spark, data_dir).unit_sales)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of units sold per genre."""
    return estimates.estimate_sales_quantiles(Dataset(spark, data_dir).unit_sales)


def approx_heavy_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers that account for about 1% or more of the raw export's rows."""
    return estimates.find_heavy_hitter_publishers(
        Dataset(spark, data_dir).table("raw_sales")
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of titles present in both raw sources."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_source_overlap(
        dataset.table("raw_sales"), dataset.table("raw_games")
    )
