"""Score analytics: correlation with sales and agreement between the two sources.

`matched_sales` is the sales fact table enriched with the scores of each row's best catalogue match; see
`plans.enriched.with_best_match`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.statistics import fit_linear_regressions, with_median
from playledger.plans.enriched import CATALOG_SCORES, LAST_SALES_YEAR, with_match_name
from playledger.reports import create_report_df

SALES_SCORES = ("critic_score", "user_score")
MIN_REGRESSION_ROWS = 30


def pair_scores_with_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build long-format correlation input with scores as `x` and global sales as `y`.

    Sales export scores share a row with their sales total. Catalogue scores count once per enriched fact row, but
    that join is never materialized: scores and totals are emitted as separate rows with `match_name` as the join key.
    """
    null = F.lit(None)

    def build_observation(
        score_name: str, join_key: Column, x: Column, y: Column
    ) -> Column:
        fields = F.struct(F.lit(score_name), join_key, x, y)
        return fields.cast(
            "struct<score_name string, match_name string, x double, y double>"
        )

    match_name = F.col("match_name")
    global_sales = F.col("global_sales")
    sales_join_key = F.when(F.col("release_year") <= LAST_SALES_YEAR, match_name)
    sales_structs = [
        build_observation(score, null, F.col(score), global_sales)
        for score in SALES_SCORES
    ]
    sales_structs += [
        build_observation(score, sales_join_key, null, global_sales)
        for score in CATALOG_SCORES
    ]
    catalog_structs = [
        build_observation(score, match_name, F.col(score), null)
        for score in CATALOG_SCORES
    ]
    sales_long = with_match_name(sales.where(global_sales.isNotNull())).select(
        F.inline(F.array(*sales_structs))
    )
    catalog_long = with_match_name(catalog).select(F.inline(F.array(*catalog_structs)))
    values = sales_long.dropna("all", subset=["match_name", "x"]).union(
        catalog_long.dropna(subset=["match_name", "x"])
    )
    return values.withColumn("weight", F.lit(1))


def correlations(
    sales: DataFrame, catalog: DataFrame, method: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each score's correlation with units sold, using `statistics.pearson` or `statistics.spearman`."""
    score_names = create_report_df(
        sales.sparkSession, zip(SALES_SCORES + CATALOG_SCORES), "score_name string"
    )
    coefficients = method(
        pair_scores_with_sales(sales, catalog), "score_name", "match_name"
    )
    return score_names.join(coefficients, "score_name", "left").fillna(
        {"pair_count": 0}
    )


def sales_by_score_band(matched_sales: DataFrame) -> DataFrame:
    """Return mean and median sales and the million-seller count per 10-point press score band; 100 is in band 90."""
    score = F.col("metacritic_score")
    units_sold = F.col("global_sales")
    weight = F.col("weight")
    band = (
        F.when(score >= 90, 90)
        .otherwise(score - score % 10)
        .cast("int")
        .alias("score_band")
    )
    histogram = (
        matched_sales.where(units_sold.isNotNull())
        .groupBy(band, units_sold)
        .agg(F.count("*").alias("weight"))
    )
    return (
        with_median(histogram, "score_band", "global_sales", "median_units")
        .groupBy("score_band")
        .agg(
            F.sum(weight).alias("sales_rows"),
            F.sum(F.when(units_sold >= 1, weight).otherwise(0)).alias(
                "million_sellers"
            ),
            (F.sum(units_sold * weight) / F.sum(weight)).alias("mean_units"),
            F.max("median_units").alias("median_units"),
        )
    )


def source_agreement(matched_sales: DataFrame) -> DataFrame:
    """Compare the sales export and catalogue scores of matched games per release year."""

    def build_score_pair(
        score_kind: str, sales_score: Column, catalog_score: Column
    ) -> Column:
        return F.struct(F.lit(score_kind), sales_score, catalog_score).cast(
            "struct<score_kind string, in_sales double, in_catalog double>"
        )

    score_pairs = F.array(
        build_score_pair("press", F.col("critic_score"), F.col("metacritic_score")),
        # Player scores use a 10-point scale in the exports and a 5-point scale in the catalogue.
        build_score_pair("player", F.col("user_score"), 2 * F.col("user_rating")),
    )
    return (
        matched_sales.select("release_year", F.inline(score_pairs))
        .dropna()
        .groupBy("release_year", "score_kind")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("in_sales").alias("mean_sales_score"),
            F.avg("in_catalog").alias("mean_catalog_score"),
            F.avg(F.abs(F.col("in_sales") - F.col("in_catalog"))).alias("mean_gap"),
        )
    )


def regression_by_genre(
    matched_sales: DataFrame, min_rows: int = MIN_REGRESSION_ROWS
) -> DataFrame:
    """Fit a linear regression of log units sold on press and player scores for each genre."""
    features = ["metacritic_score", "user_rating"]
    valid_df = matched_sales.where(F.col("global_sales") > 0).dropna(
        subset=["genre_name", *features]
    )
    fits = fit_linear_regressions(
        valid_df.withColumn("log_units", F.ln("global_sales")),
        "genre_name",
        "log_units",
        features,
    )
    return fits.where(F.col("row_count") >= min_rows).withColumnsRenamed(
        {
            "row_count": "sales_rows",
            "first_slope": "press_slope",
            "second_slope": "player_slope",
        }
    )
