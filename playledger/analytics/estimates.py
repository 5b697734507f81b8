"""Approximate aggregations using mergeable sketches. Only fixed-size sketches are shuffled, never raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import blank_to_null, match_key

# Sketches with 2**14 buckets estimate cardinality with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Quantile rank error is at most the group's row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Frequent-item count error is at most 3.5 * total rows / MAX_ITEMS_TRACKED.
MAX_ITEMS_TRACKED = 10_000
HEAVY_HITTER_MIN_SHARE = 0.01


def estimate_distinct_titles(sales: DataFrame) -> DataFrame:
    """Estimate distinct games and publishers per manufacturer and year, merging the sketches for all-year totals."""
    yearly_sketches = sales.groupBy("manufacturer", "release_year").agg(
        F.count("*").alias("sales_rows"),
        F.hll_sketch_agg("game_name", HLL_LG_CONFIG_K).alias("games"),
        F.hll_sketch_agg("publisher_name", HLL_LG_CONFIG_K).alias("publishers"),
    )
    year = F.when(~F.col("all_years"), F.col("release_year"))
    return (
        yearly_sketches.withColumn("all_years", F.explode(F.lit([False, True])))
        .groupBy("manufacturer", year.alias("release_year"), "all_years")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"),
            F.hll_sketch_estimate(F.hll_union_agg("publishers")).alias(
                "approx_publishers"
            ),
        )
    )


def estimate_sales_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of units sold per genre."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "global_sales", list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        sales.groupBy("genre_name")
        .agg(
            F.count("global_sales").alias("sales_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
        .where(F.col("sales_rows") > 0)
    )


def find_heavy_hitter_publishers(
    raw_sales: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return all publishers with at least `min_share` of the rows with a publisher. May include some just below it."""
    # Lower the threshold by 10% to allow for sketch error.
    threshold = 0.9 * min_share
    publishers = raw_sales.select(
        blank_to_null("publisher").alias("publisher")
    ).dropna()
    top_k = F.call_function(
        "approx_top_k",
        F.col("publisher"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_ITEMS_TRACKED),
    )
    return (
        publishers.agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            F.inline("frequent").alias("publisher_name", "approx_rows"), "total_rows"
        )
        .where(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )


def estimate_source_overlap(raw_sales: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Estimate distinct title counts for each raw source, their union and their intersection, without a join."""

    def select_title_keys(df: DataFrame, output_col: str) -> DataFrame:
        return df.select(blank_to_null(match_key("name")).alias(output_col))

    keys = select_title_keys(raw_sales, "sales").unionByName(
        select_title_keys(raw_games, "catalog"), allowMissingColumns=True
    )
    sketches = keys.agg(
        *(
            F.theta_sketch_agg(column, HLL_LG_CONFIG_K + 2).alias(column)
            for column in keys.columns
        )
    )
    sales_count = F.theta_sketch_estimate("sales")
    catalog_count = F.theta_sketch_estimate("catalog")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("sales", "catalog"))
    return sketches.select(
        sales_count.alias("sales_titles"),
        catalog_count.alias("catalog_titles"),
        F.theta_sketch_estimate(
            F.theta_union("sales", "catalog", HLL_LG_CONFIG_K + 2)
        ).alias("all_titles"),
        F.least(overlap_count, sales_count, catalog_count).alias("shared_titles"),
    )
