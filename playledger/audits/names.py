"""Match coverage and fan-out audits for the name join between sales and the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.analytics.market import totals_by
from playledger.functions.numbers import to_hundredths, percent, sum_hundredths
from playledger.operators.joins import lookup
from playledger.plans.enriched import filter_covered_years, with_match_name


def _games_per_name(catalog: DataFrame) -> DataFrame:
    return (
        with_match_name(catalog)
        .groupBy("match_name")
        .agg(F.count("*").alias("catalog_games"))
    )


def join_coverage(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report the sales rows and units that match at least one catalogue game, per release year."""
    match_count = F.col("catalog_games")
    return (
        lookup(with_match_name(sales), _games_per_name(catalog), "match_name")
        .groupBy("release_year")
        .agg(
            F.count("*").alias("sales_rows"),
            F.count(match_count).alias("matched_rows"),
            F.count_if(match_count > 1).alias("ambiguous_rows"),
            sum_hundredths("global_sales").alias("units"),
            sum_hundredths(F.when(match_count > 0, F.col("global_sales"))).alias(
                "matched_units"
            ),
        )
        .withColumn("matched_pct", percent("matched_units", "units"))
    )


def join_fanout(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return names that match multiple catalogue games, with the extra rows and units caused by join fan-out."""
    extra_matches = F.col("catalog_games") - 1
    totals_by_name = totals_by(
        with_match_name(filter_covered_years(sales)), "match_name"
    )
    return totals_by_name.join(
        _games_per_name(catalog).where(extra_matches > 0), "match_name"
    ).select(
        "match_name",
        "catalog_games",
        "sales_rows",
        (F.col("sales_rows") * extra_matches).alias("surplus_rows"),
        (to_hundredths("units").cast("double") * extra_matches / 100).alias(
            "surplus_units"
        ),
    )
