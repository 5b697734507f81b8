"""Sales dashboard metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.analytics import market
from playledger.functions.numbers import percent, sum_amounts
from playledger.operators.joins import lookup
from playledger.operators.rows import union_all
from playledger.plans.sales import REGIONS
from playledger.scratch import materialize
from playledger.sources.warehouse import Warehouse


def dashboard_panels(sales_fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Return one row per panel and label, with units sold and their share of the total."""

    def build_panel(
        name: str, df: DataFrame, label: Column, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"), label.alias("label"), "units", *extra_columns
        )

    # Pre-aggregate the fact table's measures once for every panel except top games.
    sums = (
        sum_amounts(measure).alias(measure)
        for measure in (*REGIONS.values(), "global_sales")
    )
    subtotals = materialize(sales_fact.groupBy("genre_id", "manufacturer").agg(*sums))
    total = subtotals.agg(market.units())
    genre_totals = lookup(
        market.totals_by(subtotals, "genre_id"), dim_genre, "genre_id"
    )
    global_panels = union_all(
        [
            build_panel("total", total, F.lit("all")),
            build_panel("top_game", market.top_games(sales_fact), F.col("game_name")),
            build_panel("genre", genre_totals, F.col("genre_name")),
            build_panel(
                "manufacturer",
                market.totals_by(subtotals, "manufacturer"),
                F.col("manufacturer"),
            ),
        ]
    )
    region_panel = build_panel(
        "region", market.by_region(subtotals), F.col("region"), "share_pct"
    )
    return global_panels.withColumn(
        "share_pct", percent("units", total.scalar())
    ).unionByName(region_panel)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Compute every panel from the stored marts and overwrite the `dashboard` table."""
    warehouse.replace(
        "dashboard",
        dashboard_panels(warehouse.read("sales_fact"), warehouse.read("dim_genre")),
    )
    return warehouse.read("dashboard")
