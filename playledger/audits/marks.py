"""What the high-water mark of the ratings fact lets through, and what it costs.

The mark after a load is the greatest update time staged up to then. So the marks of all loads follow
from one running maximum, and these audits need not replay the loads one by one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.history import differences
from playledger.operators.merge import high_water_mark, upsert
from playledger.operators.ranking import best_row
from playledger.operators.rows import first_that_fits
from playledger.plans.catalog import FACT_COLUMNS, catalog_fact, stage_catalog
from playledger.scratch import materialize
from playledger.sources.feed import winning_records
from playledger.sources.tables import GAME_COLUMNS


def _load_winners(feed: DataFrame) -> DataFrame:
    return materialize(
        winning_records(feed, per_load=True).select(*GAME_COLUMNS, "load_no")
    )


def _marks(stored: DataFrame, staged: DataFrame, loads: DataFrame) -> DataFrame:
    """One row for each of the loads, with the fact's mark before and after it."""
    newest = staged.groupBy("load_no").agg(F.max("updated_at").alias("newest"))
    first_mark = high_water_mark(stored, "updated_at").scalar()

    def mark(last_row: int) -> Column:
        so_far = Window.orderBy("load_no").rowsBetween(
            Window.unboundedPreceding, last_row
        )
        return F.greatest(first_mark, F.max("newest").over(so_far))

    marks = loads.join(newest, "load_no", "left").withColumns(
        {"mark_before": mark(-1), "mark_after": mark(0)}
    )
    return materialize(marks.drop("newest"))


def _passes_mark() -> Column:
    return F.isnull("mark_before") | (F.col("updated_at") > F.col("mark_before"))


def mark_audit(games: DataFrame, feed: DataFrame) -> DataFrame:
    """Per load, the mark before and after, and how many of its games are applied or skipped, and why."""
    winners = _load_winners(feed)
    staged = stage_catalog(winners, keep=["load_no"])
    marks = _marks(stage_catalog(games), staged, feed.select("load_no").distinct())
    fates = {
        "applied_games": _passes_mark(),
        "undated_games": F.isnull("updated_at"),
        "at_mark_games": F.col("updated_at") == F.col("mark_before"),
        "late_games": F.col("updated_at") < F.col("mark_before"),
    }
    counts = (
        staged.join(marks, "load_no")
        .withColumn("fate", first_that_fits(fates))
        .groupBy("load_no")
        .agg(
            F.count("*").alias("staged"),
            *(F.count_if(F.col("fate") == fate).alias(fate) for fate in fates)
        )
    )
    return (
        marks.join(
            winners.groupBy("load_no").agg(F.count("*").alias("delivered")),
            "load_no",
            "left",
        )
        .join(counts, "load_no", "left")
        .fillna(0)
        .select(
            *marks.columns,
            (F.col("delivered") - F.col("staged")).alias("unstaged_games"),
            *fates
        )
    )


def fact_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The games on which an incrementally kept ratings fact differs from a full rebuild."""
    drift = first_that_fits(
        {"missing": F.isnull("before"), "leftover": F.isnull("after")},
        otherwise="different",
    )
    return differences(incremental.select(*FACT_COLUMNS), rebuilt, ["game_id"]).select(
        "game_id",
        drift.alias("drift"),
        F.col("before.updated_at").alias("incremental_updated_at"),
        F.col("after.updated_at").alias("rebuilt_updated_at"),
    )


def drift_after_loads(games: DataFrame, feed: DataFrame) -> DataFrame:
    """The `fact_drift` that applying all loads of the feed, one after another, leaves behind."""
    winners = _load_winners(feed)
    stored = stage_catalog(games)
    staged = stage_catalog(winners, keep=["load_no"])
    marks = _marks(stored, staged, winners.select("load_no").distinct())
    applied = staged.join(marks, "load_no").where(_passes_mark()).select(staged.columns)
    latest_first = [F.desc("load_no")]
    incremental = upsert(
        stored, best_row(applied, ["game_id"], latest_first), ["game_id"]
    )
    rebuilt = stage_catalog(
        upsert(games, best_row(winners, ["id"], latest_first), ["id"])
    )
    return fact_drift(catalog_fact(incremental), catalog_fact(rebuilt))
