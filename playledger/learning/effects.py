"""Estimate the effects of genre, platform and publisher on sales, each controlling for the other two.

Log unit sales are modelled as the sum of three effects, with a ridge penalty. Each row has exactly one
publisher, so publishers can be eliminated from the normal equations independently on the executors.
The reduced system of genres and platforms is then solved directly. If it has too many levels for a
dense matrix, the full system is solved with a join-based conjugate gradient method instead.
"""

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import salted_join
from playledger.reports import create_report_df
from playledger.scratch import materialize, materialize_observed

FACTORS = {
    "genre": "genre_name",
    "platform": "platform_code",
    "publisher": "publisher_name",
}
RIDGE_PENALTY = 10.0
MAX_DENSE_LEVELS = 1_000
# The conjugate gradient solver stops once the squared residual falls to this fraction of its initial value.
RELATIVE_RESIDUAL_TOLERANCE = 1e-20


def fit_sales_effects(
    sales: DataFrame,
    penalty: float = RIDGE_PENALTY,
    max_dense_levels: int = MAX_DENSE_LEVELS,
) -> DataFrame:
    """Return one row per genre, platform and publisher, with its multiplicative effect on sales as `lift`."""
    valid_sales = sales.where(F.col("global_sales") > 0).dropna(
        subset=list(FACTORS.values())
    )
    cells, global_stats = materialize_observed(
        valid_sales.groupBy(*FACTORS.values()).agg(
            F.count("*").alias("weight"), F.sum(F.ln("global_sales")).alias("total")
        ),
        mean=F.sum("total") / F.sum("weight"),
    )
    by_level = cells.withColumn(
        "level", F.explode(F.array(*map(_level, FACTORS)))
    ).groupBy("level")
    levels = by_level.agg(
        F.sum("weight").alias("sales_rows"),
        (F.sum("weight") + penalty).alias("diagonal"),
        (F.sum("total") - F.sum("weight") * global_stats["mean"]).alias("target"),
    )
    levels, level_counts = materialize_observed(
        levels, dense=F.count_if(~_is_publisher())
    )
    solve = (
        _solve_by_elimination
        if level_counts["dense"] <= max_dense_levels
        else _solve_by_conjugate_gradient
    )
    return solve(cells, levels).select(
        "level.*", "sales_rows", F.exp("effect").alias("lift")
    )


def _level(factor: str) -> Column:
    return F.struct(
        F.lit(factor).alias("factor"), F.col(FACTORS[factor]).alias("level_name")
    )


def _is_publisher() -> Column:
    return F.col("level.factor") == "publisher"


def _count_cooccurrences(
    cells: DataFrame, factor_pairs: list[tuple[str, str]]
) -> DataFrame:
    """Count the sales rows for each (`level`, `other`) pair: the off-diagonal entries of the normal equations."""
    pairs = (
        F.struct(_level(left).alias("level"), _level(right).alias("other"))
        for left, right in factor_pairs
    )
    level_pairs = cells.select(F.inline(F.array(*pairs)), "weight")
    return materialize(
        level_pairs.groupBy("level", "other").agg(F.sum("weight").alias("weight"))
    )


def _solve_by_elimination(cells: DataFrame, levels: DataFrame) -> DataFrame:
    dense_levels = levels.where(~_is_publisher()).collect()
    size = len(dense_levels)
    cooccurrences = _count_cooccurrences(
        cells,
        [("genre", "platform"), ("publisher", "genre"), ("publisher", "platform")],
    )

    def broadcast_level_values(values: np.ndarray) -> DataFrame:
        rows = zip(
            (tuple(row.level) for row in dense_levels), values.tolist(), strict=True
        )
        schema = "other struct<factor string, level_name string>, value double"
        return F.broadcast(create_report_df(cells.sparkSession, rows, schema))

    # Augmented matrix: the last column is the right-hand side.
    system = np.column_stack(
        [
            np.diag([row.diagonal for row in dense_levels]),
            [row.target for row in dense_levels],
        ]
    )
    level_indices = broadcast_level_values(np.arange(size, dtype=float))
    indexed = cooccurrences.join(level_indices, "other")
    pairs = (
        indexed.join(level_indices.toDF("level", "place"), "level")
        .select("place", "value", "weight")
        .toArrow()
    )
    genre_idx, platform_idx = (
        pairs[name].to_numpy().astype(int) for name in ("place", "value")
    )
    system[genre_idx, platform_idx] = system[platform_idx, genre_idx] = pairs[
        "weight"
    ].to_numpy()
    publisher_pairs = cooccurrences.where(_is_publisher())
    publishers = indexed.where(_is_publisher()).groupBy("level")
    publishers = publishers.agg(
        F.collect_list(F.struct("value", "weight")).alias("links")
    ).join(levels, "level")
    correction = _schur_correction(publishers, size).toArrow()
    system.flat[correction[0].to_numpy()] -= correction[1].to_numpy()

    effects = broadcast_level_values(np.linalg.solve(system[:, :size], system[:, size]))
    explained = (
        publisher_pairs.join(effects, "other")
        .groupBy("level")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("part"))
    )
    solved = levels.join(explained, "level", "left").join(
        effects.toDF("level", "value"), "level", "left"
    )
    return solved.withColumn(
        "effect",
        F.coalesce("value", (F.col("target") - F.col("part")) / F.col("diagonal")),
    )


def _schur_correction(publishers: DataFrame, size: int) -> DataFrame:
    """Compute the amount to subtract from each augmented matrix entry to eliminate publishers, keyed by flat index."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            indices, weights = (
                field.to_numpy() for field in batch["links"].flatten().flatten()
            )
            counts = np.zeros((batch.num_rows, size))
            counts[batch["links"].value_parent_indices(), indices.astype(int)] = weights
            total += (counts.T / batch["diagonal"].to_numpy()) @ np.column_stack(
                [counts, batch["target"]]
            )
        yield pa.record_batch({"index": np.arange(total.size), "amount": total.ravel()})

    partial_sums = publishers.select("links", "diagonal", "target").mapInArrow(
        sum_outer_products, "index bigint, amount double"
    )
    return partial_sums.groupBy("index").sum("amount")


def _solve_by_conjugate_gradient(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, storing each vector as a column with one row per level."""
    cooccurrences = _count_cooccurrences(cells, list(permutations(FACTORS, 2)))
    effect, residual, direction, matvec = map(
        F.col, ("effect", "residual", "direction", "image")
    )
    preconditioned = residual / F.col("diagonal")

    def materialize_with_sum(state: DataFrame, expr: Column) -> tuple[DataFrame, float]:
        state, observed = materialize_observed(state, total=F.sum(expr))
        return state, observed["total"]

    initial_state = levels.withColumns(
        {"effect": F.lit(0.0), "residual": F.col("target")}
    ).withColumn("direction", preconditioned)
    state, error = materialize_with_sum(initial_state, residual * preconditioned)
    tolerance = error * RELATIVE_RESIDUAL_TOLERANCE
    while error > tolerance:
        off_diagonal = salted_join(
            cooccurrences,
            state.select(F.col("level").alias("other"), direction),
            ["other"],
            "level",
        )
        joined = state.join(
            off_diagonal.groupBy("level").agg(
                F.sum(F.col("weight") * direction).alias("pull")
            ),
            "level",
        )
        with_matvec = joined.withColumn(
            "image", F.col("diagonal") * direction + F.col("pull")
        ).drop("pull")
        state, curvature = materialize_with_sum(with_matvec, direction * matvec)
        step_size = error / curvature
        previous_error = error
        updated = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        state, error = materialize_with_sum(updated, residual * preconditioned)
        state = state.withColumn(
            "direction", preconditioned + error / previous_error * direction
        )
    return state
