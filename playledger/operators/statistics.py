"""Exact statistics over histograms.

A histogram has one row per distinct value, or pair of values, with its frequency as `weight`. Counts are
partially aggregated before the shuffle, so the most common value costs no more than the rarest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.joins import lookup, salted_join
from playledger.operators.key_filter import split_by_keys
from playledger.operators.ordering import OrderedRows
from playledger.scratch import materialize, materialize_observed
from playledger.session import shuffle_partitions

# Two features are treated as collinear when their squared correlation is within this tolerance of 1.
COLLINEARITY = 1e-12
# Bounds memory per task: in the worst case each row is a separate group held in memory.
GROUPED_ROWS_PER_TASK = 1_000_000


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("weight") * value)


def pearson(histogram: DataFrame, series: str, group: str | None = None) -> DataFrame:
    """Compute the `pair_count` and Pearson `correlation` of the double columns `x` and `y` per series.

    The correlation is null if either column is constant. A row with a non-null `group` holds a single observation
    of either `x` or `y`, and pairs with every row in its group that holds the other. Those pairs are never
    materialized: each group is aggregated to the moments of `x` and `y`.
    """
    return _correlation(
        _prune_unpaired_groups(histogram, group) if group else histogram, series, group
    )


def _prune_unpaired_groups(histogram: DataFrame, group: str) -> DataFrame:
    """Drop most groups that have no `x` and therefore no pairs, and repartition the remaining grouped rows.

    These rows take only a few bytes each on disk, so size-based partitioning would give a task many millions.
    """
    df, counts = materialize_observed(histogram, grouped=F.count(group))
    x_rows = df.dropna(subset=[group, "x"])
    y_rows, _ = split_by_keys(
        df.where(F.isnotnull(group) & F.isnull("x")), x_rows, [group]
    )
    num_partitions = max(
        shuffle_partitions(df.sparkSession), counts["grouped"] // GROUPED_ROWS_PER_TASK
    )
    return df.where(F.isnull(group)).unionByName(
        x_rows.unionByName(y_rows).repartition(num_partitions, *df.columns)
    )


def _correlation(histogram: DataFrame, series: str, group: str | None) -> DataFrame:
    is_pair = F.isnull(group) if group else F.lit(True)
    cell_key = F.struct(
        *(F.when(is_pair, F.col(axis)) for axis in "xy"),
        F.col(group) if group else F.lit(0),
    )
    moments = (
        F.struct(
            F.avg(axis).alias("mean"),
            F.var_pop(axis).alias("variance"),
            *_min_max(axis),
        ).alias(axis)
        for axis in "xy"
    )
    weight = F.coalesce(
        F.sum(F.when(is_pair, F.col("weight"))), F.count("x") * F.count("y")
    ).alias("weight")
    grouped = histogram.groupBy(series, cell_key.alias("cell")).agg(weight, *moments)
    cells = materialize(grouped.where("weight > 0").drop("cell"))
    means = cells.groupBy(series).agg(
        *(
            (_weighted_sum(F.col(f"{axis}.mean")) / F.sum("weight")).alias(
                f"mean_{axis}"
            )
            for axis in "xy"
        )
    )
    dx = F.col("x.mean") - F.col("mean_x")
    dy = F.col("y.mean") - F.col("mean_y")
    sum_sq_product = _weighted_sum(dx * dx + F.col("x.variance")) * _weighted_sum(
        dy * dy + F.col("y.variance")
    )
    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    coefficient = F.when(
        both_vary, F.try_divide(_weighted_sum(dx * dy), F.sqrt(sum_sq_product))
    )
    aggregates = F.sum("weight").alias("pair_count"), coefficient.alias("correlation")
    return lookup(cells, means, series).groupBy(series).agg(*aggregates)


def _min_max(column: str) -> tuple[Column, Column]:
    return F.min(column).alias("low"), F.max(column).alias("high")


def spearman(histogram: DataFrame, series: str, group: str | None = None) -> DataFrame:
    """Compute the Spearman correlation: `pearson` over the ranks of `x` and `y`. Ties get their average rank."""
    if group:
        # This also co-locates each group's rows, so a task later holds the moments of its own groups only.
        histogram = _weight_by_pair_count(
            _prune_unpaired_groups(histogram, group), series, group
        )
    ranked = materialize(histogram)
    counts = (
        ranked.unpivot([series, "weight"], ["x", "y"], "axis", "value")
        .where(F.isnotnull("value"))
        .groupBy(series, "axis", "value")
        .agg(F.sum("weight").alias("tied"))
    )
    # Ranks do not restart per series and axis. The resulting constant offset does not affect the correlation.
    cumulative = (
        OrderedRows.of(counts, [series, "axis", "value"])
        .with_running_sums({"last": F.col("tied")})
        .rows
    )
    ranks = materialize(
        cumulative.withColumn("rank", F.col("last") - (F.col("tied") - 1) / 2)
    )
    ranked = ranked.withColumn("_spread", F.xxhash64(*ranked.columns))
    for axis in "xy":
        axis_ranks = ranks.where(F.col("axis") == axis).select(
            series, F.col("value").alias(axis), "rank"
        )
        ranked = salted_join(ranked, axis_ranks, [series, axis], "_spread", "left")
        ranked = ranked.drop(axis).withColumnRenamed("rank", axis)
    return _correlation(ranked, series, group)


def _weight_by_pair_count(rows: DataFrame, series: str, group: str) -> DataFrame:
    """Weight each grouped row by the number of pairs it belongs to, and drop those with no pairs."""
    counts = (
        rows.dropna(subset=group)
        .groupBy(series, group)
        .agg(F.count("x").alias("xs"), F.count("y").alias("ys"))
    )
    pair_count = F.when(F.isnull("x"), F.col("xs")).otherwise(F.col("ys"))
    weighted = lookup(rows.dropna(subset=group), counts, series, group).withColumn(
        "weight", pair_count
    )
    return rows.where(F.isnull(group)).unionByName(
        weighted.where(~F.col("weight").eqNullSafe(0)).drop("xs", "ys")
    )


def with_median(
    histogram: DataFrame, group: str, value: str, median_col: str
) -> DataFrame:
    """Add each group's exact median, averaging the two middle values when the count is even."""
    window = Window.partitionBy(group)
    total_weight = F.sum("weight").over(window)
    cumulative_weight = F.sum("weight").over(window.orderBy(value))
    with_excess = histogram.withColumn("_excess", 2 * cumulative_weight - total_weight)
    lower = F.min(F.when(F.col("_excess") >= 0, F.col(value))).over(window)
    upper = F.min(F.when(F.col("_excess") > 0, F.col(value))).over(window)
    return with_excess.withColumn(median_col, (lower + upper) / 2).drop("_excess")


def fit_linear_regressions(
    rows: DataFrame, group: str, target: str, features: Sequence[str]
) -> DataFrame:
    """Fit a least-squares regression of the target on two features per group, from moments computed in one pass.

    Columns: row_count, intercept, first_slope, second_slope and r_squared. The last four are null if
    the fit is not unique or the target is constant.
    """
    x1, x2 = features
    var_x1 = F.var_pop(x1)
    var_x2 = F.var_pop(x2)
    cov_x1_x2 = F.covar_pop(x1, x2)
    cov_x1_y = F.covar_pop(x1, target)
    cov_x2_y = F.covar_pop(x2, target)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    is_full_rank = (
        _has_variance(x1)
        & _has_variance(x2)
        & (determinant > COLLINEARITY * var_x1 * var_x2)
    )
    divisor = F.when(is_full_rank & _has_variance(target), determinant)
    first_slope = (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / divisor
    second_slope = (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / divisor
    return rows.groupBy(group).agg(
        F.count("*").alias("row_count"),
        (F.avg(target) - first_slope * F.avg(x1) - second_slope * F.avg(x2)).alias(
            "intercept"
        ),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        F.try_divide(
            first_slope * cov_x1_y + second_slope * cov_x2_y, F.var_pop(target)
        ).alias("r_squared"),
    )
