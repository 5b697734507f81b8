"""Percent-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window

from playledger.functions.numbers import percent, sum_amounts
from playledger.operators.rows import with_optimizer_barrier


def with_share(
    df: DataFrame,
    measure: str,
    group_by: Sequence[str] = (),
    share_col: str = "share_pct",
) -> DataFrame:
    """Add each row's percentage of the measure's total, overall or per group; null if the total is 0.

    The input should already be aggregated to the grain at which shares are reported.
    """
    if group_by:
        total = sum_amounts(measure, over=Window.partitionBy(*group_by))
    else:
        df = with_optimizer_barrier(df)
        total = df.agg(sum_amounts(measure)).scalar()
    return df.withColumn(share_col, percent(measure, total))
