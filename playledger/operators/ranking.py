"""Top-N selection over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.operators.key_filter import split_by_duplicate_keys


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed group
    shuffles only `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    minimize_shuffle: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row of each group. Only identical rows should tie on `order_by`.

    `minimize_shuffle` keeps single-row groups out of the shuffle, at the cost of scanning the input three times.
    """
    if minimize_shuffle:
        possible_duplicates, unique_rows = split_by_duplicate_keys(df, keys)
        return unique_rows.unionByName(
            first_row_per_group(possible_duplicates, keys, order_by)
        )
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def mode_per_group(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return each group's most frequent non-null value, choosing the smallest on ties.

    Avoids the built-in `mode`, which would collect all of a group's values in one task.
    """
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(*keys, F.col(column).alias(output_col))
        .count()
    )
    return first_row_per_group(counts, keys, [F.desc("count"), output_col]).drop(
        "count"
    )


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows of the table, numbered from 1. Only those rows are sorted in a single task."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
