"""Upserts and incremental load filters for keyed tables, as pure functions of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keys_to_replace: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch by removing all target rows with a replaced key and appending the batch.

    The replaced keys come from `keys_to_replace`, or from the batch by default. Passing the batch's parent rows
    replaces each parent's full set of children, even with an empty set. Columns missing on one side are null-filled.
    """
    replaced_keys = (batch if keys_to_replace is None else keys_to_replace).select(
        *keys
    )
    unchanged_rows = target.join(replaced_keys, list(keys), "left_anti").select(
        *target.columns
    )
    return unchanged_rows.unionByName(batch, allowMissingColumns=True)


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's maximum as `mark`, which is null if there are no values."""
    return df.agg(F.max(column).alias("mark"))


def high_water_mark_literal(df: DataFrame, column: str) -> Column:
    """Return the `high_water_mark` as a literal, so that filters on it can be pushed down to the file scan."""
    (mark_str,) = (
        high_water_mark(df, column).select(F.col("mark").cast("string")).first()
    )
    return F.lit(mark_str).cast(df.schema[column].dataType)


def filter_above_high_water_mark(df: DataFrame, column: str, mark: Column) -> DataFrame:
    """Keep rows strictly above the high-water mark, or all rows if the mark is null."""
    return df.where(mark.isNull() | (F.col(column) > mark))


def filter_newer_than_stored(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep batch rows whose key is new or whose version is greater than the stored version for that key.

    Versions are compared column by column, with nulls first. Replaying an applied batch yields no rows.
    """
    row_version = F.struct(*version_cols)
    stored_versions = stored.select(*keys, row_version.alias("_stored"))
    is_newer = F.isnull("_stored") | (row_version > F.col("_stored"))
    return (
        batch.join(stored_versions, list(keys), "left")
        .where(is_newer)
        .select(*batch.columns)
    )
