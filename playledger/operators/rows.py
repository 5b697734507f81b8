"""Projections, filters and reshaping."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column
from playledger.functions.keys import surrogate_key
from playledger.functions.nested import array_or_empty


def conform_columns(rows: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Exactly the given columns, in the given order and under the given names."""
    return rows.select(*columns.values()).toDF(*columns)


def drop_blank(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows in which none of the columns is null, empty or all spaces."""
    return rows.where(reduce(and_, (F.trim(column) != "" for column in columns)))


def keep_positive(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value is above 0."""
    return rows.where(F.col(column) > 0)


def keep_at_most(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows whose value is known and at most the limit."""
    return rows.where(F.col(column) <= limit)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of all parts, with columns matched by name."""
    return reduce(lambda rows, more: rows.unionByName(more), parts)


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute and that later filters use.

    Catalyst copies a projected expression into every predicate that names it, but it moves no
    predicate below the generator that yields its columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(values)))


def with_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """The same rows, behind a barrier to column pruning, filter pushdown and knowledge of their partitioning.

    A plan that reads rows in two places has each pruned to its own needs. Their shuffles then differ and
    both are run. Behind this barrier they stay equal, and one serves both.
    """
    return rows.select(F.inline_outer(F.array(F.struct("*"))))


def first_matching_label(
    labels: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """The first label whose condition holds."""
    (label, condition), *others = labels.items()
    case = F.when(condition, label)
    for label, condition in others:
        case = case.when(condition, label)
    return case.otherwise(otherwise)


def build_dimension(
    rows: DataFrame, value: ColumnOrName, name: str, key: str | None = None
) -> DataFrame:
    """The distinct non-blank values of a column, with a surrogate key if one is named."""
    values = drop_blank(rows.select(as_column(value).alias(name)), name).distinct()
    return values.select(surrogate_key(name).alias(key), name) if key else values


def explode_to_child_table(
    rows: DataFrame, key: str, array: str, value: str
) -> DataFrame:
    """One row per array element: the parent's key, `list_pos` from 0, and the value."""
    return rows.select(key, F.posexplode(array).alias("list_pos", value))


def with_children(
    parents: DataFrame, children: DataFrame, key: str, value: str, array: str
) -> DataFrame:
    """The inverse of `child_table`: each parent with its child values as an array, empty if none."""
    in_order = F.sort_array(F.collect_list(F.struct("list_pos", value)))[value]
    lists = children.groupBy(key).agg(in_order.alias(array))
    return parents.join(lists, key, "left").withColumn(array, array_or_empty(array))
