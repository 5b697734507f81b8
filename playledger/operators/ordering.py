"""Window functions over ordered data that is too large for one task.

A plain window sends a whole table, or a whole hot key, to a single task. Here the data is range-partitioned
into slices of similar size instead. Each slice is its own window partition, and one summary row per slice
propagates state across the boundaries. There are at most `spark.sql.shuffle.partitions` slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.operators.joins import salted_join
from playledger.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows tagged with their slice ID. The ordering must have no ties."""

    sliced: DataFrame
    order_by: Sequence[ColumnOrName]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[ColumnOrName]) -> "OrderedRows":
        """Range-partition rows into slices. Boundaries are sampled, so materialize the result to keep them stable."""
        sliced = df.repartitionByRange(*order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced), order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE).orderBy(*self.order_by)

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, sums: Mapping[str, Column]) -> "OrderedRows":
        """Add the cumulative sum of each non-null measure, up to and including the current row."""
        totals = self.sliced.groupBy(_SLICE).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        slice_window = Window.orderBy(_SLICE)
        offsets = F.struct(
            *(
                (F.sum(name).over(slice_window) - F.col(name)).alias(name)
                for name in sums
            )
        )
        row_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.col("_carried")[name] + F.sum(value).over(row_window)
            for name, value in sums.items()
        }
        return self._carrying(
            totals.select(_SLICE, offsets.alias("_carried")), running_sums
        )

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedRows":
        """Add a struct of the previous row's columns, null for the first row. Requires ascending order."""
        return self._with_neighbour(name, columns, F.lag, F.max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedRows":
        """Add a struct of the next row's columns, null for the last row. Requires ascending order."""
        return self._with_neighbour(name, columns, F.lead, F.min_by)

    def _with_neighbour(self, name, columns, offset_fn, boundary_fn) -> "OrderedRows":
        value = F.struct(*columns)
        boundary_rows = self.sliced.groupBy(_SLICE).agg(
            boundary_fn(value, F.struct(*self.order_by)).alias("edge")
        )
        carryover = boundary_rows.select(
            _SLICE, offset_fn("edge").over(Window.orderBy(_SLICE)).alias("_carried")
        )
        return self._carrying(
            carryover,
            {name: F.coalesce(offset_fn(value).over(self._within_slice), "_carried")},
        )

    def _carrying(
        self, carryover: DataFrame, columns: dict[str, Column]
    ) -> "OrderedRows":
        joined = self.sliced.join(F.broadcast(carryover), _SLICE)
        return replace(self, sliced=joined.withColumns(columns).drop("_carried"))


def with_rank(
    df: DataFrame, measure: str, spread_by: str, rank_col: str = "place"
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater non-null measure, so ties share a rank."""
    df = materialize(df)
    value_counts = OrderedRows.of(
        df.groupBy(measure).agg(F.count("*").alias("_tied")), [F.desc(measure)]
    )
    cumulative_counts = value_counts.with_running_sums({"_so_far": F.col("_tied")}).rows
    ranks = cumulative_counts.select(
        measure, (F.col("_so_far") - F.col("_tied") + 1).alias(rank_col)
    )
    return salted_join(df, ranks, [measure], spread_by).select(*df.columns, rank_col)
