"""Fact tables for analytical queries, read from warehouse marts or derived lazily from the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.keys import surrogate_key
from playledger.plans import catalog, enriched, sales
from playledger.scratch import new_folder
from playledger.sources.tables import TABLES, read_table, schema_of, table_path
from playledger.sources.warehouse import Warehouse

SALES_INPUTS = ("raw_sales", "platform_mapping")
MODEL_INPUTS = (*SALES_INPUTS, "raw_games")
CHILD_INPUTS = ("raw_game_genres", "raw_game_platforms")


def _raw_table_name(table: str) -> str:
    """Return an input table's name in the warehouse, where `platform_mapping` refers to the validated model."""
    return "raw_platforms" if table == "platform_mapping" else table


def _join_lookup_column(fact_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the value column of a (key, value) lookup table whose keys are unique.

    The aggregation proves uniqueness to Catalyst, which then eliminates the join when the column is unused. The
    rebalance hint hides the aggregation's partitioning, so that AQE can still split a skewed key in the fact table.
    """
    join_key, value_column = lookup_df.columns
    unique_df = (
        lookup_df.groupBy(join_key)
        .agg(F.min(value_column).alias(value_column))
        .hint("rebalance")
    )
    return fact_df.join(unique_df, join_key, "left").select(
        *fact_df.columns, value_column
    )


class Dataset:
    """Read-only access to a directory of input tables: a warehouse's raw tables, or else `<table>.parquet`.

    Each property is a lazy DataFrame, so Catalyst prunes it to what a query needs. Fact tables already built in
    the warehouse take precedence, so query results never include an export that failed its checks.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._source = Warehouse(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        if self._source.exists(_raw_table_name(name)):
            return self._source.read(_raw_table_name(name)).select(*TABLES[name])
        return read_table(self._spark, self._data_dir, name)

    def new_warehouse(self, *tables: str) -> Warehouse:
        """Create a warehouse in the shared scratch directory that references the given inputs without copying."""
        warehouse = Warehouse(self._spark, new_folder(self._spark, "warehouse"))
        for table in tables:
            if self._source.exists(_raw_table_name(table)):
                warehouse.adopt(_raw_table_name(table), self._source)
            else:
                warehouse.attach(
                    _raw_table_name(table),
                    table_path(self._data_dir, table),
                    schema_of(table),
                )
        return warehouse

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a table in a new warehouse and read it back."""
        warehouse = self.new_warehouse()
        warehouse.replace(name, df)
        return warehouse.read(name)

    def staged_up_to(self, last_column: str) -> DataFrame:
        """Return staged sales, substituting null for raw columns after `last_column` to avoid scanning them."""
        return sales.stage_sales(
            sales.nullify_columns_after(self.table("raw_sales"), last_column)
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact with genre and publisher names."""
        if self._source.exists("sales_fact"):
            with_genre_df = _join_lookup_column(
                self._source.read("sales_fact"), self._source.read("dim_genre")
            )
            return _join_lookup_column(
                with_genre_df, self._source.read("dim_publisher")
            )
        return sales.sales_with_dimension_names(
            sales.stage_sales(self.table("raw_sales")), self.table("platform_mapping")
        )

    def sales_in_place(self) -> DataFrame:
        """Return the same rows as `sales`, shuffling only potential duplicates. For jobs that read them once."""
        if self._source.exists("sales_fact"):
            return self.sales
        staged_df = sales.stage_sales(self.table("raw_sales"), in_place=True)
        return sales.sales_with_dimension_names(
            staged_df, self.table("platform_mapping")
        )

    @cached_property
    def unit_sales(self) -> DataFrame:
        """Same as `sales`, without the review columns."""
        if self._source.exists("sales_fact"):
            return self.sales.drop(*sales.REVIEW_COLUMNS)
        staged_df = self.staged_up_to("global_sales")
        return sales.sales_with_dimension_names(
            staged_df, self.table("platform_mapping")
        ).drop(*sales.REVIEW_COLUMNS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The ratings fact with each game's raw `id`, the join key for the child tables."""
        if self._source.exists("catalog_fact") and self._source.exists("raw_games"):
            id_lookup_df = self.table("raw_games").select(
                surrogate_key("id").alias("game_id"), "id"
            )
            return _join_lookup_column(
                self._source.read("catalog_fact").select(*catalog.FACT_COLUMNS),
                id_lookup_df,
            )
        return catalog.catalog_fact(
            catalog.stage_catalog(self.table("raw_games"), keep=["id"])
        )

    @cached_property
    def matched_sales(self) -> DataFrame:
        """The `unit_sales` rows that match the catalogue by name, with the scores of the most-rated match."""
        return enriched.with_best_match(self.unit_sales, self.catalog)
