"""Incrementally update dashboard totals as the rows of a large export arrive."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.numbers import sum_hundredths
from playledger.functions.text import blank_to_null
from playledger.operators.joins import lookup
from playledger.operators.rows import union_all
from playledger.plans.sales import (
    GRAIN,
    deduplicate_sales,
    clean_raw_sales,
    nullify_columns_after,
    worldwide_units,
)
from playledger.reports import create_report_df
from playledger.scratch import cached
from playledger.sources.warehouse import Warehouse
from playledger.streaming.streams import apply_batches

GROUP_KEYS = ("manufacturer", "genre_name")
_TOTALS_SCHEMA = (
    "manufacturer string, genre_name string, sales_rows bigint, units double"
)


def maintain_sales_totals(
    raw_sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain `sales_totals` by manufacturer and genre, looking up manufacturers in `raw_platforms`.

    `counted_sales` stores the top-ranked row so far for each game and platform, with its contribution to the totals.
    When a higher-ranked row arrives, that contribution is retracted, so the totals never need a full recompute.
    """
    if not warehouse.exists("sales_totals"):
        warehouse.replace(
            "sales_totals", create_report_df(warehouse.spark, [], _TOTALS_SCHEMA)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = lookup(
            clean_raw_sales(batch_df), warehouse.read("raw_platforms"), "platform_code"
        ).withColumns(
            {"genre_name": blank_to_null("genre"), "units": worldwide_units()}
        )
        keys_df = incoming_df.select(*GRAIN).distinct()
        with ExitStack() as cache_stack:
            previous_df = incoming_df.limit(0)
            if warehouse.exists("counted_sales"):
                cache_stack.enter_context(cached(keys_df))
                previous_df = warehouse.read_matching("counted_sales", keys_df)
            cache_stack.enter_context(cached(previous_df))
            updated_df = deduplicate_sales(previous_df.unionByName(incoming_df))
            cache_stack.enter_context(cached(updated_df))
            # An interruption between the two writes replays the batch. The stored batch id prevents double counting.
            if warehouse.notes("sales_totals").get("batch_no") != batch_id:
                totals = update_totals(
                    warehouse.read("sales_totals"), previous_df, updated_df
                )
                warehouse.replace("sales_totals", totals, {"batch_no": batch_id})
            # Most rows in a batch are inserts. Only previously counted rows need to be matched in the table.
            warehouse.merge("counted_sales", updated_df, GRAIN, replacing=previous_df)

    return [
        apply_batches(
            nullify_columns_after(raw_sales, "global_sales"),
            warehouse,
            "sales_totals",
            process_batch,
            every,
        )
    ]


def update_totals(
    totals: DataFrame, previous_df: DataFrame, updated_df: DataFrame
) -> DataFrame:
    """Subtract the rows of `previous_df` from the totals and add those of `updated_df`."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *GROUP_KEYS,
            F.lit(sign).alias("sales_rows"),
            (sign * F.col("units")).alias("units")
        )

    return (
        union_all([totals, to_deltas(previous_df, -1), to_deltas(updated_df, 1)])
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            sum_hundredths("units").alias("units"),
        )
        .where(F.col("sales_rows") > 0)
    )
