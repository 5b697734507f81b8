"""Shared utilities for streaming jobs: the file source, sinks and deduplication."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger.reports import create_report_df
from playledger.scratch import cached
from playledger.sources.tables import schema_of
from playledger.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 64 << 30


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory, using the schema of the given input table."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(landing_dir)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive.

    Streaming deduplication sends all rows for a key to one task, with no partial aggregation before the
    shuffle. To limit skew, each task first deduplicates locally, leaving one row per key per Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def _create_stream_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/_checkpoints/{job_name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def apply_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a restart.

    `trigger_interval` is the time between batches, such as '1 minute'. If None, the query stops once it has
    processed all available data.
    """
    return (
        _create_stream_writer(stream_df, warehouse, job_name, trigger_interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def upsert_aggregates(
    aggregates_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write a streaming aggregation to a table, upserting the groups updated by each micro-batch."""
    if not warehouse.exists(table):
        warehouse.replace(
            table, create_report_df(warehouse.spark, [], aggregates_df.schema.toDDL())
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            warehouse.merge(table, batch_df, keys)

    return apply_batches(
        aggregates_df, warehouse, table, upsert_batch, trigger_interval
    )


def append_to_folder(
    stream_df: DataFrame, warehouse: Warehouse, table: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory and register it as a warehouse table."""
    output_dir = f"{warehouse.location}/{table}/appended"
    query = (
        _create_stream_writer(stream_df, warehouse, table, trigger_interval)
        .format("parquet")
        .start(output_dir)
    )
    if not warehouse.exists(table):
        warehouse.attach(table, output_dir, stream_df.schema.toNullable().toDDL())
    return query


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
