"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playledger.files import FileSystem

# Hex keys make up much of each table, and Snappy cannot compress them.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _session_folder(spark: SparkSession) -> str:
    parent_dir = shared_folder(spark)
    return FileSystem(spark, parent_dir).create_temporary_folder(
        parent_dir, "playledger"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are retained until the application exits."""
    return f"{_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_observed(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **aggregates: Column,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the observed metrics: a `rows` count and any `aggregates`."""
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    )
    observed_df = rows.observe(observation, *metric_exprs)
    observed_df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=codec
    )
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back, truncating its lineage and giving Spark accurate size statistics."""
    path = new_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return _read_back(rows, path)


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics collected by `write_observed`."""
    path = new_folder(rows.sparkSession, "rows")
    metrics = write_observed(rows, path, codec=COMPRESSION, **aggregates)
    return _read_back(rows, path), metrics


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Eagerly cache a DataFrame for the duration of a `with` block and yield its row count.

    Spark gets accurate size statistics and recomputes any lost partitions. Unlike `materialize`, this leaves no
    files behind, which suits streaming micro-batches.
    """
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()
