"""Reliability and latency audits for catalogue ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import to_utc
from playledger.functions.numbers import percent
from playledger.operators.rows import with_columns_computed_once

TOO_MANY_REQUESTS = 429
DELAY_BUCKET_BOUNDS_HOURS = (1, 24, 7 * 24, 30 * 24, 365 * 24)


def request_health(pages: DataFrame) -> DataFrame:
    """Count pages, requests, failures by type and retry outcomes, grouped by each page's first request date."""
    status = F.col("http_status")
    has_failed = status.isNull() | (status >= 400)
    failure_conditions = {
        "timeouts": status.isNull(),
        "throttled": status == TOO_MANY_REQUESTS,
        "refused": status.between(400, 499) & (status != TOO_MANY_REQUESTS),
        "server_errors": status >= 500,
    }
    page_stats = pages.groupBy("run_id", "page_no").agg(
        F.min("fetched_at").cast("date").alias("day"),
        F.count("*").alias("requests"),
        *(
            F.count_if(condition).alias(failure_type)
            for failure_type, condition in failure_conditions.items()
        ),
        F.bool_or(has_failed).alias("ever_failed"),
        F.max_by(has_failed, "fetch_id").alias("is_lost"),
    )
    return page_stats.groupBy("day").agg(
        F.count("*").alias("pages"),
        *(F.sum(metric).alias(metric) for metric in ("requests", *failure_conditions)),
        F.count_if(F.col("ever_failed") & ~F.col("is_lost")).alias("recovered_pages"),
        F.count_if("is_lost").alias("lost_pages"),
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Build a per-load histogram of the delay from edit to first arrival, the lateness consumers must tolerate.

    An edit is keyed by game id and update time. `within_hours` is the smallest bucket bound that covers its delay,
    or null if none does. `cumulative_pct` is the share of the load's edits up to and including that bucket.
    """
    edits = (
        with_columns_computed_once(feed, updated_at=to_utc("updated"))
        .dropna(subset=["id", "updated_at"])
        .groupBy("id", "updated_at")
        .agg(F.min("load_no").alias("load_no"), F.min("landed_at").alias("landed_at"))
    )
    delay = F.col("landed_at") - F.col("updated_at")
    bucket = F.coalesce(
        *(
            F.when(delay <= F.make_dt_interval(hours=F.lit(n)), n)
            for n in DELAY_BUCKET_BOUNDS_HOURS
        )
    )
    counts = edits.groupBy("load_no", bucket.alias("within_hours")).agg(
        F.count("*").alias("edit_count")
    )
    load_window = Window.partitionBy("load_no")
    cumulative_count = F.sum("edit_count").over(
        load_window.orderBy(F.asc_nulls_last("within_hours"))
    )
    return counts.withColumn(
        "cumulative_pct",
        percent(cumulative_count, F.sum("edit_count").over(load_window)),
    )
