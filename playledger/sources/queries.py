"""Queries over the raw sources. Each takes a Spark session and the directory containing the input tables."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.scratch import new_folder
from playledger.sources import crawler, exports, inference, pages
from playledger.sources.tables import read_table
from playledger.sources.warehouse import Warehouse


def api_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded crawl through the crawler and return body sizes and checksums up to its stop page."""
    service = crawler.Service("https://catalog.example/games", key=secrets.token_hex())
    page_ranges = crawler.recorded_ranges(
        read_table(spark, data_dir, "api_pages"), service
    )
    responses = crawler.crawl(
        page_ranges, service, new_folder(spark, "landing"), connect=crawler.replay
    )
    return crawler.truncate_at_crawl_stop(responses).select(
        "run_id",
        "page_no",
        "fetch_id",
        "http_status",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.md5("body").alias("body_md5"),
    )


def api_run_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's stop page, outcome, and accepted page and record counts."""
    return pages.crawl_outcomes(read_table(spark, data_dir, "api_pages")).drop(
        "fetch_ids"
    )


def _read_crawled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON records of all successful crawls."""
    responses = read_table(spark, data_dir, "api_pages")
    return pages.extract_json_records(responses, pages.crawl_outcomes(responses))


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all successful crawls as flat game rows."""
    return pages.decode_records(_read_crawled_records(spark, data_dir))


def api_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API field with its inferred type and the first crawl in which it appeared."""
    return inference.infer_json_field_types(_read_crawled_records(spark, data_dir))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines with their rejection reasons."""
    parsed = exports.parse_lines(
        exports.extract_archive_lines(read_table(spark, data_dir, "sales_csv"))
    )
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse.replace("rejected_sales_lines", exports.rejected_lines(parsed))
    return warehouse.read("rejected_sales_lines").select(
        "file_id", "line_no", "snapshot_no", "reason", "line_text"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each export with their inferred types."""
    return inference.infer_csv_column_types(read_table(spark, data_dir, "sales_csv"))
