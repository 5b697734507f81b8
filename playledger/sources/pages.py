"""Determine crawl outcomes and extract records from crawled catalogue pages.

Pages use the `api_pages` schema. A valid response body is `{"next": url, "results": [record, ...]}`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import json_values
from playledger.functions.json_values import (
    array_at,
    array_size_at,
    scalar_at,
    pluck_strings,
    value_at,
)
from playledger.functions.nested import array_or_empty
from playledger.operators.ranking import first_row_per_group
from playledger.operators.rows import with_columns_computed_once, first_matching_label
from playledger.sources.tables import RECORD_FIELDS

PAGE_SIZE = 40
MAX_PAGES = 250


def get_latest_responses(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the latest fetch attempt for each page in range, giving at most `max_pages` + 1 rows per crawl.

    A crawl's out-of-range pages collapse into one row with a null `page_no`, so the crawl still appears in the result.
    """
    page_no = F.col("page_no")
    bounded_pages = pages.withColumn(
        "page_no", F.when(page_no.between(1, max_pages), page_no)
    )
    return first_row_per_group(
        bounded_pages, ["run_id", "page_no"], [F.desc("fetch_id")]
    )


def crawl_outcomes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return one row per crawl with its stop page, outcome, and accepted page and record counts.

    A crawl succeeds if it stops at an 'empty' page, the 'last' page or the page limit ('cap'). If it first hits a
    'missing' page, an 'http_error' or an 'undecodable' body, it fails and none of its pages are accepted.
    `fetch_ids` lists the accepted responses in page order.
    """
    responses = get_latest_responses(_page_outcomes(pages, max_pages), max_pages)
    page = F.when(
        F.isnotnull("page_no"),
        F.struct("page_no", "fetch_id", "outcome", "record_count"),
    )
    crawls = responses.groupBy("run_id").agg(
        F.sort_array(F.collect_list(page)).alias("pages")
    )

    continue_flags = F.transform(
        "pages", lambda page, index: (page.page_no == index + 1) & page.outcome.isNull()
    )
    stop_page = F.col("stop_page")
    outcome = F.col("outcome")
    stop_response = F.get("pages", stop_page - 1)
    accepted = F.slice("pages", 1, F.col("accepted_pages"))
    accepted_pages = F.when(outcome.isin("last", "cap"), stop_page).when(
        outcome == "empty", stop_page - 1
    )
    return (
        crawls.withColumn(
            "stop_page",
            F.array_position(F.array_append(continue_flags, False), False).cast("int"),
        )
        .withColumn(
            "outcome",
            F.when(stop_response.page_no == stop_page, stop_response.outcome).otherwise(
                "missing"
            ),
        )
        .withColumns(
            {
                "succeeded": accepted_pages.isNotNull(),
                "accepted_pages": accepted_pages.otherwise(0),
            }
        )
        .withColumn(
            "record_count",
            F.aggregate(
                accepted.record_count, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        )
        .withColumn("fetch_ids", accepted.fetch_id)
        .drop("pages")
    )


def _page_outcomes(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return each response's outcome (null if the crawl continues) and record count, dropping the body."""

    def is_null_or_missing(path: str) -> Column:
        value = value_at("page", path)
        return value.isNull() | F.is_variant_null(value)

    status = F.col("http_status")
    is_object = F.isnotnull("page") & F.col("body").rlike(r"\A\s*\{")
    record_count = array_size_at("page", "results")
    outcome = first_matching_label(
        {
            "missing": F.isnull("fetch_id"),
            "http_error": status.isNull() | (status >= 400),
            "undecodable": ~is_object
            | (record_count.isNull() & ~is_null_or_missing("results")),
            "empty": record_count.isNull() | (record_count == 0),
            "last": is_null_or_missing("next")
            | (scalar_at("page", "next", "string") == ""),
            "cap": F.col("page_no") == max_pages,
        }
    )
    return with_columns_computed_once(
        pages, page=json_values.parse(pages.sparkSession, "body")
    ).select(
        "run_id",
        "page_no",
        "fetch_id",
        outcome.alias("outcome"),
        record_count.alias("record_count"),
    )


def extract_json_records(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Explode the `results` of the accepted pages into rows of run_id, page_no, record_pos and `record`."""
    accepted_fetches = crawls.select("run_id", F.explode("fetch_ids").alias("fetch_id"))
    results = array_at(json_values.parse(pages.sparkSession, "body"), "results")
    return pages.join(accepted_fetches, ["run_id", "fetch_id"], "left_semi").select(
        "run_id", "page_no", F.posexplode(results).alias("record_pos", "record")
    )


def decode_records(
    records: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode JSON records into flat game rows with `genres` and `platforms` arrays.

    Unknown fields are dropped unless `extra_fields` specifies their names and types.
    """

    def extract_scalars(fields: Mapping[str, str]) -> list[Column]:
        return [
            scalar_at("record", name, data_type).alias(name)
            for name, data_type in fields.items()
        ]

    return records.select(
        *records.drop("record").columns,
        *extract_scalars(RECORD_FIELDS),
        scalar_at("record", "esrb_rating.name", "string").alias("esrb_rating"),
        array_or_empty(pluck_strings("record", "genres", "name")).alias("genres"),
        array_or_empty(
            pluck_strings("record", "parent_platforms", "platform.name")
        ).alias("platforms"),
        *extract_scalars(extra_fields or {}),
    )
