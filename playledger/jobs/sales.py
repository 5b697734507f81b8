"""Sales job: load a folder of CSV files, then build and validate the sales star schema."""

import logging
import math
import re
from dataclasses import dataclass

from pyspark.sql import functions as F

from playledger.analytics.market import totals_by
from playledger.concurrency import run_concurrently
from playledger.files import FileSystem
from playledger.operators.checks import unique
from playledger.plans.build import BuildReport, build
from playledger.reports import create_report_df
from playledger.scratch import write_observed
from playledger.sources import exports
from playledger.sources.lookup import read_platform_lookup
from playledger.sources.tables import SALES_COLUMNS, schema_of
from playledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUNS_SCHEMA = (
    "snapshot_no int, raw_rows bigint, staged_rows bigint, repeated_keys bigint, "
    "served_snapshot int, fact_rows bigint, fact_units double"
)


@dataclass(frozen=True)
class SalesLoad:
    rows: int
    columns: int
    rejected_lines: int


@dataclass(frozen=True)
class PublishedSales:
    export: str | None
    rows: int
    units: float


def load_sales(warehouse: Warehouse, export_folder: str) -> SalesLoad:
    """Overwrite `raw_sales` with an export's valid rows and `rejected_sales_lines` with its invalid lines.

    An export is a full snapshot with no reliable key, so the table is overwritten rather than upserted.
    Each line is parsed once, in a single write partitioned by `is_loaded`.
    """
    spark = warehouse.spark
    notes = {"export": export_folder}
    parsed = exports.parse_lines(
        exports.read_file_lines(spark, export_folder), keep_empty=True
    )
    is_loaded = F.isnull("reason")
    lines = parsed.withColumns(
        {"is_loaded": is_loaded, "line_text": F.when(~is_loaded, F.col("line_text"))}
    )
    folder = warehouse.new_folder("raw_sales")
    loaded_count = write_observed(
        lines, folder, ["is_loaded"], loaded=F.count_if("is_loaded")
    )["loaded"]
    stored_lines = spark.read.schema(lines.schema).parquet(folder)
    rejected_count = warehouse.replace(
        "rejected_sales_lines", exports.rejects_with_line_numbers(stored_lines), notes
    )
    if loaded_count:
        warehouse.attach(
            "raw_sales", f"{folder}/is_loaded=true", schema_of("raw_sales"), notes
        )
    else:
        warehouse.replace("raw_sales", exports.accepted_rows(stored_lines), notes)
    load_stats = SalesLoad(loaded_count, len(SALES_COLUMNS), rejected_count)
    log.info("Loaded %s: %s", export_folder, load_stats)
    return load_stats


def load_platforms(warehouse: Warehouse, lookup_file: str) -> int:
    """Overwrite `raw_platforms` with the lookup file and return the row count."""
    return warehouse.replace(
        "raw_platforms", read_platform_lookup(warehouse.spark, lookup_file)
    )


def refresh_sales(
    warehouse: Warehouse, export_folder: str, lookup_file: str
) -> tuple[SalesLoad, BuildReport]:
    """Load an export and the lookup file, then build and validate the staging, dimension and fact tables.

    If staging fails validation, the previous marts stay published. Each table records its `export` in its metadata.
    """
    load_stats, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: load_sales(warehouse, export_folder),
            lambda: load_platforms(warehouse, lookup_file),
        ],
    )
    return load_stats, build(
        warehouse, ["sales_fact"], notes=warehouse.notes("raw_sales")
    )


def get_published_sales(warehouse: Warehouse) -> PublishedSales | None:
    """Summarise the published sales fact table, if any. It lags the latest export after a failed check."""
    if not warehouse.exists("sales_fact"):
        return None
    row_count, units = totals_by(warehouse.read("sales_fact")).first()
    return PublishedSales(warehouse.notes("sales_fact").get("export"), row_count, units)


def apply_exports(
    warehouse: Warehouse, exports_folder: str, lookup_file: str
) -> BuildReport:
    """Run the sales job for each pending export, oldest first, and return the last build report.

    Each export is a subfolder whose name ends in its snapshot number. A run writes its `sales_runs` row
    last, so an interrupted job resumes from the unfinished export.
    """
    spark = warehouse.spark
    if not warehouse.exists("sales_runs"):
        warehouse.replace("sales_runs", create_report_df(spark, [], _RUNS_SCHEMA))
    last_snapshot_no = warehouse.notes("sales_runs").get("snapshot_no", -math.inf)
    export_names = {
        _export_number(name): name
        for name in FileSystem(spark, exports_folder).names_in(exports_folder)
    }
    report = BuildReport({})
    for snapshot_no in sorted(
        number
        for number in export_names
        if number is not None and number > last_snapshot_no
    ):
        load_stats, report = refresh_sales(
            warehouse, f"{exports_folder}/{export_names[snapshot_no]}", lookup_file
        )
        stage = report.models["sales_stage"]
        published = get_published_sales(warehouse)
        duplicate_keys = stage.checks.failures[
            unique("sales_stage", "game_platform_id")
        ]
        fact_stats = (
            (_export_number(published.export), published.rows, published.units)
            if published
            else (None, None, None)
        )
        run_df = create_report_df(
            spark,
            [
                (
                    snapshot_no,
                    load_stats.rows,
                    stage.row_count,
                    duplicate_keys,
                    *fact_stats,
                )
            ],
            _RUNS_SCHEMA,
        )
        warehouse.merge(
            "sales_runs", run_df, ["snapshot_no"], notes={"snapshot_no": snapshot_no}
        )
    return report


def _export_number(folder: str | None) -> int | None:
    """Parse the trailing number from a folder name such as `export-7` or `snapshot_no=7`."""
    match = re.search(r"(?:(?<==)-)?[0-9]+$", folder or "")
    return int(match[0]) if match else None
