"""End-to-end warehouse refresh."""

from pyspark.sql import DataFrame

from playledger.concurrency import run_concurrently
from playledger.jobs.catalog import refresh_catalog
from playledger.jobs.sales import refresh_sales
from playledger.plans.build import BuildReport, build
from playledger.sources.warehouse import Warehouse


def refresh_all(
    warehouse: Warehouse,
    export_folder: str,
    lookup_file: str,
    pages: DataFrame,
    infer_fields: bool = False,
) -> BuildReport:
    """Run both source jobs concurrently, then build the enriched fact table if its dependencies passed validation.

    If one source job fails, the other still runs to completion before the error is raised.
    """
    (_, sales_report), (_, catalog_report) = run_concurrently(
        warehouse.spark,
        [
            lambda: refresh_sales(warehouse, export_folder, lookup_file),
            lambda: refresh_catalog(warehouse, pages, infer_fields),
        ],
    )
    return build(
        warehouse, already_built={**sales_report.models, **catalog_report.models}
    )
