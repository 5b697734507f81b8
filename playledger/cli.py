"""Run the warehouse's jobs and queries.

The exit status is 1 if a data quality check fails, and 2 if a table is missing or source data is unusable.
"""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.files import FileSystem
from playledger.jobs import catalog, sales
from playledger.jobs.dashboard import refresh_dashboard
from playledger.jobs.refresh import refresh_all
from playledger.plans.build import (
    BuildReport,
    ChecksFailed,
    build,
    check_warehouse,
    register_sql_views,
)
from playledger.plans.models import MODELS
from playledger.session import get_session
from playledger.sources import crawler, exports
from playledger.sources.pages import crawl_outcomes
from playledger.sources.tables import schema_of
from playledger.sources.warehouse import MissingTable, Warehouse
from playledger.streaming.catalog import (
    maintain_enriched_fact,
    merge_raw_games,
    upsert_catalog_fact,
)
from playledger.streaming.monitoring import (
    count_daily_updates,
    pass_on_new_versions,
    validate_records,
)
from playledger.streaming.sales import maintain_sales_totals
from playledger.streaming.streams import read_landing_stream, await_queries

log = logging.getLogger(__name__)

API_KEY_ENV_VAR = "CATALOG_API_KEY"
QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "audits",
    "analytics",
    "matching",
    "learning",
    "examples",
)
MAX_DISPLAY_ROWS = 100

# Maps each streaming job name to its function and the table that defines its input schema.
STREAMS = {
    "raw-games": (merge_raw_games, "game_feed"),
    "catalog-fact": (upsert_catalog_fact, "game_feed"),
    "enriched-fact": (maintain_enriched_fact, "game_feed"),
    "versions": (pass_on_new_versions, "game_feed"),
    "daily-updates": (count_daily_updates, "game_feed"),
    "quality": (validate_records, "game_feed"),
    "sales-totals": (maintain_sales_totals, "raw_sales"),
}

_PATH_OPTIONS = {
    "warehouse": "location of the warehouse",
    "export": "folder with the CSV files of one sales export",
    "exports": "folder with one subfolder per export, each name ending in the export's number",
    "lookup": "CSV file of platform codes, names and manufacturers",
    "pages": "folder of crawled pages",
    "feed": "Parquet files of nested catalogue records",
    "landing": "folder in which Parquet files land",
    "data": "a warehouse, or a folder of input tables",
    "output": "new folder for the result; by default its first rows are shown",
}


class BadDelivery(Exception):
    """Raised when a source provides no loadable data."""


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"playledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _require_loadable_export(args: argparse.Namespace) -> str:
    """Return the export directory. Raise if it has no loadable file, since loading it would empty the marts."""
    fs = FileSystem(get_session(), args.export)
    if not fs.exists(args.export) or not fs.size(args.export):
        raise BadDelivery(f"{args.export} holds no export")
    if (
        exports.read_file_lines(get_session(), args.export)
        .where(F.isnotnull("positions"))
        .isEmpty()
    ):
        raise BadDelivery(f"No file in {args.export} has a complete header")
    return args.export


def _require_latest_crawl_succeeded(crawls: DataFrame) -> None:
    latest_crawl = crawls.orderBy(F.desc("run_id")).first()
    if latest_crawl and not latest_crawl.succeeded:
        raise BadDelivery(
            f"Crawl {latest_crawl.run_id} failed at page {latest_crawl.stop_page}: {latest_crawl.outcome}"
        )


def _read_pages(args: argparse.Namespace) -> DataFrame:
    return crawler.read_landed(get_session(), args.pages)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _finalize_build(report: BuildReport) -> None:
    _show(report.to_frame(get_session()))
    report.checks.raise_if_failed()


def _crawl(args: argparse.Namespace) -> None:
    """Crawl the catalogue API once, using the API key in CATALOG_API_KEY."""
    run_id = args.run_id or time.time_ns() // 1_000
    run_df = get_session().range(1).select(F.lit(run_id).cast("bigint").alias("run_id"))
    service = crawler.Service(args.url, os.environ[API_KEY_ENV_VAR])
    ranges = crawler.page_ranges(run_df, service)
    landed_pages = crawler.crawl(
        ranges, service, args.pages, parallel_requests=args.parallel_requests
    )
    outcome = crawl_outcomes(landed_pages.where(F.col("run_id") == run_id)).drop(
        "fetch_ids"
    )
    _show(outcome)
    _require_latest_crawl_succeeded(outcome)


def _load_platforms(args: argparse.Namespace) -> None:
    """Replace the platform lookup table, without building models."""
    print(f"{sales.load_platforms(_open_warehouse(args), args.lookup)} platforms")


def _load_sales(args: argparse.Namespace) -> None:
    """Replace the raw sales with an export, without building models."""
    print(sales.load_sales(_open_warehouse(args), _require_loadable_export(args)))


def _load_catalog(args: argparse.Namespace) -> None:
    """Merge crawled pages into the raw catalogue, without building models."""
    print(
        catalog.load_pages(
            _open_warehouse(args),
            _read_pages(args),
            dict(args.extra_field),
            infer_fields=args.infer_fields,
        )
    )
    _require_latest_crawl_succeeded(_open_warehouse(args).read("crawls"))


def _load_feed(args: argparse.Namespace) -> None:
    """Apply pending feed loads to the raw catalogue and the ratings fact."""
    warehouse = _open_warehouse(args)
    catalog.apply_and_log_loads(
        warehouse,
        warehouse.spark.read.schema(schema_of("game_feed")).parquet(args.feed),
    )
    _show(warehouse.read("catalog_loads").orderBy(F.desc("load_no")))


def _refresh_sales(args: argparse.Namespace) -> None:
    """Load an export, then build and validate the sales star schema."""
    load_result, report = sales.refresh_sales(
        _open_warehouse(args), _require_loadable_export(args), args.lookup
    )
    print(load_result)
    _finalize_build(report)


def _refresh_exports(args: argparse.Namespace) -> None:
    """Refresh the sales from each pending export in order."""
    _finalize_build(
        sales.apply_exports(_open_warehouse(args), args.exports, args.lookup)
    )


def _refresh_catalog(args: argparse.Namespace) -> None:
    """Load crawled pages, then update and validate the ratings fact."""
    load_result, report = catalog.refresh_catalog(
        _open_warehouse(args), _read_pages(args), args.infer_fields
    )
    print(load_result)
    _finalize_build(report)
    _require_latest_crawl_succeeded(_open_warehouse(args).read("crawls"))


def _refresh(args: argparse.Namespace) -> None:
    """Refresh both sources, then build the enriched fact."""
    _finalize_build(
        refresh_all(
            _open_warehouse(args),
            _require_loadable_export(args),
            args.lookup,
            _read_pages(args),
            args.infer_fields,
        )
    )
    _require_latest_crawl_succeeded(_open_warehouse(args).read("crawls"))


def _build(args: argparse.Namespace) -> None:
    """Build and validate all models, or the selected models and their dependencies."""
    _finalize_build(build(_open_warehouse(args), args.select, args.full_refresh))


def _check(args: argparse.Namespace) -> None:
    """Run data quality checks on the stored models without rebuilding them."""
    report = check_warehouse(_open_warehouse(args), args.marts_only)
    _show(report.to_frame(get_session()))
    report.raise_if_failed()


def _dashboard(args: argparse.Namespace) -> None:
    """Compute the dashboard metrics from the stored marts."""
    _show(refresh_dashboard(_open_warehouse(args)).orderBy("panel", F.desc("units")))


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the stored tables and the staging views."""
    register_sql_views(_open_warehouse(args))
    _write_or_show(get_session().sql(args.statement), args)


def _superseded(args: argparse.Namespace) -> None:
    """List directories that no current table references, for cleanup by a retention policy."""
    warehouse = _open_warehouse(args)
    for table in warehouse.tables():
        for folder in warehouse.superseded_folders(table):
            print(folder)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    job, table = STREAMS[args.job]
    await_queries(
        job(
            read_landing_stream(get_session(), args.landing, table),
            _open_warehouse(args),
            args.every,
        )
    )


def _query(args: argparse.Namespace) -> None:
    """Run one query on the raw tables of a warehouse, or on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](get_session(), args.data), args)


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:32}{function.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    def add_infer_fields_flag(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--infer-fields",
            action="store_true",
            help="keep new scalar fields of the records too",
        )
        return subparser

    subparser = add_command("crawl", _crawl, "pages")
    subparser.add_argument(
        "--url", required=True, help="address of the service's listing of games"
    )
    subparser.add_argument(
        "--run-id",
        type=int,
        help="greater than that of any earlier crawl; by default the time",
    )
    subparser.add_argument(
        "--parallel-requests",
        type=int,
        help="the most requests to have under way at once",
    )
    add_command("load-platforms", _load_platforms, "warehouse", "lookup")
    add_command("load-sales", _load_sales, "warehouse", "export")
    subparser = add_infer_fields_flag(
        add_command("load-catalog", _load_catalog, "warehouse", "pages")
    )
    subparser.add_argument(
        "--extra-field",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TYPE"),
        help="a further field to keep",
    )
    add_command("load-feed", _load_feed, "warehouse", "feed")
    add_command("refresh-sales", _refresh_sales, "warehouse", "export", "lookup")
    add_command("refresh-exports", _refresh_exports, "warehouse", "exports", "lookup")
    add_infer_fields_flag(
        add_command("refresh-catalog", _refresh_catalog, "warehouse", "pages")
    )
    add_infer_fields_flag(
        add_command("refresh", _refresh, "warehouse", "export", "lookup", "pages")
    )
    subparser = add_command("build", _build, "warehouse")
    subparser.add_argument("--select", nargs="+", choices=MODELS, default=list(MODELS))
    subparser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the ratings fact from scratch",
    )
    add_command("check", _check, "warehouse").add_argument(
        "--marts-only", action="store_true"
    )
    add_command("dashboard", _dashboard, "warehouse")
    subparser = add_command("sql", _sql, "warehouse")
    subparser.add_argument("statement")
    subparser.add_argument("--output", help=_PATH_OPTIONS["output"])
    add_command("superseded", _superseded, "warehouse")
    subparser = add_command("stream", _stream, "warehouse", "landing")
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--every",
        help="time between batches, such as '1 minute'; by default catch up and end",
    )
    subparser = add_command("query", _query, "data")
    subparser.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    subparser.add_argument("--output", help=_PATH_OPTIONS["output"])
    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        args.run(args)
    except ChecksFailed as exc:
        log.error("Checks failed: %s", exc)
        return 1
    except (BadDelivery, MissingTable) as exc:
        log.error("%s", exc)
        return 2
    return 0
