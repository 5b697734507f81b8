from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playledger import cli
from playledger.jobs import catalog, sales
from playledger.jobs.dashboard import refresh_dashboard
from playledger.jobs.refresh import refresh_all
from playledger.plans.build import (
    ChecksFailed,
    build,
    check_warehouse,
    read_model_or_empty,
)
from playledger.plans.dataset import Dataset
from playledger.sources import exports
from playledger.sources.pages import crawl_outcomes
from playledger.sources.tables import GAME_COLUMNS, SALES_COLUMNS
from playledger.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    HEADER,
    LOOKUP_CSV,
    page_responses,
    arrow_table,
    body,
    csv_line,
    create_df,
    game,
    nested_game,
    record,
    sale,
)
from tests.stops import Stopped, FailBeforeCommitWarehouse


@pytest.fixture
def lookup(tmp_path) -> str:
    path = tmp_path / "platforms.csv"
    path.write_text(LOOKUP_CSV)
    return str(path)


@pytest.fixture
def export(tmp_path_factory):
    """Return a function that writes a single-file CSV export with the standard header."""

    def write_export(*lines: str) -> str:
        export_dir = tmp_path_factory.mktemp("export")
        (export_dir / "sales.csv").write_text("\n".join([HEADER, *lines]))
        return str(export_dir)

    return write_export


def get_model_statuses(report) -> dict[str, str]:
    return {name: result.status for name, result in report.models.items()}


def read_catalog_game_names(warehouse) -> list[str]:
    return [
        name for (name,) in rows_of(warehouse.read("catalog_fact").select("game_name"))
    ]


def test_each_file_is_parsed_with_its_own_header(warehouse, export):
    export_dir = Path(export(csv_line("First", year_of_release="N/A")))
    reordered_lines = [
        ",".join(line.split(",")[::-1])
        for line in (HEADER.upper() + ",EXTRA", csv_line("Second") + ",1")
    ]
    (export_dir / "windows.csv").write_text(
        "\r\n".join(reordered_lines), encoding="utf-8-sig"
    )
    (export_dir / "partial.csv").write_text("name,platform\nThird,P1\n")

    for _ in range(2):
        assert sales.load_sales(warehouse, str(export_dir)) == sales.SalesLoad(
            rows=2, columns=16, rejected_lines=1
        )

    expected = [sale("First", year_of_release=None), sale("Second")]
    assert rows_of(warehouse.read("raw_sales")) == [
        tuple(row[name] for name in SALES_COLUMNS) for row in expected
    ]


def test_parses_archived_export_with_byte_order_mark(spark):
    texts = [f"\N{BYTE ORDER MARK}{HEADER}", csv_line()]
    lines = [
        {"file_id": 1, "snapshot_no": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    parsed_df = exports.parse_lines(
        exports.extract_archive_lines(create_df(spark, "sales_csv", lines))
    )
    assert rows_of(parsed_df.select("name", "reason")) == [("Sky Yard", None)]


def test_line_numbers_include_empty_lines_and_repeated_header_is_rejected(
    warehouse, export
):
    assert sales.load_sales(
        warehouse, export("", HEADER, "", "broken")
    ) == sales.SalesLoad(0, 16, rejected_lines=2)
    assert rows_of(
        warehouse.read("rejected_sales_lines").select("line_no", "reason")
    ) == [(3, "number"), (5, "shape")]
    assert warehouse.read("raw_sales").isEmpty()


def test_line_numbers_are_preserved_across_file_splits(settings, warehouse, export):
    line_numbers = range(2, 1_000)
    export_dir = export(
        *(
            f"broken {line_no}" if line_no % 97 == 0 else csv_line()
            for line_no in line_numbers
        )
    )
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    load_result = sales.load_sales(warehouse, export_dir)
    expected_rejects = [
        (line_no, "shape", f"broken {line_no}")
        for line_no in line_numbers
        if line_no % 97 == 0
    ]
    assert_same_rows(
        rows_of(warehouse.read("rejected_sales_lines").drop("file")), expected_rejects
    )
    assert load_result.rows == len(line_numbers) - len(expected_rejects)


def test_failed_staging_check_keeps_previously_published_marts(
    warehouse, export, lookup
):
    key_collision_export = export(csv_line("Sky-P", "1"), csv_line("Sky", "P-1"))
    valid_export = export(csv_line(platform="0640"), csv_line(platform="640"))

    _, report = sales.refresh_sales(warehouse, key_collision_export, lookup)
    assert (
        get_model_statuses(report)["sales_stage"],
        get_model_statuses(report)["sales_fact"],
    ) == ("failed", "skipped")
    assert sales.get_published_sales(warehouse) is None
    assert read_model_or_empty(warehouse, "sales_fact").isEmpty()
    with pytest.raises(ChecksFailed, match="sales_stage.game_platform_id"):
        report.checks.raise_if_failed()

    _, report = sales.refresh_sales(warehouse, valid_export, lookup)
    assert (len(report.checks.failures), report.checks.failed) == (25, {})
    assert rows_of(warehouse.read("dim_platform")) == [
        ("0640", 'Nano "Home", Mark I', "Nano"),
        ("640", None, None),
    ]

    sales.refresh_sales(warehouse, key_collision_export, lookup)
    assert sales.get_published_sales(warehouse) == sales.PublishedSales(
        valid_export, rows=2, units=3.6
    )


def test_exports_are_applied_in_order_and_resume_after_failure(
    warehouse, lookup, tmp_path
):
    def write_export(export_no: int, *lines: str) -> None:
        export_dir = tmp_path / "exports" / f"export-{export_no}"
        export_dir.mkdir(parents=True)
        (export_dir / "sales.csv").write_text("\n".join([HEADER, *lines]))

    args = (str(tmp_path / "exports"), lookup)
    write_export(1, csv_line(), csv_line())
    sales.apply_exports(warehouse, *args)
    write_export(10, csv_line("Sky-P", "1"), csv_line("Sky", "P-1"))
    write_export(9, csv_line(na_sales=2.0))
    with pytest.raises(Stopped):
        sales.apply_exports(FailBeforeCommitWarehouse(warehouse, "raw_sales"), *args)
    assert warehouse.read("raw_sales").count() == 2

    assert sales.apply_exports(warehouse, *args).checks.failed
    assert sales.apply_exports(warehouse, *args).models == {}
    expected_runs = [
        (1, 2, 1, 0, 1, 1, 1.8),
        (9, 1, 1, 0, 9, 1, 2.8),
        (10, 2, 2, 1, 9, 1, 2.8),
    ]
    assert_same_rows(rows_of(warehouse.read("sales_runs")), expected_runs)


def test_crawls_upsert_by_id_and_fact_loads_only_newer_games(spark, warehouse):
    def refresh(*crawls):
        return catalog.refresh_catalog(
            warehouse, create_df(spark, "api_pages", sum(crawls, []))
        )

    first_crawl = page_responses(
        1, body(nested_game(1, "Old"), nested_game(2, "Kept"), nested_game(None))
    )
    updated_game = nested_game(1, "New", updated="2024-06-01T00:00:01Z", genres=[])
    second_crawl = page_responses(
        2, body(updated_game, nested_game(2, playtime=0), nested_game(3, "At the mark"))
    )
    failed_crawl = page_responses(3, body(nested_game(4), more=True), None, status=500)

    assert refresh(first_crawl)[0] == catalog.CatalogLoad(games=2, records_without_id=1)
    load_result, report = refresh(first_crawl, second_crawl, failed_crawl)

    assert load_result == catalog.CatalogLoad(
        games=3, records_without_id=0, failed_crawls=1
    )
    assert (len(report.checks.failures), report.checks.failed) == (7, {})
    assert rows_of(warehouse.read("raw_game_genres")) == [
        (2, 0, "Logic"),
        (3, 0, "Logic"),
    ]
    assert read_catalog_game_names(warehouse) == ["Kept", "New"]
    build(warehouse, ["catalog_fact"], full_refresh=True)
    assert read_catalog_game_names(warehouse) == ["At the mark", "New"]


def test_crawls_load_once_and_late_arrivals_do_not_overwrite_newer_data(
    spark, warehouse, monkeypatch
):
    def make_crawl(run_id: int, *game_ids: int) -> list[dict]:
        return page_responses(
            run_id,
            body(*(nested_game(game_id, f"Crawl {run_id}") for game_id in game_ids)),
        )

    def load(*crawls, target=warehouse) -> list[tuple]:
        catalog.load_pages(
            target, create_df(spark, "api_pages", sum(crawls, [])), children=()
        )
        return rows_of(warehouse.read("raw_games").select("id", "name"))

    def crawl_outcomes_spy(pages_df):
        parsed_run_ids.append(sorted(row.run_id for row in pages_df.collect()))
        return crawl_outcomes(pages_df)

    parsed_run_ids = []
    monkeypatch.setattr(catalog, "crawl_outcomes", crawl_outcomes_spy)
    first = make_crawl(1, 1)
    late = make_crawl(2, 2, 3)
    third = make_crawl(3, 2)
    load(first)
    catalog.load_feed(
        warehouse, create_df(spark, "game_feed", [record(1, 1, "Feed")]), children=()
    )
    with pytest.raises(Stopped):
        load(first, third, target=FailBeforeCommitWarehouse(warehouse, "raw_games"))
    assert load(first, third) == [(1, "Feed"), (2, "Crawl 3")]
    assert (
        load(first, late, third)
        == load(first, late, third)
        == [(1, "Feed"), (2, "Crawl 3"), (3, "Crawl 2")]
    )
    assert parsed_run_ids == [[1], [3], [3], [2, 3]]


def test_infer_fields_evolves_raw_games_schema(spark, warehouse):
    game_with_new_fields = nested_game(
        1, tba=True, weight=1.5, tags=[], mixed=1, load_no=3
    )
    first_crawl = page_responses(
        1, body(game_with_new_fields, nested_game(2, mixed="x"))
    )
    for crawls in (
        first_crawl,
        first_crawl + page_responses(2, body(nested_game(2, weight=2))),
    ):
        catalog.load_pages(
            warehouse,
            create_df(spark, "api_pages", crawls),
            children=(),
            infer_fields=True,
        )
    new_columns_df = warehouse.read("raw_games").drop(*GAME_COLUMNS)
    assert new_columns_df.dtypes == [("tba", "boolean"), ("weight", "double")]
    assert rows_of(new_columns_df) == [(None, 2.0), (True, 1.5)]


def test_high_water_mark_respects_timezone_offsets(spark, warehouse):
    timestamps = {
        "Just after": "2024-05-31T00:01:01-23:59",
        "Just before": "2024-06-01T23:58:59+23:59",
    }
    records = [
        record(i, i, name, updated=timestamp)
        for i, (name, timestamp) in enumerate(timestamps.items(), 2)
    ]
    warehouse.replace(
        "raw_games",
        create_df(spark, "raw_games", [game(1, updated="2024-06-01T00:00:00Z")]),
    )
    catalog.apply_loads(warehouse, create_df(spark, "game_feed", records), children=())
    assert read_catalog_game_names(warehouse) == ["Just after", "Sky Yard"]


@pytest.mark.parametrize(
    "stop_before", ["raw_game_genres", "raw_games", "catalog_fact"]
)
def test_loads_resume_from_persisted_warehouse_state(
    spark, warehouse, tmp_path, stop_before
):
    records = [
        record(1, 1, "Renamed", updated="2025-01-01T00:00:00Z"),
        record(2, 1, load_no=2, updated="2025-01-02T00:00:00Z", playtime=0, genres=[]),
        record(3, 2, "Late", load_no=2),
    ]
    feed_df = create_df(spark, "game_feed", records)
    warehouse.replace("raw_games", create_df(spark, "raw_games", [game(1)]))
    catalog.update_fact(warehouse)
    with pytest.raises(Stopped):
        catalog.apply_and_log_loads(
            FailBeforeCommitWarehouse(warehouse, stop_before), feed_df
        )

    catalog.apply_and_log_loads(Warehouse(spark, warehouse.location), feed_df)
    files_before = set(tmp_path.rglob("*"))
    catalog.apply_and_log_loads(Warehouse(spark, warehouse.location), feed_df)

    high_water_mark = datetime(2025, 1, 1)
    assert set(tmp_path.rglob("*")) == files_before
    assert rows_of(warehouse.read("catalog_loads")) == [
        (1, 1, 1, 1, 1, high_water_mark),
        (2, 2, 1, 2, 1, high_water_mark),
    ]
    assert read_catalog_game_names(warehouse) == ["Renamed"]
    assert rows_of(catalog.catalog_status(warehouse)) == [(2, 1, 2, 1, high_water_mark)]


def test_loads_are_not_reapplied_after_other_jobs_write_the_same_tables(
    spark, warehouse
):
    feed_df = create_df(spark, "game_feed", [record(1, 1, "From the feed")])
    crawled_game = nested_game(1, "From a crawl", updated="2025-01-01T00:00:00Z")

    catalog.apply_loads(warehouse, feed_df)
    catalog.refresh_catalog(
        warehouse, create_df(spark, "api_pages", page_responses(1, body(crawled_game)))
    )
    build(warehouse, ["catalog_fact"], full_refresh=True)
    catalog.apply_loads(warehouse, feed_df)

    assert rows_of(warehouse.read("raw_games").select("name")) == [("From a crawl",)]


def test_sales_job_failure_does_not_block_catalog_job(
    spark, warehouse, lookup, tmp_path
):
    pages_df = create_df(spark, "api_pages", page_responses(1, body(nested_game(1))))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh_all(warehouse, str(tmp_path / "no such export"), lookup, pages_df)
    assert read_catalog_game_names(warehouse) == ["Sky Yard"]
    assert len(check_warehouse(warehouse).failures) == 7


def test_cli_refreshes_checks_and_reports(
    spark, warehouse, export, lookup, tmp_path, capsys
):
    pages_path = tmp_path / "pages.parquet"
    remakes_body = body(nested_game(1, "SKY YARD"), nested_game(2, " sky yard"))
    pq.write_table(
        arrow_table("api_pages", page_responses(1, remakes_body)), pages_path
    )
    warehouse_args = ["--warehouse", warehouse.location]

    assert (
        cli.main(
            [
                "refresh",
                *warehouse_args,
                "--export",
                export(csv_line()),
                "--lookup",
                lookup,
                "--pages",
                str(pages_path),
            ]
        )
        == 1
    )
    assert warehouse.read("enriched_fact").count() == 2
    report = check_warehouse(warehouse)
    assert (len(report.failures), list(map(str, report.failed))) == (
        38,
        ["unique(enriched_fact.game_platform_id)"],
    )

    assert cli.main(["check", *warehouse_args, "--marts-only"]) == 1
    assert cli.main(["build", *warehouse_args, "--select", "dim_genre"]) == 0
    capsys.readouterr()
    assert cli.main(["dashboard", *warehouse_args]) == 0
    assert "Pico" in capsys.readouterr().out
    statement = "SELECT platform_name FROM sales_stage JOIN dim_platform ON platform = platform_code"
    assert cli.main(["sql", *warehouse_args, statement]) == 0
    assert "Pico One" in capsys.readouterr().out
    assert cli.main(["superseded", *warehouse_args]) == 0
    assert (
        capsys.readouterr().out.split()
        == warehouse.superseded_folders("dim_genre")
        != []
    )


def test_queries_do_not_modify_warehouse(spark, warehouse, export, lookup, tmp_path):
    sales.load_sales(warehouse, export(csv_line()))
    sales.load_platforms(warehouse, lookup)
    files_before = set(tmp_path.rglob("*"))
    queries = cli.discover_queries()

    assert rows_of(queries["sales_by_manufacturer"](spark, warehouse.location)) == [
        ("Pico", 1, 1, 1.8)
    ]
    assert queries["sales_fact"](spark, warehouse.location).count() == 1
    assert set(tmp_path.rglob("*")) == files_before


def test_queries_read_from_published_marts(spark, warehouse, export, lookup):
    sales.refresh_sales(warehouse, export(csv_line()), lookup)
    sales.refresh_sales(
        warehouse,
        export(csv_line("Sky-P", "1", na_sales=50), csv_line("Sky", "P-1")),
        lookup,
    )
    warehouse.replace("raw_games", create_df(spark, "raw_games", [game(7, "Served")]))
    catalog.update_fact(warehouse)
    warehouse.replace(
        "raw_games", create_df(spark, "raw_games", [game(7, "Not built yet")])
    )

    queries = cli.discover_queries()
    total_df = queries["sales_total"](spark, warehouse.location)
    assert (
        total_df.first().units
        == refresh_dashboard(warehouse).where("panel = 'total'").first().units
        == 1.8
    )
    assert all("/sales_fact/" in path for path in total_df.inputFiles())
    assert rows_of(queries["sales_genre_share"](spark, warehouse.location)) == [
        ("Puzzle", 1, 1.8, 100.0)
    ]
    assert rows_of(
        Dataset(spark, warehouse.location).catalog.select("id", "game_name")
    ) == [(7, "Served")]


def test_cli_fails_on_invalid_export_or_failed_crawl(
    spark, warehouse, export, lookup, tmp_path, monkeypatch
):
    warehouse_args = ["--warehouse", warehouse.location]
    pages_args = ["--pages", str(tmp_path / "pages")]
    sales.refresh_sales(warehouse, export(csv_line()), lookup)
    headerless_export = Path(export())
    (headerless_export / "sales.csv").write_text(f"{csv_line()}\n{csv_line()}")
    assert (
        cli.main(
            [
                "refresh-sales",
                *warehouse_args,
                "--export",
                str(headerless_export),
                "--lookup",
                lookup,
            ]
        )
        == 2
    )
    assert sales.get_published_sales(warehouse).rows == 1

    def fake_crawl(ranges, service, landing, **_):
        status = {1: 200, 2: 401}[run_id := ranges.first().run_id]
        create_df(
            spark,
            "api_pages",
            page_responses(run_id, body(nested_game(1)), status=status),
        ).write.parquet(landing, "append")
        return spark.read.parquet(landing)

    monkeypatch.setattr(cli.crawler, "crawl", fake_crawl)
    # Dummy API key for this test.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up")
    crawl_args = [
        "crawl",
        *pages_args,
        "--url",
        "https://catalog.example/games",
        "--run-id",
    ]
    assert [cli.main([*crawl_args, run_id]) for run_id in "12"] == [0, 2]
    assert cli.main(["refresh-catalog", *warehouse_args, *pages_args]) == 2
    assert read_catalog_game_names(warehouse) == ["Sky Yard"]


def test_cli_fails_on_missing_input(warehouse, export, tmp_path_factory):
    warehouse_args = ["--warehouse", warehouse.location]
    assert (
        cli.main(
            ["load-sales", *warehouse_args, "--export", export(csv_line("Sky\rYard"))]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "load-sales",
                *warehouse_args,
                "--export",
                str(tmp_path_factory.mktemp("empty")),
            ]
        )
        == 2
    )
    assert cli.main(["dashboard", *warehouse_args]) == 2
    assert rows_of(warehouse.read("raw_sales").select("name")) == [("Sky\rYard",)]
