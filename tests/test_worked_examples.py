"""Test analytics and audit queries on a small synthetic dataset against hand-calculated results."""

import hashlib
import random
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from playledger.cli import discover_queries
from playledger.sources.inference import read_json_records
from playledger.sources.tables import TABLES, table_path
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    HEADER,
    PLATFORMS,
    page_responses,
    arrow_table,
    body,
    csv_line,
    game,
    nested_game,
    record,
    sale,
)

QUERIES = discover_queries()
LONG_AGO = datetime(2024, 1, 1)
STORED = datetime(2024, 6, 1)
LATELY = datetime(2025, 1, 8, 1)


def key(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def write_tables(data_dir, tables: dict[str, list[dict]]) -> str:
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), table_path(str(data_dir), table)
        )
    return str(data_dir)


# Covers ties between two games, two publishers and two platforms, a year with zero sales, and a mostly null row.
SALES_FIELDS = "name platform year_of_release genre publisher rating na_sales eu_sales global_sales".split()
SALES_ROWS = [
    ("Sky", "P1", 2000, "Puzzle", "Lantern", "ALL", 2, 1, 3),
    ("Sky ", "0640", 2000, "Action", "Lantern", "ALL", 1, 2, 3),
    ("Dive", "P1", 2001, "Action", "Moth", "TEEN", 6, 0, 5),
    ("Dive", "P1", 1999, "Action", "Moth", "TEEN", 1, 0, 1),
    ("Flop", "640", 2002, "Action", "Lantern", "ALL", 0, 0, 0),
    ("Void", "P1", None, None, None, None, 4, None, None),
    (None, "P1", 2000, "Action", "Moth", "ALL", 7, 0, 7),
    ("Lost", " ", 2000, "Action", "Moth", "ALL", 7, 0, None),
]
EXPORT_FILES = {
    (1, 1): [HEADER, csv_line("A"), csv_line("B"), "", "broken"],
    (2, 2): [HEADER, csv_line("A", na_sales=2, genre="Action"), csv_line("C")],
    (2, 3): ["name", "D"],
}
INPUT_TABLES = {
    "raw_sales": [
        sale(**dict(zip(SALES_FIELDS, row, strict=True)), jp_sales=0, other_sales=0)
        for row in SALES_ROWS
    ],
    "platform_mapping": PLATFORMS,
    "raw_games": [
        game(1, "SKY", ratings_count=50),
        game(2, "sky", ratings_count=150, esrb_rating="Teen"),
        game(3, "Dive", rating=1.0, ratings_count=50, metacritic=101),
        game(4, " ", rating=None, playtime=0),
    ],
    "raw_game_platforms": [
        {"id": game_id, "list_pos": 0, "platform": "Pico"} for game_id in (2, 9)
    ],
    "sales_csv": [
        {
            "snapshot_no": snapshot_no,
            "file_id": file_id,
            "line_no": line_no,
            "line_text": text,
        }
        for (snapshot_no, file_id), lines in EXPORT_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ],
    "api_pages": [
        *page_responses(
            1,
            body(nested_game(1), nested_game(5), nested_game(None), more=True),
            body(nested_game(5)),
        ),
        *page_responses(2, body(nested_game(5), nested_game(6))),
        *page_responses(3, None, status=500),
    ],
    "game_feed": [
        *[record(1, 1, "SKY", ratings_count=50)] * 2,
        record(2, None),
        record(3, 3, "Dive II", updated=LATELY.isoformat()),
        record(4, 3, "Dive", updated=LONG_AGO.isoformat()),
        record(5, 7, "Late", load_no=2),
    ],
}

GLOBAL_GENRE_SHARES = {"Puzzle": 18.75, "Action": 56.25, None: 25.0}
EXPECTED_ROWS = {
    "sales_total": [(12.0, 5, 1, 4)],
    "sales_genre_share": [
        ("Puzzle", 1, 3.0, 25.0),
        ("Action", 3, 9.0, 75.0),
        (None, 1, 0.0, 0.0),
    ],
    "sales_genre_group_share": [("niche", 1, 3.0, 25.0), ("other", 4, 9.0, 75.0)],
    "sales_by_manufacturer": [
        ("Pico", 1, 3, 9.0),
        ("Nano", 1, 1, 3.0),
        (None, 1, 1, 0.0),
    ],
    "sales_by_region": [
        ("na", 13.0, 81.25),
        ("eu", 3.0, 18.75),
        ("jp", 0.0, 0.0),
        ("other", 0.0, 0.0),
    ],
    "sales_by_publisher": [
        ("Lantern", 2, 3, 6.0, 1),
        ("Moth", 1, 1, 6.0, 1),
        (None, 1, 1, 0.0, 3),
    ],
    "genre_trends": [
        (2000, "Puzzle", 3.0, 50.0, None),
        (2000, "Action", 3.0, 50.0, None),
        (2001, "Action", 6.0, 100.0, 50.0),
        (2002, "Action", 0.0, None, 100.0),
        (None, None, 0.0, None, None),
    ],
    "platform_dominance": [
        (2000, "P1", "Pico", 3.0, 50.0, 1),
        (2000, "0640", "Nano", 3.0, 50.0, 1),
        (2001, "P1", "Pico", 6.0, 100.0, 1),
        (2002, "640", None, 0.0, None, 1),
        (None, "P1", "Pico", 0.0, None, 1),
    ],
    "regional_preferences": [
        *(
            ("na", genre, sales, 100 * sales / 13, share)
            for (genre, share), sales in zip(
                GLOBAL_GENRE_SHARES.items(), (2.0, 7.0, 4.0)
            )
        ),
        *(
            ("eu", genre, sales, 100 * sales / 3, share)
            for (genre, share), sales in zip(
                GLOBAL_GENRE_SHARES.items(), (1.0, 2.0, 0.0)
            )
        ),
        *(
            (region, genre, 0.0, None, share)
            for genre, share in GLOBAL_GENRE_SHARES.items()
            for region in ("jp", "other")
        ),
    ],
    "top_games": [
        ("Dive", 1, 6.0, 1),
        ("Sky", 2, 6.0, 2),
        ("Flop", 3, 0.0, 1),
        ("Void", 4, 0.0, 1),
    ],
    "top_rated_extract": [
        (1, 1, 1, "SKY", 4.0),
        (2, 2, 1, "sky", 4.0),
        (3, 3, 1, "Dive", 1.0),
        (4, 4, 1, " ", None),
    ],
    "join_star_keys": [
        ("Sky", "P1", "Pico", "Puzzle", "Lantern", 3.0),
        ("Sky", "0640", "Nano", "Action", "Lantern", 3.0),
        ("Dive", "P1", "Pico", "Action", "Moth", 6.0),
        ("Flop", "640", None, "Action", "Lantern", 0.0),
        ("Void", "P1", "Pico", None, None, None),
    ],
    "best_rated_per_year": [
        (2010, key("2"), "sky", 4.0, 150, 3.75, 1),
        (2010, key("1"), "SKY", 4.0, 50, 3.5, 2),
        (2010, key("3"), "Dive", 1.0, 50, 2.0, 3),
    ],
    "platform_crosswalk": [("P1", "Pico", 1, 50.0), ("0640", "Pico", 1, 100.0)],
    "age_rating_crosswalk": [("ALL", "Teen", 1, 100.0), ("TEEN", "All Ages", 1, 100.0)],
    "publisher_concentration": [
        (2000, "Puzzle", 1, 3.0, "Lantern", 100.0, 10_000.0),
        (2000, "Action", 1, 3.0, "Lantern", 100.0, 10_000.0),
        (2001, "Action", 1, 6.0, "Moth", 100.0, 10_000.0),
    ],
    "publisher_cohorts": [
        (2000, 2000, 1, 6.0, 100.0),
        (2000, 2002, 1, 0.0, 100.0),
        (2001, 2001, 1, 6.0, 100.0),
    ],
    "platform_exclusivity": [
        ("P1", 3, 9.0, 2, 6.0, 200 / 3),
        ("0640", 1, 3.0, 0, 0.0, 0.0),
        ("640", 1, 0.0, 1, 0.0, None),
    ],
    "game_master": [
        (
            key("sky"),
            "sky",
            2000,
            "Action",
            "Lantern",
            "Loft",
            "ALL",
            2,
            6.0,
            key("2"),
            80,
            4.0,
            150,
            7,
        ),
        (
            key("dive"),
            "Dive",
            2001,
            "Action",
            "Moth",
            "Loft",
            "TEEN",
            1,
            6.0,
            key("3"),
            None,
            1.0,
            50,
            7,
        ),
        (
            key("flop"),
            "Flop",
            2002,
            "Action",
            "Lantern",
            "Loft",
            "ALL",
            1,
            0.0,
            *[None] * 5,
        ),
        (key("void"), "Void", None, None, None, "Loft", None, 1, 0.0, *[None] * 5),
    ],
    "sales_attribute_conflicts": [("Sky", "genre_name", 2, "Action", 1)],
    "unmapped_platforms": [("640", 1, 0.0, "0640")],
    "check_unique": [
        ("enriched_fact", "game_platform_id", key(natural_key), 2)
        for natural_key in ("Sky-P1", "Sky -0640")
    ],
    "check_not_null": [
        ("raw_sales", "name", 8, 1, 0, False),
        ("raw_games", "name", 4, 0, 1, True),
    ],
    "check_relationships": [
        ("raw_game_platforms", "id", "9", 1),
        ("sales_stage", "platform", "640", 1),
    ],
    "sales_stage_audit": [
        ("blank_name", 1, 7.0),
        ("blank_platform", 1, 0.0),
        ("kept", 5, 11.0),
        ("duplicate", 1, 1.0),
    ],
    "sales_duplicate_groups": [("Dive", "P1", 2, 2, 5.0, 1.0, False)],
    "sales_total_mismatches": [("Dive", "P1", 5.0, 6.0)],
    "split_game_ids": [("Sky", sorted([key("Sky"), key("Sky ")]), 2)],
    "catalog_rejects": [
        (3, "score_out_of_range", "101", False),
        (4, "blank_name", " ", True),
        (4, "no_playtime", "0", True),
    ],
    "name_match_coverage": [
        (2000, 2, 2, 2, 6.0, 6.0, 100.0),
        (2001, 1, 1, 0, 6.0, 6.0, 100.0),
        *((year, 1, 0, 0, 0.0, 0.0, None) for year in (2002, None)),
    ],
    "name_fanout": [("sky", 2, 2, 2, 6.0)],
    "csv_load_summary": [(1, 1, 0, 2, 1, 1, 16), (2, 2, 1, 2, 1, 0, 16)],
    "sales_snapshot_diff": [
        (2, "A", "P1", "changed", 1.8, 2.8),
        (2, "B", "P1", "removed", 1.8, None),
        (2, "C", "P1", "added", None, 1.8),
    ],
    "sales_export_drift": [(2, "genre", 50.0, 1, 0)],
    "api_run_summary": [(1, 4, 1, 2, 1, 1), (2, 2, 0, 2, 0, 1)],
    "api_request_health": [(date(2025, 1, 2), 4, 4, 0, 0, 0, 1, 0, 1)],
    "feed_load_summary": [(1, 5, 1, 1, 1, 0, 1, 1), (2, 1, 0, 0, 0, 1, 0, 0)],
    "high_water_mark_audit": [
        (1, STORED, LATELY, 0, 1, 0, 1, 0),
        (2, LATELY, LATELY, 0, 0, 0, 0, 1),
    ],
    "incremental_drift": [(key("7"), "missing", None, STORED)],
    "catalog_history": [
        *(
            (key(game_id), STORED, None, name, 80, 4.0, 7)
            for game_id, name in (("1", "SKY"), ("2", "sky"), ("7", "Late"))
        ),
        (key("3"), LONG_AGO, STORED, "Dive", 80, 4.0, 7),
        (key("3"), STORED, LATELY, "Dive", None, 1.0, 7),
        (key("3"), LATELY, None, "Dive II", 80, 4.0, 7),
    ],
    "feed_lateness": [
        (1, 1, 1, 100 / 3),
        (1, 8760, 1, 200 / 3),
        (1, None, 1, 100.0),
        (2, 8760, 1, 100.0),
    ],
}
RESULT_FILTERS = {
    "check_not_null": "column_name = 'name'",
    "sales_export_drift": "shifted_pct > 0",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_for_each_name):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)
    return start_for_each_name(
        lambda name: rows_of(
            QUERIES[name](spark, data_dir).where(RESULT_FILTERS.get(name, "true"))
        )
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_ROWS[name])


def test_queries_return_zeros_or_no_rows_for_empty_fact_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    expected = {
        "sales_total": [(0.0, 0, 0, 0)],
        "sales_by_region": [
            (region, 0.0, None) for region in ("eu", "jp", "na", "other")
        ],
        **dict.fromkeys(
            [
                "sales_genre_share",
                "sales_by_publisher",
                "regional_preferences",
                "top_games",
            ],
            [],
        ),
    }
    assert {
        name: rows_of(QUERIES[name](spark, data_dir)) for name in expected
    } == expected
    assert [
        row[1:] for row in rows_of(QUERIES["score_sales_correlation"](spark, data_dir))
    ] == [(0, None)] * 6


@pytest.mark.parametrize("query", ["score_sales_correlation", "score_rank_correlation"])
def test_correlations_match_pandas_with_skewed_join_key(
    spark, at_scale, tmp_path, query
):
    rng = random.Random(7)
    names = ["Untitled" if i % 3 == 0 else f"Game {i // 4}" for i in range(300)]
    non_na_sales = {"eu_sales": 0, "jp_sales": 0, "other_sales": 0}
    sales_rows = [
        sale(name, f"P{i}", na_sales=(i + rng.randrange(99)) // 9, **non_na_sales)
        for i, name in enumerate(names)
    ]
    game_rows = [
        game(i, name, metacritic=rng.choice([None, i // 3, 50]))
        for i, name in enumerate(names[30:])
    ]
    joined_pdf = (
        pd.DataFrame(sales_rows)
        .merge(pd.DataFrame(game_rows), on="name")[["metacritic", "na_sales"]]
        .dropna()
    )
    expected = (joined_pdf.rank() if "rank" in query else joined_pdf).corr().iloc[0, 1]

    data_dir = write_tables(tmp_path, {"raw_sales": sales_rows, "raw_games": game_rows})
    actual = {
        score: (count, correlation)
        for score, count, correlation in QUERIES[query](spark, data_dir).collect()
    }
    assert actual["metacritic_score"] == (len(joined_pdf), pytest.approx(expected))
    assert actual["critic_score"] == (300, None) and actual["user_rating"][1] is None


def test_json_schema_is_inferred_from_all_records(spark, tmp_path):
    (tmp_path / "games.json").write_text(
        '{"id": 1, "rating": 4}\n{"id": 2, "rating": 4.5, "genres": ["Logic"]}\n'
    )
    records_df = read_json_records(spark, str(tmp_path))
    assert records_df.dtypes == [
        ("genres", "array<string>"),
        ("id", "bigint"),
        ("rating", "double"),
    ]
    assert_same_rows(rows_of(records_df), [(None, 1, 4.0), (["Logic"], 2, 4.5)])
