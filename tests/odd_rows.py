"""Edge-case input rows. All are synthetic, and many are deliberately malformed."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from playledger.sources.tables import TABLES, table_path
from tests.rows import (
    HEADER,
    PLATFORMS,
    page_responses,
    body,
    csv_line,
    game,
    nested_game,
    record,
    sale,
)

_FIRST_ID = 9_000_000_000
_FIRST_RECORD = 1_000_000

_TIMESTAMPS = [
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.1234567Z",
    "2024-06-01T00:00:00+23:59",
    "2024-06-01T23:30:00.5-05:30",
    "2024-06-01T24:00:00",
    "2024-06-01T00:00:60Z",
    "2024-06-01 00:00:00",
    "2024-06-01T00:00:00+0200",
    "2024-06-01T00:00:00Z\n",
    "2023-02-29T00:00:00Z",
    "",
]
_DATES = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2010-5-1",
    " 2010-05-01",
    "2010-05-01T00:00",
    "",
    None,
]

_SALES = [
    {},
    sale(),
    sale(),
    sale(" Sky Yard ", global_sales=1.8, genre="Strategy"),
    sale("Sky Yard ", "0640"),
    sale("SKY YARD", "640", year_of_release=2016.4),
    sale("Sky Yard", "p1", year_of_release=2016.5),
    sale("Sky Yard\t"),
    sale(" "),
    sale("Sky Yard", "  "),
    sale("ÉCLAIR DIVE", genre=" ", publisher="", developer=None, rating="  "),
    sale("Not Numbers", global_sales=nan, na_sales=inf, critic_score=nan),
    sale("Not Numbers", global_sales=inf, eu_sales=-inf, year_of_release=nan),
    sale(
        "Refund",
        na_sales=-0.5,
        eu_sales=0.0,
        jp_sales=0.0,
        other_sales=-0.005,
        global_sales=-0.505,
    ),
    sale(
        "Half Cent",
        na_sales=1.005,
        eu_sales=0.0,
        jp_sales=0.0,
        other_sales=0.0,
        global_sales=1.035,
    ),
    sale(
        "Huge",
        year_of_release=3e9,
        critic_score=-2.5,
        critic_count=2147483647.4,
        user_count=2147483647.5,
    ),
    *(
        sale(f"Score {text}", user_score=text)
        for text in ["+7.", "-.5", "1e1", "7d", "NaN", "7\n", " 7 ", "."]
    ),
]

_GAMES = [
    {},
    game(0, " sky yard", ratings_count=None, rating=nan),
    game(0, "SKY YARD", metacritic=100, playtime=8760),
    game(0, "Sky Yard", metacritic=101, playtime=8761, rating=inf),
    game(0, "éclair dive", metacritic=0, esrb_rating="  "),
    game(0, "Half Cent", metacritic=-1, playtime=-1),
    game(0, "Refund", ratings_count=2**62),
    game(0, "!?"),
    *(
        game(0, f"Instant {index}", updated=text)
        for index, text in enumerate(_TIMESTAMPS)
    ),
    *(game(0, f"Date {index}", released=text) for index, text in enumerate(_DATES)),
]

_RECORDS = [
    record(0, None, load_no=9),
    record(0, _FIRST_ID + 1, " sky yard", ratings_count=None, rating=nan),
    record(
        0,
        _FIRST_ID + 2,
        "Refund",
        updated="2024-06-01T02:00:00+02:00",
        genres=None,
        parent_platforms=[],
    ),
    record(
        0,
        _FIRST_ID + 3,
        genres=[None, {"name": None}],
        parent_platforms=[{"platform": None}],
        esrb_rating=None,
    ),
    record(0, _FIRST_ID + 4, updated="unknown", landed_at=datetime(2025, 3, 9, 2, 30)),
    record(0, _FIRST_ID + 4, "Renamed", updated=None),
    record(0, -5, "Fresh", load_no=8, updated="2025-03-09T02:30:00"),
    record(0, -5, "Fresh", load_no=10, updated="2025-03-09T03:30:00+01:00", playtime=8),
    *(
        record(0, -6, f"Instant {index}", updated=text)
        for index, text in enumerate(_TIMESTAMPS)
    ),
]

_FILES = [
    [
        ",".join(f'"{name.upper()}"' for name in HEADER.split(",")),
        csv_line(
            '"Sky, ""Yard"""',
            genre='"N/A"',
            publisher='""',
            developer=" None",
            year_of_release=" 2.006e3 ",
        ),
        csv_line('"' + "Long, " * 5_000 + '"'),
        csv_line('Sky "Yard"'),
        csv_line('"Sky" Yard'),
        csv_line('"Sky Yard'),
        csv_line() + ",",
        " ",
        "",
        None,
        HEADER,
        *(
            csv_line(na_sales=text)
            for text in [
                " ",
                "1e999",
                "Infinity",
                "0x10",
                "1d",
                "+.5",
                "5.",
                '"1"',
                "1\t",
            ]
        ),
    ],
    [HEADER + ",NAME", csv_line() + ",again"],
    [HEADER + ",note,note", csv_line("Noted") + ",NA,"],
    ['name,"platform', csv_line()],
    [None, HEADER, csv_line()],
    [HEADER],
    [HEADER + ",unfilled"],
]

_WRONG_TYPES = {
    "id": "7",
    "name": 7,
    "slug": {},
    "rating": "4.5",
    "metacritic": 80.0,
    "playtime": 2**63,
    "tba": 1,
}
_BODIES = [
    [
        body(
            nested_game(_FIRST_ID + 2, genres=[], rating=5),
            _WRONG_TYPES,
            None,
            3,
            [],
            {},
        )
    ],
    [
        body(
            nested_game(
                -7,
                "Ünï \U0001f3b2\n",
                genres={"name": "x"},
                parent_platforms=[1, {}],
                esrb_rating="Y",
            )
        )
    ],
    [
        body(nested_game(-7, reviews_count=3, tba=False, Name="other"), more=True),
        body(nested_game(-7, updated=None)),
    ],
    [body(nested_game(-8), more=True), '{"next": "more"}'],
    [body(nested_game(-9), more=True)],
    ['\n {"results": [{"id": -10}], "next": ""} '],
    ['{"results": [{"id": -11}], "next": false}', '{"results": null}'],
    ['{"results": {}}'],
    ['{"results": "[]"}'],
    [body(nested_game(-12)) + " trailing"],
    [body(nested_game(-12)) + "}"],
    ["[]"],
    ["null"],
    [""],
    [None],
]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    records = [
        row | {"record_id": _FIRST_RECORD + index} for index, row in enumerate(_RECORDS)
    ]
    lines = [
        {
            "file_id": 100 + index,
            "line_no": line_no,
            "snapshot_no": 3,
            "line_text": text,
        }
        for index, file_lines in enumerate(_FILES)
        for line_no, text in enumerate(file_lines, 1)
    ]
    pages = [
        page
        for index, bodies in enumerate(_BODIES)
        for page in page_responses(100 + index, *bodies)
    ]
    return {
        "raw_sales": _SALES,
        "sales_csv": [
            *lines,
            {"file_id": 200, "line_no": 2, "snapshot_no": 0, "line_text": csv_line()},
        ],
        "platform_mapping": PLATFORMS[:1],
        "raw_games": [
            row | {"id": _FIRST_ID + index} for index, row in enumerate(_GAMES)
        ],
        "raw_game_genres": [
            {"id": _FIRST_ID + 2, "list_pos": pos, "genre": genre}
            for pos, genre in [(4, "b"), (0, None)]
        ],
        "raw_game_platforms": [
            {"id": game_id, "list_pos": 0, "platform": "Pico"}
            for game_id in (_FIRST_ID + 2, -1)
        ],
        "game_feed": records + records[:2],
        "api_pages": [
            *pages,
            page_responses(200, body(nested_game(-13)))[0] | {"page_no": 251},
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    """Copy the input tables to the target directory, prepending the edge-case rows."""
    edge_case_rows = _build_edge_case_rows()
    for table in TABLES:
        source_table = pq.read_table(table_path(source_dir, table))
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows[table], source_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            table_path(target_dir, table),
        )
