"""Builders for test input rows. All games, companies and figures are fictional."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.sources.tables import SALES_COLUMNS, schema_of

HEADER = ",".join(SALES_COLUMNS)
PLATFORMS = [
    {"platform_code": "P1", "platform_name": "Pico One", "manufacturer": "Pico"},
    {
        "platform_code": "0640",
        "platform_name": 'Nano "Home", Mark I',
        "manufacturer": "Nano",
    },
]
LOOKUP_CSV = 'platform_code,platform_name,manufacturer\nP1,Pico One,Pico\n0640,"Nano ""Home"", Mark I",Nano\n'


def sale(
    name: str | None = "Sky Yard", platform: str | None = "P1", **overrides
) -> dict:
    defaults = {
        "year_of_release": 2010.0,
        "genre": "Puzzle",
        "publisher": "Lantern",
        "developer": "Loft",
        "rating": "ALL",
        "na_sales": 1.0,
        "eu_sales": 0.5,
        "jp_sales": 0.2,
        "other_sales": 0.1,
        "global_sales": 1.8,
        "critic_score": 80.0,
        "critic_count": 50.0,
        "user_score": "7.5",
        "user_count": 200.0,
    }
    return {"name": name, "platform": platform, **defaults, **overrides}


def csv_line(name: str = "Sky Yard", platform: str = "P1", **overrides) -> str:
    """Format a sales row as a CSV line without quoting or escaping its values."""
    return ",".join(map(str, sale(name, platform, **overrides).values()))


def game(game_id: int | None, name: str | None = "Sky Yard", **overrides) -> dict:
    defaults = {
        "slug": "sky-yard",
        "released": "2010-05-01",
        "rating": 4.0,
        "rating_top": 5,
        "ratings_count": 10,
        "metacritic": 80,
        "playtime": 7,
        "updated": "2024-06-01T00:00:00Z",
        "esrb_rating": "All Ages",
    }
    return {"id": game_id, "name": name, **defaults, **overrides}


def nested_game(
    game_id: int | None, name: str | None = "Sky Yard", **overrides
) -> dict:
    nested_fields = {
        "esrb_rating": {"name": "All Ages"},
        "genres": [{"name": "Logic"}],
        "parent_platforms": [{"platform": {"name": "Pico"}}],
    }
    return game(game_id, name, **nested_fields | overrides)


def record(
    record_id: int,
    game_id: int | None,
    name: str | None = "Sky Yard",
    load_no: int = 1,
    **overrides,
) -> dict:
    load_metadata = {
        "record_id": record_id,
        "load_no": load_no,
        "landed_at": datetime(2025, 1, 8, 1, 30),
    }
    return load_metadata | nested_game(game_id, name, **overrides)


def body(*games: object, more: bool = False) -> str:
    return json.dumps(
        {"next": "https://catalog.example/next" if more else None, "results": games}
    )


def page_responses(
    run_id: int, *bodies: str | None, status: int | None = 200
) -> list[dict]:
    """Build the page responses for a crawl, numbered from 1. `status` applies only to the last page."""
    return [
        {
            "fetch_id": 1_000 * run_id + page_no,
            "run_id": run_id,
            "page_no": page_no,
            "fetched_at": datetime(2025, 1, 2),
            "http_status": status if page_no == len(bodies) else 200,
            "body": text,
        }
        for page_no, text in enumerate(bodies, 1)
    ]


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema_of(table)))
    )


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(arrow_table(table, rows), schema_of(table))
