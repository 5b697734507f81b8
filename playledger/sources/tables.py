"""The input tables and their schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Sales export schema. Sales are in millions of units; `rating` is the age rating.
SALES_COLUMNS = {
    "name": "string",
    "platform": "string",
    "year_of_release": "double",
    "genre": "string",
    "publisher": "string",
    "developer": "string",
    "rating": "string",
    "na_sales": "double",
    "eu_sales": "double",
    "jp_sales": "double",
    "other_sales": "double",
    "global_sales": "double",
    "critic_score": "double",
    "critic_count": "double",
    "user_score": "string",
    "user_count": "double",
}

# Scalar fields of a catalogue record. Here `rating` is the average player score.
RECORD_FIELDS = {
    "id": "bigint",
    "name": "string",
    "slug": "string",
    "released": "string",
    "rating": "double",
    "rating_top": "bigint",
    "ratings_count": "bigint",
    "metacritic": "bigint",
    "playtime": "bigint",
    "updated": "string",
}

GAME_COLUMNS = {**RECORD_FIELDS, "esrb_rating": "string"}

TABLES = {
    "raw_sales": SALES_COLUMNS,
    "sales_csv": {
        "file_id": "bigint",
        "line_no": "bigint",
        "snapshot_no": "int",
        "line_text": "string",
    },
    "platform_mapping": {
        "platform_code": "string",
        "platform_name": "string",
        "manufacturer": "string",
    },
    "raw_games": GAME_COLUMNS,
    "raw_game_genres": {"id": "bigint", "list_pos": "int", "genre": "string"},
    "raw_game_platforms": {"id": "bigint", "list_pos": "int", "platform": "string"},
    "game_feed": {
        "record_id": "bigint",
        "load_no": "int",
        "landed_at": "timestamp_ntz",
        **RECORD_FIELDS,
        "esrb_rating": "struct<name string>",
        "genres": "array<struct<name string>>",
        "parent_platforms": "array<struct<platform struct<name string>>>",
    },
    "api_pages": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def schema_of(table: str) -> str:
    return to_ddl(TABLES[table])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the input table `<data_dir>/<table>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))
