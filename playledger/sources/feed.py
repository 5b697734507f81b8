"""Flatten and deduplicate decoded, nested catalogue records that arrive in numbered loads, such as `game_feed`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import to_utc
from playledger.functions.nested import get_field, pluck
from playledger.operators.ranking import first_row_per_group


def flatten_records(feed: DataFrame) -> DataFrame:
    """Flatten nested records into game rows with `genres` and `platforms` arrays."""
    return feed.withColumns(
        {
            "esrb_rating": get_field("esrb_rating", "name"),
            "genres": pluck("genres", "name"),
            "platforms": pluck("parent_platforms", "platform.name"),
        }
    ).drop("parent_platforms")


def records_with_id(feed: DataFrame) -> DataFrame:
    """Return the flattened records with a non-null id. Records without one cannot be linked to a game."""
    return flatten_records(feed.where(F.isnotnull("id")))


def record_version() -> list[Column]:
    """Return the columns that order a game's record versions: load number, update time, then record id."""
    return [F.col("load_no"), to_utc("updated"), F.col("record_id")]


def get_latest_records(feed: DataFrame, per_load: bool = False) -> DataFrame:
    """Return the latest flattened record for each game, either overall or per load."""
    keys = ["id", "load_no"] if per_load else ["id"]
    return first_row_per_group(
        records_with_id(feed), keys, [column.desc() for column in record_version()]
    )
