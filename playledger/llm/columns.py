"""Helpers for building column expressions that operate on a whole document."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def char_class(characters: str) -> str:
    """Build a regex class that lists each ASCII character. Java checks a list in one lookup, but ranges one by one."""
    return "[" + "".join(f"\\x{ord(char):02X}" for char in characters) + "]"


def split_at(text: Column, separators: str) -> Column:
    """Split `text` on spaces and the given ASCII `separators`, dropping empty tokens."""
    # Normalize separators to spaces first: a single-character split needs no regex, and the others are far rarer.
    normalized = F.regexp_replace(text, char_class(separators.replace(" ", "")), " ")
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark inlines plain aliases, so an array referenced inside a lambda would otherwise be recomputed per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: list, data_type: str) -> Column:
    """Build a large array from a single literal. `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same name. The struct is evaluated once per row."""
    fields = F.inline_outer(F.array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows whose `text` passes `filter_fn`, which may add temporary columns of any name."""
    return filter_fn(docs.select("text", F.struct("*").alias("_row"))).select("_row.*")
