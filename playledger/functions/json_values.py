"""Typed access to JSON stored as `variant`.

A value of the wrong JSON type is read as null without affecting other values. Plain casts would instead
coerce "85" to a score and 4.7 to an id.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.functions.nested import get_field

_END_SENTINEL = uuid.uuid4().hex


def parse(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse JSON text as a variant. Return null unless the entire text is a single JSON value.

    Duplicate object keys resolve to the last value. This requires a session setting, which this function enables.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. To detect trailing content, append a sentinel and expect it at index 1.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_if_fully_parsed(pair: Column) -> Column:
        is_fully_parsed = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_fully_parsed, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap_if_fully_parsed)[0]


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a dotted path, or null if the path is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def kind(value: ColumnOrName) -> Column:
    """Return the type name (null, boolean, bigint, double, string, array or object), or SQL null if missing."""
    type_name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    type_map = {"VOID": "null", "DECIMAL": "double"} | {
        name.upper(): name
        for name in ("boolean", "bigint", "double", "string", "array", "object")
    }
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in type_map.items() for item in pair)),
        type_name,
    )


def scalar_at(value: ColumnOrName, path: str, data_type: str) -> Column:
    """Return the string, bigint, double or boolean at a path, or null if its JSON type does not match."""
    if data_type == "string":
        # Any variant can be cast to string, but only strings can be cast to binary.
        return F.try_variant_get(value, f"$.{path}", "binary").cast("string")
    type_name = F.schema_of_variant(value_at(value, path))
    type_matches = type_name == data_type.upper()
    if data_type == "double":
        type_matches = F.substring_index(type_name, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return F.when(type_matches, F.try_variant_get(value, f"$.{path}", data_type))


def array_at(value: ColumnOrName, path: str) -> Column:
    """Return the array of variants at a path, or null if the path does not hold an array."""
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def array_size_at(value: ColumnOrName, path: str) -> Column:
    """Return the size of the array at a path. Elements are read as booleans to avoid copying them."""
    return F.array_size(F.try_variant_get(value, f"$.{path}", "array<boolean>"))


def pluck_strings(value: ColumnOrName, array_path: str, field_path: str) -> Column:
    """Extract the string at `field_path` from each element (null if absent). Return null if there is no array."""
    element_type = reduce(
        lambda acc, name: f"struct<{name} {acc}>",
        reversed(field_path.split(".")),
        "binary",
    )
    elements = F.try_variant_get(value, f"$.{array_path}", f"array<{element_type}>")
    return get_field(elements, field_path).cast("array<string>")


def object_to_map(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map of variants. Return null if the value is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")
