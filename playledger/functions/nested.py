"""Null-safe access to structs and arrays."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column


def get_field(struct: ColumnOrName, path: str) -> Column:
    """Return the nested field at a dotted path, or null if any parent is null."""
    return reduce(
        lambda parent, name: parent.getField(name), path.split("."), as_column(struct)
    )


def array_or_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.ifnull(array, F.array())


def pluck(array: ColumnOrName, path: str) -> Column:
    """Extract the field at a dotted path from each element, in order. Return an empty array for null input."""
    return array_or_empty(get_field(array, path))
