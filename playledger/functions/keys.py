"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column

# Changing the separator or the null placeholder invalidates stored keys.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: ColumnOrName) -> Column:
    """Return the hex MD5 hash of the values, cast to strings and concatenated.

    A key depends only on its own row, so any task can compute it without a lookup. Values that contain
    the separator can collide, e.g. ('a-b', 'c') and ('a', 'b-c'); uniqueness checks detect this.
    """
    null_placeholder = F.lit(NULL_PLACEHOLDER)
    key_parts = [
        F.ifnull(as_column(value).cast("string"), null_placeholder) for value in values
    ]
    return F.md5(F.concat_ws(SEPARATOR, *key_parts))
