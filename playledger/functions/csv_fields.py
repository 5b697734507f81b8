"""Column expressions for parsing and validating CSV fields.

Spark's CSV reader applies one column order to all files, supports only one null token and silently repairs
malformed quoting. These expressions let a loader use each file's header and report why a line is invalid.
"""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName, as_column
from playledger.functions.numbers import finite

# Tokens that represent a missing value in exports.
NULL_TOKENS = ("", "N/A", "n/a", "#N/A", "NA", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Casting to double also accepts words, hexadecimals and type suffixes, which all contain one of these characters.
_NON_NUMERIC_CHAR = r"[^0-9eE+. -]"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Return null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_token(field: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def to_number(field: Column) -> Column:
    """Parse a field as a finite double, or return null. Surrounding spaces and exponents are allowed."""
    return F.when(~field.rlike(_NON_NUMERIC_CHAR), finite(field.try_cast("double")))


def are_numbers(fields: ColumnOrName, cast_fields: ColumnOrName) -> Column:
    """Check that every field is null or passes `to_number`. `cast_fields` is the same array cast to doubles."""
    all_casts_succeeded = F.size(F.array_compact(cast_fields)) == F.size(
        F.array_compact(fields)
    )
    has_infinity = F.size(F.array_intersect(cast_fields, F.lit([-inf, inf]))) > 0
    return (
        all_casts_succeeded
        & ~has_infinity
        & ~F.array_join(fields, "").rlike(_NON_NUMERIC_CHAR)
    )


def is_integer(field: Column) -> Column:
    """Check whether a field consists of digits with an optional sign."""
    return field.rlike(r"\A *+[+-]?\d++ *+\z")
