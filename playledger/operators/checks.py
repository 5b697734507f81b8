"""Data quality checks: uniqueness, missing values and referential integrity.

Any number of checks costs one scan of each table and one shuffle. Each row emits the values needed
by the checks on its table, and these are partially aggregated before the shuffle. Counting failures
requires a second pass over key columns that appear to contain duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.rows import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. The parent fields are set only for relationship checks."""

    table: str
    column: str
    kind: str
    parent_table: str | None = None
    parent_column: str | None = None

    def __str__(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"


def unique(table: str, column: str) -> Check:
    """Build a uniqueness check. Each duplicated non-null value counts as one failure."""
    return Check(table, column, UNIQUE)


def not_null(table: str, column: str) -> Check:
    """Build a not-null check. Each row with a null counts as one failure."""
    return Check(table, column, NOT_NULL)


def relationship(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Check:
    """Build a foreign key check. Each row whose non-null value is missing from the parent counts as one failure."""
    return Check(table, column, RELATIONSHIPS, parent_table, parent_column or column)


def find_violations(read_table: TableReader, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and violating value, with the number of rows that have that value.

    Columns: check_no (the check's index), table_name, column_name, check_name, bad_value, row_count.
    """
    return _find_violations(read_table, checks, by_hash=False)


def _find_violations(
    read_table: TableReader, checks: Sequence[Check], by_hash: bool
) -> DataFrame:
    """Find violations, checking uniqueness on hashes if `by_hash` is set.

    Hashing detects every duplicate, but does not report its value and may produce false positives.
    """

    def lookup_by_check_no(labels: list[str]) -> Column:
        return F.get(F.lit(labels), "check_no")

    kind = lookup_by_check_no([check.kind for check in checks])
    tables = dict.fromkeys(
        name for check in checks for name in (check.table, check.parent_table) if name
    )
    value = F.col("value")
    is_hashed = (kind == UNIQUE) & F.lit(by_hash)
    value_counts = (
        union_all(
            _extract_checked_values(read_table(table), table, checks)
            for table in tables
        )
        .withColumns(
            {
                "digest": F.when(is_hashed, F.xxhash64(value)),
                "value": F.when(~is_hashed, value),
            }
        )
        .groupBy("check_no", "value", "digest")
        .agg(F.count("*").alias("row_count"), F.bool_or("in_parent").alias("in_parent"))
    )
    is_violation = F.when(kind == UNIQUE, F.col("row_count") > 1).otherwise(
        ~F.col("in_parent")
    )
    return value_counts.where(is_violation).select(
        "check_no",
        lookup_by_check_no([check.table for check in checks]).alias("table_name"),
        lookup_by_check_no([check.column for check in checks]).alias("column_name"),
        kind.alias("check_name"),
        F.when(kind != NOT_NULL, F.col("value")).alias("bad_value"),
        "row_count",
    )


def _extract_checked_values(
    df: DataFrame, table: str, checks: Sequence[Check]
) -> DataFrame:
    """Unpivot the checked columns into a string `value` column. Not-null checks emit an empty string per null."""
    entries = []
    for check_no, check in enumerate(checks):
        if check.table == table:
            value = df[check.column]
            entries.append(
                (
                    check_no,
                    False,
                    F.when(value.isNull(), "") if check.kind == NOT_NULL else value,
                )
            )
        if check.parent_table == table:
            entries.append((check_no, True, df[check.parent_column]))
    check_nos, in_parent, values = map(list, zip(*entries, strict=True))
    indexed_df = df.select(
        *(value.cast("string").alias(str(index)) for index, value in enumerate(values))
    )
    index = F.col("entry").cast("int")
    return (
        indexed_df.unpivot([], None, "entry", "value")
        .where(F.isnotnull("value"))
        .select(
            F.lit(check_nos)[index].alias("check_no"),
            F.lit(in_parent)[index].alias("in_parent"),
            "value",
        )
    )


def count_failures(
    read_table: TableReader, checks: Sequence[Check]
) -> dict[Check, int]:
    """Run the checks and return the failure count of each, 0 if it passes.

    Keys are shuffled as hashes, since distinct hashes prove uniqueness. Checks that find duplicate hashes are
    rerun on the actual values to rule out collisions.
    """
    failure_counts = _count_failures(read_table, checks, by_hash=True)
    checks_to_verify = [
        check for check in checks if check.kind == UNIQUE and failure_counts[check]
    ]
    return failure_counts | _count_failures(read_table, checks_to_verify, by_hash=False)


def _count_failures(
    read_table: TableReader, checks: Sequence[Check], by_hash: bool
) -> dict[Check, int]:
    if not checks:
        return {}
    failures = F.when(F.col("check_name") == UNIQUE, 1).otherwise(F.col("row_count"))
    counts = dict(
        _find_violations(read_table, checks, by_hash)
        .groupBy("check_no")
        .agg(F.sum(failures))
        .collect()
    )
    return {check: counts.get(check_no, 0) for check_no, check in enumerate(checks)}


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null and blank values in a single pass, returning one row per column."""

    def profile_column(column: str, data_type: str) -> Column:
        blank_rows = (
            F.count_if(F.trim(column) == "") if data_type == "string" else F.lit(0)
        )
        return F.struct(
            F.lit(column), F.count("*"), F.count_if(F.isnull(column)), blank_rows
        ).cast(
            "struct<column_name string, row_count bigint, null_rows bigint, blank_rows bigint>"
        )

    profiles = df.agg(
        F.array(*(profile_column(*column) for column in df.dtypes)).alias("profiles")
    )
    return profiles.select(F.inline("profiles")).withColumn(
        "passed", F.col("null_rows") == 0
    )
