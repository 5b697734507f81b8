"""Readers for sales exports: CSV files with a per-file header and one record per line.

Both readers return *data lines* with these columns: the source file and position of the line, `line_text`, the file's
lowercased `header` (null if unparseable) and the `positions` of the sales columns in that header (null unless each
appears exactly once). A byte-order mark before the header is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.csv_fields import are_numbers, null_if_token, split_fields
from playledger.functions.text import lower_case
from playledger.operators.joins import lookup, salted_join
from playledger.operators.rows import with_columns_computed_once, first_matching_label
from playledger.scratch import materialize, materialize_observed
from playledger.sources.tables import SALES_COLUMNS

ARCHIVE_FILE_KEY = ("snapshot_no", "file_id")
# Broadcasting the headers of this many files uses about 100 MB per executor.
MAX_BROADCAST_HEADERS = 200_000

_NUMBER_COLUMNS = [
    name for name, data_type in SALES_COLUMNS.items() if data_type == "double"
]
_TEXT_COLUMNS = [name for name in SALES_COLUMNS if name not in _NUMBER_COLUMNS]


def read_file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines directly from the files under a directory. Large files are split across tasks.

    Spark provides no line numbers, so a line is located by its `file`, its `block` and a `serial` that increases
    within the block. Header lines are included but never pass validation; `rejects_with_line_numbers` excludes them.
    """
    lines = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
    )
    first_lines = (
        lines.where("block = 0")
        .groupBy("file")
        .agg(F.min_by("line_text", "serial").alias("line_text"))
    )
    headers, metrics = materialize_observed(
        file_headers(first_lines.withColumn("line_no", F.lit(1)), ["file"])
    )
    return lines.join(
        F.broadcast(headers) if metrics["rows"] <= MAX_BROADCAST_HEADERS else headers,
        "file",
        "left",
    )


def rejects_with_line_numbers(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their `line_no`, excluding headers and empty lines.

    The input must be the parsed, materialized output of `read_file_lines`, including empty lines. Line numbers are
    derived from the position within the block and the line counts of the preceding blocks.
    """
    blocks = parsed.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    offsets = blocks.select(
        "file",
        "block",
        (preceding_line_count - F.col("first_serial") + 1).alias("offset"),
    )
    rejected = lookup(
        rejected_lines(parsed).where(F.col("line_text") != ""), offsets, "file", "block"
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return rejected.select("file", line_no, "reason", "line_text").where("line_no > 1")


def extract_archive_lines(archive: DataFrame) -> DataFrame:
    """Extract the data lines from exports archived as a table of text lines, such as `sales_csv`."""
    return _join_headers(archive, ARCHIVE_FILE_KEY)


def file_headers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the parsed `header` and the sales column `positions` for each file that has a first line."""
    header_text = F.ltrim("line_text", F.lit("\N{BYTE ORDER MARK}"))
    column_names = F.when(header_text != "", split_fields(lower_case(header_text)))
    headers = lines.where(F.col("line_no") == 1).select(
        *file_key, column_names.alias("header")
    )
    required_columns = F.lit(list(SALES_COLUMNS))
    is_valid = F.forall(
        required_columns,
        lambda name: F.size(F.filter("header", lambda field: field == name)) == 1,
    )
    positions = F.transform(
        required_columns,
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return headers.withColumn("positions", F.when(is_valid, positions))


def _join_headers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    # Materialize the headers so Spark knows their size and can broadcast them instead of shuffling the lines.
    headers = materialize(file_headers(lines, file_key))
    return salted_join(
        lines.where(F.col("line_no") != 1),
        headers,
        file_key,
        spread_by="line_no",
        how="left",
    )


def with_fields(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Split each data line into `fields` (null for malformed quoting). Empty lines are dropped by default."""
    filtered_lines = lines if keep_empty else lines.where(F.col("line_text") != "")
    return with_columns_computed_once(filtered_lines, fields=split_fields("line_text"))


def matches_header() -> Column:
    """Check that a line has valid quoting and the same number of `fields` as its `header`."""
    return F.coalesce(F.array_size("fields") == F.array_size("header"), F.lit(False))


def parse_lines(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse data lines into typed sales columns via `with_fields`, adding a rejection `reason` to invalid lines.

    The reasons are 'header' (missing or duplicate column in the file header), 'shape' (malformed quoting or
    wrong field count) and 'number' (non-numeric value in a numeric column).
    """

    def extract_raw_values(column_names: Sequence[str]) -> Column:
        positions = F.array(
            *(
                F.col("positions")[list(SALES_COLUMNS).index(name)]
                for name in column_names
            )
        )
        return F.transform(
            positions, lambda position: null_if_token(F.get("fields", position))
        )

    # Use arrays: one expression per column would generate a method too large for the JVM to compile.
    raw_df = with_columns_computed_once(
        with_fields(lines, keep_empty),
        words=extract_raw_values(_TEXT_COLUMNS),
        figures=extract_raw_values(_NUMBER_COLUMNS),
    )
    typed_df = with_columns_computed_once(
        raw_df, numbers=F.col("figures").try_cast("array<double>")
    )
    reasons = {
        "header": F.isnull("positions"),
        "shape": ~matches_header(),
        "number": ~are_numbers("figures", "numbers"),
    }
    return typed_df.select(
        *lines.drop("header", "positions").columns,
        *(
            F.col("words")[index].alias(name)
            for index, name in enumerate(_TEXT_COLUMNS)
        ),
        *(
            F.col("numbers")[index].alias(name)
            for index, name in enumerate(_NUMBER_COLUMNS)
        ),
        first_matching_label(reasons).alias("reason"),
    )


def accepted_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid lines as raw sales rows."""
    return parsed.where(F.isnull("reason")).select(*keep, *SALES_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location, rejection `reason` and raw text."""
    rejected = parsed.where(F.isnotnull("reason"))
    return rejected.select(
        *rejected.drop(*SALES_COLUMNS, "line_text").columns, "line_text"
    )
