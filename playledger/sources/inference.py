"""Schema inference over all values of a source, to detect new fields and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions import json_values
from playledger.functions.csv_fields import is_integer, null_if_token, to_number
from playledger.operators.rows import first_matching_label
from playledger.sources import exports

MAX_SCALAR_FIELDS = 1_000


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all records."""
    return spark.read.json(path, mode="FAILFAST")


def infer_json_field_types(records: DataFrame) -> DataFrame:
    """Return one row per top-level JSON field with its inferred type, presence and null counts, and first run id."""
    fields = records.select(
        "run_id",
        F.explode(json_values.object_to_map("record")).alias("field_name", "value"),
    )
    type_counts = fields.groupBy(
        "field_name", json_values.kind("value").alias("kind")
    ).agg(F.count("*").alias("values"), F.min("run_id").alias("run_id"))
    is_null = F.col("kind") == "null"
    distinct_types = F.sort_array(F.collect_set(F.when(~is_null, F.col("kind"))))
    inferred_type = (
        F.when(F.size(distinct_types) == 0, "null")
        .when(F.size(distinct_types) == 1, distinct_types[0])
        .when(distinct_types == F.lit(["bigint", "double"]), "double")
        .otherwise("mixed")
    )
    return type_counts.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("values").alias("present_count"),
        F.sum(F.when(is_null, F.col("values")).otherwise(0)).alias("null_count"),
        F.min("run_id").alias("first_run_id"),
    )


def infer_scalar_fields(records: DataFrame) -> dict[str, str]:
    """Infer the types of fields usable as columns: those with a plain lowercase name and a consistent scalar type."""
    is_scalar = F.col("inferred_type").isin("boolean", "bigint", "double", "string")
    fields = infer_json_field_types(records).where(
        is_scalar & F.col("field_name").rlike(r"\A[a-z][a-z0-9_]*\z")
    )
    field_types = (
        fields.select("field_name", "inferred_type")
        .orderBy("field_name")
        .take(MAX_SCALAR_FIELDS + 1)
    )
    if len(field_types) > MAX_SCALAR_FIELDS:
        raise ValueError(
            f"The records have over {MAX_SCALAR_FIELDS} fields. Name those that are wanted."
        )
    return dict(field_types)


def infer_csv_column_types(archive: DataFrame) -> DataFrame:
    """Return one row per archived export and header column with its inferred type and whether the column is new."""
    lines = exports.with_fields(exports.extract_archive_lines(archive)).where(
        exports.matches_header()
    )
    data_cells = lines.select(
        "snapshot_no", "line_no", F.inline(F.arrays_zip("header", "fields"))
    )
    headers = exports.file_headers(archive, exports.ARCHIVE_FILE_KEY)
    header_cells = headers.select("snapshot_no", F.explode("header").alias("header"))
    cells = data_cells.unionByName(header_cells, allowMissingColumns=True)
    value = null_if_token(F.col("fields"))
    counts = cells.groupBy("snapshot_no", F.col("header").alias("column_name")).agg(
        F.count(value).alias("value_count"),
        (F.count("line_no") - F.count(value)).alias("null_count"),
        (F.count(value) - F.count(to_number(value))).alias("text_count"),
        F.bool_and(is_integer(value)).alias("all_integers"),
    )
    inferred_type = first_matching_label(
        {
            "null": F.col("value_count") == 0,
            "string": F.col("text_count") > 0,
            "integer": F.col("all_integers"),
        },
        otherwise="double",
    )
    first_snapshot = F.min("snapshot_no").over(Window.partitionBy("column_name"))
    return counts.select(
        "snapshot_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "value_count",
        "null_count",
        "text_count",
        (F.col("snapshot_no") == first_snapshot).alias("is_new"),
    )
