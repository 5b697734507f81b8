"""What each archived export brought, and how it differs from the one before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.numbers import percent
from playledger.operators.history import differences
from playledger.operators.rows import first_that_fits
from playledger.plans.sales import stage_sales, worldwide_units
from playledger.scratch import materialize
from playledger.sources import exports

WATCHED_COLUMNS = (
    "platform",
    "year_of_release",
    "genre",
    "publisher",
    "rating",
    "global_sales",
    "critic_score",
)


def archived_rows(archive: DataFrame) -> DataFrame:
    """The raw sales rows of every export in the archive, with their `snapshot_no`."""
    return exports.accepted_rows(
        exports.parse_lines(exports.lines_of_archive(archive)), keep=["snapshot_no"]
    )


def load_summary(archive: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per export, what became of its files and lines, given the `archived_rows` as they were written."""
    is_data = F.col("line_no") != 1
    has_text = F.coalesce(F.col("line_text") != "", F.lit(False))
    delivered = archive.groupBy("snapshot_no").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.count_if(is_data & has_text).alias("data_lines"),
        F.count_if(is_data & ~has_text).alias("skipped_lines"),
    )
    accepted_files = (
        exports.file_headers(archive, exports.ARCHIVE_FILE_KEY)
        .where(F.isnotnull("positions"))
        .withColumn("column", F.explode("header"))
        .groupBy("snapshot_no")
        .agg(
            F.count_distinct("file_id").alias("accepted_files"),
            F.count_distinct("column").alias("column_count"),
        )
    )
    return (
        delivered.join(accepted_files, "snapshot_no", "left")
        .join(
            loaded.groupBy("snapshot_no").agg(F.count("*").alias("loaded_rows")),
            "snapshot_no",
            "left",
        )
        .fillna(0)
        .select(
            "snapshot_no",
            "file_count",
            (F.col("file_count") - F.col("accepted_files")).alias("rejected_files"),
            "loaded_rows",
            (F.col("data_lines") - F.col("loaded_rows")).alias("rejected_lines"),
            "skipped_lines",
            F.col("column_count").cast("int"),
        )
    )


def _before_and_after(
    rows: DataFrame, archive: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows of each replaced export and of its replacement, both under the replacement's `snapshot_no`."""
    successor = F.lead("snapshot_no").over(Window.orderBy("snapshot_no"))
    steps = materialize(
        archive.select("snapshot_no")
        .distinct()
        .withColumn("successor", successor)
        .dropna()
    )
    before = (
        rows.join(steps, "snapshot_no")
        .withColumn("snapshot_no", F.col("successor"))
        .drop("successor")
    )
    after = rows.join(
        steps.select(F.col("successor").alias("snapshot_no")),
        "snapshot_no",
        "left_semi",
    )
    return before, after


def snapshot_diff(archive: DataFrame) -> DataFrame:
    """The staged rows that each export adds, removes and changes against the one that it replaces."""
    staged = stage_sales(archived_rows(archive), within=["snapshot_no"]).drop(
        "game_platform_id", "game_id"
    )
    staged = materialize(staged.withColumn("units", worldwide_units()))
    before, after = _before_and_after(staged, archive)
    keys = ["snapshot_no", "game_name", "platform"]
    change_type = first_that_fits(
        {"added": F.isnull("before"), "removed": F.isnull("after")}, otherwise="changed"
    )
    return differences(before, after, keys).select(
        *keys,
        change_type.alias("change_type"),
        F.col("before.units").alias("units_before"),
        F.col("after.units").alias("units_after"),
    )


def value_drift(archive: DataFrame) -> DataFrame:
    """How far each export's values are distributed differently from those of the export that it replaces.

    An export with a missing file, shifted columns or new units passes every check, but shows here.
    `shifted_pct` is the share of rows that would need another value to even out the difference (the total
    variation distance). Null counts as a value.
    """
    texts = archived_rows(archive).select(
        "snapshot_no", *(F.col(name).cast("string") for name in WATCHED_COLUMNS)
    )
    column = ["snapshot_no", "column_name"]
    counts = materialize(
        texts.unpivot("snapshot_no", None, "column_name", "value")
        .groupBy(*column, "value")
        .count()
    )
    totals = materialize(counts.groupBy(*column).agg(F.sum("count").alias("total")))
    shares = counts.join(totals, column).select(
        *column, "value", percent("count", "total").alias("share")
    )
    before, after = _before_and_after(shares, archive)
    share = F.col("share")
    return (
        after.unionByName(before.withColumn("share", -share))
        .groupBy(*column, "value")
        .agg(
            F.sum(share).alias("gain"),
            (F.min(share) > 0).alias("is_new"),
            (F.max(share) < 0).alias("is_lost"),
        )
        .groupBy(*column)
        .agg(
            (F.sum(F.abs("gain")) / 2).alias("shifted_pct"),
            F.count_if("is_new").alias("new_values"),
            F.count_if("is_lost").alias("lost_values"),
        )
    )
