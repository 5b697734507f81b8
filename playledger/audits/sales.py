"""Data quality audits for sales staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.analytics.market import totals_by
from playledger.functions.numbers import (
    to_decimal,
    finite,
    to_hundredths,
    rounded_total,
    sum_amounts,
)
from playledger.functions.text import is_blank, loose_key
from playledger.operators.joins import lookup
from playledger.operators.ranking import top_n_per_group
from playledger.operators.rows import first_matching_label
from playledger.plans.games import ATTRIBUTES
from playledger.plans.sales import (
    GRAIN,
    deduplicate_sales,
    clean_raw_sales,
    nullify_columns_after,
    worldwide_units,
)

# Rounding four regional values to two decimals can shift their sum by up to two hundredths.
ROUNDING_TOLERANCE = 2


def staging_outcomes(raw_sales: DataFrame) -> DataFrame:
    """Report the rows and source units kept by staging and removed by each cleaning rule."""
    source_units = to_decimal(finite("global_sales"))
    groups = raw_sales.groupBy(
        F.trim("name").alias("name"), F.trim("platform").alias("platform")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(source_units).alias("units"),
        F.max(finite("global_sales")).alias("best"),
    )

    def outcome_struct(label: Column, row_count: Column, units: Column) -> Column:
        return F.struct(
            label.alias("outcome"),
            row_count.alias("rows"),
            to_decimal(units).alias("units"),
        )

    row_count = F.col("rows")
    units = F.col("units")
    max_units = to_decimal("best")
    reject_reason = first_matching_label(
        {"blank_name": is_blank("name"), "blank_platform": is_blank("platform")}
    )
    outcomes = F.when(
        reject_reason.isNotNull(),
        F.array(outcome_struct(reject_reason, row_count, units)),
    ).otherwise(
        F.array(
            outcome_struct(F.lit("kept"), F.lit(1), max_units),
            outcome_struct(F.lit("duplicate"), row_count - 1, units - max_units),
        )
    )
    return (
        groups.select(F.inline(outcomes))
        .where(row_count > 0)
        .groupBy("outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_amounts(units).alias("source_units"),
        )
    )


def duplicate_groups(raw_sales: DataFrame) -> DataFrame:
    """Find duplicate (game, platform) keys in the raw sales, with the units discarded by deduplication.

    Multiple release years in a group suggest a remake that staging treats as a duplicate.
    """
    cleaned = clean_raw_sales(raw_sales).select(
        *GRAIN, "year_of_release", "global_sales"
    )
    max_units = F.max("global_sales")
    groups = cleaned.groupBy(*GRAIN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("year_of_release").alias("year_count"),
        max_units.alias("kept_units"),
        F.coalesce(
            (F.sum(to_decimal("global_sales")) - to_decimal(max_units)).cast("double"),
            F.lit(0.0),
        ).alias("discarded_units"),
    )
    top_units, second_units = (
        F.max(F.when(F.col("place") == rank, F.col("global_sales"))) for rank in (1, 2)
    )
    duplicate_keys = (
        top_n_per_group(cleaned, GRAIN, [F.desc_nulls_last("global_sales")], 2)
        .groupBy(*GRAIN)
        .agg(
            top_units.eqNullSafe(second_units).alias("tied"),
            F.max("place").alias("contenders"),
        )
        .where(F.col("contenders") > 1)
    )
    return (
        groups.join(duplicate_keys, list(GRAIN))
        .drop("contenders")
        .withColumnRenamed("platform_code", "platform")
    )


def total_mismatches(raw_sales: DataFrame) -> DataFrame:
    """Find staged rows whose source total does not match the regional sum within the rounding tolerance."""
    totals = deduplicate_sales(nullify_columns_after(raw_sales, "global_sales")).select(
        "game_name",
        F.col("platform_code").alias("platform"),
        rounded_total("global_sales").alias("source_units"),
        worldwide_units().alias("computed_units"),
    )
    abs_diff = F.abs(to_hundredths("source_units") - to_hundredths("computed_units"))
    return totals.where(
        (F.isnull("source_units") != F.isnull("computed_units"))
        | (abs_diff > ROUNDING_TOLERANCE)
    )


def split_game_ids(staged: DataFrame) -> DataFrame:
    """Find games with multiple surrogate keys, caused by whitespace around the name on some platforms."""
    games = staged.groupBy("game_name").agg(
        F.sort_array(F.collect_set("game_id")).alias("game_ids"),
        F.count("*").alias("platform_count"),
    )
    return games.where(F.size("game_ids") > 1)


def attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Find game attributes that differ across platforms, with the most frequent value of each."""
    values = sales.unpivot("game_name", list(ATTRIBUTES), "attribute", "value").where(
        F.col("value") != ""
    )
    return (
        values.groupBy("game_name", "attribute", "value")
        .count()
        .groupBy("game_name", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("usual_value"),
            (F.sum("count") - F.max("count")).alias("dissenting_rows"),
        )
        .where(F.col("value_count") > 1)
    )


def unmapped_platforms(sales: DataFrame, platform_mapping: DataFrame) -> DataFrame:
    """List platform codes missing from the lookup table, with the sales left without a manufacturer.

    `suggested_code` is the lookup code that matches when case, punctuation, whitespace and leading zeros
    are ignored. It is null unless exactly one code matches.
    """
    normalized_code = F.regexp_replace(loose_key("platform_code"), "^0+", "")
    suggestions = (
        platform_mapping.withColumn("plain_code", normalized_code)
        .groupBy("plain_code")
        .agg(F.when(F.count("*") == 1, F.min("platform_code")).alias("suggested_code"))
    )
    unmapped = totals_by(sales, "platform_code").join(
        platform_mapping, "platform_code", "left_anti"
    )
    return lookup(
        unmapped.withColumn("plain_code", normalized_code), suggestions, "plain_code"
    ).drop("plain_code")
