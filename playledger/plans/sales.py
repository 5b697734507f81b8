"""The sales star schema: staging, three dimensions and the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.keys import surrogate_key
from playledger.functions.numbers import (
    finite,
    rounded_total,
    to_double_or_null,
    to_int,
)
from playledger.functions.text import blank_to_null
from playledger.operators.joins import lookup
from playledger.operators.ranking import first_row_per_group
from playledger.operators.rows import conform_columns, build_dimension, drop_blank
from playledger.sources.tables import SALES_COLUMNS

REGIONS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales", "other": "other_sales"}
GRAIN = ("game_name", "platform_code")
REVIEW_COLUMNS = ("critic_score", "critic_count", "user_score", "user_count")


def clean_raw_sales(raw: DataFrame) -> DataFrame:
    """Drop rows with a blank name or platform, add the trimmed `GRAIN` columns and replace NaN with null."""
    numeric_columns = {
        name: finite(name)
        for name, data_type in SALES_COLUMNS.items()
        if data_type == "double"
    }
    grain_columns = {"game_name": F.trim("name"), "platform_code": F.trim("platform")}
    return drop_blank(raw, "name", "platform").withColumns(
        numeric_columns | grain_columns
    )


def deduplicate_sales(
    raw: DataFrame, within: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Deduplicate raw sales by game and platform, keeping the row with the highest source `global_sales`.

    Ties are broken by ascending column values, so the result does not depend on input order.
    """
    order_by = [
        F.desc_nulls_last("global_sales"),
        *map(F.asc_nulls_last, SALES_COLUMNS),
    ]
    keys = [*within, *GRAIN]
    # Spark compares an 8-byte sort prefix before whole rows. Names often share a prefix, so lead with a hash.
    return first_row_per_group(
        clean_raw_sales(raw), [F.xxhash64(*keys), *keys], order_by, in_place
    )


def nullify_columns_after(raw: DataFrame, last_column: str) -> DataFrame:
    """Nullify the raw columns after `last_column`, except `global_sales`, for queries that do not need them.

    Deduplication breaks ties in column order, so later columns cannot affect the values kept in earlier ones.
    Catalyst cannot infer this, and would otherwise scan and shuffle all sixteen columns.
    """
    columns = list(SALES_COLUMNS)
    unused_columns = [
        name
        for name in columns[columns.index(last_column) + 1 :]
        if name != "global_sales"
    ]
    return raw.withColumns(
        {name: F.lit(None).cast(SALES_COLUMNS[name]) for name in unused_columns}
    )


def stage_sales(
    raw: DataFrame, within: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Return one cleaned, typed row with surrogate keys per game and platform in each `within` group.

    The keys hash the untrimmed name and platform. See `first_row_per_group` for `in_place`.
    """
    columns = {
        **{name: name for name in within},
        "game_platform_id": surrogate_key("name", "platform"),
        "game_id": surrogate_key("name"),
        "game_name": "game_name",
        "platform": "platform_code",
        "release_year": to_int("year_of_release"),
        "genre": F.trim("genre"),
        "publisher": F.trim("publisher"),
        "developer": F.trim("developer"),
        "esrb_rating": F.trim("rating"),
        **{name: name for name in REGIONS.values()},
        "critic_score": to_int("critic_score"),
        "critic_count": to_int("critic_count"),
        "user_score": to_double_or_null("user_score"),
        "user_count": to_int("user_count"),
    }
    return conform_columns(deduplicate_sales(raw, within, in_place), columns)


def dim_genre(stage: DataFrame) -> DataFrame:
    """Return the distinct genres in the staged sales, with surrogate keys."""
    return build_dimension(stage, "genre", "genre_name", key="genre_id")


def dim_publisher(stage: DataFrame) -> DataFrame:
    """Return the distinct publishers in the staged sales, with surrogate keys."""
    return build_dimension(stage, "publisher", "publisher_name", key="publisher_id")


def dim_platform(stage: DataFrame, platform_mapping: DataFrame) -> DataFrame:
    """Return the distinct platform codes in the staged sales, with name and manufacturer where mapped."""
    return lookup(
        build_dimension(stage, "platform", "platform_code"),
        platform_mapping,
        "platform_code",
    )


def worldwide_units() -> Column:
    """Sum the four regional sales columns to replace the source total. Null if any region is null."""
    return rounded_total(*REGIONS.values())


def sales_with_dimension_names(stage: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the sales fact denormalized with `genre_name` and `publisher_name` for analysis.

    Dimension keys are hashes of the names, so they are computed inline. A join would shuffle the
    fact by publisher, which is heavily skewed.
    """

    def dimension_key(column: str) -> Column:
        return F.when(F.col(column) != "", surrogate_key(column))

    return lookup(
        stage.withColumnRenamed("platform", "platform_code"), platforms, "platform_code"
    ).select(
        "game_platform_id",
        "game_id",
        "platform_code",
        "platform_name",
        "manufacturer",
        dimension_key("genre").alias("genre_id"),
        dimension_key("publisher").alias("publisher_id"),
        "game_name",
        "developer",
        "release_year",
        "esrb_rating",
        *REGIONS.values(),
        worldwide_units().alias("global_sales"),
        "critic_score",
        "critic_count",
        "user_score",
        "user_count",
        blank_to_null("genre").alias("genre_name"),
        blank_to_null("publisher").alias("publisher_name"),
    )


def sales_fact(stage: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return one row per game and platform, with dimension keys and the recomputed worldwide total."""
    return sales_with_dimension_names(stage, platforms).drop(
        "genre_name", "publisher_name"
    )
