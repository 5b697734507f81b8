"""Equi-joins that handle skewed join keys.

No join here forces a broadcast of either input. Spark broadcasts a side whose measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import match_key
from playledger.operators.key_filter import split_by_keys
from playledger.operators.rows import with_optimizer_barrier
from playledger.session import shuffle_partitions

HOT_KEY_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(
    df: DataFrame, on: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> list[int]:
    """Return the hashes of keys with at least `hot_rows` rows, as estimated from a sample."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    sample = df.select(*on).sample(fraction, seed=0)
    counts = (
        sample.groupBy(F.xxhash64(*on).alias("key"))
        .count()
        .where(F.col("count") >= hot_rows * fraction)
    )
    return [
        row.key for row in counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `left` to spread them across all tasks.

    Hot-key rows in `left` are salted by a hash of `spread_by`, and matching rows in `right` are replicated
    for each salt. Other keys are unaffected, and the result equals that of a plain join. Detecting hot keys
    takes an extra scan of the key columns of `left`, so it should be a table or cheap to compute.
    """
    hot_key_hashes = (
        [] if fits_broadcast_threshold(right) else find_hot_keys(left, on, hot_rows)
    )
    if not hot_key_hashes:
        return left.join(right, list(on), how)
    salts_per_hot_key = 4 * shuffle_partitions(left.sparkSession)
    salt_count = F.when(
        F.xxhash64(*on).isin(hot_key_hashes), salts_per_hot_key
    ).otherwise(1)
    salted = left.withColumn("_salt", F.pmod(F.hash(spread_by), salt_count))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame, lookup_df: DataFrame, *on: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table that is unique by `on`. Unmatched rows get nulls, or are dropped if `how` is inner.

    Adaptive query execution splits skewed partitions of `df`, but only if both sides come directly from a shuffle.
    The optimizer barrier therefore hides the partitioning of a lookup table that was just grouped by `on`.
    """
    return df.join(with_optimizer_barrier(lookup_df), list(on), how)


def join_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: str
) -> DataFrame:
    """Left join a fact table to its dimensions, given as a mapping from join key to dimension.

    The fact's row count is preserved. A dimension may be too large to broadcast, and the fact may be
    heavily skewed on its join key.
    """
    joined = fact
    for join_key, dimension in dimensions.items():
        joined = salted_join(joined, dimension, [join_key], spread_by, "left")
    return joined


def join_on_name(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str, right_key: str
) -> DataFrame:
    """Inner join on names, ignoring case and leading or trailing spaces.

    Any number of right rows may share a name; `right_key` distinguishes them for salting. Most unmatched left rows
    are filtered out before the shuffle.
    """
    left = left.withColumn("_name", match_key(left_name))
    right = right.withColumn("_name", match_key(right_name))
    if not fits_broadcast_threshold(left) and not fits_broadcast_threshold(right):
        left, _ = split_by_keys(left, right, ["_name"])
    return salted_join(right, left, ["_name"], spread_by=right_key).drop("_name")
