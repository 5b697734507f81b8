"""Changes over time: periods of validity, and differences between two states of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.ordering import OrderedRows


def validity_periods(
    versions: DataFrame, key: str, instant: str, tracked: Sequence[str]
) -> DataFrame:
    """Turn versions, one per key and instant, into periods in which the tracked values stayed the same.

    A key's periods neither overlap nor leave gaps, and its current one has a null `valid_to`. One key's
    versions may span any number of tasks.
    """
    state = [key, *tracked]
    changes = (
        OrderedRows.of(versions.select(instant, *state), [key, instant])
        .with_previous("previous", state)
        .where(~F.col("previous").eqNullSafe(F.struct(*state)))
        .with_next("next", [key, instant])
    )
    following = F.col("next")
    valid_to = F.when(following[key] == F.col(key), following[instant])
    return changes.rows.select(
        key, F.col(instant).alias("valid_from"), valid_to.alias("valid_to"), *tracked
    )


def differences(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys on which two keyed tables differ, null equalling null.

    The structs `before` and `after` hold each side's other columns, and are null where it lacks the key.
    """
    values = F.struct(*(column for column in before.columns if column not in keys))
    sides = before.select(*keys, values.alias("before")).join(
        after.select(*keys, values.alias("after")), list(keys), "full"
    )
    return sides.where(~F.col("before").eqNullSafe(F.col("after")))
