"""Bloom filters that prune rows with no join match before a shuffle.

The other side's keys are stored in a Bloom filter of bounded size, which is broadcast. It has no false negatives,
and a false positive rate of about 1% at five million keys, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions import ColumnOrName
from playledger.scratch import materialize

FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def split_by_keys(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in `other` and those whose key is definitely not.

    Neither output is shuffled. Building the filter takes an extra scan of the key columns of `other`, so it
    should be a table, cached or cheap to compute.
    """
    key_schema = rows.select(*on).union(other.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def split_by_duplicate_keys(
    rows: DataFrame, on: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is unique and needs no grouping.

    All rows with the same key go to the same output. Only key hashes are shuffled, but the input is scanned once
    for that and again for each output, so it should be a table or cheap to compute.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*on))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    )
    possible_duplicates, unique_rows = split_by_keys(
        hashed, duplicate_hashes, ["_hash"]
    )
    return possible_duplicates.drop("_hash"), unique_rows.drop("_hash")
