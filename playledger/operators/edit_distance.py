"""Exact string similarity join on Levenshtein distance.

If a string is split into k + 1 segments, k edits leave at least one unchanged and near its original position
(Li et al., "Pass-Join", 2011). Left strings are therefore bucketed by segment, and right strings by the few
substrings that could match one. Two strings that match on their unchanged segment are still within k edits once
it is removed, so an oversized bucket is split by applying the same rule to the remainders in `rest`.

Each split multiplies the shuffle size, and larger inputs have more oversized buckets. Each string therefore has a
bit `sketch` that prunes most pairs far more cheaply than computing their distance, so few buckets are worth splitting.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.blocking import both_sides, candidate_pairs, each_side

# Length of `rest` for which one more split is expected to be enough. Longer remainders may need several.
SETTLED_LENGTH = 32
# Generating a wildcard for each position is quadratic in string length. Longer strings use the join instead.
MAX_WILDCARD_LENGTH = 100

Placement = tuple[int, int, int]


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int, same: Column | None = None
) -> DataFrame:
    """Return the distinct (`left_text`, `right_text`) pairs within `max_edits`, with their `distance`.

    Each side must have a `text` column of distinct values. `same` is an optional blocking key: an expression
    over `text` that must be equal on both sides.
    """
    unsplit = both_sides(left.select("text"), right.select("text")).withColumns(
        {
            "sketch": _sketch("text"),
            "bucket": F.hash(F.lit(0) if same is None else same),
            "rest": F.col("text"),
            "left_length": F.lit(None).cast("int"),
        }
    )
    split = partial(_split_by_segments, max_edits)
    unshifted, shifted = _segment_placements(max_edits)
    member_count = left.count() * len(unshifted) + right.count() * len(shifted)
    sketch_filter = (
        F.bit_count(F.col("left_sketch").bitwiseXOR(F.col("right_sketch")))
        <= 2 * max_edits
    )
    pairs = candidate_pairs(
        split(unsplit), split, ("text", "sketch"), member_count, sketch_filter
    )
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("left_text", "right_text", max_edits)
    )
    return (
        scored_pairs.where(F.col("distance") >= 0)
        .select("left_text", "right_text", "distance")
        .distinct()
    )


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return (`text`, `other`) edges with the same connected components as the graph of single edits.

    Two strings are one edit apart if they match after a character or gap in each is replaced by a wildcard.
    Linking all strings that share a wildcard pattern to the smallest one connects them without generating every
    pair. A pattern matches at most one string per character of the alphabet.
    """
    slot, length = F.col("slot"), F.length("text")
    position = F.shiftright(slot, 1) + 1
    width = slot.bitwiseAND(1)
    window = Window.partitionBy(
        F.md5(F.overlay("text", F.lit(""), position, width)), position
    )
    short = texts.where(length <= MAX_WILDCARD_LENGTH)
    long = texts.where(length >= MAX_WILDCARD_LENGTH)
    slots = short.select(
        "text", F.explode(F.sequence(F.lit(0), 2 * length)).alias("slot")
    )
    edges = slots.select("text", F.min("text").over(window).alias("other")).where(
        F.col("text") != F.col("other")
    )
    return (
        edges
        if long.isEmpty()
        else edges.union(edit_distance_join(long, long, 1).drop("distance"))
    )


def _sketch(text_col: str) -> Column:
    """Compute a 64-bit sketch in which a single edit changes at most two bits.

    Each character flips one of the lower 32 bits based on its code, and one of the upper 32 based on its position.
    A substitution therefore changes two lower bits or none, and an insertion or deletion changes one in each half.
    """

    def bit_mask(value: Column, offset: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(32)) + offset
        )

    chars = F.regexp_extract_all(text_col, F.lit("(?s)."), 0)
    masks = F.transform(
        chars,
        lambda char, position: bit_mask(F.ascii(char), 0).bitwiseOR(
            bit_mask(position, 32)
        ),
    )
    zero = F.lit(0).cast("long")
    # Keep the result non-nullable, or Catalyst would evaluate it a second time just to filter out nulls.
    return F.coalesce(
        F.aggregate(masks, zero, lambda acc, mask: acc.bitwiseXOR(mask)), zero
    )


def _segment_placements(max_edits: int) -> tuple[list[Placement], list[Placement]]:
    """Return the segment placements for a left string and the candidate placements for a right string."""
    segments = range(max_edits + 1)
    # At least one unchanged segment is preceded by no more edits than segments, and likewise for what follows it.
    shifted = [
        (segment, delta_before, delta_after)
        for segment in segments
        for delta_before in range(-segment, segment + 1)
        for delta_after in range(segment - max_edits, max_edits - segment + 1)
    ]
    return [(segment, 0, 0) for segment in segments], shifted


def _split_by_segments(max_edits: int, members: DataFrame) -> DataFrame:
    unshifted, shifted = _segment_placements(max_edits)
    left, right = each_side(members)
    return both_sides(
        _explode_segments(left, unshifted, len(unshifted)),
        _explode_segments(right, shifted, len(unshifted)),
    )


def _explode_segments(
    members: DataFrame, placements: list[Placement], segment_count: int
) -> DataFrame:
    """Emit one row per member and valid placement: a segment index and the length changes before and after it."""
    placement = F.col("placement")
    remainder = F.col("rest")
    segment = placement[0]
    delta_before = placement[1]
    delta_after = placement[2]
    left_length = F.length(remainder) - delta_before - delta_after
    start, end = (
        F.floor(left_length * boundary / segment_count).cast("int")
        for boundary in (segment, segment + 1)
    )
    offset, size = start + delta_before, end - start
    in_bounds = (
        (offset >= 0)
        & (size >= 0)
        & (left_length >= 0)
        & (offset + size <= F.length(remainder))
    )
    remaining = left_length - size
    split_cost = F.when(
        remaining >= segment_count, F.pow(remaining / SETTLED_LENGTH, 2)
    ).otherwise(float("inf"))
    return (
        members.withColumn(
            "placement", F.explode(F.lit([list(entry) for entry in placements]))
        )
        .where(
            in_bounds
            & (F.isnull("left_length") | (F.col("left_length") == left_length))
        )
        .select(
            "text",
            "sketch",
            F.hash(
                "bucket", left_length, segment, F.substring(remainder, offset + 1, size)
            ).alias("bucket"),
            F.overlay(remainder, F.lit(""), offset + 1, size).alias("rest"),
            remaining.alias("left_length"),
            split_cost.alias("split_cost"),
        )
    )
