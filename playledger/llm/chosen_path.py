"""Chosen-path trees (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

Each node samples 1 / threshold signature positions on average, and has a child for each token at those positions. A
document descends into the child matching its own token at each sampled position. A pair at the threshold thus shares
one child on average at any depth, while less similar pairs diverge quickly. A node is identified by a hash of its
path, which also seeds its sampling, so each document's nodes can be computed independently of other documents.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.minhash import BITS_COMPARED, NUM_PERMUTATIONS, token_at

# Fraction of the false negative budget allocated to filtering pairs by their sketches.
_SKETCH_SHARE = 0.001


@dataclass(frozen=True)
class Forest:
    """Independent chosen-path trees, with the minimum number of matching sketch tokens needed to compare two texts."""

    trees: int
    branching: float
    min_agreeing: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, depth: int) -> "Forest":
        """Return the smallest forest that achieves `recall` at `depth` for pairs exactly at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        branching = 1 / threshold
        max_miss_rate = 1 - recall
        sketch_match_pmf = _binomial_pmf(threshold + (1 - threshold) / 2**BITS_COMPARED)
        min_agreeing = int(
            np.searchsorted(
                np.cumsum(sketch_match_pmf), max_miss_rate * _SKETCH_SHARE, "right"
            )
        )

        # For each possible fraction of matching tokens, compute the probability that a single tree misses the pair.
        match_fraction, miss_prob = np.arange(
            NUM_PERMUTATIONS + 1
        ) / NUM_PERMUTATIONS, np.zeros(NUM_PERMUTATIONS + 1)
        frac_part, int_part = math.modf(branching)
        for _ in range(depth):
            branch_miss_prob = 1 - match_fraction * (1 - miss_prob)
            miss_prob = branch_miss_prob**int_part * (
                1 - frac_part + frac_part * branch_miss_prob
            )
        match_pmf = _binomial_pmf(threshold)
        if match_pmf[0] >= max_miss_rate * (1 - _SKETCH_SHARE):
            raise ValueError(
                "The signatures are too short for this recall at this threshold."
            )
        num_trees = next(
            n
            for n in count(1)
            if match_pmf @ miss_prob**n <= max_miss_rate * (1 - _SKETCH_SHARE)
        )
        return cls(num_trees, branching, min_agreeing)

    def roots(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per tree, with `node` set to that tree's root."""
        return df.withColumn(
            "node",
            F.explode(F.sequence(F.lit(1), F.lit(self.trees)).cast("array<bigint>")),
        )

    def descend(self, df: DataFrame, levels: int) -> DataFrame:
        """Explode each row into one row per node it reaches `levels` deeper. Requires `signature` and `node` columns."""
        frac_part, int_part = math.modf(self.branching)
        num_samples = int(int_part) + (
            F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < frac_part * (1 << 20)
        ).cast("int")
        position = F.pmod(F.xxhash64("node", "pick"), F.lit(NUM_PERMUTATIONS))
        child = F.xxhash64("node", "pick", token_at(F.col("signature"), position))
        for _ in range(levels):
            df = df.withColumn(
                "pick", F.explode(F.sequence(F.lit(1), num_samples))
            ).withColumn("node", child)
        return df.drop("pick")


def _binomial_pmf(p: float) -> np.ndarray:
    return np.array(
        [
            math.comb(NUM_PERMUTATIONS, k) * p**k * (1 - p) ** (NUM_PERMUTATIONS - k)
            for k in range(NUM_PERMUTATIONS + 1)
        ]
    )
