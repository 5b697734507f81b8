"""K-means clustering of games by regional sales share.

Clusters are initialised by each game's top-selling region, which makes the result deterministic and never
worse than that baseline. Spark's built-in k-means does not accept initial centroids.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import row_total, sum_amounts
from playledger.plans.sales import REGIONS
from playledger.scratch import materialize, materialize_observed

log = logging.getLogger(__name__)

SHARE_COLUMNS = tuple(f"{region}_share" for region in REGIONS)
# Maximum centroid shift at convergence. Another centroid is then at most twice this much closer to a game than its own.
CONVERGENCE_TOLERANCE = 0.008

Point = tuple[float, ...]


@dataclass(frozen=True)
class Cluster:
    centre: Point
    games: int


def regional_shares(sales: DataFrame) -> DataFrame:
    """Compute each region's share of sales for every game with positive sales."""
    sums = (
        sum_amounts(F.greatest(column, F.lit(0.0))).alias(region)
        for region, column in REGIONS.items()
    )
    total = row_total(*REGIONS)
    shares = (
        (F.col(region) / total).alias(share)
        for region, share in zip(REGIONS, SHARE_COLUMNS, strict=True)
    )
    return (
        sales.groupBy("game_name")
        .agg(*sums)
        .where(total > 0)
        .select("game_name", *shares)
    )


def cluster_by_regional_share(sales: DataFrame) -> tuple[DataFrame, list[Cluster]]:
    """Return `regional_shares` with each game's `cluster_no`, and the clusters ordered by that number."""
    game_shares = materialize(regional_shares(sales))
    points, metrics = materialize_observed(game_shares.groupBy(*SHARE_COLUMNS).count())
    cluster_count = min(len(REGIONS), metrics["rows"])
    # One-hot initial centroids assign each game to its top-selling region.
    centroids = [
        tuple(float(share == axis) for share in SHARE_COLUMNS) for axis in SHARE_COLUMNS
    ]
    while True:
        clusters = _compute_clusters(points, centroids)
        means = [cluster.centre for cluster in clusters]
        if len(means) < cluster_count:
            farthest = points.agg(
                F.max_by(
                    F.struct(*SHARE_COLUMNS),
                    F.struct(F.array_min(_squared_distances(means)), *SHARE_COLUMNS),
                )
            )
            means.append(tuple(farthest.first()[0]))
        elif not means or (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = means
    for cluster_no, cluster in enumerate(clusters):
        log.info(
            "Cluster %d: %d games around %s", cluster_no, cluster.games, cluster.centre
        )
    return game_shares.withColumn("cluster_no", _nearest_centroid(centroids)), clusters


def _squared_distances(centroids: list[Point]) -> Column:
    shares = [F.col(share) for share in SHARE_COLUMNS]
    return F.array(
        *(
            row_total(
                *(
                    (share - coord) ** 2
                    for share, coord in zip(shares, centroid, strict=True)
                )
            )
            for centroid in centroids
        )
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_clusters(points: DataFrame, centroids: list[Point]) -> list[Cluster]:
    """Assign each point to its nearest centroid and return the non-empty clusters with updated centroids."""
    game_count = F.sum("count")
    means = (
        F.sum(F.col(share) * F.col("count")) / game_count for share in SHARE_COLUMNS
    )
    cluster_rows = (
        points.groupBy(_nearest_centroid(centroids).alias("cluster_no"))
        .agg(game_count, *means)
        .collect()
    )
    return [
        Cluster(tuple(centroid), size) for _, size, *centroid in sorted(cluster_rows)
    ]
