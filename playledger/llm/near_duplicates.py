"""Near-duplicate document clustering using a chosen-path similarity join.

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. The sets are assigned to nodes in a forest of chosen-path trees. Singleton nodes are pruned.
3. Each remaining set is compared with the most central set it collides with. Matches share a label and are never
   compared with each other, since that cannot change the clusters. This keeps the cost linear in cluster size.
4. A node is small if few members lack its most common label. Those members are compared with all others, first by
   sketch and then exactly. In a large node, members are compared with a single probe and the node is split further.
5. At the maximum depth, every node is treated as small and its comparisons are partitioned into tiles.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.concurrency import run_concurrently
from playledger.llm.chosen_path import Forest
from playledger.llm.minhash import (
    count_matching_tokens,
    are_similar,
    symmetric_difference_lower_bound,
    compute_sketches,
)
from playledger.llm.subsets import IdSet
from playledger.operators.components import connected_components
from playledger.operators.joins import lookup, salted_join
from playledger.operators.ranking import first_row_per_group
from playledger.operators.rows import union_all
from playledger.scratch import materialize, materialize_observed

# Computing node sizes requires a shuffle, so the trees grow this many levels between size checks.
LEVELS_PER_STEP = 4


@dataclass(frozen=True)
class SearchConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    `recall` applies to the worst case: pairs exactly at the threshold, in nodes that stay large down to `max_depth`.
    With the defaults, the false negative rate in small nodes is about 2 in 100,000 at the threshold, and much lower
    for more similar pairs. Raise `max_depth` if millions of documents share most of their text without being similar.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.99
    small_node: int = 250
    max_depth: int = 12


def group_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Every edge between different shingle sets is verified on the full texts. Null, empty and whitespace-only texts never
    match. Rows that share an id are one document, which can match through any of their texts. A row with a null id
    has no component and is kept. Other columns are ignored, and empty input produces an empty result.
    """
    sketches = materialize(
        compute_sketches(docs, config.shingle_words).drop("text", "bits", "parity")
    )
    valid_sketches = sketches.where((F.col("n_shingles") > 0) & F.isnotnull("doc_id"))
    distinct_sketches = materialize(
        first_row_per_group(valid_sketches, ["fingerprint"], ["doc_id"])
    )
    exact_matches = lookup(
        valid_sketches.select("fingerprint", F.col("doc_id").alias("other_id")),
        distinct_sketches.select("fingerprint", "doc_id"),
        "fingerprint",
    )
    edges = _link_similar_sets(docs, distinct_sketches, config).unionByName(
        exact_matches.drop("fingerprint")
    )
    components = connected_components(edges, "doc_id", "other_id").toDF(
        "doc_id", "component_id"
    )
    clusters = lookup(sketches.select("doc_id", "n_shingles"), components, "doc_id")
    clusters = clusters.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, unchanged. For duplicate ids, keep the longest text."""
    duplicate_ids = materialize(
        group_near_duplicates(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = IdSet.of(duplicate_ids).drop(docs)
    multi_row_ids = IdSet.of(duplicate_ids.where("kept"))
    if not multi_row_ids.size:
        return unique_docs
    duplicate_rows = multi_row_ids.keep(docs).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    longest_rows = first_row_per_group(
        duplicate_rows, ["doc_id"], [F.desc(F.length("text")), F.to_json("row")]
    )
    return unique_docs.union(longest_rows.select("row.*"))


def _link_similar_sets(
    docs: DataFrame, sketches: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return verified edges (doc_id, other_id) that form the same connected components as all similar pairs would."""
    forest = Forest.for_recall(config.threshold, config.recall, config.max_depth)
    depth = min(LEVELS_PER_STEP, config.max_depth)
    collisions = _find_colliding_sets(
        forest.descend(forest.roots(sketches), depth).select("node", "doc_id")
    )
    candidates = compute_sketches(
        IdSet.of(collisions).keep(docs.select("doc_id", "text")).distinct(),
        config.shingle_words,
    )
    candidates, leader_pairs = run_concurrently(
        docs.sparkSession,
        [
            lambda: materialize(candidates),
            lambda: materialize(_pair_with_most_central(collisions)),
        ],
    )
    texts = candidates.where("n_shingles > 0").select("doc_id", "text")
    sketches = candidates.drop("text", "fingerprint")
    edges = [_verify_candidate_pairs(leader_pairs, texts, config)]
    labelled = _propagate_labels(
        collisions.withColumn("label", F.col("doc_id")), edges[0]
    )
    members = labelled.select("doc_id", "label", F.explode("nodes").alias("node"))
    while True:
        small_node_limit = (
            config.small_node if depth < config.max_depth else float("inf")
        )
        placements, metrics = materialize_observed(
            _assign_node_placements(members, small_node_limit, config.small_node).join(
                sketches, "doc_id"
            ),
            crowded=F.count_if(F.size("small_nodes") < F.size("places")),
        )
        edges.append(
            _verify_candidate_pairs(
                materialize(_find_candidate_pairs(placements, forest, config)),
                texts,
                config,
            )
        )
        if not metrics["crowded"]:
            return union_all(edges).select("doc_id", "other_id")
        levels = min(LEVELS_PER_STEP, config.max_depth - depth)
        labelled = _propagate_labels(placements, edges[-1])
        large_node_members = labelled.select(
            "doc_id", "label", "signature", F.inline("places")
        ).where(~F.col("is_small"))
        members = forest.descend(large_node_members, levels).select(
            "doc_id", "label", "node"
        )
        depth += levels


def _propagate_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each set with the smallest label proposed in `offers`. Sets that share a label are always connected."""
    label_updates = (
        edges.select("offers.*")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("offered"))
    )
    return lookup(df, label_updates, "doc_id").withColumn(
        "label", F.coalesce("offered", "label")
    )


def _find_colliding_sets(members: DataFrame) -> DataFrame:
    """Return each set that shares a node, with its shared `nodes` and the sum of their sizes as `centrality`."""
    shared_nodes = members.groupBy("node").count().where("count > 1")
    grouped_by_doc = lookup(members, shared_nodes, "node", how="inner").groupBy(
        "doc_id"
    )
    return materialize(
        grouped_by_doc.agg(
            F.collect_set("node").alias("nodes"), F.sum("count").alias("centrality")
        )
    )


def _pair_with_most_central(collisions: DataFrame) -> DataFrame:
    """Pair each set (`other_id`) with the most central set in any of its nodes. Among copies, that is the original."""
    members = collisions.select(
        F.explode("nodes").alias("node"), "doc_id", "centrality"
    )
    sort_key = F.struct((-F.col("centrality")).alias("remoteness"), "doc_id")
    leaders = members.groupBy("node").agg(F.min(sort_key).alias("leader"))
    return (
        lookup(
            members.select("node", F.col("doc_id").alias("other_id")), leaders, "node"
        )
        .groupBy("other_id")
        .agg(F.min("leader").doc_id.alias("doc_id"))
        .where("doc_id != other_id")
        .withColumn(
            "offers",
            F.struct(F.col("other_id").alias("doc_id"), F.col("doc_id").alias("label")),
        )
    )


def _assign_node_placements(
    members: DataFrame, small_node_limit: float, tile_size: int
) -> DataFrame:
    """Return each set's placements (`places`) in nodes with multiple labels, listing the small ones in `small_nodes`.

    A probe is a member that is compared with the whole node. In a small node, every member without the most common
    label is a probe. A large node has a single probe, chosen from the members with that label.
    """
    representative = F.min_by("doc_id", F.xxhash64("node", "doc_id")).alias("member")
    most_common = F.max(F.struct("n", F.xxhash64("node", "label"), "label", "member"))
    node_stats = (
        members.groupBy("node", "label")
        .agg(F.count("*").alias("n"), representative)
        .groupBy("node")
        .agg(F.sum("n").alias("size"), most_common.alias("most"))
        .where("size > most.n")
    )
    is_small = F.col("size") - F.col("most.n") <= small_node_limit
    has_minority_label = F.col("label") != F.col("most.label")
    is_probe = F.when(is_small, has_minority_label).otherwise(
        F.col("doc_id") == F.col("most.member")
    )
    num_tiles = F.ceil(F.col("size") / tile_size)
    placement = F.struct(
        "node",
        is_small.alias("is_small"),
        is_probe.alias("is_probe"),
        num_tiles.alias("tiles"),
    )
    return (
        lookup(members, node_stats, "node", how="inner")
        .groupBy("doc_id", "label")
        .agg(
            F.collect_list(placement).alias("places"),
            F.collect_list(F.when(is_small, F.col("node"))).alias("small_nodes"),
        )
    )


def _find_candidate_pairs(
    placements: DataFrame, forest: Forest, config: SearchConfig
) -> DataFrame:
    """Return probe-member pairs that have different labels and pass the size and sketch filters."""
    exploded = placements.select(
        "doc_id",
        "label",
        "n_shingles",
        "bits",
        "parity",
        "small_nodes",
        F.inline("places"),
    )
    probes = exploded.where("is_probe").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    members = exploded.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
    combined_size = F.col("probe.n_shingles") + F.col("member.n_shingles")
    max_difference = F.ceil(
        combined_size * ((1 - config.threshold) / (1 + config.threshold))
    )
    # Similar sets collide in many nodes. Emit each pair from only one of them to avoid duplicates.
    first_shared_node = F.array_min(
        F.array_intersect("probe.small_nodes", "member.small_nodes")
    )
    # Propagate the node's most common label from the side of the pair that has it to the other side.
    label_update = F.when(
        ~F.col("probe.is_small"), F.struct("member.doc_id", "probe.label")
    ).when(~F.col("member.is_probe"), F.struct("probe.doc_id", "member.label"))
    return (
        probes.alias("probe")
        .join(members.alias("member"), ["node", "tile"])
        .where(
            "probe.label != member.label AND (probe.doc_id < member.doc_id OR NOT member.is_probe)"
        )
        .where(
            F.abs(F.col("probe.n_shingles") - F.col("member.n_shingles"))
            <= max_difference
        )
        .where(
            count_matching_tokens(F.col("probe.bits"), F.col("member.bits"))
            >= forest.min_agreeing
        )
        .where(F.coalesce(first_shared_node, "node") == F.col("node"))
        .where(
            symmetric_difference_lower_bound(
                F.col("probe.parity"), F.col("member.parity")
            )
            <= max_difference
        )
        .select(
            "probe.doc_id",
            F.col("member.doc_id").alias("other_id"),
            label_update.alias("offers"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Filter materialized pairs by exact full-text similarity. Only texts that appear in a pair are shuffled."""
    num_pairs = pairs.count()
    if not num_pairs:
        return pairs
    left_texts, right_texts = (
        IdSet(pairs.select(id_col), num_pairs).keep(texts)
        for id_col in ("doc_id", "other_id")
    )
    with_left_text = salted_join(pairs, left_texts, ["doc_id"], spread_by="other_id")
    with_both_texts = with_left_text.join(
        right_texts.toDF("other_id", "other_text"), "other_id"
    )
    is_similar = are_similar(
        F.col("text"), F.col("other_text"), config.shingle_words, config.threshold
    )
    return materialize(with_both_texts.where(is_similar).select(pairs.columns))
