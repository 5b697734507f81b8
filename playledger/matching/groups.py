"""Group entities that are transitively linked by name, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.analytics.market import totals_by
from playledger.functions.numbers import sum_hundredths
from playledger.functions.text import blank_to_null, lower_case, match_key
from playledger.operators.components import connected_components
from playledger.operators.edit_distance import single_edit_edges
from playledger.operators.joins import salted_join
from playledger.scratch import materialize


def _with_group_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add `group_id`: the root of the node's component, or the node itself if it is not connected to a smaller one."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return materialize(
        joined.withColumn("group_id", F.coalesce("root", node_col)).drop("root")
    )


def group_confusable_games(games: DataFrame, feed: DataFrame) -> DataFrame:
    """Assign each catalogue id to a group of ids linked, directly or transitively, by any current or past name."""
    records = (
        games.select("id", "name")
        .unionByName(feed.select("id", "name"))
        .where(F.isnotnull("id"))
    )
    id_names = materialize(
        records.select("id", blank_to_null(match_key("name")).alias("name")).distinct()
    )
    # Link each id to the smallest id with the same name, which connects them without generating all pairs.
    names = materialize(
        id_names.dropna()
        .groupBy("name")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("ids"))
    )
    edges = salted_join(
        id_names, names.where(F.col("ids") > 1), ["name"], spread_by="id"
    )

    # Assign each name only to its smallest id to avoid double counting within a group.
    assigned_names = names.select(F.col("first_id").alias("id"), "name")
    all_ids = assigned_names.unionByName(
        id_names.select("id"), allowMissingColumns=True
    )
    name_counts = all_ids.groupBy("id").agg(F.count("name").alias("names"))
    members = _with_group_id(
        name_counts, "id", connected_components(edges, "id", "first_id")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("name_count")
    )
    return salted_join(members, groups, ["group_id"], spread_by="id").select(
        "id", *groups.columns
    )


def resolve_publisher_aliases(sales: DataFrame) -> DataFrame:
    """Map each publisher to the most frequent spelling among names connected by single edits or case differences."""
    totals = totals_by(sales, "publisher_name").where(F.isnotnull("publisher_name"))
    publishers = materialize(totals.withColumn("text", lower_case("publisher_name")))
    edges = single_edit_edges(publishers.select("text").distinct())
    members = _with_group_id(
        publishers, "text", connected_components(edges, "text", "other")
    )
    groups = members.groupBy("group_id").agg(
        F.min_by(
            "publisher_name", F.struct(-F.col("sales_rows"), "publisher_name")
        ).alias("canonical_name"),
        F.count("*").alias("group_size"),
        sum_hundredths("units").alias("group_units"),
    )
    resolved = salted_join(members, groups, ["group_id"], spread_by="publisher_name")
    return resolved.select(
        "publisher_name", "canonical_name", "group_size", "group_units"
    )
