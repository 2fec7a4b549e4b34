"""Connected components of rows that are linked directly or transitively.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of steps is logarithmic in the longest path length. Each
step is a per-node min aggregation and a join, so adjacency lists are never materialised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.operators.layout import union_all
from statloom.sources.scratch import checkpointed, materialize_parquet


def group_linked_rows(
    df: DataFrame, id_col: str, match_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each row's id, ``group_id`` (the minimum id in its group) and ``group_size``.

    Two rows are linked if they have equal, non-null values in all columns of any of ``match_keys``.
    Each row gets an edge only to the minimum id that shares its key, not to every matching row.
    """
    edges = []
    for columns in match_keys:
        keyed = df.dropna(subset=list(columns)).select(
            F.col(id_col).alias("high"), *columns
        )
        min_ids = keyed.groupBy(*columns).agg(
            F.min("high").alias("low"), F.count("*").alias("n")
        )
        linked = join_lookup(keyed, min_ids.filter("n > 1"), columns, "inner")
        edges.append(linked.select("high", "low"))

    members = connected_components(union_all(edges)).toDF(id_col, "group_id")
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = df.select(id_col).join(members, id_col, "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", id_col))
    with_sizes = join_lookup(grouped, sizes, ["group_id"]).fillna({"group_size": 1})
    return with_sizes.select(id_col, "group_id", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge list.

    The root is the minimum node in its component.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = checkpointed(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_parquet(_small_star(checkpointed(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, parents, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _lowest_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(end = 'high') AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
