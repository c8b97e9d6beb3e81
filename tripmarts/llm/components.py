"""Connected components by iterative graph contraction in Spark.

In each round, every node selects the lowest-ranked node among itself and its neighbours as its representative, and
nodes with the same representative are merged (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). Each ordering is used for two rounds: the first moves a star's centre to its lowest-ranked node,
and the second contracts the star into it. Nodes are ordered by id at first, so stars centred on their lowest id take a
single round. All later orderings are pseudo-random, which roughly halves the length of chains in each round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tripmarts.llm.frames import salted_left_join
from tripmarts.session import materialize

_ROUNDS_PER_ORDER = 2


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _picks(edges: DataFrame, round_number: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        seed = round_number // _ROUNDS_PER_ORDER
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("root")
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("root", sort_key("root")).alias("root"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives. Salting avoids skew from high-degree nodes."""
    endpoints = edges.select(
        struct("a", "b").alias("edge"), explode(array("a", "b")).alias("node")
    )
    by_edge = salted_left_join(
        endpoints, representatives, "node", spread_by="edge"
    ).groupBy("edge")
    return _normalize_edges(
        by_edge.agg(F.min("root").alias("a"), F.max("root").alias("b"))
    )


def update_roots(roots: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap each ``node``'s ``root`` through ``root_mapping``, leaving unmapped roots unchanged."""
    new_roots = root_mapping.select(
        col("node").alias("root"), col("root").alias("onward")
    )
    joined = salted_left_join(roots, new_roots, "root", spread_by="node")
    return joined.withColumn("root", coalesce("onward", "root")).drop("onward")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges between the integer ids ``a`` and ``b``.

    The root is an arbitrary node of the component. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _normalize_edges(raw_edges)
    root_mappings = []
    while not edges.isEmpty():
        root_mappings.append(_picks(edges, len(root_mappings)))
        edges = _contract_edges(edges, root_mappings[-1])
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    while root_mappings:
        roots = update_roots(root_mappings.pop(), roots)
    return roots.select("node", "root")


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` for each ``node``. An isolated node is its own root."""
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
