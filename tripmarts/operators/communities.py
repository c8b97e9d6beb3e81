"""Detect service areas: communities of zones with many trips between them.

The search optimizes modularity as in the Louvain method (Blondel et al., 2008), by moving single zones
and by merging whole communities. It starts from the official districts and accepts only improvements,
so the result's modularity is never lower than that baseline.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from tripmarts.functions.columns import or_zero
from tripmarts.operators.joins import broadcast_if_small
from tripmarts.operators.network import route_edges
from tripmarts.session import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class _CommunityState:
    """A community assignment and its modularity.

    ``ties`` holds each ``zone``, its ``community`` and its total edge ``weight`` to each ``other`` community.
    """

    ties: DataFrame
    modularity: float

    @property
    def members(self) -> DataFrame:
        return self.ties.filter("community = other").select("zone", "community")


@dataclass(frozen=True)
class _ZoneGraph:
    """A weighted, undirected graph of zones.

    ``links`` holds each route in both directions and a self-loop per zone; ``weight`` sums to 1.
    """

    links: DataFrame
    zone_count: int

    def score(self, members: DataFrame) -> _CommunityState:
        """Compute the zone-to-community edge weights and the modularity of an assignment."""
        weights = (
            self.links.join(
                broadcast_if_small(members.toDF("neighbour", "other"), self.zone_count),
                "neighbour",
            )
            .groupBy("zone", "other")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("other_size", F.sum("weight").over(Window.partitionBy("other")))
            .join(broadcast_if_small(members, self.zone_count), "zone")
        )
        same_community = when(col("community") == col("other"), 1).otherwise(0)
        weights, metrics = checkpoint_with_metrics(
            weights,
            modularity=or_zero(
                F.sum(col("weight") * (same_community - col("other_size")))
            ),
        )
        return _CommunityState(weights, metrics.modularity)

    def improve(
        self, state: _CommunityState, node_col: str, min_gain: float
    ) -> _CommunityState | None:
        """Apply the highest-gain move for each 'zone' or whole 'community'. Return None if nothing improves.

        Moves that raise modularity individually can lower it when applied together. In that case, retry
        with the best half, down to the single best move, which is guaranteed to improve it.
        """
        moves, metrics = checkpoint_with_metrics(
            _find_best_moves(state.ties, node_col, min_gain), moves=count("*")
        )
        move_count = metrics.moves
        while move_count:
            if move_count < metrics.moves:
                moves = moves.orderBy(desc("gain"), node_col).limit(move_count)
            moved = state.members.join(
                broadcast_if_small(moves, move_count), node_col, "left"
            )
            candidate = self.score(
                moved.select("zone", coalesce("other", "community").alias("community"))
            )
            if candidate.modularity > state.modularity + min_gain / 2:
                return candidate
            move_count //= 2
        return None


def _find_best_moves(weights: DataFrame, node_col: str, min_gain: float) -> DataFrame:
    """Return each node's best target community (``other``) if the modularity gain exceeds ``min_gain``."""
    node_window = Window.partitionBy(node_col)
    degree = col("size")
    is_current = col("is_home")
    # Edge weight between a node and the rest of a community, minus the weight expected from their degrees.
    affinity = col("weight") - degree * (
        col("other_size") - when(is_current, degree).otherwise(0)
    )
    candidates = (
        weights.repartition(node_col)
        .groupBy(node_col, "other")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("other_size").alias("other_size"),
            bool_or(col("community") == col("other")).alias("is_home"),
        )
        .withColumn("size", F.sum("weight").over(node_window))
        .withColumn(
            "gain",
            F.round(
                2 * (affinity - F.max(when(is_current, affinity)).over(node_window)), 12
            ),
        )
        .filter(col("gain") > min_gain)
    )
    if node_col == "community":
        # Merge only into a lower id; two communities moving into each other would just swap labels.
        candidates = candidates.filter(col("other") < col("community"))
    gain_rank = row_number().over(node_window.orderBy(desc("gain"), "other"))
    return (
        candidates.withColumn("place", gain_rank)
        .filter("place = 1")
        .select(node_col, "other", "gain")
    )


def zone_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each zone's community, identified by its lowest zone id, and the overall modularity.

    At convergence, no zone move or community merge raises modularity by more than ``min_gain``.
    """
    edges = route_edges(trips)
    total_trips = edges.agg(or_zero(F.sum("trips"))).first()[0]
    links = edges.selectExpr(
        "stack(4, source, target, trips, target, source, trips, source, source, 0L, target, target, 0L)"
        " AS (zone, neighbour, trips)"
    )
    links, metrics = checkpoint_with_metrics(
        links.groupBy("zone", "neighbour").agg(
            (F.sum("trips") / (2 * total_trips)).alias("weight")
        ),
        zones=count_if(col("zone") == col("neighbour")),
    )
    graph = _ZoneGraph(links, metrics.zones)

    districts = links.filter("zone = neighbour").join(
        zones, col("zone") == col("locationid"), "left"
    )
    state = graph.score(
        checkpoint(
            districts.select(
                "zone",
                F.min("zone").over(Window.partitionBy("district")).alias("community"),
            )
        )
    )
    while improved_state := (
        graph.improve(state, "zone", min_gain)
        or graph.improve(state, "community", min_gain)
    ):
        state = improved_state

    community_window = Window.partitionBy("community")
    return state.members.select(
        col("zone").alias("location_id"),
        F.min("zone").over(community_window).alias("community_id"),
        count("*").over(community_window).alias("community_size"),
        lit(state.modularity).alias("modularity"),
    )
