"""PageRank and shortest paths on a graph with zones as vertices and routes as edges.

Trips are first aggregated to one row per route. Iterations join on those rows and checkpoint their
state to shared storage; only a few sums reach the driver, for extrapolation and convergence checks.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, least, lit

from tripmarts.operators.joins import broadcast_if_small
from tripmarts.operators.marts import filter_inter_zone_trips
from tripmarts.operators.ordered import exact_quantiles, median
from tripmarts.schema import ROUTE_KEY
from tripmarts.session import checkpoint, checkpoint_with_metrics

# Power iteration steps between checkpoints. Column visits_k holds the unnormalized score after k steps.
_POWER_STEPS = 6
_STEP_DELTAS = [f"(visits_{step + 1} - visits_{step})" for step in range(_POWER_STEPS)]


def route_edges(trips: DataFrame) -> DataFrame:
    """Return a checkpointed edge list with one row per route: ``source`` zone, ``target`` zone and ``trips``."""
    return checkpoint(
        filter_inter_zone_trips(trips)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "trips")
    )


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count.

    With probability ``damping`` the random walk follows an outgoing edge; otherwise, or if there is
    none, it teleports to a random zone. The L1 error of the scores is at most ``tolerance``.

    Teleportation is uniform, so it is enough to compute the expected visits of one walk per zone
    up to its first teleport, then normalize them to sum to 1.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-12):
        raise ValueError(
            "The scores settle only for 0 <= damping < 1 and a tolerance of at least 1e-12."
        )
    edges = route_edges(trips)
    zones, graph_metrics = checkpoint_with_metrics(
        edges.selectExpr(
            "stack(2, source, trips, 0L, target, 0L, trips) AS (source, trips_out, trips_in)"
        )
        .groupBy("source")
        .agg(
            F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")
        ),
        zones=count("*"),
    )
    edge_probs = edges.join(zones, "source").select(
        "source", "target", damping * col("trips") / col("trips_out")
    )
    # Zero-probability self-loops preserve every zone and its earlier iterates through the joins.
    self_loops = zones.select("source", "source", lit(0.0))
    transitions = checkpoint(
        edge_probs.union(self_loops)
        .toDF("source", "target", "chance")
        .hint("rebalance")
    )

    visits = zones.select("source", lit(1 / (1 - damping)).alias("visits_0"))
    prev_residual = math.inf
    while True:
        iterates, metrics = checkpoint_with_metrics(
            _run_power_steps(transitions, visits, graph_metrics.zones),
            visits=F.sum(f"visits_{_POWER_STEPS}"),
            change=expr(f"sum(abs({_STEP_DELTAS[-1]}))"),
            products=array(
                *[
                    expr(f"sum({a} * {b})")
                    for a, b in combinations_with_replacement(_STEP_DELTAS, 2)
                ]
            ),
        )
        if (
            not graph_metrics.zones
            or 2 * metrics.change * damping / (1 - damping)
            <= tolerance * metrics.visits
        ):
            break
        # Plain power iteration always converges, so fall back to it permanently if extrapolation is slower.
        should_extrapolate = metrics.change <= prev_residual * damping**_POWER_STEPS
        prev_residual = metrics.change if should_extrapolate else 0
        initial_visits = (
            _extrapolate(metrics.products)
            if should_extrapolate
            else col(f"visits_{_POWER_STEPS}")
        )
        visits = iterates.select("source", initial_visits.alias("visits_0"))

    score = col(f"visits_{_POWER_STEPS}") / lit(metrics.visits)
    return zones.join(iterates, "source").select(
        col("source").alias("location_id"),
        "trips_out",
        "trips_in",
        score.alias("flow_score"),
    )


def _run_power_steps(
    transitions: DataFrame, visits: DataFrame, zone_count: int
) -> DataFrame:
    """Run power iteration from ``visits_0``, adding one ``visits_<k>`` column per step."""
    for step in range(_POWER_STEPS):
        prev_iterates = [
            expr(f"max(if(source = target, {name}, NULL)) AS {name}")
            for name in visits.columns[1:]
        ]
        visits = (
            transitions.join(broadcast_if_small(visits, zone_count), "source")
            .groupBy("target")
            .agg(
                *prev_iterates,
                expr(f"1 + sum(chance * visits_{step}) AS visits_{step + 1}"),
            )
            .withColumnRenamed("target", "source")
        )
    return visits


def _extrapolate(inner_products: list[float]) -> Column:
    """Combine the latest iterates to minimize the residual, using reduced rank extrapolation (Sidi, 2008).

    Nearly disconnected clusters of zones make power iteration converge slowly; this saves most of the steps.
    """
    gram = np.zeros((_POWER_STEPS, _POWER_STEPS))
    gram[np.triu_indices(_POWER_STEPS)] = inner_products
    gram = gram + np.triu(gram, 1).T
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-15 * np.eye(_POWER_STEPS), np.ones(_POWER_STEPS)
    )
    return sum(
        float(weight) * col(f"visits_{step + 1}")
        for step, weight in enumerate(weights / weights.sum())
    )


def fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, weighting each route by its median duration.

    Each iteration extends by one edge only the paths that improved in the previous iteration.
    """
    medians = exact_quantiles(
        filter_inter_zone_trips(trips),
        ROUTE_KEY,
        {"trip_duration_minutes": {"leg": median}},
    )
    routes, graph_metrics = checkpoint_with_metrics(
        medians.select(*ROUTE_KEY, "leg").toDF("via", "target", "leg"),
        routes=count("*"),
    )
    edges = broadcast_if_small(routes, graph_metrics.routes)

    paths = routes.selectExpr(
        "via AS source",
        "target",
        "leg AS minutes",
        "leg AS direct",
        "true AS shortened",
    )
    updated_count = graph_metrics.routes
    while updated_count:
        candidate_paths = (
            paths.filter("shortened")
            .select("source", col("target").alias("via"), "minutes")
            .join(edges, "via")
            .filter(col("source") != col("target"))
            .select("source", "target", (col("minutes") + col("leg")).alias("found"))
        )
        prev_minutes = F.min("minutes")
        best_minutes = least(F.min("minutes"), F.min("found"))
        paths, metrics = checkpoint_with_metrics(
            paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                best_minutes.alias("minutes"),
                F.min("direct").alias("direct"),
                (~best_minutes.eqNullSafe(prev_minutes)).alias("shortened"),
            ),
            shortened=count_if("shortened"),
        )
        updated_count = metrics.shortened
    return paths.drop("shortened").toDF(
        "from_location_id", "to_location_id", "fastest_minutes", "direct_minutes"
    )
