"""Tests for the zone graph algorithms against dense-matrix reference implementations."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import query_to_pandas
from tests.rows import make_trips, make_staged_df, trip, values
from tripmarts.operators import joins
from tripmarts.operators.communities import zone_communities
from tripmarts.operators.network import fastest_paths, flow_rank
from tripmarts.queries import analysis
from tripmarts.queries.sql_parts import ROUTED_TRIPS_SQL
from tripmarts.schema import ROUTE_KEY


def as_matrix(
    route_weights: pd.Series, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    sources, targets = (
        route_weights.index.get_level_values(level) for level in ROUTE_KEY
    )
    zones = np.union1d(sources, targets)
    matrix = np.full((len(zones), len(zones)), fill_value)
    matrix[np.searchsorted(zones, sources), np.searchsorted(zones, targets)] = (
        route_weights
    )
    return zones, matrix


def trip_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return as_matrix(
        query_to_pandas(ROUTED_TRIPS_SQL, data_dir).value_counts(list(ROUTE_KEY)), 0.0
    )


def page_rank(trip_counts: np.ndarray) -> np.ndarray:
    num_zones = len(trip_counts)
    weights = np.where(trip_counts.sum(axis=1, keepdims=True) > 0, trip_counts, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )


def test_flow_rank_converges_to_exact_pagerank(spark, any_dir):
    zones, trip_counts = trip_matrix(any_dir)
    ranks_pdf = (
        analysis.zone_flow_rank(spark, any_dir).toPandas().sort_values("location_id")
    )
    assert list(ranks_pdf.location_id) == list(zones)
    assert list(ranks_pdf.trips_out) == list(trip_counts.sum(axis=1))
    assert list(ranks_pdf.trips_in) == list(trip_counts.sum(axis=0))
    assert np.abs(ranks_pdf.flow_score - page_rank(trip_counts)).sum() < 1e-9


def test_flow_rank_handles_cycle_and_dangling_node_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    trip_counts = np.zeros((5, 5))
    routes = [(0, 1), (1, 2), (2, 0), (3, 0), (3, 4)]
    trip_counts[tuple(zip(*routes))] = 1
    ranks_df = flow_rank(
        make_staged_df(spark, [trip(zones=route) for route in routes])
    ).orderBy("location_id")
    assert values(ranks_df, "flow_score") == pytest.approx(
        page_rank(trip_counts), abs=1e-9
    )


def test_fastest_paths_match_floyd_warshall(spark, any_dir):
    median_minutes = (
        query_to_pandas(ROUTED_TRIPS_SQL, any_dir)
        .groupby(list(ROUTE_KEY))
        .trip_duration_minutes.median()
    )
    zones, direct_minutes = as_matrix(median_minutes, np.inf)
    fastest_minutes = direct_minutes.copy()
    for via in range(len(zones)):
        fastest_minutes = np.minimum(
            fastest_minutes, fastest_minutes[:, [via]] + fastest_minutes[[via], :]
        )
    np.fill_diagonal(fastest_minutes, np.inf)
    sources, targets = np.nonzero(np.isfinite(fastest_minutes))

    paths_pdf = analysis.fastest_zone_paths(spark, any_dir).toArrow().to_pandas()
    paths_pdf = paths_pdf.sort_values(["from_location_id", "to_location_id"])
    assert list(paths_pdf.from_location_id) == list(zones[sources])
    assert list(paths_pdf.to_location_id) == list(zones[targets])
    np.testing.assert_allclose(
        paths_pdf.fastest_minutes, fastest_minutes[sources, targets]
    )
    np.testing.assert_allclose(
        paths_pdf.direct_minutes.fillna(np.inf), direct_minutes[sources, targets]
    )


def test_fastest_paths_are_directed_and_prefer_faster_multi_hop_route(spark):
    rows = [
        trip(zones=(1, 2), minutes=4),
        trip(zones=(1, 2), minutes=6),
        trip(zones=(2, 3), minutes=7),
    ]
    paths_df = fastest_paths(
        make_staged_df(spark, [*rows, trip(zones=(1, 3), minutes=30)])
    )
    assert sorted(values(paths_df)) == [(1, 2, 5, 5), (1, 3, 12, 30), (2, 3, 7, 7)]


def test_communities_converge_with_modularity_no_lower_than_districts(spark, any_dir):
    zones, trip_counts = trip_matrix(any_dir)
    weights = (trip_counts + trip_counts.T) / (2 * trip_counts.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels[None, :]].sum()

    communities_pdf = (
        analysis.zone_communities(spark, any_dir).toPandas().sort_values("location_id")
    )
    labels = communities_pdf.community_id.to_numpy()
    members = communities_pdf.groupby("community_id").location_id
    assert list(communities_pdf.location_id) == list(zones)
    assert list(labels) == list(members.transform("min"))
    assert list(communities_pdf.community_size) == list(members.transform("size"))
    np.testing.assert_allclose(communities_pdf.modularity, compute_modularity(labels))

    districts = (
        query_to_pandas("taxi_zones", any_dir)
        .set_index("locationid")
        .district.reindex(zones)
    )
    assert compute_modularity(labels) >= compute_modularity(pd.factorize(districts)[0])
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ (
        labels[:, None] == labels[None, :]
    )
    assert 2 * (affinity.max(axis=1) - np.diag(affinity)).max() <= 0.001


def test_communities_reassign_misplaced_zone_and_merge_split_districts(spark):
    rows, start_time = [], datetime(2024, 1, 1)
    for community in ((1, 2, 3, 4), (5, 6, 7, 8)):
        rows += [
            row
            for source in community
            for target in community
            for row in make_trips(3, zones=(source, target))
        ]
    rows.append(trip(start_time + timedelta(days=1), zones=(4, 5)))
    districts_df = spark.createDataFrame(
        zip(range(1, 9), "AABBCCCA"), "locationid bigint, district string"
    )
    communities_df = zone_communities(
        make_staged_df(spark, rows), districts_df
    ).orderBy("location_id")
    assert values(communities_df, "community_id") == [1, 1, 1, 1, 5, 5, 5, 5]
