"""Test clusters, zones, ranks, depots and van routes against per-system brute-force results."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokewise.model import BIKE_KEY, BIKES, TRIPS
from spokewise.plans import places, sql
from tests.support.by_hand import group_rows, get_key, km
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import components, min_transport_cost
from tests.support.tables import MIDNIGHT


@pytest.fixture(scope="session")
def routed(data):
    return data.query(sql.statement("shared/routed_trips")).to_pylist()


def route(row):
    return get_key(row, "from_y", "from_x"), get_key(row, "to_y", "to_x")


def cell_centre(cell):
    return [(index + 0.5) / 100 for index in cell]


def has_gps_fix(lat, lon):
    return None not in (lat, lon) and (lat, lon) != (0, 0)


def unit_vectors(positions):
    lat, lon = np.radians(positions).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_parking_clusters(spark, data):
    parked_bikes = (
        b for b in data.rows(BIKES) if b["is_free"] and has_gps_fix(b["lat"], b["lon"])
    )
    expected = []
    for (system_id,), bikes in group_rows(parked_bikes, "system_id").items():
        coords = {bike["bike_id"]: (bike["lat"], bike["lon"]) for bike in bikes}
        edges = [
            (a, b)
            for a, b in combinations(coords, 2)
            if km(*coords[a], *coords[b]) <= 0.1
        ]
        for cluster in components(coords, edges):
            cluster_fields = {"cluster_id": min(cluster), "cluster_size": len(cluster)}
            expected += [
                cluster_fields | {"system_id": system_id, "bike_id": bike_id}
                for bike_id in cluster
            ]
    assert_same_rows(places.parking_clusters(spark, data.path), expected)


def test_service_zones(spark, data, routed):
    expected = []
    for (system_id,), trips in group_rows(routed, "system_id").items():
        routes = [route(trip) for trip in trips]
        undirected_counts = Counter(tuple(sorted(endpoints)) for endpoints in routes)
        edges = [
            endpoints for endpoints, count in undirected_counts.items() if count >= 5
        ]
        for zone in components(
            {cell for endpoints in routes for cell in endpoints}, edges
        ):
            zone_fields = {
                "system_id": system_id,
                "zone_y": min(zone)[0],
                "zone_x": min(zone)[1],
                "zone_cells": len(zone),
                "zone_trips": sum(origin in zone for origin, _ in routes),
            }
            expected += [zone_fields | {"cell_y": y, "cell_x": x} for y, x in zone]
    assert_same_rows(places.service_zones(spark, data.path), expected)


def test_cell_flow_rank_matches_stationary_distribution(spark, data, routed):
    expected = []
    for (system_id,), trips in group_rows(routed, "system_id").items():
        cells = sorted({cell for trip in trips for cell in route(trip)})
        counts = np.zeros((len(cells), len(cells)))
        for trip in trips:
            counts[tuple(map(cells.index, route(trip)))] += 1
        counts[counts.sum(axis=1) == 0] = 1
        damped_transitions = 0.85 * counts / counts.sum(axis=1, keepdims=True)
        teleport_probs = np.full(len(cells), 0.15 / len(cells))
        shares = np.linalg.solve(
            np.eye(len(cells)) - damped_transitions.T, teleport_probs
        )
        expected += [
            {"system_id": system_id, "cell_y": y, "cell_x": x, "long_run_share": share}
            for (y, x), share in zip(cells, shares.tolist())
        ]
    assert_same_rows(places.cell_flow_rank(spark, data.path), expected)


def test_depot_sites(spark, data):
    closed_trips = (
        t
        for t in data.rows(TRIPS)
        if t["end_time"] and has_gps_fix(t["end_lat"], t["end_lon"])
    )
    expected = []
    for (system_id,), trips in group_rows(closed_trips, "system_id").items():
        end_coords = [get_key(trip, "end_lat", "end_lon") for trip in trips]
        cell_counts = Counter(
            (math.floor(100 * lat), math.floor(100 * lon)) for lat, lon in end_coords
        )
        seed_cells = sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[
            :4
        ]
        points, centroids = unit_vectors(end_coords), unit_vectors(
            [cell_centre(cell) for cell in seed_cells]
        )
        for _ in range(10):
            assignments = (
                np.linalg.norm(points[:, None] - centroids, axis=2)
                .round(14)
                .argmin(axis=1)
            )
            for site in set(assignments):
                vector_sum = points[assignments == site].sum(axis=0)
                centroids[site] = vector_sum / np.linalg.norm(vector_sum)
        expected += [
            {
                "system_id": system_id,
                "site_number": site + 1,
                "lat": math.degrees(math.atan2(z, math.hypot(x, y))),
                "lon": math.degrees(math.atan2(y, x)),
                "point_count": int((assignments == site).sum()),
            }
            for site, (x, y, z) in enumerate(centroids)
        ]
    assert_same_rows(places.depot_sites(spark, data.path), expected)


def test_rebalancing_moves_balance_all_cells_at_near_optimal_cost(spark, data, routed):
    moves_by_system = group_rows(
        collect_rows(places.rebalancing_moves(spark, data.path)), "system_id"
    )
    recent_trips = (
        trip for trip in routed if trip["start_time"] > MIDNIGHT - timedelta(weeks=1)
    )
    for system_key, trips in group_rows(recent_trips, "system_id").items():
        surplus = Counter(route(trip)[1] for trip in trips)
        surplus.subtract(route(trip)[0] for trip in trips)
        min_cost = min_transport_cost(
            surplus, lambda a, b: km(*cell_centre(a), *cell_centre(b))
        )
        moves, imbalance = moves_by_system.pop(system_key, []), surplus.copy()
        for move in moves:
            source, target = route(move)
            assert surplus[source] > 0 > surplus[target] and move["bike_count"] > 0
            assert move["km"] == pytest.approx(
                km(*cell_centre(source), *cell_centre(target)), abs=2e-4
            )
            imbalance.update({source: -move["bike_count"], target: move["bike_count"]})
        assert not any(imbalance.values())
        assert len(set(map(route, moves))) == len(moves)
        assert (
            sum(move["bike_count"] * move["km"] for move in moves)
            <= 1.5 * min_cost + 0.01
        )
    assert not moves_by_system


def test_battery_swap_routes_visit_each_low_battery_bike_once(spark, data):
    stops = collect_rows(places.battery_swap_routes(spark, data.path))
    low_battery_keys = [
        get_key(bike, *BIKE_KEY)
        for bike in data.rows(BIKES)
        if bike["is_free"] and 0 < bike["current_range_meters"] < 5000
        if has_gps_fix(bike["lat"], bike["lon"])
    ]
    assert sorted(get_key(stop, *BIKE_KEY) for stop in stops) == sorted(
        low_battery_keys
    )
    for tour in group_rows(stops, "system_id", "tour_number").values():
        tour.sort(key=lambda stop: stop["stop_number"])
        assert [stop["stop_number"] for stop in tour] == list(range(1, len(tour) + 1))
        assert len(tour) <= 12
        leg_meters = [
            1000 * km(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in pairwise(tour)
        ]
        assert [stop["leg_meters"] for stop in tour] == pytest.approx(
            [0, *leg_meters], abs=0.2
        )
