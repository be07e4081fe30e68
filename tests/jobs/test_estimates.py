"""Check that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from spokewise.model import STAGING
from spokewise.plans import fleet, places, sql, usage
from tests.support.by_hand import get_key
from tests.support.compare import collect_rows


def test_active_bike_estimates_are_within_five_percent(spark, data):
    bikes_by_scope = defaultdict(list)
    for row in data.rows(STAGING):
        system = row["system_id"]
        hour = row["system_update_time"].replace(minute=0, second=0, microsecond=0)
        scopes = (
            ("system_hour", system, hour),
            ("system", system, None),
            ("hour", None, hour),
        )
        for scope in (*scopes, ("all", None, None)):
            bikes_by_scope[scope].append((system, row["bike_id"]))
    for row in collect_rows(fleet.approx_active_bikes(spark, data.path)):
        bikes = bikes_by_scope.pop(
            get_key(row, "report_scope", "system_id", "hour_start")
        )
        assert row["row_count"] == len(bikes)
        assert abs(row["approx_bikes"] - len(set(bikes))) <= max(
            2, 0.05 * len(set(bikes))
        )
    assert not bikes_by_scope


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = defaultdict(list)
    for trip in data.query(sql.statement("shared/measured_trips")).to_pylist():
        for measure in ("seconds", "km"):
            if (trip["trip_seconds"] or 0) > 0 and trip[f"trip_{measure}"] is not None:
                for date in (trip["start_time"].date(), None):
                    groups[measure, date].append(trip[f"trip_{measure}"])
    rows = collect_rows(usage.approx_trip_quantiles(spark, data.path))
    key_counts = Counter(
        get_key(row, "measure_name", "trip_date", "quantile_pct") for row in rows
    )
    assert key_counts == Counter(
        (*group, percentile) for group in groups for percentile in (50, 90, 99)
    )
    for row in rows:
        values = sorted(groups[row["measure_name"], row["trip_date"]])
        min_rank = max(1, math.floor((row["quantile_pct"] / 100 - 0.005) * len(values)))
        max_rank = math.ceil((row["quantile_pct"] / 100 + 0.005) * len(values))
        assert row["value_count"] == len(values)
        assert (
            values[min_rank - 1] - 1e-6
            <= row["estimate"]
            <= values[max_rank - 1] + 1e-6
        )


def test_includes_frequent_routes_and_excludes_rare_routes(spark, data):
    route_columns = ("system_id", "from_y", "from_x", "to_y", "to_x")
    trips = data.query(sql.statement("shared/routed_trips")).to_pylist()
    route_counts = Counter(get_key(trip, *route_columns) for trip in trips)
    system_counts = Counter(trip["system_id"] for trip in trips)
    for row in collect_rows(places.approx_frequent_routes(spark, data.path)):
        count, total = (
            route_counts.pop(get_key(row, *route_columns)),
            system_counts[row["system_id"]],
        )
        assert row["system_trips"] == total
        assert abs(row["approx_trips"] - count) <= 0.01 * total <= count
    assert all(
        count < 0.02 * system_counts[route[0]] for route, count in route_counts.items()
    )
