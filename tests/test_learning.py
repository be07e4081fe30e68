"""Tests that models recover known patterns from synthetic data without target leakage."""

import json
from random import Random

import pytest

from spokewise.model import BIKES, STAGING, TRIPS
from spokewise.operators.swap_tours import plan_swap_tours
from tests.support.by_hand import km
from tests.support.tables import at_minute, make_bike, make_df, listing, make_trip

MINUTES_PER_DAY = 1440


def make_trip_with_duration(
    bike_id, start, duration_minutes, start_lat=48.755, end_lat=48.775
):
    return make_trip(
        bike_id, start, start + duration_minutes, start_lat=start_lat, end_lat=end_lat
    )


def test_swap_tour_visits_collinear_bikes_in_order(spark):
    lats = [48.75 + step / 1024 for step in Random(1).sample(range(12), 12)]
    bikes = [
        make_bike(str(lat), lat=lat, lon=lat - 46, current_range_meters=9)
        for lat in lats
    ]
    stops = (
        plan_swap_tours(make_df(spark, BIKES, bikes)).orderBy("stop_number").collect()
    )
    assert [stop.lat for stop in stops] in (sorted(lats), sorted(lats, reverse=True))
    end_to_end_km = km(stops[0].lat, stops[0].lon, stops[-1].lat, stops[-1].lon)
    assert stops[0].tour_meters == pytest.approx(1000 * end_to_end_km, abs=1)
