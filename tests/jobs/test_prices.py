"""Test the pricing jobs against a pure-Python reference implementation."""

from itertools import count, groupby, takewhile

import pytest

from spokewise.model import FEED_POLLS, PLAN_POLLS, TRIPS
from spokewise.plans import prices, streams
from tests.support import by_hand
from tests.support.by_hand import cast_value, group_rows, get_key
from tests.support.compare import assert_same_rows

SEGMENT_COLUMNS = ("segment_start", "segment_end", "segment_interval", "rate")


class InvalidPayloadError(Exception):
    pass


def required(value, expected_type):
    typed_value = (
        cast_value(value, expected_type) if isinstance(expected_type, str) else value
    )
    if typed_value is None or not (
        isinstance(expected_type, str) or isinstance(value, expected_type)
    ):
        raise InvalidPayloadError
    return typed_value


def parse_segments(raw_segments):
    for segment in [] if raw_segments is None else required(raw_segments, list):
        start, interval = (
            required(required(segment, dict).get(field), "int")
            for field in ("start", "interval")
        )
        if min(start, interval) < 0:
            raise InvalidPayloadError
        end = None if segment.get("end") is None else required(segment["end"], "int")
        yield start, end, interval, required(segment.get("rate"), "double")


def parse_price_list(poll):
    node = envelope = required(by_hand.parse_payload(poll["payload"]), dict)
    required(envelope.get("ttl"), "int")
    for field in poll["list_path"].split("."):
        node = required(node, dict).get(field)
    plans = {
        required(required(plan, dict).get("plan_id"), "string"): {
            "currency": required(plan.get("currency"), "string"),
            "trip": [(None, None, None, required(plan.get("price"), "double"))],
            "minute": list(parse_segments(plan.get("per_min_pricing"))),
            "km": list(parse_segments(plan.get("per_km_pricing"))),
        }
        for plan in required(node, list)
    }
    if not plans or len(plans) < len(node):
        raise InvalidPayloadError
    return poll | {
        "time": required(envelope.get("last_updated"), "posix"),
        "plans": plans,
    }


@pytest.fixture
def accepted(data):
    """Return each system's valid price lists in chronological order, skipping stale updates."""
    lists_by_system = {}
    for poll in sorted(
        data.rows(PLAN_POLLS), key=lambda row: get_key(row, "fetched_at", "poll_id")
    ):
        price_lists = lists_by_system.setdefault(poll["system_id"], [])
        try:
            price_list = parse_price_list(poll)
        except InvalidPayloadError:
            continue
        if not price_lists or price_list["time"] > price_lists[-1]["time"]:
            price_lists.append(price_list)
    return lists_by_system


def test_price_history_merges_consecutive_identical_terms_into_one_period(
    spark, data, accepted
):
    expected = []
    for system_id, price_lists in accepted.items():
        for plan_id in {
            plan_id for price_list in price_lists for plan_id in price_list["plans"]
        }:
            runs = groupby(
                price_lists, lambda price_list: price_list["plans"].get(plan_id)
            )
            versions = [(terms, next(run)["time"]) for terms, run in runs]
            for (terms, start), (_, end) in zip(
                versions, [*versions[1:], (None, None)]
            ):
                period = {
                    "system_id": system_id,
                    "plan_id": plan_id,
                    "valid_from": start,
                    "valid_to": end,
                }
                expected += [
                    period
                    | {
                        "currency": terms["currency"],
                        "charge_unit": unit,
                        "segment_index": index,
                    }
                    | dict(zip(SEGMENT_COLUMNS, segment))
                    for unit in (("trip", "minute", "km") if terms else ())
                    for index, segment in enumerate(terms[unit])
                ]
    assert_same_rows(streams.price_watch_stream(spark, data.path), expected)


def sum_segment_charges(segments, usage):
    total = 0
    for start, end, interval, rate in segments:
        limit = usage if end is None else min(usage, end)
        billing_points = takewhile(
            lambda point: point < limit, count(start, interval) if interval else [start]
        )
        total += rate * sum(1 for _ in billing_points)
    return total


def expected_fare(trip, price_lists):
    plan_history = [
        version["plans"]
        for version in price_lists
        if version["time"] <= trip["start_time"]
    ]
    plan = plan_history[-1].get(trip["pricing_plan_id"]) if plan_history else None
    endpoints = get_key(trip, "start_lat", "start_lon"), get_key(
        trip, "end_lat", "end_lon"
    )
    if not plan:
        return "no_plan", None, None
    if trip["end_time"] <= trip["start_time"]:
        return "not_forward", None, None
    if plan["km"] and (None in endpoints[1] or (0, 0) in endpoints):
        return "no_position", None, None
    minutes = (trip["end_time"] - trip["start_time"]).total_seconds() / 60
    distance_charge = (
        sum_segment_charges(plan["km"], by_hand.km(*endpoints[0], *endpoints[1]))
        if plan["km"]
        else 0
    )
    total = (
        plan["trip"][0][-1]
        + sum_segment_charges(plan["minute"], minutes)
        + distance_charge
    )
    return "priced", plan["currency"], total


def test_closed_trips_use_price_list_effective_at_trip_start(spark, data, accepted):
    expected = [
        {column: trip[column] for column in (*TRIPS.key, "pricing_plan_id")}
        | dict(
            zip(
                ("status", "currency", "fare"),
                expected_fare(trip, accepted.get(trip["system_id"], [])),
            )
        )
        for trip in data.rows(TRIPS)
        if trip["end_time"]
    ]
    assert_same_rows(prices.trip_revenue(spark, data.path), expected)
