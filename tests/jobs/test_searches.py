"""Test the search jobs that have no reference SQL query."""

import json
import math
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime

import numpy as np

from spokewise.model import BIKE_SEARCHES, BIKES, SEARCH_PARAMETERS
from spokewise.plans import searches, streams
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows


def test_free_bikes_json_round_trips(spark, data):
    expected = by_hand.find_nearby_bikes(data.rows(BIKES), datetime.min, math.inf)
    for bike in expected:
        free_since = bike["free_state_start"].replace(tzinfo=UTC)
        bike["free_state_start"] = format_datetime(free_since, usegmt=True)
    actual = []
    for row in collect_rows(searches.free_bikes_json(spark, data.path)):
        record = json.loads(row["json_text"])
        assert list(record) == sorted(record)
        assert record["free_state_start"] == row["free_state_text"]
        position = {name: float(np.float32(record[name])) for name in ("lat", "lon")}
        actual.append(record | position | {"system_id": row["system_id"]})
    assert_same_rows(actual, expected)


def test_groups_repeated_searches_into_sessions(spark, data):
    requests = {row["request_id"]: row for row in data.rows(BIKE_SEARCHES)}.values()
    sessions = []
    for request_group in by_hand.group_rows(requests, *SEARCH_PARAMETERS).values():
        previous_time = datetime.min
        for request in sorted(
            request_group, key=lambda request: request["requested_at"]
        ):
            if request["requested_at"] - previous_time > timedelta(seconds=30):
                sessions.append([])
            sessions[-1].append(request)
            previous_time = request["requested_at"]
    expected = [
        {
            "first_request_id": min(request["request_id"] for request in session),
            **{name: session[0][name] for name in SEARCH_PARAMETERS},
            "session_start": session[0]["requested_at"],
            "session_end": session[-1]["requested_at"],
            "request_count": len(session),
        }
        for session in sessions
    ]
    assert_same_rows(streams.stream_search_sessions(spark, data.path), expected)
