"""Compare poll ingestion jobs with a reference implementation that reads one document at a time."""

from statistics import mean

import pytest

from spokewise.model import BIKES, FEED_POLLS, TRIPS, WATCHER_CONFIGS
from spokewise.plans import streams
from tests.support import by_hand
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="session")
def polls(data):
    return data.rows(FEED_POLLS)


@pytest.fixture(scope="session")
def state(data, polls):
    return by_hand.merged(
        by_hand.snapshots_from_polls(polls), data.rows(BIKES), data.rows(TRIPS)
    )


@pytest.mark.parametrize("job", [streams.feed_watch_stream])
def test_trips_from_polls_match_reference(spark, data, state, job):
    assert_same_rows(job(spark, data.path), state[1])
