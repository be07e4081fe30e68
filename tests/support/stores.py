"""Helpers for building store inputs and inspecting stored tables."""

import json

from spokewise.model import BIKES
from spokewise.workflows import state
from tests.support.compare import assert_same_rows
from tests.support.tables import make_feed_document, make_poll


def make_poll_from_rows(poll_id, *rows, **overrides):
    return make_poll(poll_id, json.dumps(make_feed_document(list(rows))), **overrides)


def assert_state(store, bikes, trips):
    assert_same_rows(store.current().read(BIKES), bikes)
    assert_same_rows(state.read_trips(store.current()), trips)


def read_stored_table(store, table_name):
    partitions = store.current().tables[table_name].values()
    return store.spark.read.parquet(
        *(folder for partition in partitions for folder in partition)
    )
