"""Tests for restoring rows from archive intervals and validating them in bounded-size tasks."""

import random
import re

import pytest

from spokewise.model import ARCHIVE_STRETCHES, ARCHIVE_TIMES, BIKE_KEY, STAGING
from spokewise.operators import archive, skew
from spokewise.operators.integrity import find_constraint_violations
from tests.support.awkward_records import make_archive_interval
from tests.support.compare import assert_same_rows
from tests.support.tables import at_minute, make_df, listing


def restore_rows(spark, intervals, minutes):
    times = [
        {"system_id": "s", "system_update_time": at_minute(minute)}
        for minute in minutes
    ]
    return archive.restored_rows(
        make_df(spark, ARCHIVE_STRETCHES, intervals),
        make_df(spark, ARCHIVE_TIMES, times),
    )


def test_restored_rows_are_never_sorted_joined_or_shuffled(
    spark, without_broadcasts, capsys
):
    restore_rows(spark, [make_archive_interval("A", 0, 20, 3)], [0, 10, 20]).explain()
    plan_after_explode, _ = capsys.readouterr().out.split("Generate", maxsplit=1)
    assert not re.search("Exchange|Sort|Join|Window", plan_after_explode)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_restore_uses_latest_interval_when_long_intervals_overlap(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng, minutes = random.Random(1), range(0, 400, 2)
    spans = [
        ("edges", -5, 500),
        ("edges", 126, 126),
        ("edges", 128, 254),
        ("edges", 254, 256),
    ]
    for bike in "ABCDE":
        starts = rng.sample(range(-20, 420), 6)
        spans += [
            (bike, start, start + rng.choice([-3, 0, 1, 9, 127, 300]))
            for start in starts
        ]
    intervals = [
        make_archive_interval(*span, 1, current_range_meters=span[1]) for span in spans
    ]
    expected = {
        (bike, minute): listing(minute, bike, current_range_meters=start)
        | ({} if minute == end else {"last_reported": None})
        for bike, start, end in sorted(spans)
        for minute in minutes
        if start <= minute <= end
    }
    actual = restore_rows(spark, intervals + intervals[::3], [*minutes, *minutes[::7]])
    assert_same_rows(actual, list(expected.values()))


@pytest.mark.parametrize("deal_by", [(), BIKE_KEY])
def test_constraint_check_repartitions_before_aggregating(
    spark, monkeypatch, capsys, deal_by
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rows = [listing(minute, bike) for minute in range(50) for bike in "ABCD"]
    rows += [listing(7, "A"), listing(60, "B", lat=None)]
    violations = find_constraint_violations(
        make_df(spark, STAGING, rows), STAGING, deal_by
    )
    violations.explain()
    _, exchange_plan = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert f", {max(21, spark.sparkContext.defaultParallelism)})" in exchange_plan
    assert "Aggregate" not in exchange_plan
    assert sorted(violations.collect()) == [
        (at_minute(7), "s", "A", 2, False),
        (at_minute(60), "s", "B", 1, True),
    ]
