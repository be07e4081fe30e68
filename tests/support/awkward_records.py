"""Generate seeded edge-case price lists and archives. All malformed data is synthetic."""

import json
from random import Random

from spokewise.model import ARCHIVE_STRETCHES
from tests.support.tables import at_minute, listing, to_epoch_seconds


def make_archive_interval(
    bike_id: str, start_minute: float, end_minute: float, count: int, **overrides
) -> dict:
    """Build an archive row for the interval between two minute offsets."""
    interval = {
        "first_seen": at_minute(start_minute),
        "last_seen": at_minute(end_minute),
        "snapshot_count": count,
    }
    row = listing(end_minute, bike_id, **interval, **overrides)
    return {column: row[column] for column in ARCHIVE_STRETCHES.columns}


def make_price_poll(
    poll_id: int, published_minute: float, plans, path: str = "data.plans", **overrides
) -> dict:
    """Build a poll row for a price list published at `published_minute`."""
    for field in reversed(path.split(".")):
        plans = {field: plans}
    payload = json.dumps(
        {
            "last_updated": to_epoch_seconds(at_minute(published_minute)),
            "ttl": 60,
            **plans,
        }
    )
    metadata = {
        "poll_id": poll_id,
        "system_id": "s",
        "list_path": path,
        "fetched_at": at_minute(poll_id),
    }
    return metadata | {"payload": payload} | overrides


def generate_price_and_archive_tables(
    seed: int, trips: list[dict]
) -> dict[str, list[dict]]:
    """Generate price polls for the systems and plans in `trips`, plus the archive tables."""
    random = Random(seed)
    system_ids, plan_ids = (
        sorted({trip[key] for trip in trips})
        for key in ("system_id", "pricing_plan_id")
    )
    polls = [
        _generate_price_poll(random, poll_id, system_ids, plan_ids)
        for poll_id in range(25 * len(system_ids))
    ]
    intervals = [
        make_archive_interval(
            bike_id,
            start,
            start + random.choice([-5, 0, 25, 90]),
            3,
            system_id=system_id,
            lat=start,
        )
        for system_id in ("s", "S", "no times")
        for bike_id in ("A", "A ")
        for start in random.sample(range(0, 200, 5), 5)
    ]
    snapshot_times = [
        {"system_id": system_id, "system_update_time": at_minute(minutes)}
        for system_id in ("s", "S")
        for minutes in random.choices(range(0, 250, 10), k=30)
    ]
    return {
        "plan_polls": polls,
        "archive_stretches": intervals + intervals[:4],
        "archive_times": snapshot_times,
    }


def _generate_price_poll(
    random: Random, poll_id: int, system_ids: list[str], plan_ids: list[str]
) -> dict:
    per_minute_segments = [
        {"start": 0, "interval": 1, "rate": "0.10", "end": 30},
        {"start": " 30", "interval": 15, "rate": 1e-05, "end": None, "note": "[x"},
    ]
    plans = [
        {
            "plan_id": plan_id,
            "currency": random.choice(["EUR"] * 5 + ["{X"]),
            "price": random.choice([1, "1.0", 1.0, 2.5]),
            "per_min_pricing": random.choice(
                [per_minute_segments] * 4 + [per_minute_segments[::-1]]
            ),
            "per_km_pricing": random.choice(
                [None, [], [{"start": 1, "interval": 0, "rate": -1}]]
            ),
        }
        for plan_id in random.sample([*plan_ids, 1.5], len(plan_ids))
    ]
    invalid_plan_overrides = [
        {"price": "free"},
        {"currency": None},
        {"currency": ["EUR"]},
        {"plan_id": plans[-1]["plan_id"]},
        {"per_km_pricing": "[]"},
        {"per_km_pricing": [None]},
        {"per_km_pricing": [{"start": -1, "interval": 1, "rate": 1}]},
        {"per_km_pricing": [{"start": 0, "interval": 1, "rate": 1, "end": 2.0}]},
    ]
    plans[0] |= random.choice(invalid_plan_overrides + [{}] * 24)
    path = random.choice(["data.plans", "plans", "a.B.c"])
    published_minute = -20_000 + 22_000 * (poll_id - random.choice([0, 0, 9])) / (
        25 * len(system_ids)
    )
    payload_plans = random.choice([plans] * 20 + [[], [*plans, 7], {}])
    poll = make_price_poll(
        poll_id,
        published_minute // 600 * 600,
        payload_plans,
        path,
        system_id=random.choice(system_ids),
    )
    poll["fetched_at"] = at_minute(24 * 60 * poll_id // (25 * len(system_ids)))
    invalid_poll_overrides = [
        {"payload": None},
        {"payload": poll["payload"][:-1]},
        {"list_path": path.upper()},
    ]
    return poll | random.choice(invalid_poll_overrides + [{}] * 24)
