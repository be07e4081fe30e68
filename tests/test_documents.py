"""Tests for validating and flattening feed documents. The malformed payloads are synthetic."""

import json
from random import Random

from spokewise.model import FEED_POLLS, WATCHER_CONFIGS
from spokewise.operators.documents import (
    validate_configured_polls,
    validate_polls,
    flatten_documents,
)
from tests.support import by_hand
from tests.support.awkward import config
from tests.support.compare import assert_same_rows
from tests.support.tables import make_feed_document, make_df, listing, make_poll

VALID_PAYLOAD = json.dumps(make_feed_document([listing(0, "A"), listing(0, "B")]))


def replace_first_in_payload(old, new):
    assert old in VALID_PAYLOAD
    return VALID_PAYLOAD.replace(old, new, 1)


def make_polls_df(spark, payloads):
    return make_df(
        spark,
        FEED_POLLS,
        [make_poll(poll_id, payload) for poll_id, payload in enumerate(payloads)],
    )


def collect_verdicts(validation_result):
    return [row.verdict for row in validation_result.polls.orderBy("poll_id").collect()]


def test_each_error_type_gets_expected_verdict(spark):
    rental_uris_json = json.dumps(
        json.loads(VALID_PAYLOAD)["data"]["bikes"][0]["rental_uris"]
    )
    cases = {
        "valid": [
            f"\n {VALID_PAYLOAD}\t\n",
            replace_first_in_payload(
                '"ttl": 600', '"ttl": " 600 ", "version": [1, {"bikes": 2}]'
            ),
            replace_first_in_payload('"bike_id": "A"', '"bike\\u005fid": 17'),
            replace_first_in_payload(
                '"bike_id": "A"', '"bike_id": "{\\"looks\\": [\\"nested\\"]}"'
            ),
            replace_first_in_payload('"station_id": null, ', ""),
        ],
        "unreadable": [
            *(None, "", "null", "17", '"text"', "<html></html>"),
            *(
                VALID_PAYLOAD[:-1],
                VALID_PAYLOAD[:70],
                f"{VALID_PAYLOAD}}}",
                f"{VALID_PAYLOAD}]",
                f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
                f"[{VALID_PAYLOAD}]",
            ),
            replace_first_in_payload("48.75", "NaN"),
            replace_first_in_payload("48.75", "048.75"),
            replace_first_in_payload('"bikes"', '\0"bikes"'),
        ],
        "bad_envelope": [
            '{"error": "try later"}',
            replace_first_in_payload("1748822400", "1748822400000"),
            replace_first_in_payload('"ttl": 600', '"ttl": 600.0'),
            replace_first_in_payload('"ttl"', '"TTL"'),
            replace_first_in_payload('"bikes": [', '"bikes": [7, '),
            replace_first_in_payload('"bikes": [', '"bikes": ["{}", '),
            json.dumps(
                json.loads(VALID_PAYLOAD)
                | {"data": json.dumps(json.loads(VALID_PAYLOAD)["data"])}
            ),
        ],
        "empty": [json.dumps(json.loads(VALID_PAYLOAD) | {"data": {"bikes": []}})],
        "unknown_field": [
            replace_first_in_payload('"lat"', '"Lat"'),
            replace_first_in_payload('"lat"', '"colour": null, "lat"'),
            replace_first_in_payload('"ios"', '"web": "", "ios"'),
        ],
        "missing_value": [
            replace_first_in_payload("48.75", "null"),
            replace_first_in_payload(rental_uris_json, json.dumps(rental_uris_json)),
        ],
        "bad_value": [
            replace_first_in_payload("20000", "20000.0"),
            replace_first_in_payload("48.75", "1e39"),
            replace_first_in_payload('"bike_id": "A"', '"bike_id": ["A"]'),
            replace_first_in_payload('"station_id": null', '"station_id": {}'),
        ],
        "duplicate_bike": [
            replace_first_in_payload('"bike_id": "A"', '"bike_id": "\\u0042"')
        ],
    }
    expected = {
        payload: verdict for verdict, payloads in cases.items() for payload in payloads
    }
    assert (
        dict(
            zip(
                expected,
                collect_verdicts(validate_polls(make_polls_df(spark, expected))),
            )
        )
        == expected
    )


def test_fuzzed_payload_verdicts_match_strict_parser(spark):
    rng, payloads = Random(1), []
    for _ in range(3000):
        offset = rng.randrange(len(VALID_PAYLOAD))
        token = rng.choice(["", "null", *'"{}[],:\\~ 0\t\0'])
        payloads.append(
            VALID_PAYLOAD[:offset]
            + token
            + VALID_PAYLOAD[offset + rng.choice((0, 1, 9, len(VALID_PAYLOAD))) :]
        )
    actual = collect_verdicts(validate_polls(make_polls_df(spark, payloads)))
    assert dict(zip(payloads, actual)) == {
        payload: by_hand.verdict(payload) for payload in payloads
    }


def test_flattening_preserves_strings_exactly(spark):
    strings = [
        "",
        " ",
        "~",
        "~~{",
        "[",
        '"{',
        '\\"[',
        "\\",
        'a,"b"\n',
        "é́\U0001f6b2",
        ":",
        '":"',
    ]
    rows = [
        listing(0, value, station_id=value, rental_uri_ios=value * 2500)
        for value in strings
    ]
    plain_payload = json.dumps(make_feed_document(rows), ensure_ascii=False)
    escaped_payload = (
        json.dumps(make_feed_document(rows), indent=2)
        .replace('"[', '"\\u005B')
        .replace("~", "\\u007e")
    )
    flattened_df = flatten_documents(
        make_polls_df(spark, [plain_payload, escaped_payload])
    )
    assert_same_rows(flattened_df.drop("poll_id", "bike_index"), rows * 2)


def test_flattening_preserves_literal_text_of_numeric_ids(spark):
    rng = Random(1)
    literals = [
        "1.50",
        "-0",
        "-0.0",
        "1e3",
        "1E400",
        "0.0001",
        "12345678.5",
        "0.123456789012345678",
    ]
    literals += [
        f"{rng.uniform(-1, 1) * 10 ** (n % 9):.{n % 16}f}" for n in range(2000)
    ]
    payloads = [
        replace_first_in_payload('"bike_id": "A"', f'"bike_id" :{literal} ')
        for literal in literals
    ]
    first_bikes_df = (
        flatten_documents(make_polls_df(spark, payloads))
        .filter("bike_index = 0")
        .orderBy("poll_id")
    )
    assert [row.bike_id for row in first_bikes_df.collect()] == literals


def test_validation_applies_watcher_config(spark):
    nested_payload = replace_first_in_payload(
        '"lat": 48.75', '"a": {"b": {"c": 48.75, "d": {"e": {}}}}'
    )
    cases = [
        ("valid", VALID_PAYLOAD, config("plain")),
        ("valid", nested_payload, config("deep", {"a.b.c": "lat"})),
        (
            "valid",
            replace_first_in_payload('"lat"', '"~y"'),
            config("tilde", {"~y": "lat"}),
        ),
        ("unknown_field", nested_payload, config("shallow")),
        (
            "unknown_field",
            nested_payload.replace("{}", "1"),
            config("too deep", {"a.b.c": "lat"}),
        ),
        ("repeated_field", VALID_PAYLOAD, config("twice", {"lon": "lat"})),
        (
            "bad_configuration",
            VALID_PAYLOAD,
            config("no times", timestamp_conversion=[]),
        ),
    ]
    cases[1][2]["name_mapping"].append(
        {"source_field": "a.b.c", "target_column": "lon"}
    )
    polls = [
        make_poll(poll_id, payload, config_name=watcher_config["config_name"])
        for poll_id, (_, payload, watcher_config) in enumerate(cases)
    ]
    validation_result = validate_configured_polls(
        make_df(
            spark,
            FEED_POLLS,
            [*polls, make_poll(99, VALID_PAYLOAD, config_name="unknown")],
        ),
        make_df(
            spark, WATCHER_CONFIGS, [watcher_config for _, _, watcher_config in cases]
        ),
        depth=2,
    )
    assert collect_verdicts(validation_result) == [verdict for verdict, _, _ in cases]
