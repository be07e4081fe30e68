"""End-to-end CLI tests, from feed ingestion to query results."""

import json
import os

import pytest

from spokewise.cli import main
from spokewise.model import FEED_POLLS
from spokewise.plans.catalog import JOBS
from spokewise.sources.configs import read_config_files
from spokewise.sources.landing import land_polls, read_poll_records
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    DataFolder,
    make_bike,
    make_feed_document,
    make_df,
    listing,
)

CONFIG = {
    "feed_uri": "https://bikes.example/free_bike_status.json",
    "name_mapping": {
        "last_updated": "system_update_time",
        "id": "bike_id",
        "rental_uris.android": "rental_uri_android",
        "rental_uris.ios": "rental_uri_ios",
    },
    "timestamp_conversion": ["system_update_time", "last_reported"],
    "table": "current_free_bikes",
    "sql_function": "aggregate_free_bikes",
}


@pytest.fixture
def answer(spark, tmp_path_factory):
    def run_cli(*args):
        output_dir = str(tmp_path_factory.mktemp("answer") / "rows")
        main([*map(str, args), "--save", output_dir])
        return spark.read.parquet(output_dir)

    return run_cli


def test_watch_ingests_raw_documents_into_queryable_store(spark, tmp_path, answer):
    config_file = tmp_path / "my town.json"
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    config_file.write_text(json.dumps(CONFIG, indent=2))
    feed_dir = landing_dir / "my town" / "main feed"
    feed_dir.mkdir(parents=True)
    snapshots = (
        [listing(0, "A"), listing(0, "B")],
        [listing(10, "B")],
        [listing(20, "A", lat=48.875), listing(20, "B")],
    )
    for index, rows in enumerate(snapshots):
        document_file = feed_dir / f"{9 - index}.json"
        document_file.write_text(
            json.dumps(make_feed_document(rows), indent=1).replace('"bike_id"', '"id"')
        )
        os.utime(document_file, (1_748_822_400 + index,) * 2)
    path_args = map(str, (landing_dir, store_dir, tmp_path / "restart"))
    main(["watch", *path_args, "--layout", "documents", "--configs", str(config_file)])

    now_args = ("--now", "2025-06-02T01:00")
    nearby_df = answer(
        "near",
        store_dir,
        *now_args,
        "--lat",
        48.87,
        "--lon",
        2.25,
        "--max-distance",
        1000,
    )
    assert [row.bike_id for row in nearby_df.collect()] == ["A"]
    stats = answer("stats", store_dir, *now_args, "--bike-id", "A").collect()
    assert [row.total_time for row in stats] == ["0:20:00"] * 2
    assert stats[0].total_distance == pytest.approx(13.899, abs=1e-3)
    miles_expr = (
        "calculate_distance(start_lat, start_lon, end_lat, end_lon, 'M') AS miles"
    )
    miles_df = answer(
        "sql", store_dir, f"SELECT {miles_expr} FROM trips WHERE bike_id = ?", "A"
    )
    assert miles_df.first().miles == pytest.approx(0.125 * 60 * 1.1515)
    (purged_staging,) = answer("unused", store_dir).collect()
    assert spark.read.parquet(purged_staging.folder).count() == sum(map(len, snapshots))


def test_job_accepts_parameters_as_cli_options(tmp_path, answer):
    data = DataFolder.create(
        tmp_path, bikes=[make_bike("north"), make_bike("south", lat=-30.0)]
    )
    nearby_df = answer(
        "run", "free_bikes_near", data.path, "--lat", -30, "--now", "2025-06-02T12:00"
    )
    assert [row.bike_id for row in nearby_df.collect()] == ["south"]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_querying_uninitialized_store_fails(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been committed"):
        main(["near", str(tmp_path)])


def test_incomplete_config_error_includes_file_name(spark, tmp_path):
    (tmp_path / "town.json").write_text(json.dumps(CONFIG | {"table": None}))
    with pytest.raises(Exception, match="town.json has no 'table'"):
        read_config_files(spark, str(tmp_path)).collect()


def test_polls_round_trip_through_landing_zone(spark, awkward, tmp_path):
    polls = awkward.rows(FEED_POLLS)
    land_polls(make_df(spark, FEED_POLLS, polls), str(tmp_path))
    assert_same_rows(read_poll_records(spark, str(tmp_path)), polls)
