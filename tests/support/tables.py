"""Test data folders and row factories with valid default values."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spokewise import model

MIDNIGHT = datetime(2025, 6, 2)

INPUT_TABLES = (
    model.STAGING,
    model.BIKES,
    model.TRIPS,
    model.FEED_POLLS,
    model.WATCHER_CONFIGS,
    model.LOAD_ROWS,
    model.BIKE_SEARCHES,
    model.STATS_REQUESTS,
    model.ARCHIVE_STRETCHES,
    model.ARCHIVE_TIMES,
    model.PLAN_POLLS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "float": pa.float32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    model.WATCHER_CONFIGS.types["name_mapping"]: pa.list_(
        pa.struct({"source_field": pa.string(), "target_column": pa.string()})
    ),
}


class DataFolder:
    """A folder of Parquet input tables that can be read without Spark."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def create(cls, folder: Path, **rows_by_table: list[dict]) -> "DataFolder":
        """Write all input tables, leaving unspecified tables empty."""
        folder.mkdir(exist_ok=True)
        for table in INPUT_TABLES:
            write_parquet(
                folder / f"{table.name}.parquet",
                table,
                rows_by_table.get(table.name, []),
            )
        return cls(folder)

    def rows(self, table: model.Table) -> list[dict]:
        return pq.read_table(f"{self.path}/{table.name}.parquet").to_pylist()

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in INPUT_TABLES:
                connection.read_parquet(
                    f"{self.path}/{table.name}.parquet"
                ).create_view(table.name)
            return connection.sql(sql).to_arrow_table()


def to_arrow_table(table: model.Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_parquet(path: Path, table: model.Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def make_df(spark, table: model.Table, rows: list[dict]):
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` after MIDNIGHT, the time of the stored state."""
    return MIDNIGHT + timedelta(minutes=minutes)


def listing(minutes: float, bike_id: str, **values) -> dict:
    """Build a staging row whose `last_reported` defaults to the snapshot time."""
    return {
        "system_update_time": at_minute(minutes),
        "system_id": "s",
        "bike_id": bike_id,
        "lat": 48.75,
        "lon": 2.25,
        "is_reserved": False,
        "is_disabled": False,
        "vehicle_type_id": "ebike",
        "last_reported": at_minute(minutes),
        "current_range_meters": 20_000,
        "station_id": None,
        "pricing_plan_id": "standard",
        "rental_uri_android": "https://bikes.example/a",
        "rental_uri_ios": "https://bikes.example/i",
    } | values


def make_bike(bike_id: str, **values) -> dict:
    """Build a row for a stored bike that, by default, has been free for ten minutes."""
    row = listing(-10, bike_id, is_free=True, free_state_start=at_minute(-10)) | values
    return {column: row[column] for column in model.BIKES.columns}


def make_trip(bike_id: str, start: float, end: float | None, **values) -> dict:
    """Build a trip row from minute offsets. The trip is open if `end` is None."""
    return {
        "system_id": "s",
        "bike_id": bike_id,
        "start_time": at_minute(start),
        "end_time": None if end is None else at_minute(end),
        "start_lat": 48.75,
        "start_lon": 2.25,
        "end_lat": None if end is None else 48.765625,
        "end_lon": None if end is None else 2.25,
        "pricing_plan_id": "standard",
    } | values


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_feed_document(rows: list[dict], ttl: int = 600) -> dict:
    """Build a feed document from the staging rows of a single snapshot."""
    bikes = []
    for row in rows:
        fields = dict(row, last_reported=to_epoch_seconds(row["last_reported"]))
        del fields["system_update_time"]
        rental_uris = {
            "android": fields.pop("rental_uri_android"),
            "ios": fields.pop("rental_uri_ios"),
        }
        bikes.append(fields | {"rental_uris": rental_uris})
    last_updated = to_epoch_seconds(rows[0]["system_update_time"])
    return {"last_updated": last_updated, "ttl": ttl, "data": {"bikes": bikes}}


def make_poll(poll_id: int, payload: str | None, **values) -> dict:
    return {
        "poll_id": poll_id,
        "feed_id": 1,
        "config_name": "standard",
        "fetched_at": at_minute(poll_id),
        "payload": payload,
    } | values


def make_load_row(load_id: int, row: dict, **overrides) -> dict:
    """Build a raw load row by serializing a staging row's non-null values to strings."""
    serialized = {
        column: (
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
        )
        for column, value in row.items()
        if value is not None
    }
    return (
        {"load_id": load_id, "received_at": at_minute(load_id)} | serialized | overrides
    )
