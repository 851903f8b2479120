"""Builders for synthetic input rows. Each provides defaults, so tests override only the relevant fields."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stormledger.schemas import INPUT_TABLES, MEASURES

START = datetime(2025, 3, 8)
START_MILLIS = 1_741_392_000_000
CALM_WEATHER = dict(zip(MEASURES, (15.0, 10.0, 0.0, 14.0, 50.0, 1005.0)))

_SCALAR_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NESTED_TYPES = {
    "geometry": pa.struct({"x": pa.float64(), "y": pa.float64()}),
    "hourly": pa.struct(
        {
            "local_time": pa.list_(pa.string()),
            **dict.fromkeys(MEASURES, pa.list_(pa.float64())),
        }
    ),
    "boundary": pa.list_(
        pa.struct({"longitude": pa.float64(), "latitude": pa.float64()})
    ),
}


def at(hours: float = 0, minutes: float = 0, seconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def outage(objectid: int | None = 1, **changes) -> dict:
    """Build an ``outage_data`` row."""
    return {
        "objectid": objectid,
        "incident_id": "A",
        "utility_company": "Larkspur Light",
        "start_time": at(),
        "end_time": at(4),
        "cause": "Wind",
        "customers_affected": "10",
        "county": "NORTH",
        "status": "Active",
        "outage_type": "Not Planned",
        "latitude": 35.0,
        "longitude": -120.0,
    } | changes


def batch_row(objectid: int | None = 1, **changes) -> dict:
    """Build an ``outage_batch`` row that matches ``outage`` after staging."""
    return (
        outage(
            objectid, start_time=str(at()), end_time=str(at(4)), customers_affected=10
        )
        | changes
    )


def weather(incident_id: str | None = "A", **changes) -> dict:
    """Build a ``weather_data`` row."""
    return {
        "objectid": 1,
        "incident_id": incident_id,
        "start_time": at(),
        **CALM_WEATHER,
        "enriched_at": at(1),
    } | changes


def reading(reading_id: int, hour: int = 0, **changes) -> dict:
    """Build a ``weather_hourly`` row."""
    timestamps = {"observed_at": at(hour), "fetched_at": at(hour, 10)}
    return {
        "reading_id": reading_id,
        "latitude": 35.0,
        "longitude": -120.0,
        **timestamps,
        **CALM_WEATHER,
    } | changes


def feature(
    feature_id: int, poll_index: int = 0, objectid: int | None = 1, **changes
) -> dict:
    """Build an ``outage_features`` row for the given poll. Polls are 15 minutes apart."""
    return {
        "feature_id": feature_id,
        "polled_at": at(minutes=15 * poll_index),
        "landed_at": at(minutes=15 * poll_index + 1),
        "objectid": objectid,
        "incidentid": "A",
        "startdate": START_MILLIS,
        "impactedcustomers": "10",
        "county": "NORTH",
        "outagestatus": "Active",
        "outagetype": "Not Planned",
    } | changes


def feed_feature(objectid: int | None = 1, **attributes) -> dict:
    """Build one feature for a feed's JSON response body."""
    required = {
        "StartDate": START_MILLIS,
        "EstimatedRestoreDate": None,
        "ImpactedCustomers": 10,
    }
    return {"attributes": {"OBJECTID": objectid, **required, **attributes}}


def response(
    response_id: int, body: str | list | None, poll_index: int = 0, **changes
) -> dict:
    """Build an ``outage_responses`` row. A list of features is wrapped in a JSON body."""
    return {
        "response_id": response_id,
        "feed_id": 1,
        "polled_at": at(minutes=15 * poll_index),
        "landed_at": at(minutes=15 * poll_index + 1),
        "http_status": 200,
        "body": json.dumps({"features": body}) if isinstance(body, list) else body,
    } | changes


def zone(zone_id: int, *vertices: tuple, **changes) -> dict:
    """Build a ``postal_zones`` row whose boundary is a closed ring of (longitude, latitude) vertices."""
    ring = [
        {"longitude": longitude, "latitude": latitude}
        for longitude, latitude in (*vertices, *vertices[:1])
    ]
    return {
        "zone_id": zone_id,
        "county": "NORTH",
        "customers_served": 1000,
        "boundary": ring or None,
    } | changes


def write_input_tables(input_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        arrow_types = {
            column: _SCALAR_TYPES.get(dtype) or _NESTED_TYPES[column]
            for column, dtype in INPUT_TABLES[name].items()
        }
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        file_path = table_dir / f"{file_index:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(arrow_types)), file_path)
        # Streaming file sources process files in modification time order.
        os.utime(file_path, (START_MILLIS // 1000 + file_index,) * 2)
    return str(input_dir)
