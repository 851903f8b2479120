"""Input table schemas. All timestamps are UTC, stored without a time zone."""

from collections.abc import Mapping

MEASURES = (
    "temperature_c",
    "windspeed_kph",
    "precip_mm",
    "apparent_temp_c",
    "humidity_pct",
    "pressure_hpa",
)

_MEASURE_COLUMNS = dict.fromkeys(MEASURES, "double")
_MEASURE_LISTS = ", ".join(f"{measure}: array<double>" for measure in MEASURES)
_LOCATION_COLUMNS = {"latitude": "double", "longitude": "double"}

OUTAGE_COLUMNS = {
    "objectid": "bigint",
    "incident_id": "string",
    "utility_company": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "cause": "string",
    "customers_affected": "string",
    "county": "string",
    "status": "string",
    "outage_type": "string",
    **_LOCATION_COLUMNS,
}

# Lineage column: the feed feature that last wrote a stored outage. Within a source, greater values are newer.
ORIGIN = "origin"
ORIGIN_TYPE = "struct<source: string, as_of: timestamp_ntz, file: string, delivery_id: bigint, position: int>"

# Feature attributes, named exactly as in the outage feeds.
FEED_ATTRIBUTES = {
    "OBJECTID": "bigint",
    "IncidentId": "string",
    "UtilityCompany": "string",
    "StartDate": "bigint",
    "EstimatedRestoreDate": "bigint",
    "Cause": "string",
    "ImpactedCustomers": "string",
    "County": "string",
    "OutageStatus": "string",
    "OutageType": "string",
    "x": "double",
    "y": "double",
}

# A batch of features cannot be loaded without these attributes.
REQUIRED_ATTRIBUTES = ("StartDate", "EstimatedRestoreDate", "ImpactedCustomers")

INPUT_TABLES = {
    "outage_responses": {
        "response_id": "bigint",
        "feed_id": "bigint",
        "polled_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "outage_features": {
        "feature_id": "bigint",
        "polled_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        **{attribute.lower(): dtype for attribute, dtype in FEED_ATTRIBUTES.items()},
        "geometry": "struct<x: double, y: double>",
    },
    "outage_batch": {
        **OUTAGE_COLUMNS,
        "start_time": "string",
        "end_time": "string",
        "customers_affected": "bigint",
    },
    "outage_data": OUTAGE_COLUMNS,
    "weather_data": {
        "objectid": "bigint",
        "incident_id": "string",
        "start_time": "timestamp_ntz",
        **_LOCATION_COLUMNS,
        **_MEASURE_COLUMNS,
        "weather_source": "string",
        "enriched_at": "timestamp_ntz",
    },
    "weather_hourly": {
        "reading_id": "bigint",
        **_LOCATION_COLUMNS,
        "observed_at": "timestamp_ntz",
        **_MEASURE_COLUMNS,
        "fetched_at": "timestamp_ntz",
    },
    "weather_outlooks": {
        "outlook_id": "bigint",
        **_LOCATION_COLUMNS,
        "issued_at": "timestamp_ntz",
        "utc_offset_seconds": "int",
        "hourly": f"struct<local_time: array<string>, {_MEASURE_LISTS}>",
    },
    "postal_zones": {
        "zone_id": "bigint",
        "county": "string",
        "customers_served": "bigint",
        "boundary": "array<struct<longitude: double, latitude: double>>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
