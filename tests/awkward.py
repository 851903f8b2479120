"""Small synthetic input tables, deliberately filled with edge cases and malformed data.

Values are sampled from short lists, so ties, duplicates and nulls occur in every combination. The data is
skewed towards one county, one outage and one grid point. Locations include a pole and the antimeridian, and
the timestamps span a daylight-saving gap in the test session's time zone.
"""

import json
import math
import random

from stormledger.schemas import MEASURES
from tests import rows
from tests.rows import at

HOURS = 75

_COUNTIES = ["NORTH"] * 6 + [
    "north",
    " North ",
    "PEÑA",
    "peña",
    "Unknown",
    "",
    None,
    *"BCDEFG",
    "～",
    "\U0001f329",
]
_TYPES = ["Not Planned"] * 8 + ["Planned", "planned", "Planned ", "", None]
_UTILITIES = ["Larkspur Light", "Tern Power", "Unknown", None]
_STATUSES = ["Active", "Active", "Restored", None]
_CAUSES = ["Wind", "wind ", "Ice", "Unknown", "", None, 'said "no"\nand left']
_INCIDENTS = (
    [f"I{index}" for index in range(90)]
    + ["HOT"] * 25
    + ["hot", "HOT ", "", "", None, None, None]
)
_COUNTS = [
    "10",
    "10",
    "250",
    "12.7",
    " 45 ",
    "-3.9",
    "1e3",
    "+7",
    ".5",
    "1,204",
    "12d",
    "n/a",
    "",
    "1e30",
    "7\n",
    None,
]
_MILLIS = [
    rows.START_MILLIS + 999,
    rows.START_MILLIS + 95_400_000,
    rows.START_MILLIS + 99_000_500,
    -1,
    0,
    None,
]
_METRES = [-13_358_338.9, -13_358_338.9, 4_163_881.1, 4_163_881.1, 0.0, None, math.nan]
_LEVELS = {
    "temperature_c": [-0.1, 0.0, 12.5, 15.0, 17.25, 30.0, 30.1],
    "windspeed_kph": [-1.0, 0.0, 5.0, 10.0, 12.0, 35.0, 35.5],
    "precip_mm": [-0.1, 0.0, 0.0, -0.0, 0.25, 0.5, 0.6],
    "apparent_temp_c": [-7.5, 14.0, 33.0],
    "humidity_pct": [29.0, 30.0, 45.0, 50.0, 60.0, 70.0, 100.0, 104.0],
    "pressure_hpa": [999.9, 1000.0, 1002.5, 1005.0, 1007.0, 1010.0, 1010.1],
}
_GRID_POINTS = [
    (35.0, -120.0),
    (35.25, -120.0),
    (35.5, -120.0),
    (35.0, -119.75),
    (35.25, -119.75),
]
_GRID_POINTS += [(0.0, 0.0), (-17.0, 180.0), (-17.0, -179.75), (89.75, 10.0)]
_OUTAGE_LOCATIONS = [(35.0, -120.0)] * 6 + [
    (35.002, -120.003),
    (35.125, -119.875),
    (35.06, -119.94),
    (35.3, -119.8),
]
_OUTAGE_LOCATIONS += [
    (35.6, -120.2),
    (0.0, 0.0),
    (-0.125, -0.125),
    (-17.0, 179.999),
    (-17.0, -179.999),
    (89.999, -170.0),
]
_OUTAGE_LOCATIONS += [
    (90.0, 180.0),
    (90.1, -170.0),
    (35.0, 240.0),
    (None, -120.0),
    (math.nan, math.nan),
    (math.inf, 1.0),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "outage_data": [_random_outage(rng) for _ in range(260)],
        "outage_batch": [_random_batch_row(rng) for _ in range(70)],
        "weather_data": [_random_weather(rng) for _ in range(160)],
        "weather_hourly": [
            _random_reading(rng, reading_id) for reading_id in range(1100)
        ],
        "weather_outlooks": [
            _random_outlook(rng, outlook_id) for outlook_id in range(40)
        ],
        "outage_features": [
            _random_feature(rng, feature_id) for feature_id in range(500)
        ],
        "outage_responses": [
            _random_response(rng, response_id) for response_id in range(60)
        ],
    }
    tables_with_duplicates = {
        name: table + rng.choices(table, k=len(table) // 8)
        for name, table in tables.items()
    }
    return tables_with_duplicates | {"postal_zones": _edge_case_zones()}


def _random_measure(rng: random.Random, name: str) -> float | None:
    return rng.choice(
        [None, math.nan, math.inf] if rng.random() < 0.12 else _LEVELS[name]
    )


def _random_measures(rng: random.Random) -> dict:
    return {name: _random_measure(rng, name) for name in MEASURES}


def _random_objectid(rng: random.Random, cardinality: int) -> int | None:
    return rng.choices(
        [None, 7, rng.randrange(cardinality), (1 << 30) + rng.randrange(4)],
        [1, 3, 12, 1],
    )[0]


def _random_outage(rng: random.Random) -> dict:
    hour = rng.randrange(HOURS - 5)
    minute = rng.choice([0, 0, 30, 59])
    latitude, longitude = rng.choice(_OUTAGE_LOCATIONS)
    return rows.outage(
        _random_objectid(rng, 300),
        incident_id=rng.choice(_INCIDENTS),
        utility_company=rng.choice(_UTILITIES),
        start_time=rng.choices([at(hour, minute), at(-168), None], [30, 1, 1])[0],
        end_time=rng.choice(
            [
                None,
                *(
                    at(hour, minute + duration)
                    for duration in (-60, 0, 10, 30, 60, 200, 9000)
                ),
            ]
        ),
        cause=rng.choice(_CAUSES),
        customers_affected=rng.choice(
            ["0", "10", "10", "007", "999999999", "1000000000", "-3", "5\n", "٣"]
        ),
        county=rng.choice(_COUNTIES),
        status=rng.choice(_STATUSES),
        outage_type=rng.choice(_TYPES),
        latitude=latitude,
        longitude=longitude,
    )


def _random_batch_row(rng: random.Random) -> dict:
    timestamps = [str(at(26, 30)), str(at(3)), str(at(50))]
    timestamps += ["NaT", "2025-02-30 10:00:00", "2025-3-8 1:00:00", "2025-03-08", None]
    time_fields = {
        "start_time": rng.choice(timestamps),
        "end_time": rng.choice(timestamps),
    }
    return (
        _random_outage(rng)
        | time_fields
        | {"customers_affected": rng.choice([-3, 10, 12])}
    )


def _random_weather(rng: random.Random) -> dict:
    return rows.weather(
        rng.choice([*_INCIDENTS, "ORPHAN"]),
        objectid=_random_objectid(rng, 300),
        latitude=rng.choice([35.0, -0.0, 0.0, None, math.nan]),
        enriched_at=rng.choice([None, *(at(hour) for hour in range(0, HOURS + 48, 6))]),
        **_random_measures(rng),
    )


def _random_reading(rng: random.Random, reading_id: int) -> dict:
    latitude, longitude = rng.choice(_GRID_POINTS + _GRID_POINTS[:1] * 3)
    hour = rng.choice([hour for hour in range(HOURS) if not 40 <= hour < 43])
    fetched_at = at(hour, rng.choice([5, 10, 60, 61, 900]))
    return rows.reading(
        reading_id,
        hour,
        latitude=latitude,
        longitude=longitude,
        fetched_at=fetched_at,
        **_random_measures(rng),
    )


def _random_outlook(rng: random.Random, outlook_id: int) -> dict:
    latitude, longitude = rng.choice(_GRID_POINTS[:3])
    issue_hour = rng.choice([-2, 6, 24, 41])
    utc_offset = rng.choice([0, -28800, 19800])
    local_times = [
        at(issue_hour + lead, seconds=utc_offset).strftime("%Y-%m-%dT%H:%M")
        for lead in range(28)
    ]
    local_times = [
        rng.choices(
            [time, local_times[3], None, "n/a", "2025-03-08T10:17"], [20, 1, 1, 1, 1]
        )[0]
        for time in local_times
    ]
    measure_arrays = {
        name: [
            _random_measure(rng, name) for _ in range(rng.choice([0, 20, 28, 28, 30]))
        ]
        or None
        for name in MEASURES
    }
    return {
        "outlook_id": outlook_id,
        "latitude": latitude,
        "longitude": longitude,
        "issued_at": at(issue_hour),
        "utc_offset_seconds": utc_offset,
        "hourly": rng.choices(
            [{"local_time": local_times, **measure_arrays}, {"local_time": []}, None],
            [10, 1, 1],
        )[0],
    }


def _random_feature(rng: random.Random, feature_id: int) -> dict:
    poll = rng.choice([poll for poll in range(85, 125) if poll not in (90, 100, 101)])
    objectid = _random_objectid(rng, 25)
    return rows.feature(
        feature_id,
        poll,
        None if poll == 110 else objectid,
        landed_at=at(
            minutes=15 * poll + rng.choice([0, 1, 1, 1, 16, 45, 360, 361, 2000])
        ),
        incidentid=rng.choices([f"I{objectid}", rng.choice(_INCIDENTS)], [40, 1])[0],
        utilitycompany=rng.choice(_UTILITIES),
        startdate=rng.choice([*_MILLIS, 2**62]),
        estimatedrestoredate=rng.choices([_MILLIS[1], rng.choice(_MILLIS)], [2, 1])[0],
        cause=rng.choices(["Wind", rng.choice(_CAUSES)], [8, 1])[0],
        impactedcustomers=rng.choice(["10", rng.choice(_COUNTS)]),
        county=rng.choice(_COUNTIES),
        outagestatus=rng.choice(_STATUSES),
        outagetype=rng.choice(_TYPES),
        x=rng.choice(_METRES),
        y=rng.choice(_METRES),
        geometry=rng.choices(
            [{"x": rng.choice(_METRES), "y": rng.choice(_METRES)}, None], [5, 1]
        )[0],
    )


def _random_feed_feature(rng: random.Random, omitted_attribute: str | None) -> object:
    coordinates = ["NaN" if value != value else value for value in _METRES]
    attributes = {
        "OBJECTID": _random_objectid(rng, 400),
        "IncidentId": rng.choice([*_INCIDENTS, 12]),
        "UtilityCompany": rng.choice(_UTILITIES),
        "StartDate": rng.choice([*_MILLIS, "12"]),
        "EstimatedRestoreDate": rng.choice(_MILLIS),
        "Cause": rng.choice(_CAUSES),
        "ImpactedCustomers": rng.choice([*_COUNTS, 12, 12.7, -3.9]),
        "County": rng.choice(_COUNTIES),
        "OutageStatus": rng.choice(_STATUSES),
        "OutageType": rng.choice(_TYPES),
        "x": rng.choice(coordinates),
        "y": rng.choice(coordinates),
        "county": rng.choice([True, [1], {"County": "INNER"}, 2.5]),
    }
    attributes = {
        name: value
        for name, value in attributes.items()
        if name != omitted_attribute and rng.random() < 0.9
    }
    geometry = {"x": rng.choice(coordinates), "y": rng.choice(coordinates)}
    well_formed_features = [
        {"attributes": attributes, "geometry": geometry},
        {"attributes": attributes, "geometry": None},
    ]
    return rng.choices(
        [*well_formed_features, {"geometry": geometry}, {"attributes": 3}, None],
        [20, 4, 1, 1, 1],
    )[0]


def _random_response(rng: random.Random, response_id: int) -> dict:
    omitted_attribute = rng.choice([None, None, None, "County", "Cause", "StartDate"])
    features = [
        _random_feed_feature(rng, omitted_attribute) for _ in range(rng.randrange(7))
    ]
    valid_body = json.dumps(
        {"features": features},
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    invalid_bodies = [
        valid_body[:-9],
        valid_body + " x",
        f"[{valid_body}]",
        '{"error": null}',
        '{"features": {}}',
        "{}",
        "<html>",
        "",
        None,
    ]
    poll = rng.randrange(24)
    return rows.response(
        response_id,
        rng.choices([valid_body, rng.choice(invalid_bodies)], [3, 1])[0],
        feed_id=rng.choice([1, 1, 1, 2, 2, 3]),
        polled_at=at(minutes=15 * poll + rng.choice([0, 0, 7])),
        landed_at=at(minutes=15 * poll + rng.choice([15, 30, 300])),
        http_status=rng.choices([200, 503, None], [10, 1, 1])[0],
    )


def _edge_case_zones() -> list[dict]:
    square = [(-120.01, 34.99), (-119.99, 34.99), (-119.99, 35.01), (-120.01, 35.01)]
    large_polygon = [(-179.9995, -60.0), (60.0, -60.0), (60.0, 60.0), (-179.9995, 60.0)]
    concave_vertices = [
        (-120.3, 34.9),
        (-119.7, 34.9),
        (-119.7, 35.7),
        (-119.9, 35.7),
        (-119.9, 35.03),
        (-120.1, 35.03),
    ]
    return [
        rows.zone(1),
        rows.zone(2, (-120.1, 35.0)),
        rows.zone(3, *square[:3], (math.nan, 35.01)),
        rows.zone(4, *square[:3], (None, 35.01), county=None),
        rows.zone(5, *square, county="peña"),
        rows.zone(6, *square, customers_served=None),
        rows.zone(
            7,
            *reversed([*concave_vertices, (-120.1, 35.7), (-120.3, 35.7)]),
            county=None,
        ),
        rows.zone(8, *large_polygon, county="WIDE", customers_served=0),
    ]
