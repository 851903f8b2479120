"""Tests for outage feed ingestion and poll analysis."""

import math
from datetime import datetime

import pytest

from tests.comparing import assert_rows
from tests.rows import START_MILLIS, at, feature, feed_feature, outage, response


def poll_time(poll_index: int) -> datetime:
    return at(minutes=15 * poll_index)


# Poll 2 is missing. Outage 1 is absent from polls 1 and 4; outage 2 appears in polls 1 and 3.
POLLS = [
    feature(1, 0, impactedcustomers="5"),
    feature(2, 0, impactedcustomers="12.9", county=None),
    feature(
        3,
        1,
        objectid=2,
        impactedcustomers="-3",
        estimatedrestoredate=START_MILLIS + 1_800_999,
    ),
    feature(
        4,
        3,
        impactedcustomers="12",
        outagestatus=None,
        estimatedrestoredate=START_MILLIS + 3_600_000,
    ),
    feature(5, 3, objectid=2, impactedcustomers="n/a", estimatedrestoredate=0),
    feature(6, 4, objectid=None),
    feature(6, 4, objectid=None),
]


def test_feed_poll_gaps(run):
    feed_1_responses = [
        response(1, "junk", 1),
        response(2, None, 2, http_status=None),
        response(3, [], 4),
    ]
    feed_2_responses = [
        response(4, [], 0, feed_id=2),
        response(5, [], feed_id=2, polled_at=at(minutes=29), http_status=503),
    ]
    assert_rows(
        run(
            "feed_poll_gaps",
            outage_responses=feed_1_responses + feed_2_responses + feed_2_responses,
        ),
        [
            (1, poll_time(0), poll_time(0), 1, 0, False),
            (1, poll_time(2), poll_time(3), 2, 1, False),
            (2, poll_time(1), poll_time(4), 4, 1, True),
        ],
    )


def test_feed_schema_drift(run):
    duplicate = response(
        1,
        [
            {"attributes": {"Cause": "Ice", "cause": 1}},
            {"attributes": {"Cause": "5"}},
            {},
        ],
    )
    responses = [
        duplicate,
        duplicate,
        response(2, [{"attributes": {"Cause": "x", "x": None}}], 3),
        response(3, "{"),
    ]
    assert_rows(
        run("feed_schema_drift", outage_responses=responses),
        [
            (1, "Cause", "string", 3, 2, poll_time(0), poll_time(3), True),
            (1, "cause", "number", 1, 1, poll_time(0), poll_time(0), False),
            (1, "x", "null", 1, 1, poll_time(3), poll_time(3), True),
        ],
    )


@pytest.mark.parametrize("name", ["outage_ingest_job", "outage_ingest_stream"])
def test_ingest_applies_responses_in_landing_order(run, name):
    responses = [
        response(
            1,
            [
                feed_feature(1, ImpactedCustomers="1e2", Cause=None),
                feed_feature(None, Cause="Ice"),
            ],
            landed_at=at(9),
        ),
        response(2, [feed_feature(1, ImpactedCustomers=7), feed_feature(3)], 1),
    ]
    merged_df = run(
        name, outage_responses=responses, outage_data=[outage(1), outage(1), outage(2)]
    )
    assert_rows(
        merged_df.select("objectid", "customers_affected", "cause"),
        [
            (1, "100", "Unknown"),
            (1, "100", "Unknown"),
            (2, "10", "Wind"),
            (3, "10", None),
            (None, "10", "Ice"),
        ],
    )


def test_outage_geolocate(run):
    quarter_circumference_m = 6378137 * math.pi / 2
    features = [
        feature(
            1,
            geometry={"x": 0.0, "y": 6378137 * math.asinh(1)},
            x=-quarter_circumference_m,
        ),
        feature(2, geometry={"x": math.nan, "y": 1.0}, x=1.0),
        feature(3, x=0.0, y=0.0),
    ]
    expected = [(1, 1, -90.0, 45.0), (2, 1, None, None), (3, 1, 0.0, 0.0)]
    assert_rows(run("outage_geolocate", outage_features=features), expected)


def test_outage_clean(run):
    dirty = feature(
        1,
        startdate=-1,
        estimatedrestoredate=2**62,
        impactedcustomers=" -3.9 ",
        county="",
    )
    start = datetime(1969, 12, 31, 23, 59, 59)
    cleaned = (
        1,
        1,
        "A",
        "Unknown",
        start,
        None,
        "Unknown",
        -3,
        "",
        "Active",
        "Not Planned",
    )
    assert_rows(run("outage_clean", outage_features=[dirty, dirty]), [cleaned])


def test_outage_backfill_merge(run):
    merged_df = run(
        "outage_backfill_merge",
        outage_features=POLLS,
        outage_data=[outage(1), outage(1), outage(9)],
    )
    assert_rows(
        merged_df.select("objectid", "customers_affected", "status"),
        [
            (1, "12", "Unknown"),
            (1, "12", "Unknown"),
            (2, "0", "Active"),
            (9, "10", "Active"),
            (None, "10", "Active"),
        ],
    )


def test_poll_load_counts(run):
    assert_rows(
        run("poll_load_counts", outage_features=POLLS, outage_data=[outage(2)]).drop(
            "sample_feature_id"
        ),
        [
            (poll_time(0), 2, 2, 0, 1, 0, 60),
            (poll_time(1), 1, 1, 0, 0, 1, 60),
            (poll_time(3), 2, 2, 0, 0, 2, 60),
            (poll_time(4), 2, 1, 1, 0, 0, 60),
        ],
    )


def test_late_poll_overwrites(run):
    arrivals = enumerate([3, 1, 2, 3, 5, 4], 1)
    features = [
        feature(feature_id, poll_index, landed_at=at(10 + feature_id))
        for feature_id, poll_index in arrivals
    ]
    assert_rows(
        run("late_poll_overwrites", outage_features=features + features[:2]),
        [
            (2, 1, poll_time(1), poll_time(3), at(14)),
            (3, 1, poll_time(2), poll_time(3), at(14)),
            (6, 1, poll_time(4), poll_time(5), None),
        ],
    )


def test_poll_changes(run):
    assert_rows(
        run("poll_changes", outage_features=POLLS),
        [
            (1, poll_time(0), "appeared", None, "Active"),
            (1, poll_time(1), "vanished", None, "Active"),
            (1, poll_time(3), "returned", "NORTH", None),
            (1, poll_time(4), "vanished", "NORTH", None),
            (2, poll_time(1), "appeared", "NORTH", "Active"),
            (2, poll_time(4), "vanished", "NORTH", "Active"),
        ],
    )


def test_outage_lifecycles(run):
    assert_rows(
        run("outage_lifecycles", outage_features=[*POLLS, feature(7, 4, objectid=3)]),
        [
            (
                1,
                poll_time(0),
                poll_time(3),
                2,
                1,
                poll_time(4),
                3600,
                12,
                poll_time(0),
                "Unknown",
            ),
            (
                2,
                poll_time(1),
                poll_time(3),
                2,
                0,
                poll_time(4),
                2700,
                0,
                poll_time(3),
                "Active",
            ),
            (
                3,
                poll_time(4),
                poll_time(4),
                1,
                0,
                None,
                None,
                10,
                poll_time(4),
                "Active",
            ),
        ],
    )


def test_customers_out_timeline(run):
    north = [(0, 0, 0, None), (1, 1, -3, -3), (3, 2, 12, 15), (4, 0, 0, -12)]
    unknown = [(0, 1, 12, None), (1, 0, 0, -12), (3, 0, 0, 0), (4, 0, 0, 0)]
    rows_by_county = {"NORTH": north, "Unknown": unknown}
    expected = [
        (county, poll_time(poll_index), *counts)
        for county, rows in rows_by_county.items()
        for poll_index, *counts in rows
    ]
    assert_rows(run("customers_out_timeline", outage_features=POLLS), expected)


def test_restore_estimate_accuracy(run):
    features = [
        *POLLS,
        feature(7, 0, objectid=3, utilitycompany="Other"),
        feature(8, 4, objectid=4),
    ]
    assert_rows(
        run("restore_estimate_accuracy", outage_features=features),
        [("Unknown", 2, 2, 1, 900.0, 900.0), ("Other", 1, 0, 0, None, None)],
    )


def test_outage_version_history(run):
    features = [
        feature(1, 0),
        feature(2, 2, county="MOVED"),
        feature(3, 3, cause="Ice"),
        feature(4, 4),
    ]
    history_df = run("outage_version_history", outage_features=features)
    assert_rows(
        history_df.select("version", "valid_from", "valid_to", "cause", "sightings"),
        [
            (1, poll_time(0), poll_time(3), None, 2),
            (2, poll_time(3), poll_time(4), "Ice", 1),
            (3, poll_time(4), None, None, 1),
        ],
    )


def test_incident_identity_groups(run):
    outages = [
        outage(5),
        outage(3, incident_id="B"),
        outage(8, incident_id=""),
        outage(None, incident_id="B"),
    ]
    features = [
        feature(1, objectid=4),
        feature(2, objectid=4, incidentid="B"),
        feature(3, objectid=9, incidentid=""),
    ]
    assert_rows(
        run("incident_identity_groups", outage_data=outages, outage_features=features),
        [(3, 3, 3, 2), (4, 3, 3, 2), (5, 3, 3, 2), (8, 8, 1, 0), (9, 9, 1, 0)],
    )


def test_stream_latest_outages(run):
    assert_rows(
        run(
            "stream_latest_outages",
            outage_features=[*POLLS, feature(9, 1, landed_at=at(40))],
        ),
        [
            (1, 4, poll_time(3), "A", "NORTH", "Unknown", at(1), 12),
            (2, 5, poll_time(3), "A", "NORTH", "Active", datetime(1970, 1, 1), 0),
        ],
    )


def test_stream_outage_sessions(run):
    bridging_event = feature(4, 2, landed_at=at(6, 30))
    late_event = feature(5, 6, landed_at=at(7, 31))
    features = [
        feature(1, 0),
        feature(2, 4, outagestatus=None),
        feature(3, 7),
        bridging_event,
        bridging_event,
        late_event,
    ]
    assert_rows(
        run("stream_outage_sessions", outage_features=features),
        [
            (1, poll_time(0), poll_time(4), 3, "Unknown"),
            (1, poll_time(7), poll_time(7), 1, "Active"),
        ],
    )


def test_stream_county_windows(run):
    features = [
        feature(1, 0),
        feature(1, 0),
        feature(2, 1, outagetype="Planned"),
        feature(3, 1, objectid=None),
    ]
    window_counts = [
        (-3, 1, 1, 1),
        (-2, 3, 1, 1),
        (-1, 3, 1, 1),
        (0, 3, 1, 1),
        (1, 2, 1, 0),
    ]
    expected = [
        ("NORTH", poll_time(poll_index), *counts)
        for poll_index, *counts in window_counts
    ]
    assert_rows(run("stream_county_windows", outage_features=features), expected)
