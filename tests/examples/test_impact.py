"""Tests for the outage impact queries: customers affected, duration and location."""

import math

from tests.comparing import assert_rows
from tests.rows import at, outage, zone

OUTAGES = [
    outage(1, start_time=at(0, 30), end_time=at(2)),
    outage(2, start_time=at(1), end_time=at(1, 15), customers_affected="20"),
    outage(
        3,
        incident_id="B",
        start_time=at(2),
        end_time=at(3),
        customers_affected="90",
        county=" north",
    ),
    outage(4, outage_type="Planned"),
]


def test_concurrent_outage_peaks(run):
    assert_rows(
        run("concurrent_outage_peaks", outage_data=OUTAGES),
        [("Larkspur Light", 2, at(1), 90, at(2))],
    )


def test_hourly_customer_hours_lost(run):
    assert_rows(
        run("hourly_customer_hours_lost", outage_data=OUTAGES),
        [
            ("NORTH", at(0), 1, 5.0),
            ("NORTH", at(1), 2, 15.0),
            (" north", at(2), 1, 90.0),
        ],
    )


def test_county_reliability_indices(run):
    zones = [
        zone(1),
        zone(2, county="North", customers_served=200),
        zone(3, county="peña", customers_served=None),
    ]
    assert_rows(
        run("county_reliability_indices", outage_data=OUTAGES, postal_zones=zones),
        [
            ("NORTH", 1200, 120, 6600.0, 0.1, 5.5, 55.0),
            ("PEÑA", None, 0, 0.0, None, None, None),
        ],
    )


def test_top_affected_counties(run):
    assert_rows(
        run("top_affected_counties", outage_data=OUTAGES),
        [
            (at().date(), 1, " north", 1, 1, 90, 0.75),
            (at().date(), 2, "NORTH", 2, 1, 30, 0.25),
        ],
    )


def test_outage_drilldown_totals(run):
    assert_rows(
        run("outage_drilldown_totals", outage_data=OUTAGES).filter(
            "grouped_by IN ('', 'county,cause')"
        ),
        [
            ("", None, None, None, 3, 2, 120, 90),
            ("county,cause", "NORTH", None, "Wind", 2, 1, 30, 20),
            ("county,cause", " north", None, "Wind", 1, 1, 90, 90),
        ],
    )


def test_outage_zone_assignment(run):
    u_shape = [(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)]
    zones = [
        zone(1, (0, 0), (math.nan, 0), (0, 9)),
        zone(2, *reversed(u_shape), county="U"),
        zone(3, (1.4, 2), (1.5, 1.9), (1.6, 2), (1.5, 2.1), county=None),
        zone(4, (-50, -50), (50, -50), (50, 2.5), (-50, 2.5), county="WIDE"),
        zone(5),
    ]
    locations = [
        (0.5, 2.0),
        (0.5, 1.0),
        (1.5, 1.5),
        (1.5, 2.0),
        (1.5, 2.8),
        (None, 1.0),
    ]
    outages = [
        outage(objectid, longitude=x, latitude=y, county="Unknown")
        for objectid, (x, y) in enumerate(locations)
    ]
    assigned_df = run("outage_zone_assignment", outage_data=outages, postal_zones=zones)
    assert_rows(
        assigned_df.select("objectid", "zone_id", "resolved_county"),
        [
            (0, 2, "U"),
            (1, 2, "U"),
            (2, 4, "WIDE"),
            (3, 3, "Unknown"),
            (4, None, "Unknown"),
            (5, None, "Unknown"),
        ],
    )


def test_outage_hotspots(run):
    outages = [
        outage(latitude=0.0, longitude=block / 16 + 0.01) for block in (-1, 0, 0, 1, 5)
    ]
    assert_rows(
        run("outage_hotspots", outage_data=outages),
        [
            (-1, 0, 1, 3, False, 2),
            (0, 0, 2, 4, True, 1),
            (1, 0, 1, 3, False, 2),
            (5, 0, 1, 1, True, 4),
        ],
    )


def test_outage_storm_clusters(run):
    cells = [(2, 0), (1, 1), (0, 2), (0, 2), (0, 4)]
    outages = [
        outage(latitude=0.0, longitude=block / 16, start_time=at(hour, 30))
        for block, hour in cells
    ]
    assert_rows(
        run("outage_storm_clusters", outage_data=outages),
        [(at(0), 2, 0, at(2), 3, 4, 40), (at(4), 0, 0, at(4), 1, 1, 10)],
    )


def test_repeat_outage_sites(run):
    # 0.004 degrees of latitude is about 445 metres.
    incidents = [
        ("A", 0, 35.0),
        ("B", 0, 35.0),
        ("C", 168, 35.004),
        ("D", 169, 35.0),
        ("E", 170, 35.009),
    ]
    outages = [
        outage(incident_id=incident_id, start_time=at(hour), latitude=latitude)
        for incident_id, hour, latitude in incidents
    ]
    assert_rows(
        run("repeat_outage_sites", outage_data=outages),
        [("C", at(168), 2, "A", 168 * 3600), ("D", at(169), 1, "C", 3600)],
    )
