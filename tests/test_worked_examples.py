"""Test jobs against hand-computed results on a small dataset. All times are offsets from noon."""

import datetime as dt
import json
import math

import pytest

from kerbline.plans import demand, drivers, spatial, streams, waits
from tests.builders import (
    NOON,
    box,
    feature_collection,
    feature,
    record,
    shape,
    collect_sorted_tuples,
    write_tables,
)

# The west and east zones are adjacent along the equator. This is the length of one degree of longitude there.
KM_PER_DEGREE = 6371 * math.pi / 180
WEST, EAST, SEA = 1.0, 3.0, 9.0
LATITUDE = 2.0**-20


def trip(trip_id, license_id, start, secs, pickup_lon, dropoff_lon, passengers=1):
    fields = {
        "pickup_longitude": pickup_lon,
        "dropoff_longitude": dropoff_lon,
        "passenger_count": passengers,
    }
    fields |= dict.fromkeys(["pickup_latitude", "dropoff_latitude"], LATITUDE)
    raw_fields = {name: str(value) for name, value in fields.items()}
    return record(
        trip_id, start, secs, hack_license=license_id, trip_distance="1", **raw_fields
    )


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


TRIPS = [
    # Ann waits 300 s and 100 s in the east zone, takes a break of exactly four hours, and waits 50 s outside all zones.
    trip(1, "ann", 0, 600, WEST, EAST, passengers=2),
    trip(2, "ann", 900, 300, EAST, EAST),
    trip(3, "ann", 1300, 200, WEST, EAST, passengers=3),
    trip(4, "ann", 15_900, 100, WEST, SEA),
    trip(5, "ann", 16_050, 450, WEST, WEST),
    # Bob's trip 7 overlaps trips 6 and 8, which are adjacent but do not overlap. Cleaning drops trip 9 as too long.
    trip(6, "bob", 0, 100, EAST, WEST),
    trip(7, "bob", 50, 100, EAST, WEST),
    trip(8, "bob", 100, 400, EAST, WEST),
    trip(9, "bob", 86_400, 14_400, EAST, WEST, passengers=4),
    trip(10, None, 960, 900, EAST, EAST),
]
ZONES = feature_collection(
    feature(box(0, -1, 2, 1), name="west", cartodb_id=1),
    feature(box(2, -1, 4, 1), name="east", cartodb_id=2),
)
BOUNDARIES = [("boroughs", "borough", ZONES), ("districts", "district", ZONES)]
BOW_TIE = shape("Polygon", [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]])
KMH_BY_DURATION = {secs: 1.60934 * 3600 / secs for secs in (300, 450, 900)}

EXPECTED = {
    waits.stats_by_zone: [("NA", 1, 50.0, None), ("east", 2, 200.0, math.sqrt(20_000))],
    waits.shifts: [
        ("ann", 1, at(0), at(1500), 3, 6, 1100, 1100 / 1500),
        ("ann", 2, at(15_900), at(16_500), 2, 2, 550, 550 / 600),
        ("bob", 1, at(0), at(500), 3, 3, 600, 1.2),
    ],
    waits.overlapping_trips: [(6, "bob", 1), (7, "bob", 2), (8, "bob", 1)],
    waits.empty_moves: [
        ("east", "east", 1, 300.0, 0.0),
        ("east", "west", 1, 100.0, 2 * KM_PER_DEGREE),
    ],
    demand.flow_matrix: [
        ("east", "east", 2, 2, 600.0, 0.4),
        ("east", "west", 3, 3, 100.0, 0.6),
        ("west", "NA", 1, 1, 100.0, 0.25),
        ("west", "east", 2, 5, 400.0, 0.5),
        ("west", "west", 1, 1, 450.0, 0.25),
    ],
    demand.heatmap: [
        (cells_per_degree, lon * cells_per_degree, 0, pickups, dropoffs)
        for cells_per_degree in (128, 512, 2048)
        for lon, pickups, dropoffs in [(1, 4, 4), (3, 5, 4), (9, 0, 1)]
    ],
    spatial.fence_activity: [
        (1, "stand", 6, 4, 2, at(86_400)),
        (2, None, 0, 0, 0, None),
    ],
    spatial.route_length_by_zone: [
        ("NA", 1.0, 0.25),
        ("east", 2.0, 0.5),
        ("west", 1.0, 0.25),
    ],
    spatial.polygon_audit: [(1, 0, True, None), (1, 2, False, "a ring crosses itself")],
    streams.sliding_speeds: [
        *(
            ("east", at(start), 2, (KMH_BY_DURATION[300] + KMH_BY_DURATION[900]) / 2)
            for start in (-1800, -900, 0, 900)
        ),
        *(
            ("west", at(start), 1, KMH_BY_DURATION[450])
            for start in (12_600, 13_500, 14_400, 15_300)
        ),
    ],
    streams.driver_passengers: [("ann", 5, 8, 1, 8.0), ("bob", 4, 7, 2, 3.5)],
}


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    # The WEST point lies on the boundary of the second geofence. The third geofence is not a polygon.
    geofences = [
        ("stand", box(2.5, -1, 3.5, 1)),
        (None, box(1, -1, 2, 1)),
        ("gate", shape("Point", [EAST, LATITUDE])),
    ]
    uploads = [
        [box(0, 0, 1, 1), shape("Point", [0, 0]), BOW_TIE],
        [box(0, 0, 1, 1), shape("Point", [])],
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        raw_trips=TRIPS,
        boundary_files=BOUNDARIES,
        geofences=[
            (n, kind, json.dumps(geometry))
            for n, (kind, geometry) in enumerate(geofences, start=1)
        ],
        trip_routes=[
            (4, json.dumps({"geometries": [shape("LineString", [[1, 0], [5, 0]])]}))
        ]
        * 2,
        feature_files=[
            (n, "upload", feature_collection(*map(feature, geometries)))
            for n, geometries in enumerate(uploads, start=1)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_results(spark, town_dir, job):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[job]
    ]
    assert collect_sorted_tuples(job(spark, town_dir)) == expected


def test_best_districts_requires_at_least_five_waits_per_hour(spark, tmp_path):
    # Each driver makes 10 s trips at a single location, with a constant wait between trips.
    schedules = [
        ("ann", 0, WEST, 90, 6),
        ("bob", 0, EAST, 40, 7),
        ("cid", 3600, EAST, 5, 5),
        ("dee", 0, SEA, 1, 9),
    ]
    rows = [
        trip(
            100 * driver_index + n,
            license_id,
            first_start + n * (10 + wait_secs),
            10,
            lon,
            lon,
        )
        for driver_index, (
            license_id,
            first_start,
            lon,
            wait_secs,
            trip_count,
        ) in enumerate(schedules)
        for n in range(trip_count)
    ]
    best_districts_df = waits.best_districts(
        spark, write_tables(tmp_path, raw_trips=rows, boundary_files=BOUNDARIES)
    )
    assert collect_sorted_tuples(best_districts_df) == [
        (12, 1, "east", 6, 40.0),
        (12, 2, "west", 5, 90.0),
    ]


def test_in_range_total_is_correct_when_daily_sums_overflow(spark, tmp_path):
    passenger_counts = [2**63 - 1, 2**63 - 1, 1 - 2**63, 7 - 2**63]
    rows = [
        trip(n, "ann", n // 2 * 86_400, 60, WEST, WEST, count)
        for n, count in enumerate(passenger_counts)
    ]
    data_dir = write_tables(tmp_path, raw_trips=rows)
    assert collect_sorted_tuples(drivers.passengers(spark, data_dir)) == [("ann", 6)]
    assert collect_sorted_tuples(drivers.passenger_summary(spark, data_dir)) == [
        (1, 3.0, 3.0, 3.0, 3.0)
    ]
