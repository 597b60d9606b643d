import json
import math
import random
from itertools import pairwise, product

import pytest

from kerbline.operators import roads
from kerbline.plans import demand, spatial
from kerbline.spatial import crowds
from tests.builders import (
    box,
    feature_collection,
    feature,
    record,
    shape,
    collect_sorted_tuples,
    write_tables,
)

COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def km_between(one, other):
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*one), to_unit_vector(*other)) / 2)
    )


def test_partners_match_brute_force_in_dense_cluster_across_antimeridian(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_SIDE", 8)
    rng = random.Random(1)

    def random_point():
        return (rng.uniform(359.99, 360.01) % 360 - 180, rng.uniform(60, 60.01))

    rides = [
        (100 * rng.randrange(20), random_point(), random_point()) for _ in range(200)
    ]
    trips = [
        (n, rng.choice("abcd"), *ride)
        for n, ride in enumerate([*rides, *rng.choices(rides[:3], k=100)])
    ]
    rows = [
        record(
            trip_id,
            start,
            medallion=cab,
            **dict(zip(COORDINATE_COLUMNS, map(repr, pickup + dropoff)))
        )
        for trip_id, cab, start, pickup, dropoff in [
            *trips,
            (998, None, *rides[0]),
            (999, "", *rides[0]),
        ]
    ]
    expected = []
    for trip_id, cab, start, *coords in trips:
        partners = [
            (abs(start - other_start), other_id)
            for other_id, other_cab, other_start, *other_coords in trips
            if cab != other_cab
            and abs(start - other_start) <= 300
            and max(map(km_between, coords, other_coords)) <= 0.5
        ]
        expected.append(
            (
                trip_id,
                "north",
                len(partners),
                *min(partners, default=(None, None))[::-1],
            )
        )
    boundary = (
        "all",
        "borough",
        feature_collection(feature(box(-180, 50, 180, 70), name="north", cartodb_id=1)),
    )
    data_dir = write_tables(tmp_path, raw_trips=rows, boundary_files=[boundary])
    assert collect_sorted_tuples(demand.shareable_trips(spark, data_dir)) == expected
    assert 0 in {row[2] for row in expected}


def test_detours_match_all_pairs_shortest_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(roads, "SEARCHES_PER_TASK", 4)
    rng = random.Random(2)

    def random_walk():
        vertices = [(rng.randrange(7), rng.randrange(7))]
        for _ in range(rng.randrange(1, 6)):
            vertices.append(
                tuple(
                    min(max(coord + rng.randint(-1, 1), 0), 6) for coord in vertices[-1]
                )
            )
        return [(x / 8, 50 + y / 8) for x, y in vertices]

    routes = [[random_walk() for _ in range(rng.choice([1, 1, 2]))] for _ in range(40)]
    # Edge cases: two segments connected only by a long detour, a disconnected component, a loop and a zero-length route.
    routes += [
        [[(5, 5), (5, 5.01)], [(5.02, 5.01), (5.02, 5)]],
        [[(5, 5), (5, 3), (5.02, 5)]],
    ]
    routes += [
        [[(5, 5), (5, 3)], [(9, 9), (9, 8)]],
        [[(5, 5), (5, 3)], [(5, 3), (5, 5)]],
        [[(7, 7), (7, 7)]],
    ]
    vertices = {vertex for lines in routes for line in lines for vertex in line}
    distances = {
        (a, b): 0 if a == b else math.inf for a, b in product(vertices, repeat=2)
    }
    for a, b in (edge for lines in routes for line in lines for edge in pairwise(line)):
        distances[a, b] = distances[b, a] = km_between(a, b)
    for via, a, b in product(vertices, repeat=3):
        distances[a, b] = min(distances[a, b], distances[a, via] + distances[via, b])

    expected = []
    for trip_id, lines in enumerate(routes):
        driven_km = sum(km_between(*edge) for line in lines for edge in pairwise(line))
        gaps = sum(a[-1] != b[0] for a, b in pairwise(lines))
        shortest_km = distances[lines[0][0], lines[-1][-1]]
        if driven_km:
            ratio = driven_km / shortest_km if shortest_km and not gaps else None
            expected.append(
                pytest.approx(
                    (
                        trip_id,
                        driven_km,
                        gaps,
                        None if shortest_km == math.inf else shortest_km,
                        ratio,
                    )
                )
            )
    rows = [
        (n, json.dumps({"geometries": [shape("MultiLineString", lines)]}))
        for n, lines in enumerate(routes)
    ]
    assert (
        collect_sorted_tuples(
            spatial.route_detours(
                spark, write_tables(tmp_path, trip_routes=rows + rows[:3])
            )
        )
        == expected
    )
