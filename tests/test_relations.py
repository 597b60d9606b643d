import json
import random
from fractions import Fraction

import numpy as np
import pytest

from kerbline.functions import planar
from kerbline.plans import spatial
from kerbline.spatial.distance import join_within_distance
from kerbline.spatial.pairs import ShapePairs
from kerbline.spatial.relations import (
    RELATIONS,
    count_disjoint,
    relation_predicate,
    relate,
    spatial_join,
)
from kerbline.staging import BROADCAST_LIMIT_SETTING
from tests import brute_force as exact
from tests.builders import (
    box,
    feature,
    make_df,
    box_ring,
    shape,
    shapes,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

SQUARE = box(0, 0, 4, 4)
SQUARE_WITH_HOLE = shape("Polygon", [box_ring(0, 0, 4, 4), box_ring(1, 1, 3, 3)])


def line(*positions):
    return shape("LineString", [list(position) for position in positions])


# Each case is (left shape, right shape, named relations other than "intersects"). None means disjoint.
KNOWN_PAIRS = [
    (SQUARE, shape("Point", [2, 2]), {"contains"}),
    (SQUARE, shape("Point", [4, 2]), {"touches"}),
    (SQUARE, shape("Point", [7, 8]), None),
    (SQUARE, box(0, 0, 2, 2), {"contains"}),
    (SQUARE, SQUARE, {"contains", "within"}),
    (SQUARE, box(-1, -1, 5, 5), {"within"}),
    (SQUARE, box(2, 2, 6, 6), {"overlaps"}),
    (SQUARE, box(4, 0, 8, 4), {"touches"}),
    (SQUARE, box(4, 4, 6, 6), {"touches"}),
    (SQUARE_WITH_HOLE, shape("Point", [2, 2]), None),
    (SQUARE_WITH_HOLE, box(1, 1, 3, 3), {"touches"}),
    (shape("MultiPoint", [[2, 2], [9, 9]]), SQUARE, {"crosses"}),
    (
        shape("MultiPoint", [[2, 2], [9, 9]]),
        shape("MultiPoint", [[2, 2], [8, 8]]),
        {"overlaps"},
    ),
    (line((-1, 2), (5, 2)), SQUARE, {"crosses"}),
    (SQUARE, line((-1, 2), (5, 2)), {"crosses"}),
    (line((0, 0), (4, 0)), SQUARE, {"touches"}),
    (line((0, 0), (4, 4)), line((0, 4), (4, 0)), {"crosses"}),
    (line((0, 0), (4, 0)), line((2, 0), (6, 0)), {"overlaps"}),
    (line((0, 0), (4, 0)), line((4, 0), (4, 4)), {"touches"}),
    (shape("Point", [1, 1]), line((1, 1), (1, 1)), {"contains", "within"}),
    # The left line ends on itself exactly where the right one passes, so only its boundary is intersected.
    (line((0, 2), (4, 2), (4, 3), (2, 2)), line((2, 0), (2, 4)), {"touches"}),
    # A branch starts in the middle of the segment that covers the right line.
    (
        shape("MultiLineString", [[[0, 0], [6, 0]], [[3, 0], [3, 3]]]),
        line((1, 0), (5, 0)),
        {"contains"},
    ),
    # The line passes from outside straight into a hole, through the point where the hole touches the shell.
    (
        shape("Polygon", [box_ring(0, 0, 4, 4), [[2, 0], [3, 2], [1, 2], [2, 0]]]),
        line((2, -1), (2, 1)),
        {"touches"},
    ),
]


def make_known_join_inputs():
    """Return the left and right shapes of ``KNOWN_PAIRS``, translating each pair away from the others."""
    return zip(
        *(
            [
                exact.transform_geometry(geometry, lambda x, y: (x + 20 * n, y))
                for geometry in pair[:2]
            ]
            for n, pair in enumerate(KNOWN_PAIRS)
        )
    )


@pytest.fixture
def known_sides(spark):
    return [
        shapes(spark, side, key)
        for side, key in zip(make_known_join_inputs(), ("left_id", "right_id"))
    ]


@pytest.fixture
def known_dir(tmp_path):
    left, right = make_known_join_inputs()
    return write_tables(
        tmp_path,
        geofences=[
            (n, "stand", json.dumps(geometry)) for n, geometry in enumerate(left)
        ],
        map_features=[
            (n, 1, json.dumps(feature(geometry))) for n, geometry in enumerate(right)
        ],
    )


@pytest.mark.parametrize(
    "relation, job",
    [
        ("contains", spatial.fences_containing),
        ("within", spatial.fences_within),
        ("overlaps", spatial.fences_overlapping),
        ("touches", spatial.fences_touching),
        ("crosses", spatial.fences_crossing),
    ],
)
def test_candidate_pruning_preserves_all_matches(spark, known_dir, relation, job):
    expected = [
        (n, n)
        for n, (*_, names) in enumerate(KNOWN_PAIRS)
        if names and relation in names
    ]
    assert (
        collect_sorted_tuples(job(spark, known_dir), "fence_id", "feature_id")
        == expected
    )


def test_intersecting_pairs_have_zero_distance(spark, known_dir):
    expected = [(n, n, 0.0) for n, pair in enumerate(KNOWN_PAIRS) if pair[2]]
    assert collect_sorted_tuples(spatial.fences_nearby(spark, known_dir)) == expected


def test_rays_at_high_degree_node_are_ordered_exactly(spark):
    def make_star(*slopes):
        return shape(
            "MultiLineString",
            [[[0, 0], [sign, sign * slope]] for slope in slopes for sign in (-1, 1)],
        )

    even_slopes, odd_slopes = (
        [1 + step * 2.0**-50 for step in range(start, 40, 2)] for start in (0, 1)
    )
    relations_df = relate(
        shapes(spark, [make_star(*even_slopes)], "i"),
        shapes(
            spark, [make_star(*odd_slopes), make_star(*odd_slopes, even_slopes[7])], "j"
        ),
    )
    assert collect_sorted_tuples(relations_df, "j", "matrix") == [
        (0, "0F1FF0102"),
        (1, "1F1F00102"),
    ]


def test_thousands_of_near_duplicates_are_pruned_by_bounding_box(spark):
    left, right = (
        [
            box(shift, 0, shift + 1, 1)
            for shift in (2 * np.arange(6000) + parity) / 2**20
        ]
        for parity in (0, 1)
    )
    assert (
        spatial_join(
            shapes(spark, left, "i"), shapes(spark, [*right, left[5]], "j"), "contains"
        ).count()
        == 1
    )


def test_named_relations_of_known_pairs(known_sides):
    left_df, right_df = known_sides
    names = sorted(set(RELATIONS) - {"intersects"})
    rows = (
        relate(left_df, right_df)
        .select(
            "left_id",
            "right_id",
            *(relation_predicate(name).alias(name) for name in names)
        )
        .collect()
    )
    actual = {
        (row.left_id, row.right_id): {name for name in names if row[name]}
        for row in rows
    }
    assert actual == {(n, n): pair[2] for n, pair in enumerate(KNOWN_PAIRS) if pair[2]}


def random_join_inputs(seed, count, transform=lambda x, y: (x, y)):
    rng = random.Random(seed)
    left, right = (
        [
            exact.transform_geometry(exact.random_geometry(rng), transform)
            for _ in range(count)
        ]
        for _ in "lr"
    )
    # Drop invalid polygons, since rounding can make touching rings cross. Duplicate shapes must each be joined.
    left, right = (
        [
            geometry
            for geometry in side
            if "Polygon" not in geometry["type"]
            or exact.is_valid(exact.Shape(geometry))
        ]
        for side in (left, right)
    )
    return left + left[:2], right + left[:3]


def evaluate_all_pairs(left, right, func):
    return {
        (i, j): func(exact.Shape(a), exact.Shape(b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    }


@pytest.mark.parametrize(
    "seed, transform, broadcast_limit",
    [
        (1, lambda x, y: (x, y), 2**26),
        # Tenths are not exactly representable as doubles, so rounding error breaks collinearity.
        (2, lambda x, y: (0.1 * x - 0.3 * y, 0.7 * y + 0.1 * x - 0.9), 0),
    ],
    ids=["lattice", "rounded and shuffled"],
)
def test_relation_matrix_matches_brute_force(
    spark, setting, seed, transform, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    left, right = random_join_inputs(seed, 24, transform)
    expected = [
        (*pair, matrix)
        for pair, matrix in evaluate_all_pairs(left, right, exact.matrix).items()
        if exact.is_intersecting(matrix)
    ]
    assert (
        collect_sorted_tuples(
            relate(shapes(spark, left, "i"), shapes(spark, right, "j")),
            "i",
            "j",
            "matrix",
        )
        == expected
    )


def test_distances_match_brute_force(spark):
    left, right = random_join_inputs(3, 25)
    expected = {
        pair: distance
        for pair, distance in evaluate_all_pairs(left, right, exact.distance).items()
        if distance <= 1.01
    }
    actual = {
        (i, j): distance
        for i, j, distance in join_within_distance(
            shapes(spark, left, "i"), shapes(spark, right, "j"), 1.01
        ).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


def test_disjoint_counts_match_brute_force(spark):
    left, right = random_join_inputs(4, 15)
    right.append(shape("Point", [50, 50]))
    distances = evaluate_all_pairs(left, right, exact.distance)
    disjoint_counts = [
        sum(distances[i, j] > 0 for i in range(len(left))) for j in range(len(right))
    ]
    expected = [
        (j, count, count == len(left)) for j, count in enumerate(disjoint_counts)
    ]
    assert (
        collect_sorted_tuples(
            count_disjoint(shapes(spark, left, "i"), shapes(spark, right, "j"))
        )
        == expected
    )


def test_duplicate_shapes_and_segments_are_compared_once(spark):
    retraced_line = line(*[(0, 0), (3, 1)] * 300)
    duplicate_points = shape("MultiPoint", [[0, 0]] * 500)
    left_df, right_df = (
        shapes(spark, [retraced_line, duplicate_points] * 40, key) for key in "ij"
    )
    # After deduplication, each side has one segment and one point.
    assert ShapePairs(left_df, right_df).nearby_pieces().count() == 2 * 2


def test_relation_matrix_matches_brute_force_on_sample_data(spark, small_data_dir):
    fences = {
        row["fence_id"]: exact.read_geometry(exact.read_json(row["geojson"]))
        for row in read_stored_rows(small_data_dir, "geofences")
    }
    features = {
        row["feature_id"]: exact.read_feature(exact.read_json(row["geojson"]))
        for row in read_stored_rows(small_data_dir, "map_features")
    }
    fences = {
        key: exact.Shape(geometry) for key, geometry in fences.items() if geometry
    }
    features = {
        key: exact.Shape(parsed_feature["geometry"])
        for key, parsed_feature in features.items()
        if parsed_feature
    }
    actual = {
        (a, b): matrix
        for a, b, matrix in spatial.relation_matrix(spark, small_data_dir).collect()
    }
    candidate_pairs = [
        (a, b) for a in fences for b in features if fences[a].is_near(features[b])
    ]
    assert actual and set(actual) <= set(candidate_pairs)
    # Brute force is cubic in the vertex count, so skip large pairs.
    for a, b in candidate_pairs:
        if len(fences[a].segments) + len(features[b].segments) <= 60:
            matrix = exact.matrix(fences[a], features[b])
            assert actual.get((a, b)) == (
                matrix if exact.is_intersecting(matrix) else None
            )


def test_orientation_is_exact_for_nearly_collinear_points(spark):
    rng, triples = random.Random(5), []
    for _ in range(3000):
        ax, ay, bx, by = (
            rng.uniform(-1, 1) * 10 ** rng.randint(-4, 4) for _ in range(4)
        )
        t = rng.choice([0.5, 2.0, rng.random()])
        triples.append((ax, ay, bx, by, ax + t * (bx - ax), ay + t * (by - ay)))
        triples.append((ax, ay, 2 * ax, 2 * ay, -4 * ax, -4 * ay))
    points_df = make_df(
        spark,
        triples,
        "ax double, ay double, bx double, by double, cx double, cy double",
    )
    for *coords, orientation in points_df.selectExpr(
        "*", planar.orientation(("ax", "ay"), ("bx", "by"), ("cx", "cy"))
    ).collect():
        ax, ay, bx, by, cx, cy = map(Fraction, coords)
        cross_product = exact.turn((ax, ay), (bx, by), (cx, cy))
        assert orientation == (cross_product > 0) - (cross_product < 0)
