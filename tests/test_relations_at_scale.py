"""Tests for the shuffle volume of spatial joins, and for edge-case geometries that the optimisations must handle."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from kerbline.plans import spatial
from kerbline.spatial import containment
from kerbline.spatial.boxes import StagedBoxes, join_overlapping_boxes
from kerbline.spatial.relations import relate, spatial_join
from tests import brute_force as exact
from tests.builders import (
    box,
    feature,
    make_df,
    box_ring,
    shape,
    shapes,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_relations import evaluate_all_pairs, line, random_join_inputs


def collect_shuffle_metrics(node):
    """Yield the partitioning, schema and row count of each shuffle in an executed plan."""
    name = node.nodeName()
    if name == "Exchange":
        partitioning = node.outputPartitioning().toString()
        yield partitioning, node.schema().catalogString(), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from collect_shuffle_metrics(child)


@pytest.fixture
def shuffles_of(monkeypatch):
    """Return a function that runs a query and lists its shuffle metrics, including those of its checkpoints."""
    checkpointed_dfs = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def measure_shuffles(result_df):
        result_df.collect()
        plans = (
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result_df)
        )
        return [
            exchange for plan in plans for exchange in collect_shuffle_metrics(plan)
        ]

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", record_checkpoint)
    return measure_shuffles


def test_node_detection_does_not_shuffle_crossings_of_simple_shapes(spark, shuffles_of):
    horizontal = [box(0, 2 * n, 40, 2 * n + 1) for n in range(20)]
    vertical = [box(n, -1, n + 0.5, 41) for n in range(20)]
    shuffles = shuffles_of(
        spatial_join(
            shapes(spark, horizontal, "i"), shapes(spark, vertical, "j"), "touches"
        )
    )
    assert any(row_count for *_, row_count in shuffles)
    assert (
        sum(
            row_count
            for partitioning, _, row_count in shuffles
            if "piece#" in partitioning
        )
        == 0
    )


def test_relation_matrix_handles_dirty_rows_and_self_touching_shapes(spark, tmp_path):
    detour = [(4 + n % 2, 3 + n) for n in range(40)]
    edge_cases = [
        line((0, 2), (4, 2), (4, 3), (2, 2)),
        line((0, 2), (4, 2), *detour, (3, 50), (2, 2)),
        line((0, 2), (4, 2), (0, 2), (0, 2), (3, 2)),
        line((0, 0), (4, 4), (0, 0)),
        line((2, 0), (2, 4)),
        line((2, 2), (2, 2)),
        shape("MultiLineString", [[[0, 4], [4, 0]], [[2, 2], [2, 3]]]),
        shape("MultiPoint", [[2, 2], [2, 2], [9, 9]]),
        shape("Polygon", [box_ring(0, 2, 4, 6), [[2, 2], [3, 4], [1, 4], [2, 2]]]),
        box(2, 2, 4, 4),
    ]
    ids = [None, 1, 1, *range(3, len(edge_cases))]
    # Synthetic null, empty and truncated GeoJSON documents.
    invalid_docs = [None, "", '{"type": "Poi']
    data_dir = write_tables(
        tmp_path,
        geofences=[
            (n, None, json.dumps(geometry)) for n, geometry in zip(ids, edge_cases)
        ]
        + [(1, None, doc) for doc in invalid_docs],
        map_features=[
            (n, None, json.dumps(feature(geometry)))
            for n, geometry in zip(ids, edge_cases)
        ]
        * 2
        + [(None, None, None)],
    )
    matrices = evaluate_all_pairs(edge_cases, edge_cases, exact.matrix)
    expected = [
        (ids[i], ids[j], matrix)
        for (i, j), matrix in matrices.items()
        if exact.is_intersecting(matrix)
    ] * 2
    assert sorted(
        collect_sorted_tuples(spatial.relation_matrix(spark, data_dir)), key=str
    ) == sorted(expected, key=str)


def test_segment_deduplication_shuffles_only_potential_duplicates(spark, shuffles_of):
    retraced_lines = [line((0, 0), (3, 0), (0, 0)), line(*[(0, 1), (2, 1)] * 30)]
    relations_df = relate(
        shapes(spark, retraced_lines, "i"),
        shapes(spark, [box(0, 0, 4, 1), box(8, 0, 9, 1)], "j"),
    )
    assert sum(
        row_count
        for partitioning, _, row_count in shuffles_of(relations_df)
        if "inner_side#" in partitioning
    ) == len(retraced_lines)
    assert collect_sorted_tuples(relations_df, "i", "j", "shared_length") == [
        (0, 0, 3.0),
        (1, 0, 2.0),
    ]


def test_many_polygons_are_split_into_cells_with_one_shuffle(
    spark, shuffles_of, monkeypatch
):
    monkeypatch.setattr(containment, "FEW_VERTICES", 0)
    left, right = random_join_inputs(6, 16)
    relations_df = relate(shapes(spark, left, "i"), shapes(spark, right, "j"))
    partitionings = [partitioning for partitioning, *_ in shuffles_of(relations_df)]
    assert (
        sum(
            "RoundRobin" in partitioning
            or ("shape#" in partitioning and "cell_y#" in partitioning)
            for partitioning in partitionings
        )
        == 1
    )
    expected = [
        (*pair, matrix)
        for pair, matrix in evaluate_all_pairs(left, right, exact.matrix).items()
        if exact.is_intersecting(matrix)
    ]
    assert collect_sorted_tuples(relations_df, "i", "j", "matrix") == expected


def test_negative_zero_coordinate_equals_zero(spark):
    mirrored_parts = F.expr(
        "array(array(transform(geometry.parts[0][0], at -> array(at[0], -at[1]))))"
    )
    left_df = shapes(spark, [line((-4, 0), (4, 0))], "i")
    left_df = left_df.withColumn(
        "geometry", F.col("geometry").withField("parts", mirrored_parts)
    )
    assert collect_sorted_tuples(
        relate(left_df, shapes(spark, [line((-2, 0), (1, 0))], "j")), "matrix"
    ) == [("101FF0FF2",)]


def test_box_join_shuffles_exclude_segment_endpoints_and_unused_outline_fields(
    spark, shuffles_of
):
    left = [box(0, 0, 2, 2), line((0, 4), (4, 0))]
    right = [box(1, 1, 3, 3), line((2, 2), (6, -2))]
    overlapping_df = spatial_join(
        shapes(spark, left, "i"), shapes(spark, right, "j"), "overlaps"
    )
    shuffle_schemas = "".join(
        schema
        for partitioning, schema, _ in shuffles_of(overlapping_df)
        if "left_hosts#" in partitioning
    )
    assert (
        "xmin" in shuffle_schemas
        and "x1" not in shuffle_schemas
        and "fingerprint" not in shuffle_schemas
    )
    assert collect_sorted_tuples(overlapping_df, "i", "j") == [(0, 0), (1, 1)]


def make_square_boxes(spark, corners_and_sizes):
    rows = [
        (n, x, y, x + size, y + size)
        for n, (x, y, size) in enumerate(corners_and_sizes)
    ]
    return StagedBoxes.of(
        make_df(
            spark, rows, "id long, xmin double, ymin double, xmax double, ymax double"
        )
    )


@pytest.mark.parametrize("counts", [(20, 60), (60, 20)])
def test_only_smaller_side_is_replicated_at_its_own_grid_level(
    spark, shuffles_of, counts
):
    sides = (
        make_square_boxes(
            spark, [(n + 0.25, 0.25, size) for n in range(count) for size in (0.0, 0.5)]
        )
        for count in counts
    )
    shuffled_row_counts = [
        row_count
        for _, schema, row_count in shuffles_of(join_overlapping_boxes(*sides))
        if "xmin" in schema
    ]
    # Each point is replicated to both grids, and each square fits in one cell.
    assert sorted(shuffled_row_counts) == [(2 + 2) * 20, (2 + 1) * 60]


@pytest.mark.parametrize("counts", [(50, 120), (120, 50), (0, 5)])
def test_box_join_emits_each_pair_once_whichever_side_is_smaller(spark, counts):
    rng = random.Random(7)
    left, right = (
        [
            (rng.randint(-8, 8) / 4, rng.randint(-8, 8) / 4, rng.choice(sizes))
            for _ in range(count)
        ]
        for count, sizes in zip(counts, ([0.0, 0.1, 0.5], [0.1, 0.5, 9.0]))
    )
    expected = [
        (i, j)
        for i, (*a, a_size) in enumerate(left)
        for j, (*b, b_size) in enumerate(right)
        if all(p <= q + b_size and q <= p + a_size for p, q in zip(a, b))
    ]
    assert (
        collect_sorted_tuples(
            join_overlapping_boxes(
                make_square_boxes(spark, left), make_square_boxes(spark, right)
            ),
            "a.id",
            "b.id",
        )
        == expected
    )
