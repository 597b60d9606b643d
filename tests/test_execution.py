"""Tests for physical plan structure and the staging of intermediate results."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from kerbline import staging
from kerbline.plans import demand, drivers, inputs, spatial, speed, trips, waits, zones
from kerbline.spatial import nearest
from kerbline.spatial.boxes import StagedBoxes, join_overlapping_boxes
from kerbline.spatial.containment import join_points_to_polygons
from kerbline.spatial.pairs import ShapePairs
from tests.builders import box, shape, shapes, collect_sorted_tuples, zone_index


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (zones.endpoint_zones, 0),
        (speed.mean_by_zone, 2),
        (demand.peak_hours, 2),
        (drivers.per_active_day, 2),
        (waits.stats_by_zone, 2),
    ],
)
def test_main_analyses_scan_once_without_python_udfs(
    spark, setting, plan_of, data_dir, job, shuffles
):
    setting("spark.sql.maxMetadataStringLength", 2000)
    plan = plan_of(job(spark, data_dir))
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SortMergeJoin", plan)
    assert plan.count("FileScan") == 1 and "medallion" not in plan
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert len(re.findall(r"try_cast\(pickup_longitude", plan)) == 1


def test_large_zone_index_is_not_broadcast(spark, setting, plan_of):
    setting(staging.BROADCAST_LIMIT_SETTING, 1000)
    points = spark.range(5).selectExpr("id / 2 AS x", "0.5D AS y")
    assert "Broadcast" not in plan_of(
        zone_index(spark, [("a", box(0, 0, 1, 1))]).label(points, zone=("x", "y"))
    )


def test_hot_cell_uses_skew_join_when_broadcast_is_disabled(spark, setting, plan_of):
    setting(staging.BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    points = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, id / 300) AS x", "x AS y"
    )
    squares = [box(n, n, n + 1, n + 1) for n in range(100)]
    point_boxes = StagedBoxes.of(
        points.selectExpr("id", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax")
    )
    world = StagedBoxes.of(
        spark.range(1).selectExpr(
            "id", "-180D AS xmin", "-90D AS ymin", "180D AS xmax", "90D AS ymax"
        )
    )
    for joined_df in (
        zone_index(spark, [("a", square) for square in squares]).label(
            points, zone=("x", "y")
        ),
        join_points_to_polygons(points, shapes(spark, squares, "square")),
        join_overlapping_boxes(point_boxes, world),
    ):
        assert joined_df.collect()
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize(
    "job, cells",
    [(trips.typed_times, 2), (trips.typed_decimals, 5), (trips.typed_counts, 2)],
)
def test_cast_jobs_prune_unused_columns(spark, setting, plan_of, data_dir, job, cells):
    setting("spark.sql.maxMetadataStringLength", 2000)
    assert (
        re.search("ReadSchema: (.*)", plan_of(job(spark, data_dir)))[1].count(":string")
        == cells
    )


@pytest.fixture
def staged_plans(plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        drivers.fleets,
        demand.hotspots,
        demand.flow_rank,
        spatial.fence_activity,
        spatial.disjoint_fence_counts,
    ],
)
def test_jobs_never_auto_broadcast_regardless_of_session_threshold(
    spark, setting, plan_of, staged_plans, monkeypatch, small_data_dir, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1g")
    setting(staging.BROADCAST_LIMIT_SETTING, -1)
    monkeypatch.setattr(inputs, "zone_index", inputs.zone_index.__wrapped__)
    assert "Broadcast" not in plan_of(job(spark, small_data_dir)) + "".join(
        staged_plans
    )


def test_hot_cell_pairs_are_balanced_across_partitions(spark):
    bbox_exprs = (
        "id / 1e7 + 0.1 AS xmin",
        "0.1D AS ymin",
        "xmin + 0.5 AS xmax",
        "0.6D AS ymax",
    )
    boxes = StagedBoxes.of(spark.range(0, 6000, 1, 1).selectExpr("id", *bbox_exprs))
    partition_sizes = collect_sorted_tuples(
        join_overlapping_boxes(boxes, boxes).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 6000**2
    assert len(partition_sizes) >= spark.sparkContext.defaultParallelism and max(
        partition_sizes
    )[0] < 3 * 6000**2 / len(partition_sizes)


@pytest.mark.parametrize("sizes", [(500, 1), (1, 500)])
def test_nearby_pieces_broadcasts_smaller_side(spark, plan_of, sizes):
    sides = (
        shapes(spark, [box(n, 0, n + 1, 1) for n in range(size)], key)
        for size, key in zip(sizes, "ij")
    )
    plan = plan_of(ShapePairs(*sides).nearby_pieces())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_point_scan_count_is_independent_of_nearest_search_depth(
    spark, plan_of, staged_plans, monkeypatch
):
    points = spark.range(300).selectExpr(
        "id AS pickup", "id % 17 / 17 AS x", "id / 300 AS y"
    )
    stands = shapes(
        spark,
        [shape("Point", [(n % 9 / 9) ** 3, (n / 80) ** 3]) for n in range(80)],
        "stand",
    )

    def count_checkpoints_and_scans(group_threshold):
        monkeypatch.setattr(nearest, "FEW_PER_GROUP", group_threshold)
        monkeypatch.setattr(nearest, "FEW_PER_POINT", 1)
        staged_plans.clear()
        plans = plan_of(
            nearest.find_nearest_shape(points, stands, "pickup", ("x", "y"), "stand")
        ) + "".join(staged_plans)
        return len(staged_plans), plans.count("ExistingRDD[pickup")

    (shallow_checkpoints, shallow_scans), (deep_checkpoints, deep_scans) = (
        count_checkpoints_and_scans(10**9),
        count_checkpoints_and_scans(0),
    )
    assert deep_checkpoints > shallow_checkpoints and deep_scans == shallow_scans > 0


def test_size_in_bytes_includes_strings_nested_in_arrays(spark):
    df = spark.range(10).select(
        F.array_repeat(F.struct(F.repeat(F.lit("x"), 1000).alias("text")), 5).alias(
            "items"
        )
    )
    assert 50_000 < df.select(staging.size_in_bytes(df)).first()[0] < 55_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert staging.get_shared_dir(session) == "hdfs:///shared"
