"""Traffic flows between zones and between grid cells. Input trips must have pickup and drop-off zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import try_sum_counts, grid_cell
from kerbline.graphs import page_rank, shortest_paths
from kerbline.operators.trips import (
    DROPOFF_COORDS,
    PICKUP_COORDS,
    duration_secs,
    has_known_zones,
)
from kerbline.staging import shuffled, stage, stage_with_metrics

ZONE_PAIR = ("pickup_zone", "dropoff_zone")


def _aggregate_zone_pairs(trips: DataFrame) -> DataFrame:
    """Compute ``trips``, ``passengers`` and the median durations ``lower_secs`` and ``upper_secs`` per zone pair.

    Durations are whole seconds and at most a few hours, so each window partition holds a small histogram
    regardless of the pair's trip count.
    """
    pair_window = Window.partitionBy(*ZONE_PAIR)
    return (
        trips.groupBy(*ZONE_PAIR, duration_secs().alias("secs"))
        .agg(
            F.count("*").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
        )
        .withColumns(
            {
                "reached": F.sum("trips").over(pair_window.orderBy("secs")),
                "total": F.sum("trips").over(pair_window),
            }
        )
        .groupBy(*ZONE_PAIR)
        .agg(
            F.sum("trips").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
            F.expr("min(IF(2 * reached >= total, secs, NULL)) AS lower_secs"),
            F.expr("min(IF(2 * reached > total, secs, NULL)) AS upper_secs"),
        )
    )


def build_flow_matrix(trips: DataFrame) -> DataFrame:
    """Compute ``trips``, ``passengers``, exact ``median_secs`` and ``share`` of the origin's trips per zone pair."""
    return _aggregate_zone_pairs(trips).select(
        *ZONE_PAIR,
        "trips",
        "passengers",
        F.expr("(lower_secs + upper_secs) / 2 AS median_secs"),
        (F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_zone"))).alias(
            "share"
        ),
    )


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.where(
        has_known_zones() & (F.col("pickup_zone") != F.col("dropoff_zone"))
    )


def compute_zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute ``trips_out``, ``trips_in`` and PageRank ``score`` per ``zone`` from trips between different known zones."""
    edges = stage(
        _filter_interzone_trips(trips)
        .groupBy(*ZONE_PAIR)
        .count()
        .toDF("src", "dst", "weight")
    )
    degrees = (
        edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )
    return degrees.join(shuffled(page_rank(edges, damping)), "node").withColumnRenamed(
        "node", "zone"
    )


def build_travel_time_edges(trips: DataFrame) -> DataFrame:
    """Build edges (``src``, ``dst``) between different known zones, with the lower median duration as ``cost``."""
    valid_trips = _filter_interzone_trips(trips).where(duration_secs() > 0)
    return (
        _aggregate_zone_pairs(valid_trips)
        .select(*ZONE_PAIR, "lower_secs", "trips")
        .toDF("src", "dst", "cost", "trips")
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path ``best_secs`` over :func:`build_travel_time_edges`, with each pair's ``direct_secs``."""
    edges = stage(build_travel_time_edges(trips).drop("trips"))
    shortest_times = shortest_paths(edges).withColumnRenamed("cost", "best_secs")
    travel_times = shortest_times.join(shuffled(edges), ["src", "dst"], "left")
    return travel_times.toDF("from_zone", "to_zone", "best_secs", "direct_secs")


def find_frequent_corridors(
    trips: DataFrame, cells_per_degree: int = 128, support_divisor: int = 5000
) -> DataFrame:
    """Find origin-destination cell pairs with at least ``1 / support_divisor`` of the trips between known zones.

    Both endpoints are inside known zones, which bounds the number of pairs, so the counts are exact.
    """
    aliases = ("from_x", "from_y", "to_x", "to_y")
    cell_cols = (
        grid_cell(coord_col, cells_per_degree).alias(alias)
        for coord_col, alias in zip(PICKUP_COORDS + DROPOFF_COORDS, aliases)
    )
    counts = (
        trips.where(has_known_zones())
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("est_trips"))
    )
    counts, metrics = stage_with_metrics(counts, trips=F.sum("est_trips"))
    total_trips = F.lit(metrics["trips"]).cast("long")
    return counts.where(F.col("est_trips") * support_divisor >= total_trips).withColumn(
        "total_trips", total_trips
    )
