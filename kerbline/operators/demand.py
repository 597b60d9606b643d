"""Pickup and drop-off demand by location and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import try_sum_counts, date_of, grid_cell
from kerbline.graphs import connected_components
from kerbline.operators.drivers import has_driver
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS, has_coordinates
from kerbline.operators.zones import NO_ZONE, ZoneIndex
from kerbline.staging import shuffled, stage_with_metrics


def filter_pickups_in_zones(trips: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the trips whose pickup is inside a zone, with that ``zone`` added."""
    return zones.label(trips, zone=PICKUP_COORDS).where(F.col("zone") != NO_ZONE)


def filter_dropoffs_outside_zones(trips: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the trips whose drop-off is outside all zones."""
    return (
        zones.label(trips, zone=DROPOFF_COORDS)
        .where(F.col("zone") == NO_ZONE)
        .drop("zone")
    )


def count_hourly_pickups(pickups: DataFrame) -> DataFrame:
    """Count ``trips`` per ``zone`` and ``pickup_hour`` across all dates."""
    return pickups.groupBy("zone", "pickup_hour").agg(F.count("*").alias("trips"))


def find_peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return each zone's busiest hour from :func:`count_hourly_pickups`, breaking ties by earliest hour."""
    rank_window = Window.partitionBy("zone").orderBy(F.desc("trips"), "pickup_hour")
    return (
        hourly_counts.withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .drop("place")
    )


def count_dropoffs_by_zone(trips: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count ``dropoffs`` and ``clean_dropoffs`` (trips with all coordinates) per ``zone``, including ``NA``."""
    return (
        zones.label(trips, zone=DROPOFF_COORDS)
        .groupBy("zone")
        .agg(
            F.count("*").alias("dropoffs"),
            F.count_if(has_coordinates()).alias("clean_dropoffs"),
        )
    )


def estimate_distinct_drivers(pickups: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count ``trips`` and estimate distinct drivers (``est_drivers``) per ``zone`` and ``period`` (a date or ``all``).

    Daily theta sketches are merged for the whole period, so the trips are scanned once. The estimate depends only
    on the set of licences, not on row order. With the default sketch size it is exact up to 16,384 drivers
    and has a standard error of 0.8% above that.
    """
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        pickups.where(has_driver())
        .groupBy("zone", date_of("pickup_ts").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.theta_sketch_agg("license", sketch_bits).alias("sketch"),
        )
        .withColumn("period", F.expr("explode(array(string(day), 'all'))"))
        .groupBy("zone", "period")
        .agg(F.sum("trips").alias("trips"), estimate.alias("est_drivers"))
    )


def compute_load_curve(trips: DataFrame) -> DataFrame:
    """Count in-progress ``trips`` and their ``passengers`` at each minute boundary, ``minute_ts``.

    Trips are pre-aggregated by their first and last minute, so the number of exploded rows depends on the
    length of the period rather than the number of trips.
    """
    start_minute, end_minute = (
        F.ceil(F.unix_seconds(ts_col) / 60) for ts_col in ("pickup_ts", "dropoff_ts")
    )
    return (
        trips.where(start_minute < end_minute)
        .groupBy(
            start_minute.alias("first_minute"), (end_minute - 1).alias("last_minute")
        )
        .agg(
            F.count("*").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
        )
        .withColumn("minute", F.explode(F.sequence("first_minute", "last_minute")))
        .groupBy(F.timestamp_seconds(F.col("minute") * 60).alias("minute_ts"))
        .agg(
            F.sum("trips").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
        )
    )


def build_heatmap(
    trips: DataFrame, levels: Sequence[int] = (128, 512, 2048)
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` with valid coordinates per grid cell at each ``cells_per_degree`` level.

    Only the finest level is aggregated from the trips; coarser levels are rolled up from it.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"Every level must divide the finest one: {levels}")
    scale_factor = finest_level / F.col("cells_per_degree")
    return (
        trips.selectExpr(
            "stack(2, pickup_lon, pickup_lat, true, dropoff_lon, dropoff_lat, false) AS (x, y, is_pickup)"
        )
        .where("abs(x) <= 180 AND abs(y) <= 90")
        .groupBy(
            grid_cell("x", finest_level).alias("fine_x"),
            grid_cell("y", finest_level).alias("fine_y"),
        )
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy(
            "cells_per_degree",
            F.floor(F.col("fine_x") / scale_factor).alias("cell_x"),
            F.floor(F.col("fine_y") / scale_factor).alias("cell_y"),
        )
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def find_hotspots(
    pickups: DataFrame,
    cells_per_degree: int = 512,
    min_pickups: int = 2,
    support_divisor: int = 10_000,
) -> DataFrame:
    """Cluster dense grid cells that share an edge or corner into hotspots.

    A cell is dense if it has at least ``min_pickups`` and at least ``1 / support_divisor`` of all pickups. There are
    therefore at most ``support_divisor`` dense cells, which bounds the size of a hotspot. Each hotspot is
    identified by its minimum ``(cell_x, cell_y)``.
    """
    x, y = (grid_cell(name, cells_per_degree) for name in PICKUP_COORDS)
    counts = pickups.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(
        F.count("*").alias("pickups")
    )
    counts, metrics = stage_with_metrics(counts, pickups=F.sum("pickups"))
    dense_cells = counts.where(
        (F.col("pickups") >= min_pickups)
        & (F.col("pickups") * support_divisor >= (metrics["pickups"] or 0))
    )

    # Cells are adjacent if and only if they share a corner, so connecting each cell's four corners is sufficient.
    dense_cells = dense_cells.selectExpr("*", "concat(cell_x, ' ', cell_y) AS node")
    corner_edges = dense_cells.selectExpr(
        "*", "stack(3, 0, 1, 1, 0, 1, 1) AS (east, north)"
    ).selectExpr("node AS src", "concat(cell_x + east, ' ', cell_y + north) AS dst")
    hotspot_window = Window.partitionBy("component")
    min_cell = F.min(F.struct("cell_x", "cell_y")).over(hotspot_window)
    return dense_cells.join(
        shuffled(connected_components(corner_edges)), "node"
    ).select(
        "cell_x",
        "cell_y",
        "pickups",
        min_cell["cell_x"].alias("hotspot_x"),
        min_cell["cell_y"].alias("hotspot_y"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("pickups").over(hotspot_window).alias("hotspot_pickups"),
    )
