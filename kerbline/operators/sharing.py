"""Find rideshare partners: trips in different cabs with nearby pickups, nearby dropoffs and similar pickup times.

This is a spatiotemporal self-join. One shuffle hashes the trips into buckets by blocks of pickup time and location.
Trips near a block boundary are replicated to adjacent blocks, so a bucket holds all partners of its own trips. The
number of pairs is quadratic in density, so pairs are counted locally in bounded batches and never shuffled or stored.

Candidates with the same pickup time and endpoints are collapsed into one *ride*, so duplicates are counted in bulk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import EARTH_RADIUS_KM
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS
from kerbline.staging import (
    broadcast_if_small,
    distribute_package,
    size_in_bytes,
    stage_with_metrics,
    stage_as_parquet,
)

MAX_GAP_SECS = 300
MAX_DISTANCE_KM = 0.5
# Block size along the time, north and east axes, in multiples of the match radius.
BLOCK_REACHES = (12, 32, 32)
# Slightly more than one match radius, so floating-point rounding cannot drop a match.
MARGIN = 1.000001
TRIPS_PER_BUCKET = 100_000
# Skew threshold: a bucket with more trips than this is split into tiles.
CROWDED_TRIPS = 600_000
PAIRS_AT_ONCE = 16_384
NO_PARTNER = 1 << 62
ENDPOINT_COLUMNS = (*PICKUP_COORDS, *DROPOFF_COORDS)
MATCH_COLUMNS = ("medallion", "pickup_secs", *ENDPOINT_COLUMNS)
TILE_COLUMNS = ["bucket", "tile_row", "tile_column"]


class _Grid(NamedTuple):
    """The time and distance thresholds for a match, and the reference meridian for the east axis."""

    max_gap_secs: int
    max_apart_radians: float
    meridian: float


def with_rideshare_partners(
    trips: DataFrame,
    *kept: str,
    max_gap_secs: int = MAX_GAP_SECS,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Return each ``trip_id``, its ``kept`` columns and its number of ``partners`` with a different ``medallion``.

    ``partner_trip_id`` is the partner nearest in time (lowest id on a tie), and ``gap_secs`` is the time difference.
    """
    distribute_package(trips.sparkSession)
    output_cols = ["trip_id", *kept]
    trips = trips.withColumns(
        {
            "pickup_secs": F.unix_seconds("pickup_ts"),
            "row": F.monotonically_increasing_id(),
        }
    )
    trips = stage_as_parquet(
        trips.select(*dict.fromkeys([*output_cols, *MATCH_COLUMNS, "row"]))
    ).dropna(subset=MATCH_COLUMNS)
    num_trips, meridian = trips.agg(F.count("*"), F.avg(PICKUP_COORDS[0])).first()
    grid = _Grid(max_gap_secs, max_distance_km / EARTH_RADIUS_KM, meridian or 0.0)
    num_buckets = max(
        math.ceil(num_trips / TRIPS_PER_BUCKET),
        trips.sparkSession.sparkContext.defaultParallelism,
    )

    bucketed = _assign_buckets(trips, num_buckets, grid)
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / CROWDED_TRIPS).alias("shares"))
        .where("shares > 1")
    )
    skewed_buckets, metrics = stage_with_metrics(
        skewed_buckets,
        bytes=size_in_bytes(skewed_buckets),
        tiles=F.expr("sum(shares * shares)"),
    )
    if not metrics["tiles"]:
        return _find_partners_by_group(
            bucketed, ["bucket"], num_buckets, output_cols, grid
        )

    skewed_buckets = broadcast_if_small(skewed_buckets, metrics["bytes"])
    best_match_expr = (
        "min(struct(gap_secs, partner_trip_id)) FILTER (WHERE partners > 0) AS best"
    )
    skewed_results = (
        _find_partners_by_group(
            _split_buckets_into_tiles(bucketed.join(skewed_buckets, "bucket")),
            TILE_COLUMNS,
            metrics["tiles"],
            [*output_cols, "row"],
            grid,
        )
        .groupBy("row")
        .agg(
            *(F.first(name).alias(name) for name in output_cols),
            F.sum("partners").alias("partners"),
            F.expr(best_match_expr),
        )
        .select(*output_cols, "partners", "best.partner_trip_id", "best.gap_secs")
    )
    return _find_partners_by_group(
        bucketed.join(skewed_buckets, "bucket", "anti"),
        ["bucket"],
        num_buckets,
        output_cols,
        grid,
    ).union(skewed_results)


def _assign_buckets(trips: DataFrame, num_buckets: int, grid: _Grid) -> DataFrame:
    """Make each trip a candidate (``offers``) in every ``bucket`` within range, and a query (``asks``) in its own."""
    lon = F.radians(F.col(PICKUP_COORDS[0]) - grid.meridian)
    lat = F.radians(PICKUP_COORDS[1])
    # The axes are scaled so that partners differ by at most 1 on each, anywhere on the globe.
    axes = {
        "along_time": F.col("pickup_secs") / max(grid.max_gap_secs, 1),
        "along_north": lat / grid.max_apart_radians,
        "along_east": F.cos(lat) * F.sin(lon) / grid.max_apart_radians,
    }

    def bucket_id(offsets: tuple[float, ...]) -> Column:
        block = (
            F.floor((F.col(axis) + offset) / size + 0.5)
            for axis, offset, size in zip(axes, offsets, BLOCK_REACHES)
        )
        return F.pmod(F.xxhash64(*block), F.lit(num_buckets))

    buckets_in_range = F.array_distinct(
        F.array(*map(bucket_id, product((-MARGIN, MARGIN), repeat=len(axes))))
    )
    bucketed = trips.withColumns(axes).withColumn("bucket", F.explode(buckets_in_range))
    return bucketed.withColumns(
        {"asks": F.col("bucket") == bucket_id((0, 0, 0)), "offers": F.lit(True)}
    )


def _split_buckets_into_tiles(bucketed: DataFrame) -> DataFrame:
    """Salt each bucket into ``shares`` x ``shares`` tiles. A query spans one tile row, a candidate one tile column."""
    salt = F.pmod(F.xxhash64("row"), "shares")
    all_salts = F.expr("explode(sequence(0L, shares - 1))")
    queries = bucketed.where("asks").withColumns(
        {"tile_row": salt, "tile_column": all_salts, "offers": F.lit(False)}
    )
    return queries.unionByName(
        bucketed.withColumns(
            {"tile_row": all_salts, "tile_column": salt, "asks": F.lit(False)}
        )
    )


def _find_partners_by_group(
    bucketed: DataFrame,
    group_cols: list[str],
    num_partitions: int,
    output_cols: list[str],
    grid: _Grid,
) -> DataFrame:
    """Match each query trip against the candidates in its group, returning ``output_cols`` and the partner columns."""
    schema_df = bucketed.selectExpr(
        *output_cols,
        "bigint(NULL) partners",
        "trip_id partner_trip_id",
        "bigint(NULL) gap_secs",
    )
    partitioned = bucketed.select(
        *dict.fromkeys([*output_cols, *MATCH_COLUMNS]), "asks", "offers", *group_cols
    ).repartition(num_partitions, *group_cols)
    return partitioned.groupBy(group_cols).applyInArrow(
        lambda trips: _count_partners(trips, output_cols, grid), schema_df.schema
    )


def _count_partners(trips: pa.Table, output_cols: list[str], grid: _Grid) -> pa.Table:
    # Sort by id so that row indices can stand in for ids when breaking ties.
    trips, num_trips = trips.sort_by("trip_id"), len(trips)
    secs = trips["pickup_secs"].to_numpy()
    cab_ids = trips["medallion"].combine_chunks().dictionary_encode().indices.to_numpy()
    endpoints, coords = _project_endpoints(trips, grid)
    unique_secs, time_idx = np.unique(secs, return_inverse=True)
    # A cell is slightly over two match radii wide, so a trip's partners span at most two adjacent cells per axis.
    keys = _encode_cell_keys(coords / (2 * MARGIN)) + time_idx
    min_cell_keys = _encode_cell_keys((coords - MARGIN) / (2 * MARGIN))

    queries, candidates = (
        np.flatnonzero(trips[role].to_numpy()) for role in ("asks", "offers")
    )
    queries = queries[np.argsort((min_cell_keys + time_idx)[queries])]
    ride_columns = [*(trips[name].to_numpy() for name in ENDPOINT_COLUMNS), keys]
    candidates = candidates[
        np.lexsort([column[candidates] for column in (cab_ids, *ride_columns)])
    ]
    is_new_ride = np.ones(len(candidates), bool)
    is_new_ride[1:] = np.any(
        [np.diff(column[candidates]) != 0 for column in ride_columns], axis=0
    )
    ride_ids = np.cumsum(is_new_ride) - 1
    ride_offsets = np.flatnonzero(is_new_ride)
    ride_sizes = np.bincount(ride_ids)
    ride_cab_keys = ride_ids * num_trips + cab_ids[candidates]
    # A ride's best partner is its lowest id. Queries from that same cab fall back to the lowest id of another cab.
    primary_rows = np.minimum.reduceat(candidates, ride_offsets)
    fallback_rows = np.minimum.reduceat(
        np.where(
            cab_ids[candidates] == cab_ids[primary_rows][ride_ids],
            NO_PARTNER,
            candidates,
        ),
        ride_offsets,
    )

    start_keys = min_cell_keys[queries] + unique_secs.searchsorted(
        secs[queries] - grid.max_gap_secs
    )
    end_keys = min_cell_keys[queries] + unique_secs.searchsorted(
        secs[queries] + grid.max_gap_secs, "right"
    )
    point_sets = [
        (points.take(queries, axis=0), points.take(primary_rows, axis=0))
        for points in endpoints
    ]
    max_chord = 2 * math.sin(min(grid.max_apart_radians, math.pi) / 2)
    partner_counts = np.zeros(len(queries), np.int64)
    best_match_keys = np.full(len(queries), NO_PARTNER)
    for query_idx, ride_idx in _iter_candidate_pairs(
        start_keys, end_keys, keys[primary_rows]
    ):
        for query_points, ride_points in point_sets:
            diffs = query_points.take(query_idx, axis=0) - ride_points.take(
                ride_idx, axis=0
            )
            in_range = np.flatnonzero(
                np.einsum("ij,ij->i", diffs, diffs) <= max_chord**2
            )
            query_idx = query_idx[in_range]
            ride_idx = ride_idx[in_range]
        query_rows = queries[query_idx]
        match_rows = primary_rows[ride_idx]
        match_counts = ride_sizes[ride_idx]
        is_same_cab = cab_ids[query_rows] == cab_ids[match_rows]
        multi_trip_idx = np.flatnonzero(match_counts > 1)
        same_cab_counts = is_same_cab.astype(np.int64)
        lookup_keys = (
            ride_idx[multi_trip_idx] * num_trips + cab_ids[query_rows[multi_trip_idx]]
        )
        same_cab_counts[multi_trip_idx] = ride_cab_keys.searchsorted(
            lookup_keys, "right"
        ) - ride_cab_keys.searchsorted(lookup_keys)
        np.add.at(partner_counts, query_idx, match_counts - same_cab_counts)
        np.minimum.at(
            best_match_keys,
            query_idx,
            np.abs(secs[query_rows] - secs[match_rows]) * num_trips
            + np.where(is_same_cab, fallback_rows[ride_idx], match_rows),
        )

    gap_secs, partner_rows = (
        pa.array(part, mask=partner_counts == 0)
        for part in np.divmod(best_match_keys, num_trips)
    )
    partner_cols = {
        "partners": partner_counts,
        "partner_trip_id": trips["trip_id"].take(partner_rows),
        "gap_secs": gap_secs,
    }
    return pa.table(
        {name: trips[name].take(queries) for name in output_cols} | partner_cols
    )


def _project_endpoints(
    trips: pa.Table, grid: _Grid
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return both endpoints as unit vectors, and as four scaled coordinates on which partners differ by at most 1."""
    endpoints, coords = [], []
    for lon, lat in (PICKUP_COORDS, DROPOFF_COORDS):
        lon = np.radians(trips[lon].to_numpy() - grid.meridian)
        lat = np.radians(trips[lat].to_numpy())
        endpoints.append(
            np.column_stack(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )
        )
        coords += lat, endpoints[-1][:, 1]
    return endpoints, np.column_stack(coords) / grid.max_apart_radians


def _encode_cell_keys(cells: np.ndarray) -> np.ndarray:
    """Pack four cell coordinates into an int64, leaving the low 32 bits for a time index. Distant cells may collide."""
    return (np.floor(cells).astype(np.int64) << np.array([56, 48, 40, 32])).sum(axis=1)


def _iter_candidate_pairs(
    start_keys: np.ndarray, end_keys: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query index, key index) pairs by range-scanning the sorted ``keys``.

    Each query's time range is scanned in its base cell and in the cells offset by +1 along any combination of axes.
    """
    for cell_offset in (
        _encode_cell_keys(np.array(list(product((0, 1), repeat=len(ENDPOINT_COLUMNS)))))
        if len(keys)
        else ()
    ):
        lows = keys.searchsorted(start_keys + cell_offset)
        query_idx = np.flatnonzero(
            keys.take(lows, mode="clip") < end_keys + cell_offset
        )
        highs = keys.searchsorted(end_keys[query_idx] + cell_offset)
        sizes = highs - lows[query_idx]
        batch_bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1
        for batch_queries, batch_highs, batch_sizes in zip(
            *(np.split(values, batch_bounds) for values in (query_idx, highs, sizes))
        ):
            yield np.repeat(batch_queries, batch_sizes), np.repeat(
                batch_highs - np.cumsum(batch_sizes), batch_sizes
            ) + np.arange(batch_sizes.sum())
