"""Build a road graph from driven routes and compute shortest paths on it.

A path no longer than the search radius (``reach``) stays within that distance of its source. Searches are therefore
partitioned by radius and by the similarly sized tile containing their source, and each partition receives only the
edges within range. No task needs the whole graph. The initial radius comes from the route's own length. Only a route
with gaps can exceed it, and is retried with a larger radius until a path is found or no reachable edges remain.

All paths from the same source node share one search, so the number of searches and replicated edges scales with
the size of the graph rather than the number of routes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import EARTH_RADIUS_KM, great_circle_km
from kerbline.operators.routes import extract_route_segments, route_km, route_lines
from kerbline.spatial.segments import END, SEGMENT_COLUMNS, START
from kerbline.staging import (
    broadcast_if_small,
    distribute_package,
    shuffled,
    size_in_bytes,
    stage,
    stage_with_metrics,
)

# Every search radius is this value times a power of four.
MIN_SEARCH_RADIUS_KM = 16
SEARCHES_PER_TASK = 500
PATHS_PER_TASK = 200_000
# Bounds the batch size, measured as searches in the batch * (nodes + edges in the tile).
MAX_ENTRIES_PER_BATCH = 16_000_000
TILE_COLUMNS = ["reach", "tile_0", "tile_1", "tile_2"]
ENDPOINTS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"


def compute_detours(routes: DataFrame) -> DataFrame:
    """Compute ``driven_km``, ``gaps``, ``shortest_km`` and ``detour_ratio`` for each non-stationary ``trip_id``.

    A gap is a line that does not start where the previous one ended. The shortest path runs from the route's first
    position to its last, and is null if they are not connected. The ratio is null for a route that has gaps or ends
    where it began.
    """
    routes = stage(routes.select("trip_id", "geometries"))
    gaps_expr = "filter(lines, (line, place) -> line[0] != element_at(get(lines, place - 1), -1))"
    endpoint_exprs = "lines[0][0]", "element_at(element_at(lines, -1), -1)"
    route_stats = stage(
        routes.select(
            "trip_id", route_km().alias("driven_km"), route_lines().alias("lines")
        )
        .where("exists(lines, line -> exists(line, position -> position != line[0]))")
        .selectExpr(
            "trip_id",
            "driven_km",
            f"size({gaps_expr}) AS gaps",
            *(
                f"{expr}[{axis}] AS {cols[axis]}"
                for expr, cols in zip(endpoint_exprs, (START, END))
                for axis in (0, 1)
            ),
        )
    )
    endpoint_pairs = route_stats.groupBy(*SEGMENT_COLUMNS).agg(
        F.min("driven_km").alias("guess_km")
    )
    paths = compute_shortest_paths(
        extract_route_segments(routes).select(*SEGMENT_COLUMNS).distinct(),
        endpoint_pairs,
    )
    ratio_expr = (
        "IF(gaps = 0, try_divide(driven_km, shortest_km), NULL) AS detour_ratio"
    )
    return route_stats.join(shuffled(paths), list(SEGMENT_COLUMNS)).selectExpr(
        "trip_id", "driven_km", "gaps", "shortest_km", ratio_expr
    )


def _to_geocentric(lon: str, lat: str) -> Column:
    """Convert to geocentric coordinates in kilometres, so tiles are continuous across the poles and antimeridian."""
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.array(*(EARTH_RADIUS_KM * component for component in unit_vector))


def compute_shortest_paths(roads: DataFrame, endpoint_pairs: DataFrame) -> DataFrame:
    """Compute ``shortest_km`` over undirected ``roads`` for distinct ``endpoint_pairs``, both given as x1, y1, x2, y2.

    ``guess_km`` is each pair's estimated path length. A poor estimate affects only the run time, not the result.
    """
    distribute_package(roads.sparkSession)
    position_cols = {"start": _to_geocentric(*START)}
    edges = roads.selectExpr(
        "stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS (x1, y1, x2, y2)"
    )
    edges = stage(
        edges.withColumns({"km": great_circle_km(*SEGMENT_COLUMNS), **position_cols})
    )
    initial_radius = f"{MIN_SEARCH_RADIUS_KM} * pow(4, ceil(log(4, greatest(1.001 * guess_km / {MIN_SEARCH_RADIUS_KM}, 1))))"
    searches = stage(
        endpoint_pairs.selectExpr(*SEGMENT_COLUMNS, f"{initial_radius} AS reach")
    )
    resolved = []
    while True:
        results, metrics = stage_with_metrics(
            _search_tiles(edges, searches.withColumns(position_cols)),
            open=F.count_if("is_open"),
        )
        resolved.append(
            results.where("NOT is_open").select(*SEGMENT_COLUMNS, "shortest_km")
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved)
        searches = results.where("is_open").selectExpr(
            *SEGMENT_COLUMNS, "4 * reach AS reach"
        )


def _search_tiles(steps: DataFrame, searches: DataFrame) -> DataFrame:
    """Run the searches per tile. Skewed tiles are salted across tasks, with their edges (``steps``) replicated."""
    tiled_searches = searches.selectExpr(
        "*",
        *(f"floor(start[{axis}] / (2 * reach)) AS tile_{axis}" for axis in range(3)),
    )
    num_tasks = F.greatest(
        F.count_distinct(*START) / SEARCHES_PER_TASK, F.count("*") / PATHS_PER_TASK
    )
    tiles = tiled_searches.groupBy(TILE_COLUMNS).agg(F.ceil(num_tasks).alias("shares"))
    tiles, metrics = stage_with_metrics(
        tiles,
        reaches=F.collect_set("reach"),
        bytes=size_in_bytes(tiles),
        shares=F.sum("shares"),
    )
    tiles = broadcast_if_small(tiles, metrics["bytes"])
    tiled_edges = steps.withColumn(
        "reach", F.explode(F.lit(sorted(metrics["reaches"]) or [1.0]))
    )
    for axis in range(3):
        tile_bounds = ", ".join(
            f"floor(start[{axis}] / (2 * reach) + {offset})"
            for offset in (-0.501, 0.501)
        )
        tiled_edges = tiled_edges.selectExpr(
            "*", f"explode(sequence({tile_bounds})) AS tile_{axis}"
        )

    def group_by_salted_tile(df: DataFrame, salt: Column):
        # Both sides derive from the tiles, so toDF assigns new attribute ids to avoid self-join ambiguity.
        salted = df.drop("start").join(tiles, TILE_COLUMNS).withColumn("share", salt)
        return (
            salted.toDF(*salted.columns)
            .repartition(metrics["shares"] or 1, *TILE_COLUMNS, "share")
            .groupBy(*TILE_COLUMNS, "share")
        )

    search_groups = group_by_salted_tile(
        tiled_searches, F.pmod(F.xxhash64(*START), "shares")
    )
    cogrouped = search_groups.cogroup(
        group_by_salted_tile(tiled_edges, F.expr("explode(sequence(0L, shares - 1))"))
    )
    return cogrouped.applyInArrow(
        _search_tile,
        f"{ENDPOINTS_SCHEMA}, reach double, shortest_km double, is_open boolean",
    )


class _RoadGraph(NamedTuple):
    """A graph in compressed sparse row form: the outgoing edges of node ``i`` are ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    # For each edge, the head node index minus the tail node index.
    onward: np.ndarray
    km: np.ndarray


def _search_tile(searches: pa.Table, steps: pa.Table) -> pa.Table:
    positions = [
        np.column_stack([table[x], table[y]])
        for table in (steps, searches)
        for x, y in (START, END)
    ]
    nodes, node_ids = np.unique(
        np.concatenate(positions, dtype=float).view(complex).ravel(),
        return_inverse=True,
    )
    tails, heads, sources, targets = np.split(
        node_ids, np.cumsum([len(steps), len(steps), len(searches)])
    )
    order = np.argsort(tails)
    bounds = tails[order].searchsorted(np.arange(len(nodes) + 1))
    graph = _RoadGraph(bounds, (heads - tails)[order], steps["km"].to_numpy()[order])

    radii = searches["reach"].to_numpy()
    distances = np.empty(len(searches))
    hit_radius = np.empty(len(searches), bool)
    batch_ids = (
        np.unique(sources, return_inverse=True)[1]
        * (len(nodes) + len(steps))
        // MAX_ENTRIES_PER_BATCH
    )
    for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        distances[in_batch], hit_radius[in_batch] = _run_delta_stepping(
            graph, sources[in_batch], targets[in_batch], radii[0]
        )
    results = searches.select([*SEGMENT_COLUMNS, "reach"]).append_column(
        "shortest_km", pa.array(distances, mask=distances > radii)
    )
    return results.append_column("is_open", pa.array(hit_radius & (distances > radii)))


def _run_delta_stepping(
    graph: _RoadGraph, sources: np.ndarray, targets: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's distance (optimal if within ``reach``) and whether its search was truncated at that radius.

    Runs delta-stepping from all distinct sources at once. Each search keeps a tentative distance for every node, and
    stops as soon as none of its target distances can improve.
    """
    num_nodes = len(graph.bounds) - 1
    degree = np.diff(graph.bounds)
    delta = np.nansum(graph.km) / max(len(graph.km), 1)
    unique_sources, search_ids = np.unique(sources, return_inverse=True)
    frontier = np.arange(len(unique_sources)) * num_nodes + unique_sources
    targets = search_ids * num_nodes + targets
    distances = np.full(len(unique_sources) * num_nodes, np.inf)
    hit_radius = np.zeros(len(unique_sources), bool)
    distances[frontier] = 0
    while len(frontier):
        max_target_km = np.zeros(len(unique_sources))
        np.maximum.at(max_target_km, search_ids, distances[targets])
        km = distances[frontier]
        frontier_search_ids = frontier // num_nodes
        hit_radius[frontier_search_ids[km > reach]] = True
        can_improve = (km <= reach) & (km < max_target_km[frontier_search_ids])
        in_bucket = km <= km.min() + delta

        active = np.flatnonzero(can_improve & in_bucket)
        nodes = frontier[active] - frontier_search_ids[active] * num_nodes
        edge_counts = degree[nodes]
        tail_idx = np.repeat(np.arange(len(active)), edge_counts)
        edge_idx = (graph.bounds[nodes + 1] - np.cumsum(edge_counts))[
            tail_idx
        ] + np.arange(len(tail_idx))
        neighbours = frontier[active][tail_idx] + graph.onward[edge_idx]
        candidate_km = km[active][tail_idx] + graph.km[edge_idx]
        improved = np.flatnonzero(candidate_km < distances[neighbours])
        np.minimum.at(distances, neighbours[improved], candidate_km[improved])
        frontier = np.sort(
            np.concatenate(
                [[-1], frontier[can_improve & ~in_bucket], neighbours[improved]]
            )
        )
        frontier = frontier[np.flatnonzero(frontier[1:] != frontier[:-1]) + 1]
    return distances[targets], hit_radius[search_ids]
