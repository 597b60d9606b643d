"""K-means clustering of pickup locations, to find waiting positions close to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.functions.measures import grid_cell
from kerbline.operators.trips import PICKUP_COORDS
from kerbline.staging import stage, stage_with_metrics

# Cells are about 100 m wide, far smaller than a city's clusters.
CELLS_PER_DEGREE = 1024
# Convergence threshold: stop when moving every centre to its cluster mean saves less than this fraction of the cost.
MIN_GAIN = 0.002


def fit_centres(
    pickups_df: DataFrame, num_centres: int = 20, seed: int = 1
) -> list[tuple[float, float]]:
    """Fit ``num_centres`` cluster centres, or one per distinct pickup point if there are fewer.

    Centres are initialized by k-means on the means of small grid cells, at a cost independent of the trip count, then
    refined by Lloyd's algorithm on the exact points. The highest-cost clusters are split until there are enough.
    """
    points_df = stage(
        pickups_df.groupBy(*PICKUP_COORDS).agg(F.count("*").alias("trips"))
    )
    centres = _init_centres(points_df, num_centres, seed)
    while centres:
        clusters = _compute_cluster_stats(points_df, centres)
        gain, cost = (
            sum(cluster[name] for cluster in clusters) for name in ("gain", "cost")
        )
        splittable = sorted(
            (row for row in clusters if row.west != row.east), key=lambda row: -row.cost
        )
        to_split = splittable[: num_centres - len(clusters)]
        if not to_split and gain <= MIN_GAIN * cost:
            return sorted(
                (cluster.centre_lon, cluster.centre_lat) for cluster in clusters
            )
        # Use the exact point for a single-point cluster, as its mean may have rounding error.
        updated_centres = [
            row.west if row.west == row.east else row.mean
            for row in clusters
            if row not in to_split
        ]
        centres = [
            tuple(position)
            for position in updated_centres
            + [point for row in to_split for point in (row.west, row.east)]
        ]
    return []


def _weighted_mean_sql(expr: str) -> str:
    return f"sum(trips * ({expr})) / sum(trips)"


def _init_centres(
    points_df: DataFrame, num_centres: int, seed: int
) -> list[tuple[float, float]]:
    cells_df = points_df.groupBy(
        *(grid_cell(name, CELLS_PER_DEGREE) for name in PICKUP_COORDS)
    ).agg(
        *(
            F.expr(_weighted_mean_sql(name)).alias(axis)
            for name, axis in zip(PICKUP_COORDS, "xy")
        ),
        F.sum("trips").alias("trips"),
    )
    means_df, metrics = stage_with_metrics(
        cells_df.select("x", "y", "trips"),
        spread=F.expr("sqrt(var_pop(x) + var_pop(y))"),
    )
    if metrics["spread"] is None:
        return []
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        means_df
    )
    kmeans = KMeans(
        k=max(num_centres, 2),
        weightCol="trips",
        seed=seed,
        maxIter=100,
        tol=metrics["spread"] / 200,
    )
    return [
        (float(x), float(y))
        for x, y in kmeans.fit(features_df).clusterCenters()[:num_centres]
    ]


def _compute_cluster_stats(
    points_df: DataFrame, centres: Sequence[tuple[float, float]]
) -> list[Row]:
    """Collect each non-empty cluster's ``cost``, ``mean``, two extreme points and ``gain`` from recentring."""
    delta_lon = "pickup_lon - centre_lon"
    delta_lat = "pickup_lat - centre_lat"
    mean_delta_lon = _weighted_mean_sql(delta_lon)
    mean_delta_lat = _weighted_mean_sql(delta_lat)
    agg_exprs = (
        f"sum(trips * (pow({delta_lon}, 2) + pow({delta_lat}, 2))) AS cost",
        f"array(centre_lon + {mean_delta_lon}, centre_lat + {mean_delta_lat}) AS mean",
        "sum(trips) AS weight",
        "min(array(pickup_lon, pickup_lat)) AS west",
        "max(array(pickup_lon, pickup_lat)) AS east",
    )
    clusters_df = (
        with_nearest_centre(points_df, centres)
        .groupBy("centre_lon", "centre_lat")
        .agg(*map(F.expr, agg_exprs))
    )
    gain = F.expr(
        "weight * (pow(mean[0] - centre_lon, 2) + pow(mean[1] - centre_lat, 2))"
    )
    return clusters_df.withColumn("gain", gain).collect()


def with_nearest_centre(
    pickups_df: DataFrame, centres: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add the ``cluster_no``, ``centre_lon`` and ``centre_lat`` of the nearest centre."""
    lon, lat = PICKUP_COORDS
    squared_distances = ", ".join(
        f"pow({lon} - ({x!r}D), 2) + pow({lat} - ({y!r}D), 2)" for x, y in centres
    )
    lons, lats = (
        F.lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )
    return (
        pickups_df.withColumn(
            "gaps", F.expr(f"CAST(array({squared_distances}) AS ARRAY<DOUBLE>)")
        )
        .withColumn(
            "cluster_no", F.expr("int(array_position(gaps, array_min(gaps))) - 1")
        )
        .withColumns(
            {
                "centre_lon": F.get(lons, "cluster_no"),
                "centre_lat": F.get(lats, "cluster_no"),
            }
        )
        .drop("gaps")
    )
