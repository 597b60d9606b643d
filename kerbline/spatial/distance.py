"""Distance join: find pairs of shapes within a given planar distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.spatial.pairs import ShapePairs


def join_within_distance(
    left: DataFrame, right: DataFrame, max_distance: float
) -> DataFrame:
    """Return one row per pair of shapes at most ``max_distance`` apart, with their minimum ``distance``.

    The distance is exactly 0 if the shapes intersect, including when one contains the other.
    """
    pairs = ShapePairs(left, right)
    a, b = planar.ends("a"), planar.ends("b")
    endpoint_distances = (
        planar.distance_to_segment(*segment, endpoint)
        for segment, other in ((a, b), (b, a))
        for endpoint in other
    )
    segment_distances = pairs.nearby_pieces(reach=max_distance * (1 + 1e-9)).selectExpr(
        "a_shape",
        "b_shape",
        f"IF({planar.segments_intersect(a, b)}, 0D, least({', '.join(endpoint_distances)})) AS distance",
    )
    min_distances = (
        segment_distances.unionByName(
            pairs.enclosed_marks().selectExpr("a_shape", "b_shape", "0D AS distance")
        )
        .groupBy("a_shape", "b_shape")
        .agg(F.min("distance").alias("distance"))
        .where(F.col("distance") <= max_distance)
    )
    return pairs.with_rows(min_distances).select(*pairs.row_columns(), "distance")
