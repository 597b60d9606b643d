"""Load zones (named, ranked polygons) and build the spatial index for point-in-polygon lookups."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.json_parts import member_key
from kerbline.functions.json_values import json_integer, json_string
from kerbline.functions.planar import Point
from kerbline.functions.shapes import area
from kerbline.operators.features import decode_feature_collections
from kerbline.spatial.containment import (
    CELL_COLUMNS,
    DEFAULT_CELLS,
    contains,
    tessellate_polygons,
    size_stats_exprs,
    with_size_metrics,
)
from kerbline.staging import (
    broadcast_if_small,
    size_in_bytes,
    stage_with_metrics,
    with_expensive_columns,
)

log = logging.getLogger(__name__)

NO_ZONE = "NA"


class NoZonesError(ValueError):
    """Raised when the boundary files contain no usable zones."""


@dataclass(frozen=True)
class Zoning:
    """The ``zones`` from valid boundary files, and the ``rejected`` files with the reason in ``problem``."""

    zones: DataFrame
    rejected: DataFrame
    profile: Mapping[str, float]

    def required(self) -> Zoning:
        """Return ``self``, or raise if there are no polygons, since every point would be labelled ``NA``."""
        if not self.profile["polygons"]:
            raise NoZonesError(
                f"The boundaries give no usable zone: {self.profile['example'] or 'no polygon found'}"
            )
        return self

    def index(self, min_cells: int = DEFAULT_CELLS) -> ZoneIndex:
        """Build a spatial index of these zones, which must share one layer. Finer grids pay off with more points."""
        cells_df = (
            tessellate_polygons(
                self.zones, ["zone_rank", "zone"], self.profile, min_cells
            )
            .selectExpr(*CELL_COLUMNS, "struct(zone_rank, zone) AS label", "rings")
            .groupBy(*CELL_COLUMNS)
            .agg(
                F.expr("min(IF(rings IS NULL, label, NULL)) AS covering"),
                F.expr(
                    "collect_list(IF(rings IS NULL, NULL, struct(label, rings))) AS near"
                ),
            )
            .withColumn(
                "near",
                F.expr("filter(near, one -> covering IS NULL OR one.label < covering)"),
            )
        )
        return ZoneIndex.of(cells_df)


def load_zones(
    files_df: DataFrame, label: str = "name", priority: str = "cartodb_id"
) -> Zoning:
    """Parse boundary files (``file_name``, ``layer``, ``geojson``) into one row per feature.

    An entire file is rejected unless every feature is readable and has a string property ``label`` and
    an integer property ``priority``. ``zone_rank`` orders a layer's features by priority, then descending area,
    then file order; where zones overlap, the lowest rank takes precedence.
    """
    rejection_reason = (
        F.when(~F.col("readable"), "not a readable feature collection")
        .when(F.isnull("zone"), f"a feature has no string '{label}'")
        .when(F.isnull("priority"), f"a feature has no integer '{priority}'")
    )
    order_by_sql = "problem IS NOT NULL, priority, area DESC, file_name, feature_pos"
    rank_sql = f"row_number() OVER (PARTITION BY layer ORDER BY {order_by_sql})"
    properties = F.col("properties")
    features_df = (
        decode_feature_collections(files_df.select("file_name", "layer", "geojson"))
        .where("feature_pos IS NOT NULL OR NOT readable")
        .withColumn("zone", json_string(properties[member_key(label)]))
        .withColumns(
            {"priority": json_integer(properties[member_key(priority)]), "area": area()}
        )
        .repartition("layer")
        .withColumn(
            "problem",
            F.max(rejection_reason).over(Window.partitionBy("layer", "file_name")),
        )
        .where("problem IS NULL OR coalesce(feature_pos, 0) = 0")
        .drop("readable")
        .withColumn("geometry", F.expr("IF(problem IS NULL, geometry, NULL)"))
    )
    features_df, metrics = stage_with_metrics(
        with_size_metrics(features_df).withColumn("zone_rank", F.expr(rank_sql)),
        rejected=F.count("problem"),
        example=F.expr("min(concat(file_name, ': ', problem))"),
        **size_stats_exprs(),
    )
    if metrics["rejected"]:
        log.warning(
            "Rejected %d boundary file(s), such as %s",
            metrics["rejected"],
            metrics["example"],
        )
    return Zoning(
        zones=features_df.where("problem IS NULL").drop("problem"),
        rejected=features_df.where("problem IS NOT NULL").select(
            "file_name", "layer", "problem"
        ),
        profile=metrics,
    )


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of one zone layer, with one row per grid cell so that lookups are plain left joins.

    Most cells lie entirely inside one zone and store its label. Boundary cells list their candidate zones. If the
    index's measured size is small, it is broadcast to avoid shuffling the points; otherwise both sides are shuffled.
    """

    cells: DataFrame
    scales: Sequence[float]

    @classmethod
    def of(cls, cells_df: DataFrame) -> ZoneIndex:
        """Create an index from ``cells_df``, which may have been reloaded from storage."""
        cells_df, metrics = stage_with_metrics(
            cells_df, scales=F.collect_set("scale"), bytes=size_in_bytes(cells_df)
        )
        return cls(
            broadcast_if_small(cells_df, metrics["bytes"]),
            sorted(metrics["scales"]) or [1.0],
        )

    def label(
        self, df: DataFrame, skipped_ranks: str | None = None, **points: Point
    ) -> DataFrame:
        """For each ``name=(x, y)``, add a column with the first zone by rank that contains the point, or ``NA``.

        Points on a zone's boundary count as outside it. ``skipped_ranks`` may name an array column with the ranks
        of zones whose boundary the row is known to lie on. No rows are dropped or duplicated, and ``df`` may be streaming.
        """
        joined_df, label_exprs, temp_cols = df, {}, []
        rank_filter_sql = (
            f"NOT array_contains({skipped_ranks}, one.label.zone_rank) AND "
            if skipped_ranks
            else ""
        )
        for name, (x, y) in points.items():
            candidate_labels = []
            for level, scale in enumerate(self.scales):
                aliases = {
                    column: f"{name}_{column}_{level}" for column in self.cells.columns
                }
                join_condition = f"""{aliases["scale"]} = {scale!r}D
                    AND {aliases["cell_x"]} = floor({x} * {scale!r}D) AND {aliases["cell_y"]} = floor({y} * {scale!r}D)
                    AND NOT isnan({x} + {y})"""
                joined_df = joined_df.join(
                    self.cells.toDF(*aliases.values()), F.expr(join_condition), "left"
                )
                containing_zones_sql = f"filter({aliases['near']}, one -> {rank_filter_sql}{contains('one.rings', (x, y))})"
                candidate_labels += [
                    aliases["covering"],
                    f"IF(size({aliases['near']}) > 0, array_min({containing_zones_sql}.label), NULL)",
                ]
                temp_cols += aliases.values()
            label_exprs[name] = F.expr(
                f"coalesce(least({', '.join(candidate_labels)}).zone, '{NO_ZONE}')"
            )
        return with_expensive_columns(joined_df, **label_exprs).drop(*temp_cols)
