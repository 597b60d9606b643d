"""Bounding box overlap join, the filter step of every shape-to-shape operator.

No single cell size suits both very small and very large shapes, so the join uses a hierarchical grid with each
level 16 times coarser than the last. A box is indexed at the native level for its size and probes the coarser
levels where the other side has boxes. Two boxes are compared only at the larger one's level, so candidate pairs
are close relative to their size, regardless of data density. Pairs are deduplicated without another shuffle
by the reference point method: each is kept only in the cell containing the lower left corner of its overlap
(Dittrich and Seeger, "Data Redundancy and Duplicate Detection in Spatial Join Processing", 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.spatial.crowds import join_on_cells
from kerbline.staging import stage_with_metrics

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Above this row count ratio, the smaller side is measured as a broadcast candidate.
SIZE_IMBALANCE_RATIO = 10


def log_size(bbox_columns: Sequence[str] = BBOX_COLUMNS) -> str:
    """Return SQL for log2 of a box's size, with a lower bound so cell indices fit in 64 bits, even for points."""
    xmin, ymin, xmax, ymax = bbox_columns
    min_size = f"1e-11 * greatest(abs({xmin}), abs({ymin}), 256D)"
    return f"least(log2(greatest({xmax} - {xmin}, {ymax} - {ymin}, {min_size})), 1020D)"


def with_grid_level(
    df: DataFrame, bbox_columns: Sequence[str] = BBOX_COLUMNS
) -> DataFrame:
    """Add ``home``, each box's native grid level: the finest whose cells are at least half the box's size."""
    return df.withColumn(
        "home", F.expr(f"int(ceil(({log_size(bbox_columns)} - 1) / 4))")
    )


def side_stats_exprs() -> dict[str, Column]:
    """Return aggregates over :func:`with_grid_level` for each side's levels and row count, split by ``is_left``."""
    level_exprs = {
        "left": "IF(is_left, home, NULL)",
        "right": "IF(is_left, NULL, home)",
    }
    return {
        f"{side}_{name}": F.expr(f"{agg_func}({level_expr})")
        for side, level_expr in level_exprs.items()
        for name, agg_func in (("levels", "collect_set"), ("count", "count"))
    }


@dataclass(frozen=True)
class StagedBoxes:
    """A staged DataFrame with :data:`BBOX_COLUMNS`, plus its native grid levels and row count."""

    rows: DataFrame
    levels: Sequence[int]
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> StagedBoxes:
        """Stage a DataFrame and collect its grid levels and row count."""
        staged, metrics = stage_with_metrics(
            with_grid_level(df), levels=F.collect_set("home"), count=F.count("*")
        )
        return cls(staged, sorted(metrics["levels"]) or [0], metrics["count"])

    @classmethod
    def sides(
        cls, staged: DataFrame, stats: Mapping[str, Any]
    ) -> tuple[StagedBoxes, ...]:
        """Split a DataFrame staged with :func:`side_stats_exprs` into its left and right sides."""
        return tuple(
            cls(
                staged.where(side_filter),
                sorted(stats[f"{side}_levels"]) or [0],
                stats[f"{side}_count"],
            )
            for side, side_filter in (("left", "is_left"), ("right", "NOT is_left"))
        )


def join_overlapping_boxes(
    left: StagedBoxes,
    right: StagedBoxes,
    on: Sequence[str] = (),
    keep_boxes: bool = False,
) -> DataFrame:
    """Join rows whose bounding boxes overlap or touch and whose ``on`` keys match, returning each pair once.

    The result has the join keys and structs ``a`` and ``b`` with each side's remaining columns. The structs
    include :data:`BBOX_COLUMNS` only if ``keep_boxes`` is set.
    """
    is_imbalanced = SIZE_IMBALANCE_RATIO * min(left.count, right.count) < max(
        left.count, right.count
    )
    small_side = (
        ("left" if left.count < right.count else "right") if is_imbalanced else None
    )
    # One side also probes its native level, so it is emitted twice. If both are shuffled, pick the smaller one.
    replicate_left = left.count < right.count and not is_imbalanced
    # Include the indexed side in the join key so that probe rows never match each other.
    left_cells = _explode_to_cells(
        left, "a", on, right.levels, replicate_left
    ).withColumn("left_hosts", F.col("hosts"))
    right_cells = _explode_to_cells(
        right, "b", on, left.levels, not replicate_left
    ).withColumn("left_hosts", ~F.col("hosts"))
    # Build the structs after the join so that unused columns are pruned before the shuffle.
    excluded_columns = (*on, "home", *(() if keep_boxes else BBOX_COLUMNS))
    structs = (
        F.struct(
            *(
                F.col(f"{side}_{name}").alias(name)
                for name in boxes.rows.drop(*excluded_columns).columns
            )
        ).alias(side)
        for side, boxes in (("a", left), ("b", right))
    )
    return (
        join_on_cells(
            left_cells,
            right_cells,
            [*on, "cell_x", "cell_y", "scale", "left_hosts"],
            small_side,
        )
        .where(
            """a_xmin <= b_xmax AND b_xmin <= a_xmax AND a_ymin <= b_ymax AND b_ymin <= a_ymax
                  AND floor(greatest(a_xmin, b_xmin) * scale) = cell_x
                  AND floor(greatest(a_ymin, b_ymin) * scale) = cell_y"""
        )
        .select(*on, *structs)
    )


def _explode_to_cells(
    boxes: StagedBoxes,
    side: str,
    on: Sequence[str],
    other_levels: Sequence[int],
    probe_native_level: bool,
) -> DataFrame:
    """Return one row per box and cell, at its native level (``hosts`` is true) and the other side's levels it probes.

    Exactly one side must set ``probe_native_level``. A box is not indexed at a level the other side never probes.
    """
    finest_level = min(other_levels)
    should_probe = "level >= home" if probe_native_level else "level > home"
    is_probed = (
        f"home > {finest_level}" if probe_native_level else f"home >= {finest_level}"
    )
    levels_sql = ", ".join(["NULL", *map(str, other_levels)])
    return (
        boxes.rows.selectExpr("*", f"explode(array({levels_sql})) AS level")
        .where(f"IF(level IS NULL, {is_probed}, {should_probe})")
        .selectExpr(
            "*", "level IS NULL AS hosts", "pow(16, -coalesce(level, home)) AS scale"
        )
        .selectExpr(
            "*", "explode(sequence(floor(xmin * scale), floor(xmax * scale))) AS cell_x"
        )
        .selectExpr(
            *on,
            "hosts",
            "scale",
            "cell_x",
            "explode(sequence(floor(ymin * scale), floor(ymax * scale))) AS cell_y",
            *(
                f"{name} AS {side}_{name}"
                for name in boxes.rows.columns
                if name not in (*on, "home")
            ),
        )
    )
