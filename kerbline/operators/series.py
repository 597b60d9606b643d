"""Skew-tolerant lead, lag and running sums over ordered series.

A window partitioned by a key sends all rows of that key to one task. Here a skewed key is first split into
blocks at sampled boundaries, as in range partitioning, and the window runs per block. Each boundary row is
duplicated into both blocks, so every pair of adjacent rows appears in exactly one block and lead and lag need
no merge step. The choice of boundaries affects only load balancing, never the result.

In all functions, ``order_cols`` must be non-null, be unique within a key, and end in an id-like column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.staging import (
    broadcast_if_small,
    stage_lookup_table,
    shuffled,
    size_in_bytes,
    stage,
    stage_with_metrics,
)

BLOCK_ROWS_SETTING = "spark.kerbline.seriesBlockRows"
DEFAULT_BLOCK_ROWS = 160_000
SAMPLES_PER_BLOCK = 32
MAX_BLOCKS_PER_KEY = 8192


def with_lead_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Add each ``name: column`` in ``lead_cols`` with the next row's value, or null for a key's last row."""
    blocks = _RangeBlocks.of(df, key_cols, order_cols)
    windowed = blocks.rows.withColumns(
        {name: F.lead(column).over(blocks.window) for name, column in lead_cols.items()}
    )
    return windowed.where("NOT closes_block").select(*df.columns, *lead_cols)


def with_lag_and_running_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    previous: Mapping[str, str] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag columns (``previous``) and running sums that include the current row (``running``).

    The expressions in ``running`` may reference the columns added by ``previous``.
    """
    previous, running = previous or {}, running or {}
    blocks = _RangeBlocks.of(df, key_cols, order_cols)
    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = (
        blocks.rows.withColumns(
            {
                name: F.lag(column).over(blocks.window)
                for name, column in previous.items()
            }
        )
        .where("NOT opens_block")
        .withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in running.items()}
        )
    )
    if blocks.are_cut and running:
        windowed = _add_block_offsets(stage(windowed), key_cols, running)
    return windowed.select(*df.columns, *previous, *running)


def _add_block_offsets(
    df: DataFrame, key_cols: Sequence[str], running: Mapping[str, Column]
) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy(*key_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.where("is_long")
        .groupBy(*key_cols, "block")
        .agg(*(F.sum(expr).alias(name) for name, expr in running.items()))
        .select(
            *key_cols,
            "block",
            F.struct(
                *(F.sum(name).over(preceding_blocks).alias(name) for name in running)
            ).alias("earlier"),
        )
    )
    return df.join(
        stage_lookup_table(offsets), [*key_cols, "block"], "left"
    ).withColumns(
        {
            name: F.col(name) + F.coalesce(f"earlier.{name}", F.lit(0))
            for name in running
        }
    )


@dataclass(frozen=True)
class _RangeBlocks:
    rows: DataFrame
    window: WindowSpec
    are_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> _RangeBlocks:
        sort_key = f"struct({', '.join(order_cols)})"
        boundaries, max_boundaries = _compute_block_boundaries(df, key_cols, order_cols)
        if not max_boundaries:
            unsplit = df.selectExpr(
                "*", "false AS opens_block", "false AS closes_block"
            )
            return cls(
                unsplit,
                Window.partitionBy(*key_cols).orderBy(*order_cols),
                are_cut=False,
            )

        # Count the boundaries before each row with a binary search, unrolled so it stays in whole-stage codegen.
        indexed = df.join(boundaries, list(key_cols), "left").withColumn(
            "passed", F.lit(0)
        )
        for power in reversed(range(max_boundaries.bit_length())):
            step = 1 << power
            is_after_boundary = f"get(cuts, passed + {step - 1}) < {sort_key}"
            indexed = indexed.withColumn(
                "passed", F.expr(f"passed + IF({is_after_boundary}, {step}, 0)")
            )
        exploded = indexed.selectExpr(
            "*", f"get(cuts, passed) <=> {sort_key} AS is_cut"
        ).selectExpr(
            *df.columns,
            "cuts IS NOT NULL AS is_long",
            "is_cut",
            "posexplode(sequence(passed, passed + int(is_cut))) AS (copy, block)",
        )
        flagged = exploded.selectExpr(
            "*", "copy = 1 AS opens_block", "is_cut AND copy = 0 AS closes_block"
        )
        return cls(
            flagged,
            Window.partitionBy(*key_cols, "block").orderBy(*order_cols),
            are_cut=True,
        )


def _compute_block_boundaries(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted boundaries (``cuts``) of each key filling at least two blocks, and the most any key has."""
    rows_per_block = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    # Hashing only the id lets Catalyst push the sampling filter down to the scan, before any parsing.
    is_sampled = (
        F.pmod(F.xxhash64(order_cols[-1]), F.lit(rows_per_block // samples_per_block))
        == 0
    )
    samples, sample_metrics = stage_with_metrics(
        df.where(is_sampled).select(*key_cols, *order_cols), probes=F.count("*")
    )
    if sample_metrics["probes"] < 2 * samples_per_block:
        return None, 0

    skewed_keys = (
        samples.groupBy(*key_cols)
        .agg(F.count("*").alias("probes"))
        .where(F.col("probes") >= 2 * samples_per_block)
    )
    downsample_factor = F.ceil(
        F.col("probes") / (MAX_BLOCKS_PER_KEY * samples_per_block)
    )
    boundaries = (
        samples.join(shuffled(skewed_keys), list(key_cols))
        .where(F.pmod(F.hash(order_cols[-1]), downsample_factor) == 0)
        .withColumn(
            "probe_no",
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
        )
        .where(F.col("probe_no") % samples_per_block == 0)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("cuts"))
    )
    boundaries, boundary_metrics = stage_with_metrics(
        boundaries, most=F.max(F.size("cuts")), bytes=size_in_bytes(boundaries)
    )
    return (
        broadcast_if_small(boundaries, boundary_metrics["bytes"]),
        boundary_metrics["most"] or 0,
    )
