"""Skew join on grid cells that salts hot cells to distribute them across tasks.

Adaptive query execution (AQE) splits partitions by byte size, but a cell's cost is the product of its row counts, so
a few thousand small rows per side can occupy one task for minutes. This join counts both sides per cell and splits each
skewed cell's cross product into tiles: left rows are replicated across one tile row, right rows across one tile column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.staging import (
    broadcast_if_small,
    stage_lookup_table,
    shuffled,
    size_in_bytes,
    stage_with_metrics,
)

# Target number of rows from each side per tile.
TILE_SIDE = 512
TILES_PER_TASK = 16


def join_on_cells(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    small_side: str | None = None,
) -> DataFrame:
    """Inner join on ``join_keys``, salting skewed cells. Both inputs should be cheap to scan twice.

    If no cell is skewed, ``small_side`` ("left" or "right") is measured and broadcast if it is small enough.
    """
    join_keys = list(join_keys)
    tagged_keys = left.select(*join_keys, F.lit(1).alias("is_left")).union(
        right.select(*join_keys, F.lit(0))
    )
    skewed_cells = (
        tagged_keys.groupBy(join_keys)
        .agg(
            F.sum("is_left").alias("lefts"), F.sum(1 - F.col("is_left")).alias("rights")
        )
        .where(f"double(lefts) * rights > {TILE_SIDE**2}")
        .selectExpr(
            *join_keys,
            f"ceil(lefts / {TILE_SIDE}) AS tile_rows",
            f"ceil(rights / {TILE_SIDE}) AS tile_columns",
        )
    )
    skewed_cells, metrics = stage_with_metrics(
        skewed_cells,
        bytes=size_in_bytes(skewed_cells),
        tiles=F.expr("sum(tile_rows * tile_columns)"),
    )
    if not metrics["tiles"]:
        if small_side == "left":
            return stage_lookup_table(left).join(right, join_keys)
        return left.join(
            stage_lookup_table(right) if small_side else shuffled(right), join_keys
        )

    # An explicit partition count stops AQE from coalescing the tiles.
    num_partitions = max(
        metrics["tiles"] // TILES_PER_TASK,
        2 * left.sparkSession.sparkContext.defaultParallelism,
    )
    # Hash double keys to avoid the extra shuffle that normalises them. Hashing eight bytes is collision-free.
    hash_columns = {
        name: f"{name}_hash"
        for name, dtype in left.select(join_keys).dtypes
        if dtype == "double"
    }
    salted_keys = [
        *(hash_columns.get(name, name) for name in join_keys),
        "tile_row",
        "tile_column",
    ]

    def salt_and_repartition(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.join(
                broadcast_if_small(skewed_cells, metrics["bytes"]), join_keys, "left"
            )
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{salt_col}s", F.lit(1))),
            )
            .select(
                *df.columns,
                salt_col,
                F.expr(
                    f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}"
                ),
            )
            .withColumns(
                {hash_col: F.xxhash64(name) for name, hash_col in hash_columns.items()}
            )
            .repartition(num_partitions, *salted_keys)
        )

    salted_left = salt_and_repartition(left, "tile_row", "tile_column")
    salted_right = salt_and_repartition(right, "tile_column", "tile_row")
    return salted_left.join(
        shuffled(salted_right.drop(*hash_columns)), salted_keys
    ).drop("tile_row", "tile_column", *hash_columns.values())
