"""Top-N rankings and exact medians that avoid shuffling a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.series import with_lag_and_running_sums
from kerbline.staging import stage


def get_top_n(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def compute_summary_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``count``, ``max``, ``mean``, exact ``median`` and ``min`` of a column, ignoring nulls.

    Spark's built-in median collects all distinct values in one task, so this uses a cumulative count instead.
    """
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("times"))
    )
    counts = stage(counts.withColumn("series", F.lit(0)))
    total = counts.agg(F.sum("times")).first()[0] or 0
    cumulative_counts = with_lag_and_running_sums(
        counts, ["series"], ["value"], running={"reached": F.col("times")}
    )
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value")))
        for index in ((total - 1) // 2, total // 2)
    )
    return cumulative_counts.agg(
        F.coalesce(F.sum("times"), F.lit(0)).alias("count"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("mean"),
        ((lower + upper) / 2).alias("median"),
        F.min("value").alias("min"),
    )
