"""Splitting a long series into blocks must only affect task sizes, not results."""

import random

import pytest
from pyspark.sql import functions as F

from kerbline.operators import series
from kerbline.plans import waits
from tests.builders import assert_same, record, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed data: one license has half of the trips, and a third of all trips start in the same second."""
    rng = random.Random(1)
    rows = [
        record(
            trip_id,
            start=0 if rng.random() < 0.33 else 600 * rng.randint(0, 4000),
            secs=600 * rng.randint(-2, 9),
            hack_license=rng.choice(
                ["shared"] * 4 + ["ann", "null", None, f"rare {rng.randint(0, 50)}"]
            ),
        )
        for trip_id in rng.sample(range(-5000, 5000), 900)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_trips=rows)


@pytest.mark.parametrize("block_rows", [1, 64])
@pytest.mark.parametrize(
    "job, query",
    [
        (waits.trip_sequence, waits.TRIP_SEQUENCE_SQL),
        (waits.wait_hours, waits.WAIT_HOURS_SQL),
        (waits.shifts, waits.SHIFTS_SQL),
        (waits.overlapping_trips, waits.OVERLAPPING_TRIPS_SQL),
    ],
    ids=["sequence", "waits", "shifts", "overlaps"],
)
def test_blockwise_results_match_single_window(
    spark, sql, setting, crowded_dir, job, query, block_rows
):
    setting(series.BLOCK_ROWS_SETTING, block_rows)
    assert_same(job(spark, crowded_dir), sql(query, crowded_dir))


def test_skewed_key_is_distributed_across_tasks(spark, setting):
    setting(series.BLOCK_ROWS_SETTING, 320)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(40_000).selectExpr("'only' AS key", "0 AS moment", "id")
    lead_df = series.with_lead_columns(df, ["key"], ["moment", "id"], {"next_id": "id"})
    partition_counts = (
        lead_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("next_id = id + 1")))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 39_999
    assert max(count for _, count in partition_counts) < 10_000
