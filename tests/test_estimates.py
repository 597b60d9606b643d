"""Check that approximate results are within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from kerbline.operators.demand import estimate_distinct_drivers
from kerbline.plans import demand, speed, waits
from tests.builders import collect_sorted_tuples


def is_within_rank_tolerance(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_median_speed(spark, sql, data_dir):
    speeds = sorted(sql(speed.INTRAZONE_SPEEDS_SQL, data_dir)["speed_kmh"].to_pylist())
    ((n_trips, median),) = speed.overall_median(spark, data_dir).collect()
    assert n_trips == len(speeds) and is_within_rank_tolerance(median, speeds, 0.5)


def test_wait_quantiles(spark, sql, data_dir):
    exact_waits = sql(
        f"SELECT zone, list_sort(list(wait_secs)) AS secs FROM ({waits.WAITS_BETWEEN_FARES_SQL}) GROUP BY 1",
        data_dir,
    )
    waits_by_zone = {row["zone"]: row["secs"] for row in exact_waits.to_pylist()}
    rows = waits.quantiles_by_zone(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (zone, percentile)
        for zone in sorted(waits_by_zone)
        for percentile in (50, 90, 99)
    ]
    for zone, percentile, count, secs in rows:
        assert count == len(waits_by_zone[zone]) and is_within_rank_tolerance(
            secs, waits_by_zone[zone], percentile / 100
        )


def test_driver_estimates(spark, sql, data_dir):
    exact_counts = {
        (row["zone"], row["period"]): row
        for row in sql(demand.EXACT_DRIVERS_SQL, data_dir).to_pylist()
    }
    rows = demand.estimated_drivers(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for zone, period, n_trips, estimate in rows:
        expected = exact_counts[zone, period]
        assert n_trips == expected["trips"] and abs(
            estimate - expected["drivers"]
        ) <= max(0.05 * expected["drivers"], 2)


def test_high_cardinality_estimate_is_invariant_to_row_order_and_duplicates(spark):
    pickups = spark.range(90_000).selectExpr(
        "'a' AS zone", "string(id) AS license", "timestamp_seconds(id) AS pickup_ts"
    )
    baseline_estimates, shuffled_estimates = (
        collect_sorted_tuples(estimate_distinct_drivers(df), "period", "est_drivers")
        for df in (
            pickups.coalesce(1),
            pickups.union(pickups.where("license LIKE '%7'")).repartition(7),
        )
    )
    assert baseline_estimates == shuffled_estimates
    assert abs(dict(baseline_estimates)["all"] - 90_000) < 0.05 * 90_000
