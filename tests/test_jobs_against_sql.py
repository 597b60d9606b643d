"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from kerbline.plans import (
    demand,
    drivers,
    geojson,
    loading,
    reports,
    spatial,
    speed,
    streams,
    trips,
    waits,
    zones,
)
from tests.builders import assert_same

JOBS = [
    (reports.taxi_report, reports.TAXI_REPORT_SQL),
    (speed.mean_by_zone, speed.MEAN_BY_ZONE_SQL),
    (demand.peak_hours, demand.PEAK_HOURS_SQL),
    (drivers.per_active_day, drivers.PER_ACTIVE_DAY_SQL),
    (waits.stats_by_zone, waits.STATS_BY_ZONE_SQL),
    (trips.typed_records, trips.TYPED_RECORDS_SQL),
    (trips.typed_times, trips.TYPED_TIMES_SQL),
    (trips.typed_decimals, trips.TYPED_DECIMALS_SQL),
    (trips.typed_counts, trips.TYPED_COUNTS_SQL),
    (trips.good_trips, trips.VALID_TRIPS_SQL),
    (trips.preview, trips.PREVIEW_SQL),
    (trips.parse_outcome_counts, trips.PARSE_OUTCOME_COUNTS_SQL),
    (trips.plausible_trips, trips.PLAUSIBLE_TRIPS_SQL),
    (trips.located_trips, trips.LOCATED_TRIPS_SQL),
    (trips.moving_trips, trips.MOVING_TRIPS_SQL),
    (trips.reversed_trips, trips.NEGATIVE_DURATION_TRIPS_SQL),
    (trips.duration_histogram, trips.DURATION_HISTOGRAM_SQL),
    (trips.pickup_hours, trips.PICKUP_HOURS_SQL),
    (trips.trip_hours, trips.TRIP_HOURS_SQL),
    (trips.pickup_days, trips.PICKUP_DAYS_SQL),
    (trips.trip_kilometres, trips.TRIP_KILOMETRES_SQL),
    (trips.trip_speeds, trips.TRIP_SPEEDS_SQL),
    (trips.measures_in_sql, trips.MEASURES_SQL),
    (loading.scan_csv_files, loading.CSV_RECORDS_SQL),
    (loading.ingest_csv_files, loading.FILE_AUDIT_SQL),
    (loading.quarantine, loading.QUARANTINE_SQL),
    (loading.clean_table, loading.CLEAN_TABLE_SQL),
    (loading.validation_by_vendor, loading.VALIDATION_BY_VENDOR_SQL),
    (loading.latest_trip_versions, loading.LATEST_TRIP_VERSIONS_SQL),
    (loading.incremental_driver_days, loading.INCREMENTAL_DRIVER_DAYS_SQL),
    (loading.rezoning_backfill, loading.ZONE_CHANGES_SQL),
    (zones.priority_order, zones.PRIORITY_ORDER_SQL),
    (zones.pickup_zones, zones.PICKUP_ZONES_SQL),
    (zones.endpoint_zones, zones.ENDPOINT_ZONES_SQL),
    (zones.trips_outside, zones.TRIPS_OUTSIDE_SQL),
    (zones.dropoffs_per_zone, zones.DROPOFFS_PER_ZONE_SQL),
    (zones.nearest_zones, zones.NEAREST_ZONES_SQL),
    (speed.local_trips, speed.INTRAZONE_TRIPS_SQL),
    (speed.local_speeds, speed.INTRAZONE_SPEEDS_SQL),
    (speed.fastest_boroughs, speed.FASTEST_BOROUGHS_SQL),
    (speed.fastest_districts, speed.FASTEST_DISTRICTS_SQL),
    (speed.overall_mean, speed.OVERALL_MEAN_SQL),
    (speed.congestion_profile, speed.CONGESTION_PROFILE_SQL),
    (demand.known_pickups, demand.KNOWN_PICKUPS_SQL),
    (demand.hourly_profile, demand.HOURLY_PROFILE_SQL),
    (demand.load_curve, demand.LOAD_CURVE_SQL),
    (demand.heatmap, demand.HEATMAP_SQL),
    (demand.frequent_corridors, demand.FREQUENT_CORRIDORS_SQL),
    (demand.flow_matrix, demand.FLOW_MATRIX_SQL),
    (drivers.license_count, drivers.LICENSE_COUNT_SQL),
    (drivers.trip_days, drivers.TRIP_DAYS_SQL),
    (drivers.totals, drivers.TOTALS_SQL),
    (drivers.active_days, drivers.ACTIVE_DAYS_SQL),
    (drivers.passengers, drivers.PASSENGERS_SQL),
    (drivers.per_calendar_day, drivers.PER_CALENDAR_DAY_SQL),
    (drivers.busiest, drivers.BUSIEST_SQL),
    (drivers.daily_passengers, drivers.DAILY_PASSENGERS_SQL),
    (drivers.passenger_summary, drivers.PASSENGER_SUMMARY_SQL),
    (waits.trip_sequence, waits.TRIP_SEQUENCE_SQL),
    (waits.all_waits, waits.ALL_WAITS_SQL),
    (waits.waits_between_fares, waits.WAITS_BETWEEN_FARES_SQL),
    (waits.wait_hours, waits.WAIT_HOURS_SQL),
    (waits.wait_histogram, waits.WAIT_HISTOGRAM_SQL),
    (waits.best_districts, waits.BEST_DISTRICTS_SQL),
    (waits.empty_moves, waits.EMPTY_MOVES_SQL),
    (waits.shifts, waits.SHIFTS_SQL),
    (waits.overlapping_trips, waits.OVERLAPPING_TRIPS_SQL),
    (geojson.fence_vertices, geojson.FENCE_VERTICES_SQL),
    (geojson.route_members, geojson.ROUTE_MEMBERS_SQL),
    (geojson.typed_properties, geojson.TYPED_PROPERTIES_SQL),
    (geojson.feature_areas, geojson.FEATURE_AREAS_SQL),
    (spatial.features_at_pickups, spatial.FEATURES_AT_PICKUPS_SQL),
    (spatial.fence_activity, spatial.FENCE_ACTIVITY_SQL),
    (spatial.nearest_stands, spatial.NEAREST_STANDS_SQL),
    (spatial.busiest_segments, spatial.BUSIEST_SEGMENTS_SQL),
    (streams.ingested_trips, streams.INGESTED_TRIPS_SQL),
    (streams.hourly_pickups, streams.HOURLY_PICKUPS_SQL),
    (streams.sliding_speeds, streams.SLIDING_SPEEDS_SQL),
    (streams.driver_passengers, streams.DRIVER_PASSENGERS_SQL),
    (streams.daily_waits, streams.DAILY_WAITS_SQL),
    (streams.matched_routes, streams.MATCHED_ROUTES_SQL),
]


@pytest.mark.parametrize(
    "job, query",
    JOBS,
    ids=[f"{job.__module__.rpartition('.')[2]}.{job.__name__}" for job, _ in JOBS],
)
def test_job_matches_reference_sql(spark, sql, data_dir, job, query):
    expected = sql(query, data_dir)
    assert expected.num_rows
    assert_same(job(spark, data_dir), expected)
