"""Jobs that compute input statistics before building their query plan must also handle empty tables."""

import pytest

from kerbline.plans import demand, geojson, loading, models, reports, spatial, streams
from tests.builders import record, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job",
    [
        demand.flow_rank,
        demand.hotspots,
        demand.shareable_trips,
        geojson.normalise_feature_files,
        loading.ingest_csv_files,
        loading.latest_trip_versions,
        models.pickup_clusters,
        models.repositioning_policy,
        reports.stored_analyses,
        spatial.disjoint_fence_counts,
        spatial.route_detours,
        streams.daily_waits,
        streams.matched_routes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_report_counts_zero_licenses_for_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(reports.taxi_report(spark, empty_dir)) == [
        ("licenses", "all", None, 0, None)
    ]


def test_nearest_stand_is_null_when_there_are_no_stands(spark, tmp_path):
    assert collect_sorted_tuples(
        spatial.nearest_stands(spark, write_tables(tmp_path, raw_trips=[record(1)]))
    ) == [(1, None, None)]
