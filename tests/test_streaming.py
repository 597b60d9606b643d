"""Tests for streaming jobs with late, duplicate and out-of-order records, and failures between micro-batches."""

import datetime as dt
import json
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.plans import streams
from kerbline.sources import stored_table
from kerbline.sources.tables import SCHEMAS
from kerbline.streaming import jobs, route_matcher
from kerbline.streaming.runner import (
    STATE_SETTINGS,
    run_until_caught_up,
    read_landing_stream,
)
from tests.builders import (
    NOON,
    make_arrow_table,
    assert_same,
    box,
    feature_collection,
    feature,
    record,
    shape,
    fail_once_before_publish,
    collect_sorted_tuples,
    write_tables,
    zone_index,
)

HOUR, DAY = 3600, 86400
TOWN = box(0, 0, 2, 2)


class LandingDirectory:
    def __init__(self, spark, folder, table="raw_trips"):
        self.folder = folder / f"landing-{table}"
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), table)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture(scope="module")
def town(spark):
    return zone_index(spark, [("town", TOWN)])


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_ingest_drops_late_duplicates_and_keeps_corrections(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path)
    job = jobs.ingest_trips(landing.stream, str(tmp_path))
    original_conf = [
        spark.conf.get(name, None)
        for name in (*STATE_SETTINGS, "spark.sql.shuffle.partitions")
    ]
    landing.deliver(
        record(1, medallion=None),
        record(2, medallion=None),
        record(3, trip_distance="?"),
    )
    run_until_caught_up(spark, job.queries, 2)
    landing.deliver(
        record(4, medallion=None, received_at=at(900 * DAY)),
        record(5, medallion=""),
        record(6, medallion=None, passenger_count="01"),
    )
    run_until_caught_up(spark, job.queries, 2)
    assert collect_sorted_tuples(job.result(), "trip_id")[1:] == [(5,), (6,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "trip_id", "errors"
    ) == [(3, "trip_distance")]
    assert original_conf == [
        spark.conf.get(name, None)
        for name in (*STATE_SETTINGS, "spark.sql.shuffle.partitions")
    ]


def test_on_time_trips_are_counted_despite_clock_skew_and_failure(
    spark, tmp_path, town
):
    landing = LandingDirectory(spark, tmp_path)
    job = jobs.hourly_pickups(landing.stream, town, str(tmp_path))
    landing.deliver(
        record(1),
        record(2, 5000 * DAY, received_at=at(HOUR)),
        record(3, DAY, received_at=at(DAY)),
    )
    run_until_caught_up(spark, job.queries, 2)
    landing.deliver(record(4, DAY, received_at=at(DAY)))
    with fail_once_before_publish(), pytest.raises(StreamingQueryException):
        run_until_caught_up(spark, job.queries, 2)
    landing.deliver(
        record(5, received_at=at(DAY)), record(6, received_at=at(DAY + 1e-6))
    )
    run_until_caught_up(spark, job.queries, 2)
    assert collect_sorted_tuples(job.result()) == [
        ("town", NOON, 2, 2),
        ("town", at(DAY), 2, 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/untimely"), "trip_id"
    ) == [(2,), (6,)]


def test_daily_waits_match_sql_despite_out_of_order_records_and_failure(
    spark, sql, tmp_path, town
):
    rng = random.Random(1)
    rows = [
        record(
            trip_id,
            1800 * rng.randint(0, 400),
            rng.choice([-3599, 600, 14399]),
            hack_license=rng.choice("abc"),
            dropoff_longitude=rng.choice("15"),
        )
        for trip_id in range(240)
    ]
    landing = LandingDirectory(spark, tmp_path)
    job = jobs.daily_waits(landing.stream, town, str(tmp_path))
    landing.deliver(*rows[:200])
    run_until_caught_up(spark, job.queries, 2)
    landing.deliver(*rows[200:210])
    with fail_once_before_publish(after=1), pytest.raises(StreamingQueryException):
        run_until_caught_up(spark, job.queries, 2)
    landing.deliver(*rows[210:])
    run_until_caught_up(spark, job.queries, 2)
    boundary = (
        "town",
        "borough",
        feature_collection(feature(TOWN, name="town", cartodb_id=1)),
    )
    assert_same(
        job.result(),
        sql(
            streams.DAILY_WAITS_SQL,
            write_tables(tmp_path, raw_trips=rows, boundary_files=[boundary]),
        ),
    )


def test_routes_match_exactly_once_regardless_of_arrival_order(spark, tmp_path):
    def make_route(trip_id, *geometries):
        return trip_id, json.dumps({"geometries": geometries})

    northbound_lines = shape(
        "MultiLineString", [[[0, 0], [0, 1]], [[50, 0], [50, 0], [50, 1]]]
    )
    trip_landing = LandingDirectory(spark, tmp_path)
    route_landing = LandingDirectory(spark, tmp_path, "trip_routes")
    job = jobs.match_routes(trip_landing.stream, route_landing.stream, str(tmp_path))
    trip_landing.deliver(record(1), record(3), record(5))
    route_landing.deliver(
        make_route(2),
        make_route(3, northbound_lines),
        make_route(4, northbound_lines),
        (5, None),
    )
    run_until_caught_up(spark, job.queries, 2)
    trip_landing.deliver(record(2))
    route_landing.deliver(
        make_route(1, shape("Point", [0, 0])), make_route(3, northbound_lines)
    )
    run_until_caught_up(spark, job.queries, 2)
    assert collect_sorted_tuples(job.result(), "trip_id", "route_km") == [
        (1, 0.0),
        (2, 0.0),
        (3, pytest.approx(222.38985)),
    ]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/progress/matches")
    unmatched_ids = collect_sorted_tuples(
        state_df, "value.groupState.trip_id", "value.groupState.route_id"
    )
    assert unmatched_ids == [([5], [4])]


def test_matcher_receives_small_batches_and_emits_rows_for_every_block(
    spark, tmp_path, monkeypatch
):
    def checked_match_block(key, input_batches, state):
        from kerbline.streaming.route_matcher import match_block

        input_batches = list(input_batches)
        output_batches = list(match_block(key, iter(input_batches), state))
        if max(map(len, input_batches)) > 1000 or not sum(map(len, output_batches)):
            raise MemoryError("States would pile up in this worker")
        yield from output_batches

    monkeypatch.setattr(route_matcher, "match_block", checked_match_block)
    trip_landing = LandingDirectory(spark, tmp_path)
    route_landing = LandingDirectory(spark, tmp_path, "trip_routes")
    job = jobs.match_routes(trip_landing.stream, route_landing.stream, str(tmp_path))
    trip_landing.deliver(
        *map(record, [*range(3 * route_matcher.TRIPS_PER_BLOCK), 2**60 + 1])
    )
    route_landing.deliver((2**60 + 1, json.dumps({"geometries": []})))
    run_until_caught_up(spark, job.queries, 1)
    assert collect_sorted_tuples(job.result(), "trip_id", "route_km") == [
        (2**60 + 1, 0.0)
    ]


def test_batch_writes_only_updated_drivers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_WRITES_PER_PARTITION", 2)
    landing = LandingDirectory(spark, tmp_path)
    job = jobs.driver_passengers(landing.stream, str(tmp_path))

    def ingest_and_count_stored_rows(*rows):
        landing.deliver(*rows)
        run_until_caught_up(spark, job.queries, 2)
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("drivers/data/*/*/*.parquet")
        )

    assert (
        ingest_and_count_stored_rows(
            *(record(n, hack_license=str(n)) for n in range(50))
        )
        == 50
    )
    assert (
        ingest_and_count_stored_rows(
            record(50, DAY, hack_license="7"), record(51, hack_license="8")
        )
        == 52
    )
    # The third batch triggers compaction, which drops the two superseded rows.
    assert ingest_and_count_stored_rows(record(52, hack_license="7")) == 52 + 51
    assert job.result().count() == 50
    assert collect_sorted_tuples(job.result().where("trips > 1")) == [
        ("7", 3, 3, 2, 1.5),
        ("8", 2, 2, 1, 2.0),
    ]


def test_interrupted_replay_resumes_from_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_trips=[record(n, n * DAY) for n in range(6)])
    with fail_once_before_publish(after=1), pytest.raises(StreamingQueryException):
        streams.driver_passengers(spark, data_dir, f"{tmp_path}/stream")
    assert collect_sorted_tuples(
        streams.driver_passengers(spark, data_dir, f"{tmp_path}/stream")
    ) == [("ann", 6, 6, 6, 1.0)]
    assert (
        len(list(tmp_path.glob("stream/drivers/manifests/*.json")))
        == streams.NUM_BATCHES
    )
