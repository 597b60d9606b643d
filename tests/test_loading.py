"""Tests for CSV ingestion, stored tables and recovery of interrupted jobs."""

import datetime as dt
import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.operators import loading, trips
from kerbline.plans import loading as jobs
from kerbline.sources import files, stored_table
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import RAW_TRIP_COLUMNS, read_table
from kerbline.sources.trip_csv import read_trip_csv, restore_trip_csv
from tests.builders import (
    NOON,
    assert_same,
    box,
    feature_collection,
    feature,
    make_df,
    record,
    records,
    fail_once_before_publish,
    collect_sorted_tuples,
    write_tables,
    zone_index,
)

HEADER = ",".join(RAW_TRIP_COLUMNS)


def make_csv_line(columns=RAW_TRIP_COLUMNS, **overrides):
    return ",".join(record(0, **overrides)[column] for column in columns)


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    # Synthetic CSV files with deliberate formatting problems.
    contents = {
        "plain.csv": [
            HEADER,
            make_csv_line(),
            make_csv_line(),
            HEADER,
            "",
            "a,b",
            make_csv_line() + ",extra",
            HEADER + "\r",
            "\t",
            '"x,y",z\rw',
        ],
        "../odd name=%/é": [
            "",
            "  ",
            "\r",
            "",
            ", ".join(RAW_TRIP_COLUMNS[::-1]) + "\r",
            make_csv_line(RAW_TRIP_COLUMNS[::-1], medallion=" pad ") + "\r",
        ],
        "_hidden": [
            "hack_license,Medallion,hack_license,unknown",
            *(f"{n},b,c,d" for n in range(9)),
        ],
        "header only": [HEADER],
        "marked": ["\ufeff" + HEADER, make_csv_line()],
        "": [" ", ""],
    }
    lines = [
        (name, index + 1, text)
        for name, texts in contents.items()
        for index, text in enumerate(texts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        trip_lines=[(n, *line) for n, line in enumerate(reversed(lines))],
    )


def test_reads_malformed_csv_files_split_into_parts(spark, sql, archive_dir, tmp_path):
    restored = restore_trip_csv(
        read_table(spark, archive_dir, "trip_lines"),
        str(tmp_path / "csv"),
        lines_per_part=3,
    )
    assert_same(restored.records, sql(jobs.CSV_RECORDS_SQL, archive_dir))


def test_ingestion_audit_covers_every_malformed_file(spark, sql, archive_dir):
    assert_same(
        jobs.ingest_csv_files(spark, archive_dir), sql(jobs.FILE_AUDIT_SQL, archive_dir)
    )


def test_csv_header_applies_to_all_input_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 100)
    (tmp_path / "a.csv").write_text(
        "\n" * 150
        + "vendor_id,medallion\n"
        + "".join(f"V,{n:03d}\n" for n in range(200))
    )
    assert collect_sorted_tuples(
        read_trip_csv(spark, str(tmp_path)).records, "medallion", "vendor_id"
    ) == [(f"{n:03d}", "V") for n in range(200)]


def test_writes_are_idempotent_and_rewrite_only_affected_partitions(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, rows, "key long, value string")

    table = StoredTable(spark, str(tmp_path), make_batch().schema, F.col("key") / 10)
    assert collect_sorted_tuples(table.read()) == []
    table.append(make_batch((1, "a"), (2, "b"), (11, "c")), ["first"])
    for _ in range(2):
        table.append(make_batch((-15, "d")), ["second"])
    table.upsert(make_batch((2, "B"), (3, "e")), ["key"], ["third"])
    assert collect_sorted_tuples(table.read()) == [
        (-15, "d"),
        (1, "a"),
        (2, "B"),
        (3, "e"),
        (11, "c"),
    ]
    assert collect_sorted_tuples(table.read([1])) == [(11, "c")]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "part=0"
    ]
    with pytest.raises(ValueError, match="part of this change"):
        table.append(make_batch(), ["third", "fourth"])


def test_published_files_are_never_overwritten(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/note", "é")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/note", "other")
    assert files.read_text(spark, f"{tmp_path}/note") == "é"


def make_received_at(day_offset):
    return NOON + dt.timedelta(days=day_offset)


DELIVERED_RECORDS = [
    record(1, received_at=make_received_at(0)),
    record(2, received_at=make_received_at(2), passenger_count="3"),
    record(3, received_at=make_received_at(1), passenger_count="2"),
    record(4, received_at=make_received_at(0), medallion=None),
    record(5, received_at=make_received_at(1), medallion=None),
    record(6, received_at=make_received_at(1), pickup_datetime=None),
    record(7, received_at=make_received_at(2), pickup_datetime="1970-01-01 00:00:00"),
    record(9, start=86400, received_at=make_received_at(2)),
    record(8, start=86400, received_at=make_received_at(2)),
    record(10, received_at=make_received_at(3), trip_distance="?"),
]


@pytest.mark.parametrize(
    "open_table, merge, query",
    [
        (
            loading.trip_table,
            loading.merge_trip_versions,
            jobs.LATEST_TRIP_VERSIONS_SQL,
        ),
        (
            loading.driver_day_table,
            loading.add_driver_days,
            jobs.INCREMENTAL_DRIVER_DAYS_SQL,
        ),
    ],
    ids=["trip versions", "driver days"],
)
def test_out_of_order_deliveries_merge_exactly_once_after_failure(
    spark, sql, tmp_path, open_table, merge, query
):
    raw_df = records(spark, DELIVERED_RECORDS)
    path = str(tmp_path / "table")
    delivery_dates = loading.list_delivery_dates(raw_df)
    merge(open_table(spark, path), raw_df, delivery_dates[1:2])
    with fail_once_before_publish(), pytest.raises(OSError):
        merge(open_table(spark, path), raw_df, delivery_dates)
    for _ in range(2):
        merge(open_table(spark, path), raw_df, delivery_dates)
    expected = sql(query, write_tables(tmp_path, raw_trips=DELIVERED_RECORDS))
    assert_same(open_table(spark, path).read().select(*expected.column_names), expected)


def test_trip_version_merge_shuffles_once_and_limits_rows_per_task(
    spark, sql, tmp_path, monkeypatch, capsys
):
    rows = [
        record(n, 300 * (n % 600), received_at=make_received_at(n % 2 + n // 600))
        for n in range(800)
    ]
    rows += [
        record(800, pickup_datetime="?"),
        record(801, -2 * 10**9),
        record(802, 10**7, trip_distance="?"),
    ]
    raw_df = records(spark, rows)
    table = loading.trip_table(spark, str(tmp_path / "table"))
    get_writer = type(raw_df).write.fget
    monkeypatch.setattr(
        type(raw_df), "write", property(lambda df: df.explain() or get_writer(df))
    )
    monkeypatch.setattr(stored_table, "MAX_ROWS_PER_TASK", 100, raising=False)
    for delivery_date in loading.list_delivery_dates(raw_df):
        loading.merge_trip_versions(table, raw_df, [delivery_date])
        plan = capsys.readouterr().out
        assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("table/data/*/*/*.parquet")
        )
        < 150
    )
    expected = sql(
        jobs.LATEST_TRIP_VERSIONS_SQL, write_tables(tmp_path, raw_trips=rows)
    )
    assert_same(table.read().select(*expected.column_names), expected)


def test_backfill_resumes_and_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    rows = [
        record(1),
        record(2, 86400, dropoff_longitude="0.5"),
        record(3, 2 * 86400, pickup_longitude="2.5"),
    ]
    old_index = zone_index(spark, [("a", box(0, 0, 2, 2))])
    new_index = zone_index(spark, [("a", box(0, 0, 1.2, 2)), ("b", box(1.2, 0, 3, 2))])
    table = loading.write_zoned_trips(
        trips.parse_valid_trips(records(spark, rows)), old_index, str(tmp_path)
    )
    loading.backfill_zones(table, new_index, "reform", step_bytes=1)
    assert len(table.superseded_folders()) == 2
    with fail_once_before_publish(after=1), pytest.raises(OSError):
        loading.backfill_zones(table, new_index, "recheck", step_bytes=1)
    loading.backfill_zones(table, new_index, "recheck")
    assert collect_sorted_tuples(loading.count_zone_changes(table.read())) == [
        ("NA", "b", 1, 0, True),
        ("a", "a", 2, 1, False),
        ("a", "b", 0, 2, True),
    ]


@pytest.mark.parametrize(
    "job, query, merged_later",
    [
        (jobs.latest_trip_versions, jobs.LATEST_TRIP_VERSIONS_SQL, [12, 13]),
        (jobs.incremental_driver_days, jobs.INCREMENTAL_DRIVER_DAYS_SQL, [12, 13]),
        (jobs.rezoning_backfill, jobs.ZONE_CHANGES_SQL, []),
    ],
    ids=["trip versions", "driver days", "backfill"],
)
def test_interrupted_job_resumes_from_table_dir(
    spark, sql, tmp_path, caplog, job, query, merged_later
):
    layers = {"borough": box(0, 0, 2, 2), "borough_revised": box(0, 0, 1.2, 2)}
    boundaries = [
        (name, name, feature_collection(feature(geometry, name="a", cartodb_id=1)))
        for name, geometry in layers.items()
    ]
    data_dir = write_tables(
        tmp_path, raw_trips=DELIVERED_RECORDS, boundary_files=boundaries
    )
    table_dir = tmp_path / "table"
    with fail_once_before_publish(after=1), pytest.raises(OSError):
        job(spark, data_dir, str(table_dir))
    with caplog.at_level(logging.INFO, "kerbline"):
        caplog.clear()
        assert_same(job(spark, data_dir, str(table_dir)), sql(query, data_dir))
    assert str(table_dir) in caplog.text
    assert [
        entry.args[0].day for entry in caplog.records if entry.msg.startswith("Merging")
    ] == merged_later
    assert len(list(table_dir.glob("manifests/*.json"))) == 1 + max(
        len(merged_later), 1
    )


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_WRITES_PER_PARTITION", 2)
    table = StoredTable(spark, str(tmp_path), spark.range(1).schema, F.lit(0))
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), [str(batch_id)])
        assert len(table.read().inputFiles()) <= 2
    assert collect_sorted_tuples(table.read()) == [(batch_id,) for batch_id in range(5)]
