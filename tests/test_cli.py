import pytest

from kerbline.cli import main
from kerbline.sources.tables import RAW_TRIP_COLUMNS
from tests.builders import (
    NOON,
    box,
    feature_collection,
    feature,
    record,
    collect_sorted_tuples,
)


@pytest.fixture
def plain_files(tmp_path):
    rows = [record(1, secs=3600, trip_distance="10"), record(2, passenger_count="two")]
    lines = [
        RAW_TRIP_COLUMNS,
        *([row[column] for column in RAW_TRIP_COLUMNS] for row in rows),
    ]
    (tmp_path / "trips.csv").write_text("\n".join(map(",".join, lines)))
    (tmp_path / "lacking columns.csv").write_text(
        "hack_license,passenger_count\nbob,3\n"
    )
    (tmp_path / "map.geojson").write_text(
        feature_collection(
            feature(box(0, 0, 2, 2), name="T", borough="Town", cartodb_id=1)
        )
    )
    return [f"--trips={tmp_path}/*.csv", f"--boundaries={tmp_path}/map.geojson"]


def test_load_ingests_raw_files_into_tables_for_jobs(spark, tmp_path, plain_files):
    later_trip = record(3, start=4000)
    (tmp_path / "more.csv").write_text(
        ",".join(RAW_TRIP_COLUMNS)
        + "\n"
        + ",".join(later_trip[column] for column in RAW_TRIP_COLUMNS)
    )
    main(["load", *plain_files, f"--data={tmp_path}/tables"])
    main(
        [
            "run",
            "waits.stats_by_zone",
            f"--data={tmp_path}/tables",
            f"--output={tmp_path}/waits",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/waits")) == [
        ("T", 1, 400.0, None)
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/tables/quarantine")
    assert collect_sorted_tuples(quarantine, "raw.hack_license", "errors") == [
        ("bob", "header")
    ]


def test_streaming_job_runs_on_quoted_csv_loaded_with_custom_label(
    spark, tmp_path, plain_files
):
    lines = [
        RAW_TRIP_COLUMNS,
        [record(1, medallion="a,b")[column] for column in RAW_TRIP_COLUMNS],
    ]
    (tmp_path / "quoted.txt").write_text(
        "\n".join(",".join(f'"{field}"' for field in line) for line in lines)
    )
    load_args = [
        "load",
        f"--trips={tmp_path}/quoted.txt",
        plain_files[1],
        "--label=borough",
        f"--data={tmp_path}/tables",
    ]
    with pytest.raises(SystemExit, match="quoted"):
        main(load_args)
    main([*load_args, "--quoted"])
    run_args = [
        "run",
        "streams.hourly_pickups",
        f"--data={tmp_path}/tables",
        f"--folder={tmp_path}/stream",
    ]
    with pytest.raises(SystemExit, match="no usable zone"):
        main([*run_args, "--priority=rank"])
    main([*run_args, f"--output={tmp_path}/pickups"])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/pickups")) == [
        ("Town", NOON, 1, 1)
    ]


def test_load_fails_when_boundaries_have_no_valid_zone(spark, tmp_path, plain_files):
    with pytest.raises(SystemExit, match="no string 'ward'"):
        main(["load", *plain_files, "--label=ward", f"--data={tmp_path}/tables"])
    assert not (tmp_path / "tables").exists()


def test_analyse_reads_prepared_data(spark, tmp_path, plain_files):
    main(["prepare", *plain_files, f"--folder={tmp_path}/prepared"])
    main(
        [
            "analyse",
            "peak_hour",
            f"--folder={tmp_path}/prepared",
            f"--output={tmp_path}/peaks",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/peaks")) == [
        ("peak_hour", "T", 12, 1, None, None)
    ]


def test_report_on_raw_files(spark, tmp_path, plain_files, capsys):
    main(["report", *plain_files, "--label=borough", f"--output={tmp_path}/report"])
    assert "pickup_ts" in capsys.readouterr().err
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/report")) == [
        ("licenses", "all", None, 1, None),
        ("passengers", "ann", None, 1, 1.0),
        ("peak_hour", "Town", 12, 1, None),
        ("speed", "Town", None, 1, pytest.approx(16.0934)),
    ]


def test_jobs_are_listed_and_run_by_name(spark, small_data_dir, capsys):
    main(["jobs"])
    assert "drivers.license_count" in capsys.readouterr().out
    main(["run", "drivers.license_count", "--data", small_data_dir])
    assert "|drivers|" in capsys.readouterr().out
