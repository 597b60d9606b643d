"""Tests for quoted CSV parsing and analyses of a prepared dataset. The edge-case field values are synthetic."""

import csv
import math
import re

import pytest

from kerbline.operators import prepared
from kerbline.operators.zones import NoZonesError
from kerbline.plans import reports
from kerbline.sources.tables import RAW_TRIP_COLUMNS
from kerbline.sources.trip_csv import read_trip_csv
from tests.builders import (
    box,
    feature_collection,
    feature,
    make_df,
    record,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_worked_examples import BOUNDARIES, KMH_BY_DURATION, TRIPS

CSV_EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    " padded ",
    "back\\slash\\",
    "#hash",
    "é𝄞",
    "\n",
    '",\n"x',
    "",
]


def write_csv(path, fieldnames, rows, **dialect):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, fieldnames, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize(
    "quoting, line_end", [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")]
)
def test_quoted_fields_preserve_commas_quotes_and_line_breaks(
    spark, tmp_path, quoting, line_end
):
    remarks = [*CSV_EDGE_CASE_VALUES, "return\r\nand feed", "lone\rreturn"]
    rows = [
        record(n, medallion=remark) | {"re,mark": remark}
        for n, remark in enumerate(remarks)
    ]
    dialect = {"quoting": quoting, "lineterminator": line_end}
    write_csv(
        tmp_path / "a.csv", [*RAW_TRIP_COLUMNS, "trip_id", "re,mark"], rows, **dialect
    )
    write_csv(tmp_path / "b.csv", ["re,mark", "trip_id", "medallion"], rows, **dialect)
    records_df = read_trip_csv(
        spark, str(tmp_path), quoted=True, extra=["trip_id", "re,mark"]
    ).records
    expected = [
        (str(n), remark or None, remark or None) for n, remark in enumerate(remarks)
    ]
    assert collect_sorted_tuples(
        records_df, "trip_id", "re,mark", "medallion"
    ) == sorted(expected * 2)


def test_published_files_are_labelled_and_failures_quarantined(spark, tmp_path):
    rows = [record(1, hack_license=""), record(2, passenger_count="two")]
    write_csv(
        tmp_path / "whole.csv",
        ["trip_id", *RAW_TRIP_COLUMNS],
        rows,
        quoting=csv.QUOTE_ALL,
    )
    write_csv(tmp_path / "lacking.csv", ["trip_id", "hack_license"], [record(3)])
    (tmp_path / "map.json").write_text(
        feature_collection(feature(box(0, 0, 1.2, 2), borough="Town", code=1))
    )
    paths = f"{tmp_path}/*.csv", f"{tmp_path}/map.json", f"{tmp_path}/out"
    with pytest.raises(NoZonesError, match="no string 'name'"):
        prepared.load_published_files(spark, *paths, quoted=True)
    loaded_df = prepared.load_published_files(
        spark, *paths, True, "borough", "code", extra=["trip_id"]
    )
    assert collect_sorted_tuples(
        loaded_df,
        "trip_id",
        "parsed",
        "license",
        "passengers",
        "pickup_zone",
        "dropoff_zone",
    ) == [
        (1, True, None, 1, "Town", "NA"),
        (2, False, None, None, None, None),
        (3, False, None, None, None, None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/trips/table=quarantine")
    assert collect_sorted_tuples(quarantine_df, "trip_id", "errors") == [
        (2, "passenger_count"),
        (3, "header"),
    ]


def test_analyses_depend_only_on_prepared_dataset(spark, tmp_path, capsys):
    csv_rows = [
        RAW_TRIP_COLUMNS,
        *(
            [row[column] or "" for column in RAW_TRIP_COLUMNS]
            for row in reversed(TRIPS)
        ),
    ]
    trip_lines = [
        (n, "trips.csv", n, ",".join(fields))
        for n, fields in enumerate(csv_rows, start=1)
    ]
    data_dir = write_tables(tmp_path, trip_lines=trip_lines, boundary_files=BOUNDARIES)
    prepared_dir = f"{tmp_path}/prepared"
    assert collect_sorted_tuples(
        reports.stored_analyses(spark, data_dir, prepared_dir)
    ) == [
        ("passengers", "ann", None, 8, 8.0, None),
        ("passengers", "bob", None, 7, 3.5, None),
        ("peak_hour", "east", 12, 6, None, None),
        ("peak_hour", "west", 12, 2, None, None),
        (
            "speed",
            "east",
            None,
            2,
            pytest.approx((KMH_BY_DURATION[300] + KMH_BY_DURATION[900]) / 2),
            None,
        ),
        ("speed", "west", None, 1, pytest.approx(KMH_BY_DURATION[450]), None),
        ("wait", "NA", None, 1, 50.0, None),
        ("wait", "east", None, 2, 200.0, pytest.approx(math.sqrt(20_000))),
    ]
    prepared.analyse(spark, prepared_dir, "speed").explain()
    assert not re.search("Join|try_cast|FileScan text", capsys.readouterr().out)
    point_df = make_df(spark, [(3.0, 0.5)], "x double, y double")
    assert collect_sorted_tuples(
        prepared.read_zone_index(spark, prepared_dir).label(point_df, zone=("x", "y")),
        "zone",
    ) == [("east",)]
