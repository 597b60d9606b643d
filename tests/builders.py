"""Builders for small test inputs. All licences, cabs and places here are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbline.operators import features
from kerbline.operators.zones import load_zones
from kerbline.sources import files
from kerbline.sources.tables import SCHEMAS

NOON = dt.datetime(2023, 1, 10, 12)
ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dictionaries and a simple Spark DDL schema."""
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in (column.split() for column in schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows],
        pa.schema(fields),
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def record(trip_id, start=0, secs=600, **cells):
    """Build a valid meter record whose pickup is ``start`` seconds after :data:`NOON`."""
    pickup = NOON + dt.timedelta(seconds=start)
    return {
        "trip_id": trip_id,
        "medallion": "cab",
        "hack_license": "ann",
        "vendor_id": "V",
        "rate_code": "1",
        "store_and_fwd_flag": "N",
        "pickup_datetime": str(pickup),
        "dropoff_datetime": str(pickup + dt.timedelta(seconds=secs)),
        "passenger_count": "1",
        "trip_time_in_secs": str(secs),
        "trip_distance": "2.5",
        "pickup_longitude": "1.0",
        "pickup_latitude": "1.0",
        "dropoff_longitude": "1.5",
        "dropoff_latitude": "1.5",
        "received_at": pickup + dt.timedelta(hours=1),
        **cells,
    }


def records(spark, rows):
    return make_df(spark, rows, SCHEMAS["raw_trips"])


def box_ring(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def shape(kind, coordinates):
    return {"type": kind, "coordinates": coordinates}


def box(x1, y1, x2, y2):
    return shape("Polygon", [box_ring(x1, y1, x2, y2)])


def feature(geometry, **properties):
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def feature_collection(*members):
    return json.dumps({"type": "FeatureCollection", "features": members})


def shapes(spark, geometries, id_column):
    """Build a DataFrame of decoded geometries, numbered from 0 in ``id_column``."""
    geojson_df = make_df(
        spark,
        [(i, json.dumps(geometry)) for i, geometry in enumerate(geometries)],
        f"{id_column} long, geojson string",
    )
    return features.readable(features.decode_geometries(geojson_df))


def zoning(spark, named_shapes):
    """Load zones from (name, geometry) pairs, prioritised in input order."""
    members = (
        feature(geometry, name=name, cartodb_id=priority)
        for priority, (name, geometry) in enumerate(named_shapes)
    )
    return load_zones(
        make_df(
            spark,
            [("zones", "borough", feature_collection(*members))],
            SCHEMAS["boundary_files"],
        )
    )


def zone_index(spark, named_shapes):
    return zoning(spark, named_shapes).index(100)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (
            (type(value).__name__, value or 0)
            if not isinstance(value, str)
            else ("str", value)
        )
        for value in floats_last
    ]


def assert_same(actual, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row order and comparing floats approximately."""
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-15)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def fail_once_before_publish(after=0):
    """Return a context manager that fails a job once, after it writes its data but before it publishes its manifest."""
    call_counter = itertools.count()
    original_publish = files.publish_text

    def publish_or_fail(*args):
        if next(call_counter) == after:
            raise OSError("stopped for the test")
        original_publish(*args)

    return mock.patch.object(files, "publish_text", publish_or_fail)
