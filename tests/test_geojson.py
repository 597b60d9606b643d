import json
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kerbline.functions.json_values import json_integer
from kerbline.functions.shapes import area
from kerbline.operators import features, normalising
from kerbline.plans import geojson as jobs
from kerbline.plans import reports
from kerbline.sources import geojson_files
from tests import brute_force as exact
from tests.builders import (
    assert_same,
    box,
    feature_collection,
    feature,
    make_df,
    box_ring,
    shape,
    shapes,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

POINT = '{"type":"Point","coordinates":[1,2]}'

# Synthetic test documents that are deliberately malformed.
MALFORMED_GEOJSON = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        POINT[:-1],
        POINT + " x",
        POINT + POINT,
        POINT + ",1",
        POINT + "]",
        json.dumps(POINT),
    ),
    *(
        POINT.replace("Point", name)
        for name in (
            "point",
            "Circle",
            "GeometryCollection",
            "MultiPoint",
            "LineString",
        )
    ),
    *(
        POINT.replace("[1,2]", text)
        for text in (
            "[]",
            "[1]",
            '[1,"2"]',
            "[1,null]",
            "[1,2,true]",
            "[[1,2]]",
            '"[1,2]"',
            "3",
            "null",
        )
    ),
    *(
        POINT.replace("[1,2]", text)
        for text in ("[1,NaN]", "[1,1e999]", "[1,2,[3]]", "[01,2]", "[1,2,]", "{}")
    ),
    POINT.replace('"', "'"),
    POINT.replace("type", "Type"),
    *(
        json.dumps(shape(geom_type, coordinates))
        for geom_type, coordinates in [
            ("LineString", [[0, 0]]),
            ("MultiPoint", [[[0, 0]], [[1, 1]]]),
            ("MultiPoint", [[0, 0], 1]),
            ("MultiLineString", [[0, 0], [1, 1]]),
            ("MultiLineString", [[[0, 0], [1, 1]], []]),
            ("Polygon", [box_ring(0, 0, 1, 1)[:-1]]),
            ("Polygon", [[[0, 0], [1, 1], [0, 0]]]),
            ("Polygon", [[box_ring(0, 0, 1, 1)]]),
            ("MultiPolygon", [box_ring(0, 0, 1, 1)]),
            ("MultiPolygon", [[box_ring(0, 0, 1, 1)], []]),
        ]
    ),
]


def documents(spark, texts):
    return make_df(spark, list(enumerate(texts)), "key long, geojson string")


def round_trip(df, decode, encode):
    encoded_df = encode(features.readable(decode(df))).select("key", "geojson")
    encoded_rows = collect_sorted_tuples(encoded_df)
    assert (
        collect_sorted_tuples(
            encode(features.readable(decode(encoded_df))), "key", "geojson"
        )
        == encoded_rows
    )
    return {key: json.loads(text) for key, text in encoded_rows}


def test_malformed_geometries_are_flagged_unreadable(spark):
    decoded_df = features.decode_geometries(
        documents(spark, [*MALFORMED_GEOJSON, f" \n{POINT}\r\n"])
    )
    assert collect_sorted_tuples(decoded_df.where("readable"), "key") == [
        (len(MALFORMED_GEOJSON),)
    ]


numbers = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -(10**20), 10**20
)
positions = st.lists(numbers, min_size=2, max_size=3)
lines = st.lists(positions, min_size=2, max_size=4)
polygons = st.lists(lines.map(lambda path: path + path[:1]), min_size=1, max_size=2)
nested_coordinates = st.recursive(
    numbers | st.none(), lambda children: st.lists(children, max_size=3), max_leaves=8
)
geometries = st.one_of(
    *(
        st.builds(shape, st.just(geom_type), coordinates)
        for geom_type, coordinates in [
            ("Point", positions),
            ("LineString", lines),
            ("Polygon", polygons),
        ]
    ),
    st.builds(
        shape,
        st.sampled_from(list(exact.COORDINATE_DEPTHS)),
        st.lists(positions | lines | polygons, max_size=2) | nested_coordinates,
    ),
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(geometries, min_size=30, max_size=40))
def test_round_trip_preserves_geometries(spark, values):
    actual = round_trip(
        documents(spark, map(json.dumps, values)),
        features.decode_geometries,
        features.encode_geometries,
    )
    assert actual == {
        key: parsed
        for key, value in enumerate(values)
        if (parsed := exact.read_geometry(value))
    }


def test_round_trip_preserves_ids_and_properties(spark):
    wide_properties = json.dumps(
        {f"key {n} é𝄞"[: 5 + n % 5] + str(n): n for n in range(70)}
    )
    members = [
        '"properties":{}',
        '"id":null,"properties":{"a":null,"":{},"b":[null,{"c":null}]}',
        '"id":9007199254740993,"properties":{"n":123456789012345678901234567890,"e":1e2,"f":1.50,"g":2.5E-9}',
        '"id":"a\\"b","properties":{"t":"\\u00e9\\n\\ud834\\udd1e 市"},"bbox":[1]',
        f'"id":{{"ref":[1,true]}},"type":"Other","properties":{wide_properties}',
        '"properties":null',
        '"properties":[]',
        '"Properties":{}',
    ]
    texts = [f'{{{text},"geometry":{POINT}}}' for text in members]
    actual = round_trip(
        documents(spark, texts), features.decode_features, features.encode_features
    )
    assert actual == {
        key: exact.read_feature(json.loads(text)) for key, text in enumerate(texts[:5])
    }


def test_properties_are_extracted_without_type_coercion(spark):
    input_properties = [
        {"name": "", "cartodb_id": 7.0, "height_m": 3, "lit": False, "kind": None},
        {"name": 7, "cartodb_id": "41", "kind": ["x"], "height_m": "2", "lit": 1},
        {"Name": "x", "cartodb_id": 2**31, "address": {"name": "y"}},
    ]
    decoded_df = features.decode_features(
        documents(
            spark,
            [
                json.dumps(feature(json.loads(POINT), **properties))
                for properties in input_properties
            ],
        )
    )
    extracted_df = features.extract_properties(decoded_df, jobs.MAP_PROPERTIES)
    assert collect_sorted_tuples(
        extracted_df, "key", "name", "cartodb_id", "kind", "height_m", "lit", "errors"
    ) == [
        (0, "", 7, None, 3.0, False, ""),
        (1, None, None, None, None, None, "name,cartodb_id,kind,height_m,lit"),
        (2, None, None, None, None, None, "name,cartodb_id"),
    ]
    with pytest.raises(SparkRuntimeException, match="mistyped"):
        features.extract_properties(
            decoded_df, jobs.MAP_PROPERTIES, strict=True
        ).select("key").collect()


def test_computes_geometry_areas(spark):
    epsilon = 2.0**-30
    geometries = [
        shape("Polygon", [box_ring(0, 0, 4, 4), box_ring(1, 1, 3, 3)]),
        shape(
            "MultiPolygon",
            [
                [box_ring(0, 0, 4, 4)[::-1], box_ring(1, 1, 3, 3)],
                [box_ring(5, 5, 6, 7)],
            ],
        ),
        shape("LineString", box_ring(0, 0, 4, 4)),
        box(170, 80, 170 + epsilon, 80 + epsilon),
    ]
    assert collect_sorted_tuples(
        shapes(spark, geometries, "key"), "key", area()
    ) == list(enumerate([12.0, 14.0, 0.0, epsilon**2]))


def test_collections_preserve_order_across_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "ELEMENTS_PER_RUN", 4)
    points = [shape("Point", [n, 0]) for n in range(30)]
    df = (
        shapes(spark, points, "key")
        .selectExpr("key - 10 AS place", "int(key = 7) AS sheet", "geometry")
        .repartition(5)
    )
    sheets = features.ChunkedCollections.of_geometries(df, "sheet", "place")
    sheets.write(str(tmp_path / "sheets"))
    expected = [
        {"type": "GeometryCollection", "geometries": members}
        for members in (points[:7] + points[8:], points[7:8])
    ]
    assert [
        json.loads(text)
        for _, text in collect_sorted_tuples(sheets.documents(), "sheet", "geojson")
    ] == expected
    written_df = geojson_files.read_geojson_files(spark, str(tmp_path / "sheets"))
    assert [
        json.loads(text)
        for _, text in collect_sorted_tuples(written_df, "file_path", "geojson")
    ] == expected


def test_reads_whole_file_and_line_delimited_geojson(spark, tmp_path):
    members = [feature(box(0, 0, 1, n + 1), name=str(n)) for n in range(3)]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole" / "a.geojson").write_text(
        json.dumps(json.loads(feature_collection(*members)), indent=2)
    )
    (tmp_path / "whole" / "b.geojson").write_text(
        feature_collection(members[0], {"type": "Feature"})
    )
    files_df = geojson_files.read_geojson_files(spark, str(tmp_path / "whole"))
    features_df = features.explode_features(
        files_df, "file_path", str(tmp_path / "rejects")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejects")), "file_name"
    ) == [("b.geojson",)]
    geojson_files.write_geojson_lines(
        features.encode_features(features_df), str(tmp_path / "lines")
    )
    lines = collect_sorted_tuples(
        geojson_files.read_geojson_lines(spark, str(tmp_path / "lines")), "geojson"
    )
    assert [json.loads(text) for (text,) in lines] == members


def test_modified_file_fails_round_trip_verification(spark, tmp_path):
    texts = [
        feature_collection(),
        feature_collection(feature(box(0, 0, 1, 1))),
        None,
        feature_collection(),
    ]
    normalised_df = normalising.normalise_collections(
        documents(spark, texts), "key", str(tmp_path)
    )
    assert collect_sorted_tuples(normalised_df, "key", "features", "vertices") == [
        (0, 0, 0),
        (1, 1, 5),
        (3, 0, 0),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/unreadable")) == [
        (2, None)
    ]
    index_df = spark.read.parquet(f"{tmp_path}/index")
    paths = {
        key: Path(path.removeprefix("file:"))
        for key, path in collect_sorted_tuples(index_df, "key", "file_path")
    }
    assert [
        (key, path.read_text()[:-1]) for key, path in paths.items()
    ] == collect_sorted_tuples(normalised_df, "key", "geojson")
    paths[1].write_text(paths[1].read_text().replace("1.0", "2.0"))
    with pytest.raises(ValueError, match=f"change when rewritten.*{paths[1].name}"):
        normalising.verify_collections(index_df)


def test_numbers_exceeding_double_limits_and_lone_surrogates_are_preserved_verbatim(
    spark,
):
    values = [
        "1234567890" * 4 + "123",
        "9" * 5000,
        "1e999",
        "9007199254740993e0",
        r'"\ud800x"',
        '{"a b":[" ",-0.10]}',
    ]
    members = [
        f'"id":{value},"properties":{{"\\ud800":1,"\\ud801":2,"v":{value}}}'
        for value in values
    ]
    texts = [
        f'{{{text},"geometry":{{"type":"Point","coordinates":[1,2,1e999]}}}}'
        for text in members
    ]
    padded_df = documents(
        spark, [text.replace(":", " :\n").replace("[", "[ ") for text in texts]
    )
    encoded_df = features.encode_features(features.decode_features(padded_df))
    assert collect_sorted_tuples(encoded_df, "key", "geojson") == [
        (
            key,
            f'{{"type":"Feature",{text},"geometry":{{"type":"Point","coordinates":[1.0,2.0]}}}}',
        )
        for key, text in enumerate(members)
    ]


def test_explodes_all_features_of_140_mb_collection(spark, tmp_path):
    feature_json = json.dumps(feature(json.loads(POINT), note="x" * 1_000_000))
    (tmp_path / "large.geojson").write_text(
        f'{{"features":[{",".join([feature_json] * 140)}]}}'
    )
    features_df = features.explode_features(
        geojson_files.read_geojson_files(spark, str(tmp_path)), "file_path"
    )
    assert collect_sorted_tuples(
        features_df, "feature_pos", F.length("properties.note")
    ) == [(pos, 1_000_002) for pos in range(140)]


def test_json_integer_accepts_only_exact_int32_values(spark):
    valid_cases = {
        "7e2": 700,
        "-2147483648": -(2**31),
        "0.0e5": 0,
        "1200e-2": 12,
        "7." + "0" * 50: 7,
    }
    invalid_cases = [
        "7." + "0" * 30 + "1",
        "1e-999",
        "1e999",
        "2147483648",
        "0.5",
        '"7"',
        "true",
    ]
    actual = (
        documents(spark, [*valid_cases, *invalid_cases])
        .select("geojson", json_integer(F.col("geojson")))
        .collect()
    )
    assert dict(actual) == valid_cases | dict.fromkeys(invalid_cases)


def test_declared_crs_is_preserved_when_requested(spark, tmp_path):
    crs_names = [
        "EPSG:4269",
        "urn:ogc:def:crs:EPSG::4267",
        "urn:ogc:def:crs:OGC:1.3:CRS84",
        "local",
    ]
    points_with_crs = [
        json.loads(POINT) | {"crs": {"type": "name", "properties": {"name": name}}}
        for name in crs_names
    ]
    input_df = documents(spark, [*map(json.dumps, points_with_crs), POINT, "{"])
    assert set(
        collect_sorted_tuples(
            features.decode_geometries(input_df).where("readable"), "geometry.srid"
        )
    ) == {(4326,)}
    first_pass_df = normalising.normalise_spatial_references(
        input_df, f"{tmp_path}/once"
    )
    assert collect_sorted_tuples(first_pass_df, "key", "geometry.srid") == list(
        enumerate([4269, 4267, 4326, None, 4326])
    )
    assert (
        json.loads(collect_sorted_tuples(first_pass_df, "key", "geojson")[0][1])
        == points_with_crs[0]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/once/unknown-reference")
    ) == [(3, json.dumps(points_with_crs[3]))]
    second_pass_df = normalising.normalise_spatial_references(
        first_pass_df.select("key", "geojson"), f"{tmp_path}/twice"
    )
    assert collect_sorted_tuples(
        second_pass_df, "key", "geometry.srid", "geojson"
    ) == collect_sorted_tuples(
        first_pass_df.dropna(), "key", "geometry.srid", "geojson"
    )


def test_oversized_sheet_fails_export_with_sheet_id_but_can_be_published(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "MAX_DOCUMENT_BYTES", 200)
    rows = [
        (n, 7 if n else 3, json.dumps(feature(shape("Point", [n, 0]))))
        for n in range(9)
    ]
    input_dir = write_tables(tmp_path, map_features=rows)
    with pytest.raises(ValueError, match="sheet_id 7"):
        jobs.export_sheet_features(spark, input_dir)
    for job, member in (
        (jobs.publish_sheet_features, "features"),
        (jobs.publish_sheet_geometries, "geometries"),
    ):
        assert collect_sorted_tuples(job(spark, input_dir, f"{tmp_path}/{member}")) == [
            (3, 1, 1),
            (7, 8, 8),
        ]
        (path,) = (tmp_path / member).glob("sheet_id=7/part-*")
        assert len(json.loads(path.read_text())[member]) == 8


def extract_positions(geometry):
    return [point for path in exact.Shape(geometry).paths for point in path]


@pytest.fixture(scope="module")
def map_features(data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "map_features"), key=lambda row: row["feature_id"]
    )
    return [
        (
            row["feature_id"],
            row["sheet_id"],
            exact.read_feature(exact.read_json(row["geojson"])),
        )
        for row in rows
    ]


def test_sample_features_are_scanned_and_exported(spark, data_dir, map_features):
    json_types = {
        type(None): "null",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    scanned = {
        row.feature_id: row for row in jobs.scan_features(spark, data_dir).collect()
    }
    exported = {
        row.feature_id: row for row in jobs.export_features(spark, data_dir).collect()
    }
    assert len(scanned) == len(map_features)
    for key, _, parsed in map_features:
        row = scanned[key]
        if not parsed:
            assert tuple(row) == (key, False, *[None] * 6) and key not in exported
            continue
        counts = len(parsed["properties"]), len(extract_positions(parsed["geometry"]))
        assert row.id_kind == (
            json_types[type(parsed["id"])] if "id" in parsed else "absent"
        )
        assert (row.id_json is not None, exact.read_json(row.id_json)) == (
            "id" in parsed,
            parsed.get("id"),
        )
        assert (json.loads(row.properties_json), row.property_count, row.vertices) == (
            parsed["properties"],
            *counts,
        )
        assert (*exported[key][1:4], json.loads(exported[key].geojson)) == (
            "id" in parsed,
            *counts,
            parsed,
        )


@pytest.mark.parametrize(
    "job, member",
    [
        (jobs.export_sheet_features, "features"),
        (jobs.export_sheet_geometries, "geometries"),
    ],
)
def test_sample_sheets_are_exported(spark, data_dir, map_features, job, member):
    sheets = job(spark, data_dir).collect()
    assert sorted(row.sheet_id for row in sheets) == sorted(
        {sheet_id for _, sheet_id, parsed in map_features if parsed} - {None}
    )
    for row in sheets:
        sheet_features = [
            parsed
            for _, sheet_id, parsed in map_features
            if parsed and sheet_id == row.sheet_id
        ]
        sheet_geometries = [parsed["geometry"] for parsed in sheet_features]
        assert json.loads(row.geojson)[member] == (
            sheet_features if member == "features" else sheet_geometries
        )
        assert row[1:4] == (
            len(sheet_features),
            sum(len(extract_positions(geometry)) for geometry in sheet_geometries),
            ",".join(geometry["type"] for geometry in sheet_geometries),
        )


def test_sample_geofences_are_exported(spark, data_dir):
    parsed_geometries = {
        row["fence_id"]: exact.read_geometry(exact.read_json(row["geojson"]))
        for row in read_stored_rows(data_dir, "geofences")
    }
    actual = {
        row.fence_id: json.loads(row.geojson)
        for row in jobs.export_geometries(spark, data_dir).collect()
    }
    assert actual == {
        key: geometry for key, geometry in parsed_geometries.items() if geometry
    }


def test_sample_files_are_scanned_and_normalised(spark, data_dir):
    json_by_file = {
        row["file_id"]: exact.read_json(row["geojson"])
        for row in read_stored_rows(data_dir, "feature_files")
    }
    features_by_file = {
        key: members
        for key, value in json_by_file.items()
        if (members := exact.read_collection(value, "features", exact.read_feature))
        is not None
    }
    normalised = {
        row.file_id: json.loads(row.geojson)
        for row in jobs.normalise_feature_files(spark, data_dir).collect()
    }
    assert normalised == {
        key: {"type": "FeatureCollection", "features": members}
        for key, members in features_by_file.items()
    }
    rows = jobs.scan_feature_files(spark, data_dir).collect()
    assert {
        row[:2]: (json.loads(row.properties_json), row.first_x, row.first_y)
        for row in rows
    } == {
        (key, pos): (
            member["properties"],
            *extract_positions(member["geometry"])[0],
        )
        for key, members in features_by_file.items()
        for pos, member in enumerate(members)
    }


def test_district_map_includes_metrics_as_properties(spark, sql, data_dir):
    expected = sql(reports.DISTRICT_METRICS_SQL, data_dir)
    actual_df = reports.district_map(spark, data_dir)
    assert_same(actual_df.drop("geojson"), expected.drop_columns("source"))
    for row, source in zip(
        actual_df.orderBy("zone_rank").collect(), expected["source"].to_pylist()
    ):
        expected_feature = exact.read_feature(json.loads(source))
        expected_feature["properties"] |= {
            name: row[name] for name in actual_df.columns[2:6]
        }
        assert json.loads(row.geojson) == expected_feature
