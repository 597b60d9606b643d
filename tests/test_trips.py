import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerbline.functions import measures
from kerbline.operators import demand, drivers, report, speed, trips, waits
from kerbline.operators.ranking import compute_summary_stats
from tests.builders import (
    NOON,
    box,
    make_df,
    record,
    records,
    collect_sorted_tuples,
    zone_index,
)

EPOCH = dt.datetime(1970, 1, 1)

# Synthetic raw values, many deliberately malformed, mapped to their expected parsed values. None means a parse failure.
FIELD_PARSING_CASES = {
    "pickup_datetime": {
        None: EPOCH,
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2023-10-01 02:15:00": dt.datetime(2023, 10, 1, 2, 15),
        **dict.fromkeys(
            [
                "",
                "2023-02-29 00:00:00",
                "2023-1-1 00:00:00",
                "2023-01-01T00:00:00",
                "2023-01-01 24:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-01-01 00:00:60",
                "2023-01-01",
                " 2023-01-01 00:00:00",
                "2023-01-01 00:00:00\n",
            ]
        ),
        **dict.fromkeys(
            [
                "0000-01-01 00:00:00",
                "2023-01-01 00:00:0 ",
                "2023-01-01 00:00:0.",
                "2023-01-01 0:00:000",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-01-01 00:60:00",
                "2023-01-01 -1:00:00",
                "2023-01-01 00:00:0Z",
                "+023-01-01 00:00:00",
            ]
        ),
    },
    "passenger_count": {
        None: 0,
        "+1": 1,
        "007": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "",
                " 2",
                "2\n",
                "1.0",
                "1e2",
                "two",
                "٣",
                "1-",
                "--1",
                "+",
                "9223372036854775808",
            ]
        ),
    },
    "trip_distance": {
        None: 0.0,
        ".70": 0.7,
        "5.": 5.0,
        " -4.5E+01 ": -45.0,
        "1e308": 1e308,
        **dict.fromkeys(
            [
                "",
                " ",
                ".",
                "1e",
                "1e999",
                "-1e999",
                "NaN",
                "inf",
                "1d",
                "1f",
                "0x1p3",
                "1\t",
                "1 2",
                "1.2.3",
                "2 mi",
            ]
        ),
    },
}


@pytest.fixture(scope="module")
def town(spark):
    return zone_index(
        spark,
        [
            ("west", box(0, 0, 2, 2)),
            ("east", box(2, 0, 4, 2)),
            ("west", box(0, 5, 2, 7)),
        ],
    )


def good(spark, rows):
    return trips.parse_valid_trips(records(spark, rows))


@pytest.mark.parametrize("cell", FIELD_PARSING_CASES)
def test_fields_are_parsed_strictly(spark, cell):
    parsed_df = trips.parse_records(
        records(
            spark,
            [
                record(n, **{cell: text})
                for n, text in enumerate(FIELD_PARSING_CASES[cell])
            ],
        )
    )
    rows = parsed_df.select(
        cell, trips.COLUMN_PARSERS[cell][0], "parsed", "errors"
    ).collect()
    assert {text: value for text, value, _, _ in rows} == FIELD_PARSING_CASES[cell]
    assert all(
        (is_parsed, errors) == ((False, cell) if value is None else (True, ""))
        for _, value, is_parsed, errors in rows
    )


def test_failed_records_keep_raw_fields_and_all_errors(spark):
    raw_df = records(
        spark, [record(1), record(2, dropoff_latitude="abc", passenger_count="1.0")]
    )
    (failed_row,) = trips.filter_failed_records(trips.parse_records(raw_df)).collect()
    assert failed_row.asDict() == {
        **record(2, dropoff_latitude="abc", passenger_count="1.0"),
        "errors": "passenger_count,dropoff_latitude",
    }


def test_missing_column_raises(spark):
    with pytest.raises(AnalysisException):
        trips.parse_valid_trips(records(spark, [record(1)]).drop("trip_distance"))


def test_license_edge_cases(spark):
    trips_df = good(
        spark,
        [
            record(n, hack_license=name)
            for n, name in enumerate(
                [None, None, "", "null", "null", "NULL", "a", " a"]
            )
        ],
    )
    assert collect_sorted_tuples(drivers.count_licenses(trips_df)) == [(5,)]
    assert collect_sorted_tuples(drivers.compute_daily_totals(trips_df), "license") == [
        (" a",),
        ("NULL",),
        ("a",),
    ]
    assert collect_sorted_tuples(waits.compute_waits(trips_df), "license") == [
        ("null",)
    ]


def test_durations_truncate_and_waits_round_down(spark):
    seconds = [-3600, -3599, 0, 1, 14399, 14400]
    trips_df = good(spark, [record(secs, secs=secs) for secs in seconds])
    assert collect_sorted_tuples(trips_df, "trip_id", trips.duration_hours()) == list(
        zip(seconds, [-1, 0, 0, 0, 3, 4])
    )
    assert collect_sorted_tuples(trips.clean_trips(trips_df), "trip_id") == [
        (-3599,),
        (0,),
        (1,),
        (14399,),
    ]
    assert collect_sorted_tuples(
        trips.find_negative_duration_trips(trips_df), "trip_id"
    ) == [(-3600,)]
    waits_df = trips_df.withColumnRenamed("trip_secs", "wait_secs")
    assert collect_sorted_tuples(
        waits_df, "trip_id", measures.wait_hours("wait_secs")
    ) == list(zip(seconds, [-1, -1, 0, 0, 3, 4]))
    assert collect_sorted_tuples(
        waits.filter_waits_between_fares(waits_df), "trip_id"
    ) == [(1,), (14399,)]


def test_sql_functions_match_column_functions(spark):
    measures.register_sql_functions(spark)
    trips_df = good(
        spark,
        [
            record(1, secs=382),
            record(2, secs=0),
            record(3, pickup_datetime="1969-12-31 23:00:00"),
        ],
    )
    sql_df = trips_df.selectExpr(
        "trip_hours(pickup_ts, dropoff_ts)",
        "speed_kmh(distance_miles, trip_secs)",
        "epoch_day(pickup_ts)",
    )
    assert collect_sorted_tuples(sql_df) == collect_sorted_tuples(
        trips_df,
        trips.duration_hours(),
        speed.metered_speed(),
        measures.epoch_day("pickup_ts"),
    )
    assert collect_sorted_tuples(
        trips_df.where("trip_id = 3"), measures.epoch_day("pickup_ts"), "pickup_hour"
    ) == [(-1, 23)]


def test_report_matches_hand_computed_results(spark, town):
    rows = [
        record(1, secs=3600, trip_distance="10", passenger_count="4"),
        record(
            2, start=86400 + 3600, secs=1800, trip_distance="-1", dropoff_latitude="6"
        ),
        record(3, start=-3600, secs=60, hack_license="bob", trip_distance="50"),
        record(4, start=7200, hack_license=None, dropoff_longitude="3"),
        record(5, hack_license="null", pickup_longitude="2"),
        record(6, passenger_count="many", hack_license="eve"),
    ]
    assert collect_sorted_tuples(
        report.build_standard_report(good(spark, rows), town)
    ) == [
        ("licenses", "all", None, 4, None),
        ("passengers", "ann", None, 5, 2.5),
        ("passengers", "bob", None, 1, 1.0),
        ("peak_hour", "west", 11, 1, None),
        ("speed", "west", None, 2, pytest.approx((10 - 2) * 1.60934 / 2)),
    ]


def test_first_matching_validation_rule_takes_precedence(spark, town):
    records_by_verdict = {
        "unparsable": record(0, trip_distance="?", hack_license=None),
        "missing": record(1, secs=-1, passenger_count=None),
        "reversed": record(2, secs=-1, pickup_latitude="0"),
        "too_long": record(3, secs=14400),
        "zero_coordinate": record(4, dropoff_longitude="-0.0"),
        "outside": record(5, dropoff_longitude="2"),
        "ok": record(6, secs=0),
    }
    assert collect_sorted_tuples(
        trips.with_validation_result(records(spark, records_by_verdict.values()), town),
        "trip_id",
        "verdict",
    ) == list(enumerate(records_by_verdict))


def test_sum_overflow_nulls_only_the_affected_group(spark):
    max_long = str(2**63 - 1)
    rows = [
        record(1, passenger_count=max_long),
        record(2, passenger_count=max_long),
        record(3, start=86400),
        record(4, hack_license="bob"),
    ]
    totals_df = drivers.compute_passengers_per_active_day(
        drivers.compute_daily_totals(good(spark, rows))
    )
    assert collect_sorted_tuples(totals_df) == [
        ("ann", None, 2, None),
        ("bob", 1, 1, 1.0),
    ]
    assert collect_sorted_tuples(drivers.compute_daily_passenger_stats(totals_df)) == [
        (1, 1.0, 1.0, 1.0, 1.0)
    ]


def test_active_trip_interval_includes_pickup_and_excludes_dropoff(spark):
    rows = [
        record(1, 0, 120),
        record(2, 1, 59),
        record(3, 59, 2),
        record(4, 60, 0),
        record(5, 120, -100),
    ]
    assert collect_sorted_tuples(demand.compute_load_curve(good(spark, rows))) == [
        (NOON, 1, 1),
        (NOON + dt.timedelta(minutes=1), 2, 2),
    ]


def test_heatmap_levels_must_nest(spark):
    with pytest.raises(ValueError):
        demand.build_heatmap(good(spark, [record(1)]), levels=(3, 4))


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], (0, None, None, None, None)),
        ([5, 1, 1, 9], (4, 9, 4, 3, 1)),
        ([2, 2, 8], (3, 8, 4, 2, 2)),
    ],
)
def test_summary_stats_use_exact_median(spark, values, expected):
    assert collect_sorted_tuples(
        compute_summary_stats(
            make_df(spark, [(value,) for value in values], "v double"), "v"
        )
    ) == [expected]


def test_great_circle_distance_at_90_and_180_degrees(spark):
    quarter_circle_km, half_circle_km = (
        measures.great_circle_km(*map(F.lit, (0.0, 0.0, lon, 0.0)))
        for lon in (90.0, 180.0)
    )
    assert collect_sorted_tuples(spark.range(1), quarter_circle_km, half_circle_km) == [
        pytest.approx((10007.543, 20015.087))
    ]
