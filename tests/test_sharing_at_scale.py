"""Tests for ride-share matching at block boundaries and in dense buckets, and for its shuffle behavior."""

import random

import pytest

from kerbline.operators import sharing
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS
from tests.builders import make_df, collect_sorted_tuples
from tests.test_sharing_and_roads import km_between

TRIPS_SCHEMA = f"trip_id long, medallion string, secs long, {', '.join(f'{name} double' for name in PICKUP_COORDS + DROPOFF_COORDS)}"


def make_trips_df(spark, rows):
    return make_df(spark, rows, TRIPS_SCHEMA).selectExpr(
        "*", "timestamp_seconds(secs) AS pickup_ts"
    )


def random_trips(count, max_offset_secs, span_degrees):
    rng = random.Random(3)
    return [
        (
            trip_id,
            rng.choice("abcd"),
            rng.randrange(-max_offset_secs, max_offset_secs, 50),
            *(40 + rng.uniform(0, span_degrees) for _ in range(4)),
        )
        for trip_id in range(count)
    ]


def test_plan_has_single_shuffle_and_no_join(spark, capsys):
    sharing.with_rideshare_partners(
        make_trips_df(spark, random_trips(50, 900, 0.01))
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Generate "), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("crowded_trips", [250, 10_000], ids=["tiles", "whole buckets"])
def test_no_missing_or_duplicate_partners_at_block_boundaries(
    spark, monkeypatch, crowded_trips
):
    overrides = {
        "BLOCK_REACHES": (3, 3, 3),
        "TRIPS_PER_BUCKET": 50,
        "CROWDED_TRIPS": crowded_trips,
        "PAIRS_AT_ONCE": 64,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(sharing, name, value)
    rows = random_trips(600, 900, 0.02)
    rows += [(-n, "abc"[n % 3], *rows[0][2:]) for n in range(1, 300)] + rows[:20]
    expected = []
    for trip_id, cab, secs, *coords in rows:
        partners = [
            (abs(secs - other_secs), other_id)
            for other_id, other_cab, other_secs, *other_coords in rows
            if cab != other_cab and abs(secs - other_secs) <= 300
            if km_between(coords[:2], other_coords[:2]) <= 0.5
            and km_between(coords[2:], other_coords[2:]) <= 0.5
        ]
        expected.append(
            (trip_id, cab, len(partners), *min(partners, default=(None, None))[::-1])
        )
    assert collect_sorted_tuples(
        sharing.with_rideshare_partners(make_trips_df(spark, rows), "medallion")
    ) == sorted(expected)
