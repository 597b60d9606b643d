"""Tests that shortest-path computation scales with the size of the road network, not the number of routes."""

from itertools import pairwise

import pyarrow as pa
import pytest

from kerbline.operators import roads
from tests.builders import make_df, collect_sorted_tuples
from tests.test_sharing_and_roads import km_between


def test_paths_from_same_source_share_one_copy_of_road_network(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_search_tile = roads._search_tile

    def counting_search_tile(searches: pa.Table, edges: pa.Table) -> pa.Table:
        call_count.add(1)
        return original_search_tile(searches, edges)

    monkeypatch.setattr(roads, "_search_tile", counting_search_tile)
    nodes = [(10.0, 50 + n / 20_000) for n in range(2 * roads.SEARCHES_PER_TASK + 1)]
    network_df = make_df(
        spark, [(*a, *b) for a, b in pairwise(nodes)], roads.ENDPOINTS_SCHEMA
    )
    queries_df = make_df(
        spark,
        [(*nodes[7], *target, 6.0) for target in nodes],
        f"{roads.ENDPOINTS_SCHEMA}, guess_km double",
    )
    actual = collect_sorted_tuples(
        roads.compute_shortest_paths(network_df, queries_df), "y2", "shortest_km"
    )
    assert actual == [
        pytest.approx((target[1], km_between(nodes[7], target))) for target in nodes
    ]
    assert call_count.value == 1
