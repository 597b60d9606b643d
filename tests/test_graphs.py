import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbline import graphs
from kerbline.plans import demand, drivers
from kerbline.plans.inputs_sql import TRIPS_SQL, zoned_trips_sql
from tests.builders import make_df, collect_sorted_tuples


def find_components(edges):
    """Map each node to its connected component using breadth-first search."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in neighbours.keys():
        if start not in components:
            components[start] = component = [start]
            for node in component:
                for neighbour in neighbours[node] - components.keys():
                    components[neighbour] = component
                    component.append(neighbour)
    return components


def build_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, weight in edges:
        matrix[nodes.index(src), nodes.index(dst)] = weight
    return nodes, matrix


def solve_page_rank(edges, damping):
    nodes, weights = build_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T,
                np.full(len(nodes), (1 - damping) / len(nodes)),
            ),
        )
    )


def floyd_warshall(edges):
    nodes, costs = build_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return [
        (nodes[i], nodes[j], int(costs[i, j]))
        for i, j in zip(*np.nonzero(np.isfinite(costs)))
        if i != j
    ]


def random_edges(seed, num_nodes, num_samples):
    rng = random.Random(seed)
    pairs = sorted(
        {tuple(map(str, rng.sample(range(num_nodes), 2))) for _ in range(num_samples)}
    )
    return [(*pair, rng.randint(1, 50)) for pair in pairs] + [
        ("source", "0", 3),
        ("1", "dead end", 9),
        ("far", "away", 1),
    ]


def test_connected_components_across_many_small_blocks(spark, setting):
    setting(graphs.EDGES_PER_BLOCK_SETTING, 100)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)] + [
        ("hub", f"spoke {n}") for n in range(300)
    ]
    edges += [edge[:2] for edge in random_edges(1, 200, 120)] + [
        ("loop", "loop"),
        ("hub", "spoke 1"),
    ]
    random.Random(1).shuffle(edges)
    labels = collect_sorted_tuples(
        graphs.connected_components(make_df(spark, edges, "src string, dst string"))
    )
    expected = find_components(edges)
    assert [node for node, _ in labels] == sorted(expected)
    assert all(component in expected[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(
        {members[0] for members in expected.values()}
    )


def test_page_rank_across_multiple_blocks(spark, setting):
    setting(graphs.EDGES_PER_BLOCK_SETTING, 25)
    edges = random_edges(2, 20, 45)
    scores_df = graphs.page_rank(
        make_df(spark, edges, "src string, dst string, weight long"),
        damping=0.5,
        tolerance=1e-7,
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        solve_page_rank(edges, 0.5), abs=1e-7
    )


def test_shortest_paths_across_multiple_blocks(spark, setting):
    setting(graphs.EDGES_PER_BLOCK_SETTING, 40)
    edges = random_edges(3, 40, 110)
    assert collect_sorted_tuples(
        graphs.shortest_paths(
            make_df(spark, edges, "src string, dst string, cost long")
        )
    ) == floyd_warshall(edges)


def table_to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


DISTRICT_EDGES_SQL = f"""WITH {zoned_trips_sql("district")}, crossing AS (
    FROM zoned_clean WHERE 'NA' NOT IN (pickup_zone, dropoff_zone) AND pickup_zone <> dropoff_zone)
SELECT pickup_zone, dropoff_zone"""


def test_flow_rank_matches_reference_on_sample_data(spark, sql, data_dir):
    edges = table_to_tuples(
        sql(f"{DISTRICT_EDGES_SQL}, count(*) FROM crossing GROUP BY ALL", data_dir)
    )
    nodes, trip_counts = build_adjacency_matrix(edges, 0)
    scores = [
        pytest.approx(score, rel=1e-10)
        for score in solve_page_rank(edges, 0.85).values()
    ]
    assert collect_sorted_tuples(demand.flow_rank(spark, data_dir)) == list(
        zip(nodes, trip_counts.sum(axis=1), trip_counts.sum(axis=0), scores)
    )


def test_travel_times_match_reference_on_sample_data(spark, sql, data_dir):
    lower_median_expr = "list_sort(list(duration_secs))[(count(*) + 1) // 2]"
    edges = table_to_tuples(
        sql(
            f"{DISTRICT_EDGES_SQL}, {lower_median_expr} FROM crossing WHERE duration_secs > 0 GROUP BY 1, 2",
            data_dir,
        )
    )
    direct_secs = {(src, dst): secs for src, dst, secs in edges}
    assert collect_sorted_tuples(demand.travel_times(spark, data_dir)) == [
        (*shortest_path, direct_secs.get(shortest_path[:2]))
        for shortest_path in floyd_warshall(edges)
    ]


def test_fleets_match_reference_on_sample_data(spark, sql, data_dir):
    query = f"WITH {TRIPS_SQL} SELECT DISTINCT license, medallion FROM good WHERE license <> 'null' AND medallion <> ''"
    edges = table_to_tuples(sql(query, data_dir))
    components = find_components(
        (license, (medallion,)) for license, medallion in edges
    )
    expected = []
    for license, medallion_count in sorted(
        Counter(license for license, _ in edges).items()
    ):
        fleet_licenses = [node for node in components[license] if isinstance(node, str)]
        expected.append(
            (
                license,
                medallion_count,
                min(fleet_licenses),
                len(fleet_licenses),
                len(components[license]) - len(fleet_licenses),
            )
        )
    assert collect_sorted_tuples(drivers.fleets(spark, data_dir)) == expected


def test_hotspots_match_reference_on_sample_data(spark, sql, data_dir):
    query = f"""WITH {zoned_trips_sql()}
    SELECT CAST(floor(pickup_lon * 512) AS BIGINT) AS x, CAST(floor(pickup_lat * 512) AS BIGINT) AS y,
           count(*) AS pickups
    FROM zoned_clean WHERE pickup_zone <> 'NA' GROUP BY 1, 2
    QUALIFY pickups >= greatest(2, sum(count(*)) OVER () / 10000)"""
    cells = {(x, y): pickups for x, y, pickups in table_to_tuples(sql(query, data_dir))}
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    components = find_components(
        ((x, y), (x + dx, y + dy))
        for x, y in cells
        for dx, dy in offsets
        if (x + dx, y + dy) in cells
    )
    expected = [
        (
            *cell,
            cells[cell],
            *min(components[cell]),
            len(components[cell]),
            sum(map(cells.get, components[cell])),
        )
        for cell in sorted(cells)
    ]
    assert collect_sorted_tuples(demand.hotspots(spark, data_dir)) == expected
