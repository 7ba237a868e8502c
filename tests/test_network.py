"""Compare graph algorithms with dense-matrix reference implementations on the same edges."""

import numpy as np
import pytest

from tests.builders import make_facts_df, make_trip
from tests.comparing import as_tuples, assert_rows_equal, run_duckdb_sql
from tripmart import sql
from tripmart.operators import graph
from tripmart.operators.literals import literal_table
from tripmart.reports import network, queries


def to_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix


def solve_exact_page_rank(edges):
    nodes, weights = to_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    n = len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
            ),
        )
    )


def all_shortest_paths(edges):
    nodes, distances = to_adjacency_matrix(edges, np.inf)
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k], :])
    direct_costs = {(source, target): cost for source, target, cost in edges}
    return [
        (
            nodes[i],
            nodes[j],
            float(distances[i, j]),
            direct_costs.get((nodes[i], nodes[j])),
        )
        for i, j in np.argwhere(distances < np.inf)
        if i != j
    ]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_zone_flow_rank_converges_to_exact_page_rank(spark, data_dir):
    routes_sql = """SELECT pulocationid, dolocationid, count(*) FROM warehouse_trips
                WHERE pulocationid + dolocationid IS NOT NULL GROUP BY ALL"""
    expected = solve_exact_page_rank(as_tuples(run_duckdb_sql(routes_sql, data_dir)))
    scores = dict(as_tuples(queries.zone_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(expected, rel=1e-8)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(5, 5, 3)], id="one zone"),
        pytest.param(
            [(0, leaf, leaf) for leaf in range(1, 30)], id="almost only dead ends"
        ),
        pytest.param([(1, 2, 1), (2, 1, 1), (3, 1, 1), (-4, -4, 2)], id="closed loops"),
        pytest.param([(-(2**63), 2**63 - 1, 1)], id="extreme ids"),
    ],
)
def test_page_rank_handles_edge_cases(spark, links):
    edges_df = literal_table(
        spark, links, "source bigint, target bigint, weight bigint"
    )
    scores = dict(as_tuples(graph.page_rank(edges_df)))
    assert scores == pytest.approx(solve_exact_page_rank(links), rel=1e-8)


def test_zone_travel_time_matrix_matches_all_pairs_shortest_paths(spark, data_dir):
    medians_sql = f"""SELECT pulocationid, dolocationid, median({sql.DURATION_SECONDS}) FROM warehouse_trips
                  WHERE pulocationid <> dolocationid AND {sql.IS_PLAUSIBLE_DURATION} GROUP BY ALL"""
    expected = all_shortest_paths(as_tuples(run_duckdb_sql(medians_sql, data_dir)))
    assert_rows_equal(queries.zone_travel_time_matrix(spark, data_dir), expected)


def test_shortest_paths_traverse_long_directed_chains_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "BROADCAST_LIMIT_ROWS", 0)
    edges = [(zone, zone + 1, 60.0) for zone in range(9)] + [(0, 9, 9000.0)]
    trips = [
        make_trip(seconds=seconds, pulocationid=source, dolocationid=target)
        for source, target, seconds in edges
    ]
    assert_rows_equal(
        network.zone_travel_time_matrix(make_facts_df(spark, trips)),
        all_shortest_paths(edges),
    )


def test_long_chain_and_long_cycle_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(40)] + [(40, 40)]
    cycle = [(100 + node, 100 + (node + 1) % 22) for node in range(22)] + [(50, 110)]
    edges_df = literal_table(spark, chain + cycle, "source bigint, target bigint")
    expected = [(node, 40) for node, _ in chain] + [(node, 100) for node, _ in cycle]
    assert_rows_equal(graph.label_components_by_cycle(edges_df), expected)
