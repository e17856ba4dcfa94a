import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptide.operators import graphs
from shoptide.plans.common import ACCESS_EVENTS, LOGIN_EVENTS
from shoptide.plans.logins import login_attack_rings
from shoptide.plans.pages import page_importance
from tests.support import query_duckdb, make_df, collect_sorted_rows


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - visited
        components.add(frozenset(visited))
    return components


def reference_pagerank(nodes, edge_weights):
    """Compute the PageRank stationary distribution by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edge_weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    scores = np.linalg.solve(
        np.eye(len(node_index))
        - 0.85 * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        np.ones(len(node_index)),
    )
    return dict(zip(node_index, scores / scores.sum(), strict=True))


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (999, leaf) for leaf in range(400, 700)
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(180)]
    members = defaultdict(set)
    for node, component in graphs.connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint")
    ).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == reference_components(edges)


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_attack_rings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    failures_sql = f"SELECT user_id, ip FROM {LOGIN_EVENTS} WHERE user_id NOTNULL AND login_state = 'fail' AND ip <> ''"
    expected = []
    for ring in reference_components(
        collect_sorted_rows(query_duckdb(data_dir, failures_sql))
    ):
        user_ids = [member for member in ring if isinstance(member, int)]
        expected += [
            (user_id, min(user_ids), len(user_ids), len(ring) - len(user_ids))
            for user_id in user_ids
        ]
    assert collect_sorted_rows(login_attack_rings(spark, data_dir)) == sorted(expected)


def test_pagerank_with_dangling_nodes_closed_cycle_and_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 4)
    nodes = list(range(30))
    edge_weights = {(0, target): target for target in range(1, 20)} | {
        (5, 0): 2,
        (6, 20): 1,
        (20, 21): 1,
        (21, 20): 3,
    }
    edges = make_df(
        spark,
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "source int, target int, weight bigint",
    )
    scores = graphs.compute_pagerank(
        make_df(spark, [(node,) for node in nodes], "node int"), edges
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_pagerank(nodes, edge_weights), rel=1e-6
    )


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
def test_page_importance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    requests_sql = f"""
        SELECT ip, epoch_ms, seq, url FROM {ACCESS_EVENTS} WHERE ip NOTNULL AND url NOTNULL AND http_method = 'GET'"""
    static_suffixes = (".css", ".js", ".png", ".ico")
    visits = [
        row
        for row in collect_sorted_rows(query_duckdb(data_dir, requests_sql))
        if not row[3].endswith(static_suffixes)
    ]
    transitions = Counter(
        (a[3], b[3])
        for a, b in zip(visits, visits[1:])
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= 1_800_000
    )
    urls = {row[3] for row in visits}

    result = page_importance(spark, data_dir).collect()
    inbound_counts = Counter(target for _, target in transitions.elements())
    assert sorted((row.url, row.moves_in) for row in result) == sorted(
        (url, inbound_counts[url]) for url in urls
    )
    assert {row.url: row.score for row in result} == pytest.approx(
        reference_pagerank(urls, transitions), rel=1e-6
    )
