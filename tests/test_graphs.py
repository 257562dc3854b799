"""Tests for chain resolution and connected components against Python reference implementations."""

from random import Random

import pytest

from arrearflow.operators.graphs import find_connected_components, resolve_chains
from arrearflow.session import settings
from tests.support import make_dataframe, collect_sorted_rows


def follow_pointers(pointers, node):
    for hops in range(len(pointers) + 1):
        if node not in pointers:
            return "broken", None, None
        if pointers[node] is None:
            return "resolved", node, hops
        node = pointers[node]
    return "loop", None, None


def find_roots_by_merging_sets(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_resolve_chains_handles_complete_broken_and_cyclic_chains(spark):
    resolved = {node: node + 1 for node in range(70)} | {70: None}
    broken = {node: node + 1 for node in range(100, 133)}
    cyclic = {node: node + 1 for node in range(200, 220)} | {220: 213}
    pointers = resolved | broken | cyclic | {300: 300, 301: None}
    chains_df = resolve_chains(
        make_dataframe(spark, list(pointers.items()), "node int, target int")
    )
    assert collect_sorted_rows(chains_df) == [
        (node, *follow_pointers(pointers, node)) for node in pointers
    ]


@pytest.mark.parametrize("links_per_merge", [1, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_merge):
    rng = Random(1)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 300)] + [
        "\uffff",
        "😀",
        "",
    ]
    path_edges = list(zip(nodes[:59], nodes[1:60]))
    star_edges = [(nodes[60], leaf) for leaf in nodes[61:140]]
    random_edges = [tuple(rng.choices(nodes[140:], k=2)) for _ in range(100)]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        ("😀", "\uffff"),
        ("lone", "lone"),
        *path_edges[:5],
    ]
    edges_df = make_dataframe(spark, edges, "a string, b string")
    # With one edge per batch and per merge, only the star contraction passes merge components.
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_merge)}
    ):
        assert collect_sorted_rows(
            find_connected_components(edges_df, links_per_merge)
        ) == find_roots_by_merging_sets(edges)
