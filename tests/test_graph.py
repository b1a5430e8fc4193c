"""Tests comparing fixed-point graph jobs with pure Python reference implementations."""

import logging
import random
from collections import defaultdict

import pytest

from starmill.graph.queries import rating_graph_components, rating_graph_core
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    run_sql,
    collect_tuples,
    write_data_dir,
)


def load_adjacency(data_dir):
    neighbours = defaultdict(set)
    for user, movie, *_ in collect_tuples(run_sql(data_dir, "FROM ratings")):
        if user is not None and movie is not None:
            neighbours["user", user].add(("movie", movie))
            neighbours["movie", movie].add(("user", user))
    return neighbours


def compute_reference_components(neighbours):
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        rows += [
            (*node, min(movies), len(component) - len(movies), len(movies))
            for node in component
        ]
    return rows


def compute_reference_k_core(neighbours):
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < 10
    }:
        core -= low_degree_nodes
    return [
        (*node, len(neighbours[node] & core), len(neighbours[node])) for node in core
    ]


@pytest.fixture(params=["sample", "odd"])
def graph(request, spark, cluster, tmp_path):
    if request.param == "sample":
        return spark, get_data_dir("sf0.001")
    return cluster, write_data_dir(
        tmp_path, ratings=generate_edge_case_tables()["ratings"]
    )


def test_connected_components_match_reference(graph):
    assert_rows_equal(
        rating_graph_components(*graph),
        compute_reference_components(load_adjacency(graph[1])),
    )


def test_k_core_matches_reference(graph):
    expected = compute_reference_k_core(load_adjacency(graph[1]))
    assert expected
    assert_rows_equal(rating_graph_core(*graph), expected)


def test_connected_components_converge_quickly_on_long_chains(spark, tmp_path, caplog):
    ordered = list(range(400))
    shuffled = random.Random(3).sample(range(400, 800), 400)
    ratings = [
        (chain[i], movie, None, None)
        for chain in (ordered, shuffled)
        for i in range(399)
        for movie in chain[i : i + 2]
    ]
    data_dir = write_data_dir(tmp_path, ratings=ratings)
    with caplog.at_level(logging.INFO, "starmill.graph.components"):
        components = rating_graph_components(spark, data_dir)
    assert len(caplog.records) < 25
    assert_rows_equal(
        components, compute_reference_components(load_adjacency(data_dir))
    )


def test_k_core_prunes_banded_subgraph_and_keeps_dense_block(spark, tmp_path, caplog):
    band_edges = [(user, user + offset) for user in range(24) for offset in range(10)]
    block_edges = [
        (user, movie) for user in range(100, 110) for movie in [5, *range(100, 109)]
    ]
    data_dir = write_data_dir(
        tmp_path, ratings=[(*edge, 3.0, 0) for edge in band_edges + block_edges]
    )
    expected = compute_reference_k_core(load_adjacency(data_dir))
    assert len(expected) == 20
    with caplog.at_level(logging.INFO, "starmill.graph.core"):
        assert_rows_equal(rating_graph_core(spark, data_dir), expected)
    # Each endpoint of a band edge sends at most one message, regardless of the iteration count.
    assert sum(record.args[0] for record in caplog.records) <= 2 * len(band_edges)
