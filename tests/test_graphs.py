from itertools import combinations, pairwise
from random import Random

import pytest

from leadmill.operators import graphs
from leadmill.operators.dedupe import assign_to_survivors, fuzzy_dedupe
from leadmill.operators.graphs import connected_components, find_dominated_nodes
from tests import brute_force
from tests.support import columns, collect_tuples


def random_edges(num_nodes, num_samples):
    rng = Random(num_samples)
    return {tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(num_samples)}


CHAIN_EDGES = set(pairwise(range(301)))
NOISY_STAR_EDGES = {(150, leaf) for leaf in range(151, 300)} | random_edges(400, 250)


def create_edges_df(spark, edges):
    earlier, later = map(list, zip(*edges))
    return columns(spark, earlier=earlier, later=later)


@pytest.mark.parametrize("edges_per_task", [120, 10_000])
@pytest.mark.parametrize("edges", [CHAIN_EDGES, NOISY_STAR_EDGES], ids=["chain", "hub"])
def test_dominated_nodes_are_complement_of_greedy_independent_set(
    spark, edges, edges_per_task
):
    nodes = sorted({node for edge in edges for node in edge})
    survivors = brute_force.greedy_independent_set(nodes, lambda a, b: (a, b) in edges)
    dominated_df = find_dominated_nodes(create_edges_df(spark, edges), edges_per_task)
    assert sorted(row.node for row in dominated_df.collect()) == sorted(
        set(nodes) - set(survivors)
    )


def test_only_edges_unresolved_by_joins_are_processed_in_python(spark, monkeypatch):
    sweep_inputs, original_sweep = [], graphs._sweep
    monkeypatch.setattr(
        graphs, "_sweep", lambda df: sweep_inputs.append(df) or original_sweep(df)
    )
    star = {(10, leaf) for leaf in range(11, 60)}
    clique = set(combinations(range(60, 80), 2))
    assert (
        find_dominated_nodes(create_edges_df(spark, star | clique)).count() == 49 + 19
        and not sweep_inputs
    )
    find_dominated_nodes(
        create_edges_df(spark, star | clique | set(pairwise(range(5))))
    )
    assert collect_tuples(*sweep_inputs, "earlier", "later") == [(2, 3), (3, 4)]


def band_graph_edges(num_nodes, *offsets):
    return {(node, node + offset) for node in range(num_nodes) for offset in offsets}


@pytest.mark.parametrize(
    "edges, ranges, most_passes",
    [
        (band_graph_edges(1600, 1), 16, 1),
        (band_graph_edges(500, 1, 2, 3), 16, 1),
        (band_graph_edges(1600, 50), 16, 1),
        (random_edges(300, 900), 16, 2),
    ],
    ids=["a chain", "a wide chain", "fifty chains abreast", "a tangle"],
)
def test_pass_count_does_not_grow_with_range_partitions(
    spark, monkeypatch, edges, ranges, most_passes
):
    sweep_inputs, original_sweep = [], graphs._sweep
    monkeypatch.setattr(
        graphs, "_sweep", lambda df: sweep_inputs.append(df) or original_sweep(df)
    )
    nodes = sorted({node for edge in edges for node in edge})
    survivors = brute_force.greedy_independent_set(nodes, lambda a, b: (a, b) in edges)
    dominated_df = find_dominated_nodes(
        create_edges_df(spark, edges), len(edges) // ranges
    )
    assert sorted(row.node for row in dominated_df.collect()) == sorted(
        set(nodes) - set(survivors)
    )
    assert len(sweep_inputs) <= most_passes


def test_nodes_over_dependency_limit_are_deferred_to_later_pass(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_MOST_INPUTS", 2)
    edges = band_graph_edges(90, 1, 4) | random_edges(90, 30)
    survivors = brute_force.greedy_independent_set(
        range(94), lambda a, b: (a, b) in edges
    )
    dominated_df = find_dominated_nodes(
        create_edges_df(spark, edges), edges_per_task=55
    )
    assert sorted(row.node for row in dominated_df.collect()) == sorted(
        set(range(94)) - set(survivors)
    )


def test_hub_in_edges_are_not_sent_to_a_single_task(spark, monkeypatch):
    sweep_inputs, original_sweep = [], graphs._sweep
    monkeypatch.setattr(
        graphs, "_sweep", lambda df: sweep_inputs.append(df) or original_sweep(df)
    )
    hub_in_edges = {(node, hub) for node in range(1, 300, 2) for hub in (400, 500)} | {
        (298, 500)
    }
    edges = (
        CHAIN_EDGES
        | hub_in_edges
        | set(pairwise(range(400, 405)))
        | set(pairwise(range(500, 505)))
    )
    nodes = sorted({node for edge in edges for node in edge})
    survivors = brute_force.greedy_independent_set(nodes, lambda a, b: (a, b) in edges)
    dominated_df = find_dominated_nodes(
        create_edges_df(spark, edges), edges_per_task=140
    )
    assert 400 in survivors and 500 not in survivors
    assert sorted(row.node for row in dominated_df.collect()) == sorted(
        set(nodes) - set(survivors)
    )
    assert len(sweep_inputs) <= 2 and all(
        df.filter("later IN (400, 500)").isEmpty() for df in sweep_inputs
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
@pytest.mark.parametrize("edges", [CHAIN_EDGES, NOISY_STAR_EDGES], ids=["chain", "hub"])
def test_connected_components_match_brute_force(spark, edges, edges_per_task):
    string_edges = [(f"n{b}", f"n{a}") for a, b in edges] + [("loop", "loop")]
    nodes_by_component = {}
    for node, component in connected_components(
        create_edges_df(spark, string_edges), edges_per_task
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.groups(string_edges))
    )


def test_fuzzy_dedupe_compares_only_against_survivors_in_same_group(spark):
    keys = [
        "northwind",
        "northwindai",
        "northwindaiio",
        "northwindai",
        "northwind",
        "northwindaiio",
    ]
    names_df = columns(spark, seq=range(6), day=[1, 1, 1, 2, 2, 2], name_key=keys)
    assert collect_tuples(fuzzy_dedupe(names_df, within=["day"]), "seq") == [
        (0,),
        (2,),
        (3,),
    ]


def test_fuzzy_dedupe_handles_long_match_chain_across_partitions(spark):
    text = "".join(Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=420))
    keys = [text[start : start + 20] for start in range(0, 400, 2)]
    names_df = columns(spark, seq=range(len(keys)), name_key=keys).repartition(5)
    survivors = [
        key for _, key in collect_tuples(fuzzy_dedupe(names_df), "seq", "name_key")
    ]
    assert (
        survivors
        == brute_force.greedy_independent_set(keys, brute_force.matches)
        == keys[::2]
    )


def test_repeated_key_is_assigned_to_best_preceding_survivor(spark):
    keys = ["northwind", "northwindai", "northwindaiio", "northwindai"]
    assigned_df = assign_to_survivors(columns(spark, seq=range(4), name_key=keys))
    assert collect_tuples(assigned_df, "seq", "survivor") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
    ]
