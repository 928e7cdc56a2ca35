"""Graph algorithms for company matching: maximal independent set and connected components.

Both iteratively shrink an edge table. Each pass is materialized, and no task receives much more
than ``edges_per_task`` edges. The task functions are nested so that they are pickled by value
and the package does not need to be installed on the executors.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.relational import union_all
from leadmill.scratch import materialize

EDGES_PER_TASK = 500_000

# A rule determines whether a node is kept from up to this many other nodes, its ``inputs``. Its
# ``outcomes`` string is a truth table, indexed with bit i set if input i is kept; 1 means kept.
_MOST_INPUTS = 8
_IS_RESOLVED = "size(inputs) = 0"


def find_dominated_nodes(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` dropped by greedily keeping, in ascending order, nodes with no kept neighbour.

    ``edges`` has the bigint columns ``earlier`` < ``later``. The result is the complement of the
    lexicographically first maximal independent set (Blelloch, Fineman and Shun, SPAA 2012).

    Each pass first uses joins to drop the neighbours of all roots (nodes with no earlier neighbour),
    which resolves every star and clique. It then range-partitions the remaining nodes, and each
    partition expresses its nodes as rules over the few nodes of earlier partitions they depend on.
    Composing the rules of those boundary nodes resolves a chain across any number of partitions in
    the same pass. Only nodes that depend on many unresolved nodes are deferred to the next pass,
    whose joins always resolve the first of them.
    """
    dominated_dfs = []
    while True:
        reduced = materialize(_resolve_roots(materialize(edges, "edges")), "settled")
        dominated_dfs.append(
            reduced.filter("earlier IS NULL").selectExpr("later AS node")
        )
        active_edges = reduced.filter("earlier IS NOT NULL")
        num_partitions = ceil(active_edges.count() / edges_per_task)
        if not num_partitions:
            return union_all(dominated_dfs)
        rules = materialize(
            _build_rules(active_edges, num_partitions, edges_per_task), "rules"
        )
        if num_partitions > 1:
            rules = materialize(
                _substitute_rules(rules, _compose_boundary_rules(rules)), "rules"
            )
        dominated_dfs.append(rules.filter("outcomes = '0'").select("node"))
        unresolved = rules.filter(f"NOT {_IS_RESOLVED}").selectExpr("node AS later")
        if num_partitions == 1 or unresolved.isEmpty():
            return union_all(dominated_dfs)
        edges = active_edges.join(unresolved, "later", "left_semi").join(
            dominated_dfs[-1].toDF("earlier"), "earlier", "left_anti"
        )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Return the roots' ``later`` neighbours, with a null ``earlier``, and edges not incident to them."""
    root_edges = edges.join(
        edges.selectExpr("later AS earlier").distinct(), "earlier", "left_anti"
    )
    dominated = root_edges.select("later").distinct()
    remaining = edges.join(dominated, "later", "left_anti").join(
        dominated.toDF("earlier"), "earlier", "left_anti"
    )
    return union_all([remaining, dominated])


def _build_rules(
    edges: DataFrame, num_partitions: int, edges_per_task: int
) -> DataFrame:
    """Build rules per range partition of ``later``, flagging where ``earlier`` may depend on another.

    Hubs, nodes whose in-degree exceeds ``edges_per_task``, are excluded from the partitions. A hub
    gets an identity rule, which defers it to the joins of a later pass. There are fewer hubs than
    partitions, which bounds the size of their broadcast.
    """
    if num_partitions == 1:
        return _sweep(edges.withColumn("contested", F.lit(False)).coalesce(1))
    in_degrees = materialize(edges.groupBy("later").count(), "degrees")
    hubs = in_degrees.filter(F.col("count") > edges_per_task)
    non_roots = in_degrees.selectExpr("later AS earlier", "true AS contested")
    flagged = edges.join(F.broadcast(hubs), "later", "left_anti").join(
        non_roots, "earlier", "left"
    )
    rules = _sweep(
        flagged.fillna({"contested": False}).repartitionByRange(num_partitions, "later")
    )
    return rules.unionByName(
        hubs.selectExpr("later AS node", "array(later) AS inputs", "'01' AS outcomes")
    )


def _sweep(ranged_edges: DataFrame) -> DataFrame:
    """Compute each ``later`` node's rule, using an identity rule if it would need too many inputs."""

    def build_partition_rules(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        always_keep, always_drop = ((), 1), ((), 0)

        def identity_rule(node: int) -> tuple:
            return (node,), 0b10

        @lru_cache(2**16)
        def expand_truth_table(
            table: int, positions: tuple[int, ...], num_inputs: int
        ) -> int:
            """Expand a truth table to ``num_inputs`` inputs, with the original ones at ``positions``."""
            cases = range(2**num_inputs)
            rows = (
                sum((case >> pos & 1) << bit for bit, pos in enumerate(positions))
                for case in cases
            )
            return sum((table >> row & 1) << case for case, row in enumerate(rows))

        @lru_cache(2**16)
        def and_not(rule: tuple | None, neighbour_rule: tuple) -> tuple | None:
            if rule == always_drop or neighbour_rule == always_keep:
                return always_drop
            if (
                rule is None
                or len(inputs := tuple(dict.fromkeys(rule[0] + neighbour_rule[0])))
                > _MOST_INPUTS
            ):
                return None
            node_table, neighbour_table = (
                expand_truth_table(table, tuple(map(inputs.index, nodes)), len(inputs))
                for nodes, table in (rule, neighbour_rule)
            )
            return (
                (inputs, node_table & ~neighbour_table)
                if node_table & ~neighbour_table
                else always_drop
            )

        rules: dict[int, tuple | None] = {}
        for batch in batches:
            for earlier, later, contested in zip(*batch.to_pydict().values()):
                neighbour_rule = rules.get(
                    earlier, None if contested else always_keep
                ) or identity_rule(earlier)
                rules[later] = and_not(rules.get(later, always_keep), neighbour_rule)
        if rules:
            final_rules = [rule or identity_rule(node) for node, rule in rules.items()]
            yield pa.record_batch(
                {
                    "node": pa.array(list(rules), pa.int64()),
                    "inputs": pa.array(
                        [nodes for nodes, _ in final_rules], pa.list_(pa.int64())
                    ),
                    "outcomes": [
                        f"{table:0{2 ** len(nodes)}b}"[::-1]
                        for nodes, table in final_rules
                    ],
                }
            )

    sorted_edges = ranged_edges.select(
        "earlier", "later", "contested"
    ).sortWithinPartitions("later")
    return sorted_edges.mapInArrow(
        build_partition_rules, "node bigint, inputs array<bigint>, outcomes string"
    )


def _compose_boundary_rules(rules: DataFrame) -> DataFrame:
    """Compose the rules of all input nodes. Each iteration doubles the partitions a rule spans."""
    inputs = rules.selectExpr("explode(inputs) AS node").distinct()
    boundary = materialize(rules.join(inputs, "node", "left_semi"), "boundary")
    while True:
        boundary = materialize(_substitute_rules(boundary, boundary), "boundary")
        if boundary.filter(f"moved AND NOT {_IS_RESOLVED}").isEmpty():
            return boundary


def _substitute_rules(rules: DataFrame, known: DataFrame) -> DataFrame:
    """Replace each input in ``rules`` with its ``known`` rule, setting ``moved`` if the inputs changed.

    If a rule would end up with too many inputs, only its resolved inputs are substituted.
    """
    merged_inputs = "array_distinct(flatten(parts.inputs))"
    resolved_only = """transform(parts, (part, at) -> IF(size(part.inputs) = 0, part,
        named_struct('place', at, 'inputs', array(inputs[at]), 'outcomes', '01')))"""
    part_row_index = """aggregate(reverse(part.inputs), 0,
        (high, source) -> 2 * high + getbit(fates, int(array_position(sources, source)) - 1))"""
    rule_row_index = f"""aggregate(reverse(parts), 0,
        (higher, part) -> 2 * higher + int(substr(part.outcomes, 1 + {part_row_index}, 1)))"""
    composed_outcomes = f"""array_join(transform(sequence(0, shiftleft(1, size(sources)) - 1),
        fates -> substr(outcomes, 1 + {rule_row_index}, 1)), '')"""
    rules = rules.select("node", "inputs", "outcomes")
    substituted = (
        rules.selectExpr("*", "posexplode(inputs) AS (place, input)")
        .join(
            known.selectExpr("node AS input", "struct(inputs, outcomes) AS rule"),
            "input",
        )
        .groupBy(rules.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, rule.inputs, rule.outcomes))) AS parts"
            )
        )
        .withColumn(
            "parts",
            F.expr(
                f"IF(size({merged_inputs}) <= {_MOST_INPUTS}, parts, {resolved_only})"
            ),
        )
        .withColumn("sources", F.expr(merged_inputs))
        .withColumn("outcomes", F.expr(composed_outcomes))
        .withColumn(
            "open", F.expr("contains(outcomes, '0') AND contains(outcomes, '1')")
        )
        .selectExpr(
            "node",
            "IF(open, sources, array()) AS inputs",
            "IF(open, outcomes, left(outcomes, 1)) AS outcomes",
            "sources <> inputs AS moved",
        )
    )
    return union_all([rules.filter(_IS_RESOLVED), substituted])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by an arbitrary member.

    ``edges`` has two columns of the same type. Until the edges fit in one task, each node is
    contracted into the lowest-hash node among itself and its neighbours. This shrinks any graph,
    including long chains, by a constant fraction per pass (Boegeholz, Brand and Todor, ICDE 2020).
    """
    active_edges = materialize(edges.toDF("a", "b").filter("a <> b"), "edges")
    if active_edges.count() <= edges_per_task:
        return materialize(_union_find(active_edges.coalesce(1)), "components")

    min_endpoint = f"least({_node_rank_expr('a', seed)}, {_node_rank_expr('b', seed)})"
    leaders = materialize(
        active_edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint} AS option"
        )
        .groupBy("node")
        .agg(F.expr("min(option).node AS leader")),
        "leaders",
    )
    contracted = (
        active_edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .selectExpr("least(leader_a, leader_b)", "greatest(leader_a, leader_b)")
        .distinct()
    )
    leader_components = connected_components(contracted, edges_per_task, seed + 1).toDF(
        "leader", "component"
    )
    labels = leaders.join(leader_components, "leader", "left")
    return materialize(
        labels.selectExpr("node", "coalesce(component, leader) AS component"),
        "components",
    )


def _node_rank_expr(node: str, seed: int) -> str:
    return f"named_struct('rank', xxhash64({seed}, {node}), 'node', {node})"


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch.schema.types[0]
            for a, b in zip(*batch.to_pydict().values()):
                parents[find_root(a)] = find_root(b)
        if parents:
            nodes = list(parents)
            roots = [find_root(node) for node in nodes]
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "component": pa.array(roots, node_type),
                }
            )

    sql_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(label_components, f"node {sql_type}, component {sql_type}")
