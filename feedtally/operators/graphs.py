"""Iterative graph algorithms on edge tables with the columns `src` and `dst`.

Each iteration runs a few joins and materializes the result to shared scratch storage. This
truncates the lineage, tolerates executor loss, and collects the metrics used to check convergence.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from feedtally.operators.joins import join_skewed_lookup
from feedtally.operators.unions import union_all
from feedtally.storage.scratch import materialize, materialize_measuring

_ENDPOINT_COLUMNS = ("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with a representative node of its connected `component`.

    Each iteration contracts the graph by mapping every node to the lowest-hash node among itself
    and its neighbours. Reseeding the hash each time shrinks even a long path by a constant factor,
    so the number of iterations is logarithmic (randomised contraction: Bögeholz, Brand and Todor,
    ICDE 2020).
    """
    contractions = []
    for iteration in count():
        representatives = _find_min_hash_neighbours(edges, seed=iteration)
        contractions.append(representatives)
        contracted = _relabel(
            _relabel(edges, "src", representatives), "dst", representatives
        ).filter("src != dst")
        canonical_edges = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = materialize_measuring(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    components = contractions.pop()
    while contractions:
        components = _relabel(contractions.pop(), "component", components)
    return components


def shortest_paths_to_terminals(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `src` to every reachable terminal node `dst`.

    `is_end` flags edges whose target is a terminal. In each iteration, a node inherits the
    terminals found by its non-terminal targets, and bypasses any such target that has at most one
    non-terminal target itself (pointer jumping). Chains therefore halve in each iteration, and the
    number of open (non-terminal) paths never grows, even with cycles and branches.
    """
    is_terminal = col("is_end")
    paths = edges.selectExpr("src", "dst", "is_end", "1L AS hops")
    previous_totals = None
    while True:
        paths, metrics = materialize_measuring(
            paths.filter("src != dst")
            .groupBy("src", "dst", is_terminal)
            .agg(F.min("hops").alias("hops")),
            open=count_if(~is_terminal),
            ends=count_if(is_terminal),
            hops=F.sum(when(is_terminal, col("hops"))),
        )
        # Paths to terminals are only added or shortened, so unchanged totals imply convergence.
        totals = metrics["ends"], metrics["hops"]
        if not metrics["open"] or totals == previous_totals:
            return paths.filter(is_terminal).drop("is_end")
        paths = paths.filter(is_terminal).unionByName(_extend_paths(paths))
        previous_totals = totals


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `in_degree` and PageRank `score` of each `node` after `iterations`.

    `edges` must be distinct. Dangling nodes distribute their score evenly, so every iteration gives
    each node the same base rank plus the contributions from its incoming edges. A score is
    therefore a weighted sum of `flow` after 0, 1, 2, ... steps, where `flow` starts at 1 for every
    node and the weights are the base ranks. The flow at step k only covers nodes at the end of a
    path of length k, which are soon few or none. The base ranks can be derived from the flow
    totals because the scores always sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, src, false, dst, true) AS (node, incoming)")
    degrees = endpoints.groupBy("node").agg(
        count_if("incoming").alias("in_degree"),
        count_if(~col("incoming")).alias("out_degree"),
    )
    nodes, metrics = materialize_measuring(degrees, total=F.count("*"))
    links = materialize(
        join_skewed_lookup(edges, nodes.withColumnRenamed("node", "src"), ["src"])
    )

    flows = [nodes.select("node", lit(1.0).alias("flow"))]
    flow_totals = [metrics["total"]]
    outgoing = links.withColumn("flow", lit(1.0))
    inflow = F.sum(col("flow") * damping / col("out_degree")).alias("flow")
    while len(flows) <= iterations and flow_totals[-1]:
        next_flow = outgoing.groupBy(col("dst").alias("node")).agg(inflow)
        flow, metrics = materialize_measuring(next_flow, total=F.sum("flow"))
        flows.append(flow)
        flow_totals.append(metrics["total"] or 0.0)
        outgoing = join_skewed_lookup(
            links.filter("in_degree > 0"), flow.toDF("src", "flow"), ["src"]
        )

    flows_with_weights = zip(
        flows, reversed(_compute_base_ranks(flow_totals, iterations))
    )
    contributions = union_all(
        flow.withColumn("flow", col("flow") * weight)
        for flow, weight in flows_with_weights
    )
    scores = contributions.groupBy("node").agg(F.sum("flow").alias("score"))
    return nodes.join(scores, "node").drop("out_degree")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-hash node among itself and its neighbours."""
    hashed = (
        struct(xxhash64(lit(seed), column), col(column).alias("node"))
        for column in _ENDPOINT_COLUMNS
    )
    endpoints = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"), least(*hashed).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each open (non-terminal) path with the paths that start at its target."""
    open_paths = paths.filter("NOT is_end")
    branch_nodes = open_paths.groupBy("src").count().filter("count > 1").select("src")
    extensions = union_all(
        [
            paths.filter("is_end"),
            join_skewed_lookup(open_paths, branch_nodes, ["src"], "left_anti"),
            # Branch nodes are not bypassed: a zero-hop self-loop preserves paths that end there.
            branch_nodes.selectExpr(
                "src", "src AS dst", "false AS is_end", "0L AS hops"
            ),
        ]
    )
    return (
        open_paths.selectExpr("src", "dst AS via", "hops AS so_far")
        .join(extensions.withColumnRenamed("src", "via"), "via")
        .selectExpr("src", "dst", "is_end", "so_far + hops AS hops")
    )


def _compute_base_ranks(flow_totals: list[float], iterations: int) -> list[float]:
    """Derive the initial rank and each iteration's per-node base rank from the flow totals."""
    num_nodes, *step_totals = flow_totals
    base_ranks = []
    for _ in range(iterations + 1):
        propagated_rank = sum(
            rank * total for rank, total in zip(reversed(base_ranks), step_totals)
        )
        base_ranks.append((1 - propagated_rank) / max(num_nodes, 1))
    return base_ranks


def _relabel(rows: DataFrame, column: str, choices: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `choices`, keeping unmapped nodes."""
    lookup = choices.select(
        col("node").alias(column), col("component").alias("_chosen")
    )
    joined = join_skewed_lookup(rows, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_chosen", column)).drop("_chosen")
