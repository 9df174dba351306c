"""Path traversal and connected components over an edge table, in a logarithmic number of iterations."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from codemill.operators.joins import lookup
from codemill.operators.reshape import union_by_name
from codemill.session import checkpoint, checkpoint_with_metric, temporary_copy

# Number of path segments concatenated per pass; the maximum path length grows by this factor.
SEGMENTS_PER_PASS = 4


def find_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Follow the ``successor`` chain from each ``node`` to a node with no successor.

    Returns ``node``, ``successor``, ``final`` and ``hops``; the last two are null if the path enters a cycle.
    Uses pointer jumping to reuse segments of other paths, and rewrites only unfinished paths.
    """
    initial_paths = successors.selectExpr(
        "node", "successor", "successor AS final", "1L AS hops", "false AS ended"
    )
    active = checkpoint(initial_paths)
    completed = []
    max_hops = 1
    while True:
        segments = union_by_name([active, *completed])
        for _ in range(SEGMENTS_PER_PASS - 1):
            active = _extend_paths(active, segments)
        max_hops *= SEGMENTS_PER_PASS
        # Any terminating path that is still unfinished has a suffix of exactly max_hops - 1 hops.
        paths, count_at_limit = checkpoint_with_metric(
            active, F.expr(f"count_if(ended AND hops = {max_hops - 1})")
        )
        completed.append(paths.filter("ended"))
        active = paths.filter("NOT ended")
        if not count_at_limit:
            return union_by_name([*completed, active.select("node", "successor")]).drop(
                "ended"
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in a symmetric edge table (``node``, ``neighbour``) with its ``component``.

    Each pass merges nodes into nearby ones and continues on the much smaller contracted graph, whose
    edges are stored only until the next pass has consumed them. The label is one of the component's nodes.
    """
    mappings = []
    with ExitStack() as stack:
        while True:
            mappings.append(checkpoint(_contract_nodes(edges)))
            observation = Observation()
            contracted_edges = _contract_edges(edges, mappings[-1]).observe(
                observation, F.count("*").alias("links")
            )
            with stack.pop_all():
                edges = stack.enter_context(
                    temporary_copy(edges.sparkSession, contracted_edges)
                )
            if not observation.get["links"]:
                break
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    return (
        edges.filter("node <> neighbour")
        .selectExpr(
            "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
        )
        .distinct()
    )


def _extend_paths(paths: DataFrame, segments: DataFrame) -> DataFrame:
    next_segments = segments.selectExpr(
        "node AS final", "struct(final, hops, ended) AS ahead"
    )
    return lookup(paths, next_segments, ["final"]).selectExpr(
        "node",
        "successor",
        "coalesce(ahead.final, final) AS final",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.ended, true) AS ended",
    )


def _contract_nodes(edges: DataFrame) -> DataFrame:
    """Point each node to the minimum of itself and its neighbours, then follow those pointers for a few hops.

    Nodes are compared by hash, so a long chain splits into short segments regardless of its node ids.
    """
    min_node = "min(least(struct(xxhash64(node), node), struct(xxhash64(neighbour), neighbour AS node))).node"
    pointers = mapping = edges.groupBy("node").agg(F.expr(min_node).alias("component"))
    for _ in range(SEGMENTS_PER_PASS - 1):
        mapping = _relabel(mapping, "component", pointers)
    return mapping


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node < neighbour")
    return symmetrize_edges(
        _relabel(_relabel(canonical_edges, "node", mapping), "neighbour", mapping)
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    labelled = lookup(rows, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
