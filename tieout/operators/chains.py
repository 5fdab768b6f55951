"""Resolve chains of linked nodes to their terminal nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tieout.operators.joins import lookup_join
from tieout.sources.scratch import materialize


def resolve_terminal_nodes(
    edges: DataFrame, scope: Sequence[str], node: str, successor: str
) -> DataFrame:
    """Resolve each node to its terminal node, the first on its path with no outgoing edge.

    ``edges`` has one row per node with a successor; both belong to the same ``scope``. The result
    has the terminal node in ``reached`` and the number of edges followed in ``hops``. Both are null
    if the path enters a cycle.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n edges takes
    about log2(n) joins. Once an iteration resolves no nodes, the rest have no terminal node.
    """
    paths = materialize(
        edges.select(
            *scope,
            node,
            col(successor).alias("reached"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    prev_unresolved = None
    n_unresolved = paths.count()
    while n_unresolved not in (0, prev_unresolved):
        paths = materialize(_pointer_jump(paths, scope, node))
        prev_unresolved = n_unresolved
        n_unresolved = paths.filter(~col("ended")).count()
    return paths.select(
        *scope,
        node,
        *(when(col("ended"), col(c)).alias(c) for c in ("reached", "hops")),
    )


def _pointer_jump(paths: DataFrame, scope: Sequence[str], node: str) -> DataFrame:
    """Extend each unresolved path with the path of the node it has reached."""
    next_paths = paths.select(
        *scope,
        col(node).alias("reached"),
        struct("reached", "hops", "ended").alias("onward"),
    )
    extended = lookup_join(
        paths.filter(~col("ended")), next_paths, [*scope, "reached"]
    ).select(
        *scope,
        node,
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended)
