"""Integer ids for nodes, so that iterations shuffle numbers instead of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    monotonically_increasing_id,
    struct,
)

from changetide.storage.scratch import materialize


def numbered(nodes: DataFrame, *sort_columns: str) -> DataFrame:
    """Add a unique ``node`` id. Unlike a hash it cannot collide, and materializing it keeps it stable.

    Ids increase in ``sort_columns`` order, so tie-breaking by id is independent of partitioning.
    """
    sorted_nodes = nodes.orderBy(*sort_columns) if sort_columns else nodes
    return materialize(
        sorted_nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``(a, b)`` into two ``(node, neighbour)`` rows, one per direction."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directed_edges)))
