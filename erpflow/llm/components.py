"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component.

    `links` has two long columns, the ends of each link; nulls and links from a node to
    itself are ignored. Returns (node, root), one row per node that has a link.

    Alternates the large-star and small-star steps: each node's larger neighbours, then
    its smaller ones, are re-linked to the smallest node in sight until every component
    is a star around its root. Neighbour lists are never gathered: each step is a
    grouped minimum and a join, whose hot keys adaptive execution can split.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        edges = _relink(both.where("other > node"), _smallest(both))
        down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        lowest = _smallest(down)
        edges = _relink(down, lowest, lowest.select(F.col("node").alias("high"), "low"))
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(roots)


def _smallest(neighbours: DataFrame) -> DataFrame:
    """(node, low): the smallest among each node and its neighbours."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("lowest"))
    return stored(lowest.select("node", F.least("node", "lowest").alias("low")), "smallest")


def _relink(neighbours: DataFrame, smallest: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Link every neighbour of a node to the smallest node around that node."""
    moved = neighbours.join(smallest, "node").select(F.col("other").alias("high"), "low")
    links = moved if more is None else moved.unionAll(more)
    return stored(links.where("high != low").distinct(), "links")


def _state(edges: DataFrame) -> tuple[int, int | None]:
    """Count and digest of the links; equal before and after a round once all are stars."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
