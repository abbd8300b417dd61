"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.session import materialize, release


def _is_empty(df: DataFrame) -> bool:
    return not df.take(1)


def _flatten_parents(parents: DataFrame) -> DataFrame:
    """Points every node at the root of its tree; each pass halves the depth."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = materialize(
            parents.join(up, "parent").select(
                "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")
            ),
            "parents",
        )
        release(parents)
        parents = jumped
        if _is_empty(parents.filter("moved")):
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``; nodes without a link to another node are absent from the
    result. Each round hooks every node to its smallest neighbour, flattens the trees, and
    replaces the links by links between roots, so the rounds grow with the logarithm of the
    component size. Nothing is gathered on the Spark driver, and each round is stored.
    """
    edges = materialize(links.select("a", "b").filter("a != b").distinct(), "links")
    labels = None
    while not _is_empty(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = materialize(hooked.select("node", F.least("node", "parent").alias("parent")), "parents")
        parents = _flatten_parents(parents).select("node", "parent")
        if labels is None:
            joined = parents.withColumnRenamed("parent", "component")
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            joined = labels.join(up, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        labels = materialize(joined, "components")
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("ra"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("rb"))
        rest = edges.join(left, "a").join(right, "b").filter("ra != rb")
        shrunk = rest.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        edges = materialize(shrunk, "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
