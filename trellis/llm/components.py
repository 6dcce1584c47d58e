"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.workspace import new_run_folder


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps do not depend on how it was made."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round points the larger neighbours of a node at its smallest one, then
    does the same for smaller neighbours, which halves path lengths. Minima are
    pre-aggregated and joined back, so a node with very many neighbours needs no
    task of its own.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours move to the smallest one around.
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every node moves with its smaller neighbours to the smallest of them.
        lower = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(lower, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _stored(inner.unionByName(lower.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
