"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hopsketch.sources.sinks import write_table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (a, b) but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Large-star and
    small-star steps alternate until the edges no longer change; every step is
    written to the shared folder, so a lost executor costs one step.  Loops
    and edges with a null end are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = write_table(now, "component_edges")
    before, state = None, _state(now)
    while state != before:
        now = write_table(_small_star(_large_star(now)), "component_edges")
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
