"""Comparing sketches and neighbourhood rows.

Two sketches agree in slot ``j`` when they hold the same element there; the
share of agreeing slots estimates the weighted Jaccard similarity of the rows
they were drawn from.

None of these operators forms all pairs of a group:

* pair scores join each listed pair to the two sketches by node;
* exact Jaccard walks, for each pair, the cells of its lower-degree end and
  looks each one up in the other end's row, so a hub costs its partners'
  degrees, not its own;
* top-k lists are cut per salted sub-group before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def agreement(a: Column | str, b: Column | str) -> Column:
    """Number of slots where the two sketches hold the same element (null if either is null)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x).cast("int")


def attach_sketches(pairs: DataFrame, sketches: DataFrame, a: str = "node_a", b: str = "node_b") -> DataFrame:
    """``pairs`` with ``sketch_a`` and ``sketch_b`` (null where a node has no sketch).

    Sketches are never broadcast: stored ones take a small part of the room that they need in memory.
    """
    sketches = sketches.hint("merge")
    sa = sketches.select(F.col("node").alias("_na"), F.col("sketch").alias("sketch_a"))
    sb = sketches.select(F.col("node").alias("_nb"), F.col("sketch").alias("sketch_b"))
    return (pairs.join(sa, F.col(a) == F.col("_na"), "left").drop("_na")
            .join(sb, F.col(b) == F.col("_nb"), "left").drop("_nb"))


def pair_agreement(pairs: DataFrame, sketches: DataFrame, a: str = "node_a", b: str = "node_b") -> DataFrame:
    """``pairs`` with agreement and similarity = agreement / L (null when a side is unsketched)."""
    with_s = attach_sketches(pairs, sketches, a, b)
    agree = agreement("sketch_a", "sketch_b")
    return with_s.withColumn("agreement", agree).withColumn(
        "similarity", F.col("agreement") / F.size("sketch_a").cast("double")
    ).drop("sketch_a", "sketch_b")


def edge_agreement(edges: DataFrame, sketches: DataFrame) -> DataFrame:
    """src, dst, agreement, similarity for every edge with both ends sketched."""
    return pair_agreement(edges, sketches, "src", "dst").where(F.col("agreement").isNotNull())


def row_stats(cells: DataFrame) -> DataFrame:
    """node, deg (non-zero cells), total (sum of weights) of every row."""
    nz = cells.where(F.col("weight") != 0)
    return nz.groupBy("node").agg(F.count(F.lit(1)).alias("deg"), F.sum("weight").alias("total"))


def weighted_jaccard(pairs: DataFrame, cells: DataFrame, key: str = "pair_id",
                     a: str = "node_a", b: str = "node_b") -> DataFrame:
    """key, jaccard, shared for every pair: sum of min over sum of max of the two rows.

    ``sum max = total_a + total_b - sum min``, so only the shared cells are
    needed.  They are found from the end with fewer cells: its cells are
    looked up by (other node, element) in the other row.  The work per pair is
    the smaller degree, so a hub paired with many nodes is never replicated.
    Two nodes that are listed often are compared once, and a node listed with
    itself shares its whole row, so a hub's row is not walked for either.
    jaccard and shared are null when either node has no row.
    """
    stats = row_stats(cells)
    sa = stats.select(F.col("node").alias("_a"), F.col("deg").alias("deg_a"), F.col("total").alias("tot_a"))
    sb = stats.select(F.col("node").alias("_b"), F.col("deg").alias("deg_b"), F.col("total").alias("tot_b"))
    p = (pairs.select(F.col(key).alias("_key"), F.col(a).alias("_pa"), F.col(b).alias("_pb"))
         .join(sa, F.col("_pa") == F.col("_a"), "left").join(sb, F.col("_pb") == F.col("_b"), "left"))
    a_smaller = (F.col("deg_a") < F.col("deg_b")) | ((F.col("deg_a") == F.col("deg_b")) & (F.col("_pa") <= F.col("_pb")))
    known = p.where(F.col("deg_a").isNotNull() & F.col("deg_b").isNotNull()).select(
        "_key",
        F.when(a_smaller, F.col("_pa")).otherwise(F.col("_pb")).alias("_walk"),
        F.when(a_smaller, F.col("_pb")).otherwise(F.col("_pa")).alias("_look"),
        F.col("tot_a").alias("_min"), F.col("deg_a").alias("_shared"),
    )
    nz = cells.where(F.col("weight") != 0)
    walk = nz.select(F.col("node").alias("_walk"), F.col("element").alias("_el"), F.col("weight").alias("_w1"))
    look = nz.select(F.col("node").alias("_look"), F.col("element").alias("_el"), F.col("weight").alias("_w2"))
    itself = F.col("_walk") == F.col("_look")
    met = known.where(~itself).select("_walk", "_look").distinct().join(walk, "_walk").join(look, ["_look", "_el"]).groupBy(
        "_walk", "_look").agg(F.sum(F.least("_w1", "_w2")).alias("_min"), F.count(F.lit(1)).alias("_shared"))
    by_pair = known.where(~itself).drop("_min", "_shared").join(met, ["_walk", "_look"]).unionByName(known.where(itself))
    shared = by_pair.groupBy("_key").agg(F.sum("_min").alias("_min"), F.sum("_shared").alias("_shared"))
    out = p.join(shared, "_key", "left")
    both = F.col("deg_a").isNotNull() & F.col("deg_b").isNotNull()
    smin = F.coalesce(F.col("_min"), F.lit(0.0))
    jac = smin / (F.col("tot_a") + F.col("tot_b") - smin)
    return out.select(
        F.col("_key").alias(key),
        F.when(both, jac).alias("jaccard"),
        F.when(both, F.coalesce(F.col("_shared"), F.lit(0))).cast("bigint").alias("shared"),
    )


def identical_groups(sketches: DataFrame) -> DataFrame:
    """node, group_min, group_size for nodes whose sketch another node shares."""
    groups = sketches.groupBy("sketch").agg(F.min("node").alias("group_min"), F.count(F.lit(1)).alias("group_size"))
    return sketches.join(groups.where(F.col("group_size") > 1), "sketch").select("node", "group_min", "group_size")


def top_k(scored: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank",
          salt_of: str | None = None, salts: int = 64) -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order``, numbered 1..k in ``rank``.

    Rows are first cut to ``k`` per (group, salt) and only the survivors are
    ranked per group, so a group with millions of rows never sorts in one task.
    """
    if salt_of is not None:
        salted = scored.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
        first = Window.partitionBy(group, "_salt").orderBy(*order)
        scored = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return scored.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)
