"""One propagation round: sketches travel along weight-one edges.

Node ``u`` sends, to each node ``v`` with an edge ``u -> v`` of weight exactly
1 (``u != v``), the distribution of its sketch: for each element ``i`` held in
``c_u(i)`` of its ``L`` slots, ``units = c_u(i)`` (``fractional``, the published
equation) or ``units = c_u(i) div L`` (``truncated``, integer division, so a
node sends only when all its slots hold one element).  The order-k vector is

    V(v)[i] = M[v][i] + alpha * sum_u units_u(i) / L    (fractional)
    V(v)[i] = M[v][i] + alpha * sum_u units_u(i)        (truncated)

Integer units are summed first and scaled once, so the value never depends on
the order in which messages arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hopsketch.functions.spread import hub_lookup

FRACTIONAL = "fractional"
TRUNCATED = "truncated"
PROPAGATIONS = (TRUNCATED, FRACTIONAL)


def check_propagation(propagation: str) -> str:
    mode = propagation.strip().lower()
    if mode not in PROPAGATIONS:
        raise ValueError(f"unknown propagation {propagation!r}; expected one of {PROPAGATIONS}")
    return mode


def check_decay(decay: float) -> float:
    decay = float(decay)
    if not decay >= 0:
        raise ValueError(f"decay must be a non-negative number, got {decay}")
    return decay


def histogram_array(sketch: Column | str = "sketch") -> Column:
    """Per row, the distinct elements of a sketch with their slot counts.

    Computed inside the row (no shuffle): ARRAY<STRUCT<element, cnt>>.
    """
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.transform(
        F.array_distinct(s),
        lambda e: F.struct(e.alias("element"), F.size(F.filter(s, lambda x: x == e)).cast("bigint").alias("cnt")),
    )


def sketch_histogram(sketches: DataFrame, key: str = "node") -> DataFrame:
    """node, element, cnt: how many slots of the node's sketch hold the element."""
    return sketches.select(key, F.explode(histogram_array("sketch")).alias("h")).select(
        key, F.col("h.element").alias("element"), F.col("h.cnt").alias("cnt")
    )


def units_of(cnt: Column, dim: int, propagation: str) -> Column:
    if check_propagation(propagation) == TRUNCATED:
        return F.floor(cnt / F.lit(int(dim))).cast("bigint")
    return cnt.cast("bigint")


def mass_of(units: Column, dim: int, decay: float, propagation: str) -> Column:
    alpha = F.lit(float(decay))
    if check_propagation(propagation) == TRUNCATED:
        return alpha * units.cast("double")
    return alpha * units.cast("double") / F.lit(float(dim))


def decayed_distribution(hist: DataFrame, dim: int, decay: float, propagation: str) -> DataFrame:
    """node, element, units, mass for every element a node sends (units > 0)."""
    units = units_of(F.col("cnt"), dim, propagation)
    return (
        hist.select("node", "element", units.alias("units"))
        .where(F.col("units") > 0)
        .withColumn("mass", mass_of(F.col("units"), dim, decay, propagation))
    )


def units_sent(sketch: Column | str, dim: int, propagation: str) -> Column:
    """Per row, what a sketch sends, each element as often as it has units."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    if check_propagation(propagation) == TRUNCATED:
        return F.flatten(F.transform(histogram_array(s), lambda h: F.array_repeat(
            h["element"], units_of(h["cnt"], dim, propagation).cast("int"))))
    return F.array_sort(s)  # equal elements side by side take less room on their way


def neighbor_messages(dist: DataFrame, edges: DataFrame) -> DataFrame:
    """src, node (recipient), element, units: one message per edge and element.

    A sender's distribution, at most one entry per slot, meets its edges as one row, and a hub's edges are spread.
    """
    senders = dist.groupBy(F.col("node").alias("_sender")).agg(F.collect_list(F.struct("element", "units")).alias("_dist"))
    fan = edges.select("src", F.col("dst").alias("node"))
    return hub_lookup(fan, "src", senders, "_sender").select("src", "node", F.inline("_dist"))


def arrivals(sketches: DataFrame, edges: DataFrame, dim: int, propagation: str) -> DataFrame:
    """node, elements: what each edge brings to its receiver, each element as often as it has units.

    A message travels as one row, and a hub's edges are spread over partitions.
    """
    senders = sketches.select(F.col("node").alias("_sender"), units_sent("sketch", dim, propagation).alias("elements")).where(
        F.size("elements") > 0)
    return hub_lookup(edges.select("src", F.col("dst").alias("node")), "src", senders, "_sender").select("node", "elements")


#: Cells that the messages of one partition may unfold to.
UNFOLDED_CELLS = 1 << 21


def message_partitions(edges: DataFrame, dim: int, propagation: str) -> int:
    """Partitions in which the messages along ``edges`` unfold: those of any shuffle, or more for a large graph.

    So the cells of one partition fit into memory however many edges there are.  ``edges`` are counted, so they
    should come from a written table.
    """
    per_edge = 1 if check_propagation(propagation) == TRUNCATED else int(dim)
    usual = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, edges.count() * per_edge // UNFOLDED_CELLS + 1)


def k_order_adjacency(adj: DataFrame, sketches: DataFrame, edges: DataFrame, dim: int,
                      decay: float, propagation: str) -> DataFrame:
    """The next-order vectors: node, element, weight = M + scaled received units.

    Cells of M stay even when nothing arrives; a node that only receives gets
    rows too.  The messages are always added to the original M.  Cells and
    messages are brought together by node, and all cells of a node stay in one
    partition.
    """
    propagation = check_propagation(propagation)
    decay = check_decay(decay)
    cells = adj.select("node", F.array("element").alias("elements"), F.col("weight").alias("base"), F.lit(0).alias("unit"))
    sent = arrivals(sketches, edges, dim, propagation).select("node", "elements", F.lit(0.0).alias("base"), F.lit(1).alias("unit"))
    # A number of its own keeps partitions apart that look small before their messages unfold.
    parts = message_partitions(edges, dim, propagation)
    met = cells.unionByName(sent).repartition(parts, "node").select("node", F.explode("elements").alias("element"), "base", "unit")
    merged = met.groupBy("node", "element").agg(F.sum("base").alias("base"), F.sum("unit").alias("units"))
    weight = F.col("base") + mass_of(F.col("units"), dim, decay, propagation)
    return merged.select("node", "element", weight.alias("weight")).where(F.col("weight") != 0)
