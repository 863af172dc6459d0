"""The embedding recursion.

``S_2(v)`` is the sketch of the node's own row ``M[v]``.  For ``k > 2``,
``S_k(v)`` is the sketch of ``V_k(v) = M[v] + messages from S_(k-1)`` (see
:mod:`hopsketch.operators.propagate`).  Orders of 2 and below mean the base case.

Each round is lazily chained onto the previous one.  For deep orders the
driver-side loop can cut lineage after every round by writing it to the shared
folder; saved under a name of its own, a round also lets a stopped run resume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from hopsketch.functions.hashing import DEFAULT_SEED, MD5, SlotHash
from hopsketch.operators.propagate import FRACTIONAL, check_decay, check_propagation, k_order_adjacency
from hopsketch.operators.sketch import check_dim, weighted_sketch
from hopsketch.sources.sinks import write_table
from hopsketch.sources.stored import StoredTable


@dataclass(frozen=True)
class EmbeddingSettings:
    """Parameters of one embedding: order k, length L, decay alpha, hash, propagation."""

    order: int = 2
    dim: int = 16
    decay: float = 0.2
    hash_kind: str = MD5
    seed: int | None = DEFAULT_SEED
    propagation: str = FRACTIONAL

    def __post_init__(self):
        check_dim(self.dim)
        check_decay(self.decay)
        object.__setattr__(self, "propagation", check_propagation(self.propagation))
        object.__setattr__(self, "order", max(int(self.order), 2))
        object.__setattr__(self, "slot_hash", SlotHash(self.hash_kind, self.seed))

    def at_order(self, order: int) -> "EmbeddingSettings":
        return EmbeddingSettings(order, self.dim, self.decay, self.hash_kind, self.seed, self.propagation)

    def fingerprint(self) -> str:
        seed = self.slot_hash.seed
        return (f"order={self.order}-dim={self.dim}-decay={self.decay!r}-hash={self.slot_hash.kind}"
                f"-seed={seed}-propagation={self.propagation}")


def default_edges(adj: DataFrame) -> DataFrame:
    """Propagation edges of an adjacency: cells of weight exactly 1 off the diagonal."""
    return adj.where((F.col("weight") == 1.0) & (F.col("node") != F.col("element"))).select(
        F.col("node").alias("src"), F.col("element").alias("dst")
    )


def low_order_embedding(adj: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """S_2: the sketch of every node's own row."""
    return weighted_sketch(adj, settings.dim, settings.slot_hash)


def next_order(adj: DataFrame, sketches: DataFrame, edges: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """S_k from ``sketches``, which are S_(k-1)."""
    vectors = k_order_adjacency(adj, sketches, edges, settings.dim, settings.decay, settings.propagation)
    return weighted_sketch(vectors, settings.dim, settings.slot_hash, together=True)


def embedding_rounds(adj: DataFrame, settings: EmbeddingSettings, edges: DataFrame | None = None,
                     cut_lineage: bool = False):
    """Yield ``(k, S_k)`` for k = 2 .. order.

    With ``cut_lineage`` every round is written once, for callers that use more than the last one.
    """
    if edges is None:
        edges = default_edges(adj)
    sketches = low_order_embedding(adj, settings)
    if cut_lineage:
        sketches = write_table(sketches, "rounds")
    yield 2, sketches
    for k in range(3, settings.order + 1):
        sketches = next_order(adj, sketches, edges, settings)
        if cut_lineage:
            sketches = write_table(sketches, "rounds")
        yield k, sketches


def node_embedding(adj: DataFrame, settings: EmbeddingSettings, edges: DataFrame | None = None,
                   cut_lineage: bool | None = None) -> DataFrame:
    """S_order of every node with a non-zero vector: node, sketch.

    Lineage is cut after each round by default from order 5 on, where the plan
    would otherwise repeat every earlier round.
    """
    if cut_lineage is None:
        cut_lineage = settings.order >= 5
    result = None
    for _, sketches in embedding_rounds(adj, settings, edges, cut_lineage):
        result = sketches
    return result


def resumable_embedding(adj: DataFrame, settings: EmbeddingSettings, folder: str,
                        edges: DataFrame | None = None) -> DataFrame:
    """S_order, saving every finished round under ``folder`` and resuming from it.

    Round k is saved at ``folder/<settings at order k>``.  A rerun reads the
    highest finished round and computes only the rounds after it, so a stopped
    run never redoes finished work and the result is the same either way.
    ``folder`` must belong to this ``adj`` alone.
    """
    spark = adj.sparkSession
    if edges is None:
        edges = default_edges(adj)

    def round_path(k: int) -> str:
        return f"{folder.rstrip('/')}/{settings.at_order(k).fingerprint()}"

    def save(sketches: DataFrame, k: int) -> DataFrame:
        table = StoredTable(spark, round_path(k))
        table.replace(sketches)
        return table.rows()

    start, sketches = 2, None
    for k in range(settings.order, 1, -1):
        done = StoredTable(spark, round_path(k)).rows()
        if done is not None:
            start, sketches = k, done
            break
    if sketches is None:
        sketches = save(low_order_embedding(adj, settings), 2)
    for k in range(start + 1, settings.order + 1):
        sketches = save(next_order(adj, sketches, edges, settings), k)
    return sketches
