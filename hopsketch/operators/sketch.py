"""Weighted min-hash sketching of sparse vectors.

A vector is the set of rows ``(key, element, weight)`` sharing one key, with
non-zero weights.  Slot ``j`` of its sketch is the element of lowest score
``-ln(h_j(element)) / weight``, ties going to the lowest element.  Nodes whose
vectors are alike agree in many slots, and the share of agreeing slots
estimates their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hopsketch.functions.hashing import SlotHash, score


def check_dim(dim: int) -> int:
    dim = int(dim)
    if dim < 1:
        raise ValueError(f"sketch length must be at least 1, got {dim}")
    return dim


def checked_weight(weight: str = "weight"):
    """The weight column, failing the job on a negative or NaN weight."""
    w = F.col(weight)
    return F.when(w.isNull() | (w >= 0), w).otherwise(
        F.raise_error(F.concat(F.lit("negative or NaN weight in sketch input: "), w.cast("string")))
    )


def sampling_scores(adj: DataFrame, dim: int, slot_hash: SlotHash, key: str = "node",
                    element: str = "element", weight: str = "weight") -> DataFrame:
    """Every non-zero cell in every slot: key, slot, element, h and its score."""
    dim = check_dim(dim)
    cells = adj.select(key, element, checked_weight(weight).alias("weight")).where(F.col("weight") != 0)
    slots = cells.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(dim - 1))))
    if slot_hash.inline:
        from hopsketch.functions.hashing import unit_hash

        with_h = slots.withColumn("h", unit_hash(slot_hash.kind, element, F.col("slot"), slot_hash.seed))
    else:
        table = slot_hash.element_table(cells, dim, element)
        with_h = slots.join(table, F.col(element) == F.col("_hash_element")).select(
            *slots.columns, F.element_at("_hash_values", F.col("slot") + 1).alias("h")
        )
    return with_h.select(
        key, F.col("slot").cast("int").alias("slot"), element, "h", score(F.col("h"), F.col("weight")).alias("score")
    )


def weighted_sketch(cells: DataFrame, dim: int, slot_hash: SlotHash, key: str = "node",
                    element: str = "element", weight: str = "weight", together: bool = False) -> DataFrame:
    """Sketch each key's vector: key, sketch ARRAY<BIGINT> with slot j at index j.

    The cells of a key are brought together as they are, then read in order.
    Each distinct element of a stretch of cells is hashed once, and of a key
    only its ``dim`` minima are kept, so a key with millions of cells needs no
    more memory than any other.  ``together`` says that each key's cells share
    a partition already, as those of :func:`~hopsketch.operators.propagate.k_order_adjacency` do.
    """
    dim = check_dim(dim)
    rows = cells.select(F.col(key).alias("_key"), F.col(element).cast("bigint").alias("element"),
                        checked_weight(weight).alias("weight")).where(F.col("weight") != 0)
    in_order = (rows if together else rows.repartition("_key")).sortWithinPartitions("_key")
    schema = StructType([StructField("_key", rows.schema["_key"].dataType), StructField("sketch", ArrayType(LongType()))])
    return in_order.mapInArrow(partial(_sketches, dim=dim, slot_hash=slot_hash), schema).withColumnRenamed("_key", key)


#: Cells that are scored at once.
STRETCH = 1 << 18


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= STRETCH:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _differs(keys: pa.Array) -> np.ndarray:
    """For every key but the first, whether it differs from the one before it."""
    if pa.types.is_struct(keys.type):
        return np.logical_or.reduce([_differs(part) for part in keys.flatten()])
    a, b = keys[:-1], keys[1:]
    other = pc.fill_null(pc.not_equal(a, b), False)
    return pc.or_(other, pc.xor(a.is_null(), b.is_null())).to_numpy(zero_copy_only=False)


def _lowest(table: pa.Table, starts: np.ndarray, dim: int, slot_hash: SlotHash) -> tuple[np.ndarray, np.ndarray]:
    """Per slot and key the lowest score and its element; a key's cells begin at its place in ``starts``."""
    elements, weights = table["element"].to_numpy(), table["weight"].to_numpy()
    distinct, which = np.unique(elements, return_inverse=True)
    sizes = np.diff(starts, append=len(elements))
    best, chosen = np.empty((dim, len(starts))), np.empty((dim, len(starts)), dtype=np.int64)
    for slot, energies in enumerate(slot_hash.energies(distinct, dim)):
        scores = energies[which] / weights
        best[slot] = np.minimum.reduceat(scores, starts)
        ties = np.where(scores == np.repeat(best[slot], sizes), elements, np.iinfo(np.int64).max)
        chosen[slot] = np.minimum.reduceat(ties, starts)
    return best, chosen


def _sketches(batches: Iterator[pa.RecordBatch], dim: int, slot_hash: SlotHash) -> Iterator[pa.RecordBatch]:
    """One row per key of cells that come ordered by key."""

    def rows(keys: pa.Array, chosen: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(0, dim * len(keys) + 1, dim, dtype=np.int32)
        return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, chosen.T.ravel())], ["_key", "sketch"])

    last = None  # the newest key, whose cells may go on, with its minima so far
    for table in _stretches(batches):
        keys = table["_key"].combine_chunks()
        starts = np.concatenate([[0], np.flatnonzero(_differs(keys)) + 1])
        best, chosen = _lowest(table, starts, dim, slot_hash)
        if last is not None:
            key, score, element = last
            if _differs(pa.concat_arrays([key, keys[:1]]))[0]:
                yield rows(key, element)
            else:
                earlier = (score[:, 0] < best[:, 0]) | ((score[:, 0] == best[:, 0]) & (element[:, 0] < chosen[:, 0]))
                best[earlier, 0], chosen[earlier, 0] = score[earlier, 0], element[earlier, 0]
        if len(starts) > 1:
            yield rows(keys.take(pa.array(starts[:-1])), chosen[:, :-1])
        last = keys.take(pa.array(starts[-1:])), best[:, -1:], chosen[:, -1:]
    if last is not None:
        yield rows(last[0], last[2])


def sketch_long(sketches: DataFrame, key: str = "node") -> DataFrame:
    """One row per key and slot: key, slot, element."""
    return sketches.select(key, F.posexplode("sketch").alias("slot", "element")).select(
        key, F.col("slot").cast("int").alias("slot"), "element"
    )
