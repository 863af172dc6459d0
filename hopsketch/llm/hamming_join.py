"""Near-duplicate documents by a multi-index Hamming join of min-hash signatures.

Every distinct set of word shingles gets a signature of 64 symbols of 16 bits.
Two sets with Jaccard similarity s differ in about 64 * (1 - s) symbols.  The
signature is split into 16 chunks of four symbols.  If two signatures differ
in at most 31 symbols, some chunk has at most one difference (pigeonhole), so
the join enumerates, per chunk, the four keys that leave one symbol out.  All
pairs within that distance meet under some key; at similarity 0.75 a pair lies
beyond it with a probability of about one in 100,000.

Pairs are never listed.  The members of a key yield the links of a spanning
forest of the pairs within the distance; their components are families.  Full
shingle sets are compared only inside families, large ones block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hopsketch.llm.prefilter import likely_partners
from hopsketch.llm.texts import mix, shingle_sets, slices
from hopsketch.operators.components import connected_components
from hopsketch.sources.sinks import write_table

SYMBOLS = 64
CHUNK = 4
CHUNKS = SYMBOLS // CHUNK
DISTANCE = 2 * CHUNKS - 1
#: Members of one key that are compared with each other; a larger key joins all its members to one family.
KEY_MEMBERS = 4096
#: Documents of one family that are compared in one task; larger families are dealt into blocks.
BLOCK = 4096

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SYMBOLS, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit min-hash symbols for each non-empty set."""
    out = np.zeros((len(sets), SYMBOLS), np.uint16)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        values = np.concatenate([sets[i] for i in filled])
        values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k in range(SYMBOLS):
            least = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
            out[filled, k] = (least * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        signed = signatures(sets)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(np.bitwise_xor.reduce(s * s | np.uint64(1)).view(np.int64)) if len(s) else 0 for s in sets],
                     pa.int64()),
            pa.array([row.tobytes() for row in signed], pa.binary())],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            signed = signed.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
            ids = batch.column("doc_id")
            for left_out in range(CHUNK):
                key = np.zeros(signed.shape[:2], np.uint64)
                for k in range(CHUNK):
                    if k != left_out:
                        key = key << np.uint64(16) | signed[:, :, k]
                key = mix(key + (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
                                 << np.uint64(48)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.ravel().view(np.int64)),
                     ids.take(pa.array(np.repeat(np.arange(len(signed)), CHUNKS)))], ["key", "doc_id"])


def _forest(ids: np.ndarray, near) -> list[tuple[int, int]]:
    """Links of a spanning forest; ``near(i, rest)`` tells which of ``rest`` are linked with ``i``."""
    links, rest, queue = [], np.arange(len(ids)), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        i = queue.pop()
        if len(rest):
            hit = near(i, rest)
            links += [(int(ids[i]), int(ids[j])) for j in rest[hit]]
            queue += list(rest[hit])
            rest = rest[~hit]
    return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of a sorted column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        if held and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _near_in_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs: list[tuple[int, int]] = []
    for run in _runs(batches, "key"):
        signed = np.frombuffer(b"".join(run["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        pairs += _forest(run["doc_id"].to_numpy(),
                         lambda i, rest: (signed[rest] != signed[i]).sum(axis=1) <= DISTANCE)
        if len(pairs) > 50_000:
            yield _links(list(set(pairs)))
            pairs = []
    yield _links(list(set(pairs)))


def _family_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all signatures within the distance."""
    keys = distinct.select("doc_id", "signature").mapInArrow(_keys, "key long, doc_id long")
    alike = Window.partitionBy("key")
    shared = write_table(keys.withColumns({"n": F.count(F.lit(1)).over(alike), "first": F.min("doc_id").over(alike)})
                         .where("n > 1"), "shared_keys")
    # Near copies share many keys; of keys with the same members one is enough.
    once = (shared.groupBy("key", "n", "first").agg(F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"))
            .groupBy("n", "first", "members").agg(F.min("key").alias("key")))
    members = shared.join(once.select("key"), "key", "left_semi")
    few = (members.where(F.col("n") <= KEY_MEMBERS).select("key", "doc_id")
           .join(distinct.select("doc_id", "signature"), "doc_id")
           .repartition("key").sortWithinPartitions("key").select("key", "doc_id", "signature"))
    many = members.where((F.col("n") > KEY_MEMBERS) & (F.col("doc_id") != F.col("first")))
    return few.mapInArrow(_near_in_key, "a long, b long").unionByName(
        many.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("task", "doc_id")), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["task", "doc_id", "shingles"])


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    posted, ends = owner[order], np.cumsum(counts)
    own = np.split(place, np.cumsum(sizes)[:-1])

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        terms = own[i][counts[own[i]] > 1]
        n = counts[terms]
        at = np.repeat(ends[terms] - n - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(posted[at], minlength=len(sets))[rest]
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return _forest(ids, near)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "task"):
            sets = [np.frombuffer(s, np.uint64) for s in run["shingles"].to_pylist()]
            yield _links(similar_links(run["doc_id"].to_numpy(), sets, percent))

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of lower-cased five-word shingles have
    100 * intersection >= ``percent`` * union (75 or more); ``component_id`` is
    the smallest id that links reach, and that document is kept.  A text with
    fewer words is one shingle; null, empty and blank texts are linked with
    nothing.  Rows without an id get no component and are kept.
    """
    signed = write_table(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary"), "signatures")
    same = ["n_shingles", "set_sum", "set_xor"]
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = write_table(linked.groupBy(*same).agg(F.min("doc_id").alias("doc_id"),
                                                     F.first("signature").alias("signature")), "distinct_sets")
    families = connected_components(_family_links(distinct))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A document meets every block of its family: once with its own, once with each other one.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (families.join(sizes, "component").withColumn("block", block).withColumn("other", other)
             .select(F.col("node").alias("doc_id"),
                     F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    texts = likely_partners(docs.select("doc_id", "text"), families.select(F.col("node").alias("doc_id")), "doc_id")
    compared = (texts.join(tasks, "doc_id").select("task", "doc_id", "text")
                .mapInArrow(_shingles, "task long, doc_id long, shingles binary")
                .repartition("task").sortWithinPartitions("task"))
    groups = connected_components(compared.mapInArrow(_confirm(percent), "a long, b long"))
    groups = distinct.select(*same, F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        *same, F.coalesce("component", "node").alias("group"))
    found = signed.join(groups, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
