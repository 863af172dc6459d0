"""Exact duplicates: counting quotient filters find repeated fingerprints, bytes confirm them.

A counting quotient filter stores a 64-bit fingerprint as a slot number (its
high bits) and a remainder, sorted inside the slot, with a count.  Each
partition builds one filter per range of slots; filters of the same range
merge by their sorted remainders without loss.  Fingerprints counted more than
once are the only ones whose texts are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hopsketch.llm.prefilter import likely_partners
from hopsketch.sources.sinks import write_table

#: Slots per filter; a fingerprint's bits below the filter number and the slot are its remainder.
SLOT_BITS = 16
#: Documents per filter number, on average.
FILTER_ROWS = 1 << 18
#: Fingerprints that a task sorts at once.
HELD_ROWS = 1 << 22


class QuotientFilter:
    """Fingerprint counts of one range: remainders per slot, remainders sorted by slot, and their counts."""

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray, filter_bits: int):
        self.remainder_bits = np.uint64(64 - filter_bits - SLOT_BITS)
        order = np.argsort(fingerprints, kind="stable")
        values, first = np.unique(fingerprints[order], return_index=True)
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
        slots = values >> self.remainder_bits & np.uint64((1 << SLOT_BITS) - 1)
        self.filled = np.bincount(slots.astype(np.int64), minlength=1 << SLOT_BITS).astype(np.uint32)
        self.remainders = values & np.uint64((1 << int(self.remainder_bits)) - 1)

    def fingerprints(self, number: int) -> np.ndarray:
        slots = np.repeat(np.arange(1 << SLOT_BITS, dtype=np.uint64), self.filled)
        head = np.uint64(number) << np.uint64(SLOT_BITS) | slots
        return head << self.remainder_bits | self.remainders

    def to_bytes(self) -> bytes:
        used = np.flatnonzero(self.filled).astype(np.uint32)
        head = np.array([len(used), len(self.remainders)], np.int64)
        return b"".join(a.tobytes() for a in (head, used, self.filled[used], self.remainders, self.counts))

    @classmethod
    def from_bytes(cls, data: bytes, filter_bits: int) -> QuotientFilter:
        new = cls.__new__(cls)
        new.remainder_bits = np.uint64(64 - filter_bits - SLOT_BITS)
        slots, rows = np.frombuffer(data, np.int64, 2)
        new.filled = np.zeros(1 << SLOT_BITS, np.uint32)
        new.filled[np.frombuffer(data, np.uint32, slots, 16)] = np.frombuffer(data, np.uint32, slots, 16 + 4 * slots)
        new.remainders = np.frombuffer(data, np.uint64, rows, 16 + 8 * slots)
        new.counts = np.frombuffer(data, np.int64, rows, 16 + 8 * slots + 8 * rows)
        return new

    @classmethod
    def merged(cls, filters: list[QuotientFilter], number: int, filter_bits: int) -> QuotientFilter:
        """One filter with the counts of all ``filters`` of the same range."""
        return cls(np.concatenate([f.fingerprints(number) for f in filters]), np.concatenate([f.counts for f in filters]), filter_bits)


def _build(filter_bits: int):
    """One filter per range of each partition, or of each HELD_ROWS of its rows."""

    def filters(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values = np.sort(np.concatenate(held))
        numbers = (values >> np.uint64(63 - filter_bits) >> np.uint64(1)).astype(np.int64)
        found, first = np.unique(numbers, return_index=True)
        for number, part in zip(found, np.split(values, first[1:])):
            one = QuotientFilter(part, np.ones(len(part), np.int64), filter_bits)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([one.to_bytes()], pa.binary())],
                                             ["number", "filter"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy().view(np.uint64))
            rows += batch.num_rows
            if rows >= HELD_ROWS:
                yield from filters(held)
                held, rows = [], 0
        if rows:
            yield from filters(held)

    return build


def _repeated(filter_bits: int):
    """Fingerprints counted more than once in all filters of a range, which come together."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("number").to_pylist(), batch.column("filter").to_pylist()))
        for number, own in groupby(rows, key=lambda row: row[0]):
            every = QuotientFilter.merged([QuotientFilter.from_bytes(data, filter_bits) for _, data in own], number, filter_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every.fingerprints(number)[every.counts > 1].view(np.int64))], ["fingerprint"])

    return repeated


def repeated_fingerprints(fingerprints: DataFrame, filter_bits: int) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once."""
    filters = fingerprints.select("fingerprint").mapInArrow(_build(filter_bits), "number long, filter binary")
    return filters.repartition("number").sortWithinPartitions("number").mapInArrow(
        _repeated(filter_bits), "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` for every row of ``docs`` (doc_id, text).

    Texts are equal if their bytes are; null counts as empty.  Of equal texts
    the row with the largest id is kept.  Rows that repeat an id and a text
    count towards ``group_size`` and share one fate.  A row without an id is
    kept only if no row of its group has one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    digests = write_table(read.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "digests")
    filter_bits = max(0, (digests.count() // FILTER_ROWS).bit_length())
    repeated = write_table(repeated_fingerprints(digests, filter_bits), "repeated_fingerprints")

    same = ["fingerprint", "text_sha256"]
    texts = (likely_partners(read, repeated, "fingerprint").join(repeated, "fingerprint", "left_semi")
             .groupBy("fingerprint", "text").agg(F.max("doc_id").alias("keep"), F.count(F.lit(1)).alias("size"))
             .groupBy("fingerprint", F.sha2("text", 256).alias("text_sha256"))
             .agg(F.max("keep").alias("keep"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts")))
    one = F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a digest"))).otherwise(F.col("keep"))
    groups = texts.select(*same, one.cast("long").alias("keep"), "size")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep"))
    return digests.join(groups, same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
