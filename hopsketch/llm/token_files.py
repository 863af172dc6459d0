"""Token-id files: range-coded ids of whole documents in ascending order of their ids.

A file is one row: ``part`` and ``chunk`` give its place in the order,
``doc_ids`` and ``doc_tokens`` list its documents, ``data`` holds their ids
end to end (see :mod:`hopsketch.llm.id_coder`).  Documents never cross files,
so any file can be read alone.  Spark's Parquet writer stores the rows, which
makes a finished task's files visible only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from hopsketch.llm.id_coder import decode_ids, encode_ids
from hopsketch.llm.texts import slices
from hopsketch.llm.tokens import json_encoder
from hopsketch.sources.sinks import write_table

#: A file is closed at this many ids; a longer document has a file of its own.
FILE_IDS = 2 << 20
FILE_SCHEMA = "part int, chunk int, doc_ids array<long>, doc_tokens array<long>, data binary"


def _write(definition: str, end: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, chunk = json_encoder(definition), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4").astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([[len(h) // 4 for h in held]], pa.list_(pa.int64())), pa.array([encode_ids(ids)], pa.binary())],
                ["part", "chunk", "doc_ids", "doc_tokens", "data"])

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                docs.append(doc_id)
                held.append(ids + end)
            if sum(map(len, held)) > 4 * FILE_IDS:
                yield close()
                docs, held, chunk = [], [], chunk + 1
        if docs:
            yield close()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, name: str = "token_files") -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) by the JSON file ``tokenizer``, close each with ``end_id``, store them.

    Null counts as empty.  Rows without an id come first; rows that repeat one are all written.
    """
    write = _write(Path(tokenizer).read_text(), end_id.to_bytes(4, "little"))
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(write, FILE_SCHEMA), name)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = decode_ids(row["data"]).astype("<u4"), np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array([row["chunk"]] * len(sizes), pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                 pa.array([ids[e - s:e].tobytes() for e, s in zip(ends, sizes)], pa.binary())],
                ["part", "chunk", "doc_id", "inside", "n_tokens", "ids"])


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` of every stored document."""
    sizes = files.select("part", "chunk", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("chunk_start", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part")
    read = files.mapInArrow(_read, "part int, chunk int, doc_id long, inside long, n_tokens long, ids binary")
    return read.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("part_start") + F.col("chunk_start") + F.col("inside")).alias("start"), "n_tokens", "ids")
