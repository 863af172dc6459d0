"""Packing by power-of-two decomposition: every training sequence is a piece of one document.

A document's ids are cut into as many pieces of the longest length as fit,
then into pieces whose lengths are the binary digits of the rest.  Each piece
fills a sequence of exactly its length, so nothing is padded and no sequence
crosses documents.  Sequences of equal length form a bucket, from which a
trainer draws its batches; their ids are one contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hopsketch.llm.texts import slices
from hopsketch.llm.tokens import rank_encoder


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids; lengths are powers of two up to ``longest``, falling."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start = len(pieces) * longest
    while start < n:
        length = 1 << ((n - start).bit_length() - 1)
        pieces.append((start, length))
        start += length
    return pieces


def _pack(ranks: bytes, end: bytes, longest: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, numbers = rank_encoder(ranks), {}
        task = TaskContext.get().partitionId()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                ids += end
                for start, length in binary_pieces(len(ids) // 4, longest):
                    number = numbers[length] = numbers.get(length, -1) + 1
                    bucket = length.bit_length() - 1
                    rows.append((doc_id, start, length, len(ids) // 4, bucket << 57 | task << 33 | number, 0,
                                 ids[4 * start:4 * (start + length)]))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([r[k] for r in rows], pa.int64()) for k in range(6)),
                 pa.array([r[6] for r in rows], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """One row per piece of every text of ``docs`` (doc_id, text), encoded by the rank file ``tokenizer``.

    ``ids`` holds little-endian unsigned 32-bit ids; ``end_id`` closes every
    document; ``start`` counts the document's ids before the piece;
    ``doc_tokens`` all of them.  Null and empty texts give one piece with the
    end id.  Rows that repeat an id are packed each on their own.
    """
    if longest & (longest - 1) or not 0 < longest <= 1 << 30:
        raise ValueError("longest must be a power of two")
    pack = _pack(Path(tokenizer).read_bytes(), end_id.to_bytes(4, "little"), longest)
    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
