"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Encoding: every distinct word becomes rows of token positions.  A recursive
query joins neighbouring tokens with the merge table and contracts each word's
leftmost pair of the lowest rank until no pair is left.  Decoding joins ids
with the vocabulary and concatenates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hopsketch.llm.texts import slices
from hopsketch.llm.tokens import WORDS, Recent, TextEncoder

#: Contractions per query; longer words go on in another one, so that their steps don't pile up in memory.
STEPS = 32

#: Rows of ``start`` (word, pos, id) are the bytes of each word; the result holds the final tokens.
CONTRACT_SQL = f"""
WITH RECURSIVE step(word, pos, id, n) AS (
    SELECT word, pos, id, 0 FROM start
    UNION ALL
    SELECT word, pos, CASE WHEN here = best THEN (best >> 32)::INTEGER ELSE id END, n + 1
    FROM (
        SELECT *, min(here) OVER (PARTITION BY word) AS best,
               lag(here) OVER (PARTITION BY word ORDER BY pos) AS before
        FROM (
            SELECT t.word, t.pos, t.id, t.n, (m.rank::BIGINT << 32) + t.pos AS here
            FROM (SELECT *, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next FROM step) t
            LEFT JOIN merges m ON m.a = t.id AND m.b = t.next
        )
    )
    WHERE n < {STEPS} AND best IS NOT NULL AND before IS DISTINCT FROM best
)
SELECT word, pos, id, n FROM step QUALIFY n = max(n) OVER (PARTITION BY word) ORDER BY word, pos
"""

DECODE_SQL = """
SELECT string_agg(v.hex, '' ORDER BY t.pos) AS hex
FROM tokens t JOIN vocabulary v USING (id) GROUP BY t.text ORDER BY t.text
"""


class DuckBpe:
    """A vocabulary in an in-memory DuckDB database; ``ranks`` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int], memory: str = "200MB"):
        self.ranks = ranks
        self.words = Recent(lambda words: [i.tobytes() for i in self.encode_words([w.encode() for w in words])])
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": memory, "temp_directory": ""})
        self._table("vocabulary", id=pa.array(ranks.values(), pa.int32()), hex=pa.array([t.hex() for t in ranks]))

    def load_merges(self) -> None:
        """Store every pair of tokens that joins to a token, which only encoding needs."""
        ranks = self.ranks
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        a, b, rank = (pa.array(x, pa.int32()) for x in zip(*pairs))
        self._table("merges", a=a, b=b, rank=rank)

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("new_rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM new_rows")
        self.db.unregister("new_rows")

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of every word; a word that is a token itself is that token."""
        found = [self.ranks.get(w) for w in words]
        rest = [k for k, i in enumerate(found) if i is None]
        out = [np.array([i], "<u4") if i is not None else None for i in found]
        if rest:
            sizes = np.array([len(words[k]) for k in rest])
            data = np.frombuffer(b"".join(words[k] for k in rest), np.uint8)
            pos = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self._table("start", word=pa.array(np.repeat(np.arange(len(rest), dtype=np.int32), sizes)),
                        pos=pa.array(pos.astype(np.int32)), id=pa.array(self.byte_ids[data]))
            going = True
            while going:
                rows = {c: np.asarray(v) for c, v in self.db.execute(CONTRACT_SQL).fetchnumpy().items()}
                done, first = np.unique(rows["word"][rows["n"] < STEPS], return_index=True)
                for k, ids in zip(done, np.split(rows["id"][rows["n"] < STEPS].astype("<u4"), first[1:])):
                    out[rest[k]] = ids
                open_rows = rows["n"] == STEPS
                going = bool(open_rows.any())
                if going:
                    self._table("start", **{c: pa.array(rows[c][open_rows]) for c in ("word", "pos", "id")})
        return out

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        cut = [_split(p) for p in pieces]
        ids = self.words(set().union(*cut))
        return [b"".join(map(ids.__getitem__, piece)) for piece in cut]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """Bytes of every text's ids."""
        sizes = np.array([len(t) // 4 for t in texts], np.int64)
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        out = [b""] * len(texts)
        if len(ids):
            self._table("tokens", text=pa.array(np.repeat(np.arange(len(texts), dtype=np.int32), sizes)),
                        pos=pa.array(np.arange(len(ids), dtype=np.int32)), id=pa.array(ids))
            for k, (text,) in zip(np.flatnonzero(sizes), self.db.execute(DECODE_SQL).fetchall()):
                out[k] = bytes.fromhex(text)
        return out


_split = regex.compile(WORDS).findall


@lru_cache(maxsize=1)
def decoder(ranks: bytes) -> DuckBpe:
    """The vocabulary of a rank file's content: a base64 token and its rank per line."""
    return DuckBpe({base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())})


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> TextEncoder:
    decoder(ranks).load_merges()
    return TextEncoder(decoder(ranks).encode_pieces)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) for every row of ``docs`` (doc_id, text).

    ``ranks`` is a file with a base64 token and its rank per line.  Null counts as empty; empty texts have no ids.
    """
    content = Path(ranks).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(content)(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids``, ``decoded`` (the bytes that the ids stand for) for every row of ``encoded``."""
    content = Path(ranks).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            decoded = decoder(content).decode(batch.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
