"""Alignment of two tokenizers: which tokens of one usually end where a token of the other ends.

No token of either goes on into white space other than a carriage return, so a
text is cut before all other runs of white space, and every distinct piece is
aligned once per task.

First pass: each task aligns its texts and counts linked pairs of ids.  Per
shard of pairs, the distinct ones get a minimal perfect hash; it turns each
task's counts into a dense vector, and vectors are added up in a tree.
Second pass: texts are aligned again and every link looks its count up.  The
pair stored at a hash tells whether the pair asked for is the one counted.

The counts are bounded by the two vocabularies, not by the corpus.  They are
broadcast LOOKUP_PAIRS at a time; where there are more, further passes follow.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, functions as F

from hopsketch.llm.texts import mix, slices
from hopsketch.llm.tokens import INNER, cut_text, piece_of, rank_encoder
from hopsketch.sources.sinks import write_table

#: All pairs with the same id of the second tokenizer are in one shard.
SHARDS = 32
#: A piece of a text with carriage returns: words joined by white space that begins with one.
RETURNS = re.compile(rf"[^\S{INNER}]*+(?:[\S{INNER}]++(?:\r[^\S{INNER}]*+)?+)++|[^\S{INNER}]++")
#: Distinct pieces of text that a task keeps aligned before it starts anew.
HELD_PIECES = 600_000
#: New pieces that are encoded in one text.
TOGETHER = 2048
#: Pairs whose counts are broadcast at once, at about 13 bytes each.
LOOKUP_PAIRS = 1 << 24


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, by levels of bits.

    A key owns the bit it is hashed to if no other key of its level is; the
    rest go to the next level.  A key's value is the rank of its bit.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits, self.ranks = sizes, bits, np.cumsum(bits, dtype=np.int32) - 1

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = cls._places(keys, len(levels), 2 * len(keys))
            hits = np.bincount(places, minlength=2 * len(keys))
            levels.append(hits == 1)
            keys = keys[hits[places] > 1]
        return cls(np.array([len(level) for level in levels], np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, below their number; any value or -1 for keys it wasn't built of."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = start + self._places(keys[left], level, size)
            hit = self.bits[places]
            found[left[hit]] = self.ranks[places[hit]]
            left, start = left[~hit], start + size
        return found

    def to_bytes(self) -> bytes:
        return np.int64(len(self.sizes)).tobytes() + self.sizes.tobytes() + np.packbits(self.bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, levels, 8)
        return cls(sizes, np.unpackbits(np.frombuffer(data, np.uint8, offset=8 + 8 * levels), count=int(sizes.sum())).astype(bool))


class Aligner:
    """Encodes texts with both tokenizers and finds the byte offsets where tokens of both end."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece

        self.encode_a = rank_encoder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.skip = len(self.pieces.encode("x"))
        table = dict((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
        self.bytes_a = [table.get(i, b"") for i in range(max(table) + 1)]
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # A token is written with the mark after it: a comma, or at the end of its side of a group a bar or semicolon.
        self.written = [f"{i}{mark}" for tokens, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                        for mark in marks for i in range(len(tokens))]

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _ids(self, text: str) -> tuple[np.ndarray, list[int]] | None:
        """The ids of a text that begins with white space, or None if a tokenizer changes it."""
        # An x keeps the model from adding a space.
        a, b, raw = np.frombuffer(self.encode_a([text])[0], "<u4"), self.pieces.encode("x" + text)[self.skip:], text.encode()
        same = all(b"".join(map(t.__getitem__, ids)) == raw for t, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b)))
        return (a, b) if same else None

    def __call__(self, pieces: list[str]) -> Aligned:
        """Align pieces that begin with white space; those that a tokenizer changes have no tokens."""
        sizes, found = np.array([len(piece.encode()) for piece in pieces], np.int64), []
        # White space at the end of a piece would run on into the next one.
        ends = [i for i, piece in enumerate(pieces, 1) if i % TOGETHER == 0 or i == len(pieces) or piece[-1].isspace()]
        for low, high in zip([0, *ends], ends):
            ids = self._ids("".join(pieces[low:high]))
            if ids is not None:
                found.append(ids)
                continue
            for i in range(low, high):
                ids = self._ids(pieces[i])
                if ids is None:
                    sizes[i] = 0
                else:
                    found.append(ids)
        return Aligned(self, sizes, found)


class Aligned:
    """Pieces of ``sizes`` bytes in both tokenizations, end to end; those that a tokenizer changes have no bytes."""

    def __init__(self, aligner: Aligner, sizes: np.ndarray, found: list[tuple[np.ndarray, list[int]]]):
        self.aligner, self.changed = aligner, sizes == 0
        self.a = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in found)]).astype(np.int64)
        self.b = np.fromiter(chain.from_iterable(b for _, b in found), np.int64)
        ends_a, ends_b = np.cumsum(aligner.sizes_a[self.a]), np.cumsum(aligner.sizes_b[self.b])
        in_a, in_b = np.zeros(int(sizes.sum()) + 1, bool), np.zeros(int(sizes.sum()) + 1, bool)
        in_a[ends_a], in_b[ends_b] = True, True
        self.last_a, self.last_b = in_b[ends_a], in_a[ends_b]
        ends = np.cumsum(sizes)[sizes > 0]
        if not (in_a[ends] & in_b[ends]).all():
            raise ValueError("a tokenizer has a token that goes on into white space")
        self.n_a, self.n_b = (np.diff(np.searchsorted(e, np.cumsum(sizes), "right"), prepend=0) for e in (ends_a, ends_b))

    def pairs(self) -> np.ndarray:
        """Each link in order as one number, the first id times the second vocabulary plus the second id."""
        return (self.a[self.last_a] * len(self.aligner.bytes_b) + self.b[self.last_b]).astype(np.uint64)

    def links(self) -> np.ndarray:
        """Number of links of each piece."""
        return np.diff(np.append(0, np.cumsum(self.last_a))[np.append(0, np.cumsum(self.n_a))])

    def groups(self) -> list[str]:
        """The groups of each piece, such as ``5,17|3;8|40,2``."""
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        upto_a, upto_b = (np.append(0, np.flatnonzero(last) + 1) for last in (self.last_a, self.last_b))
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        first, second = len(self.aligner.bytes_a), len(self.aligner.bytes_b)
        codes[np.arange(len(self.a)) + upto_b[group_a]] = self.a + first * self.last_a
        codes[np.arange(len(self.b)) + upto_a[group_b + 1]] = self.b + 2 * first + second * self.last_b
        ends, codes = np.cumsum(self.n_a + self.n_b).tolist(), codes.tolist()
        return ["".join(map(self.aligner.written.__getitem__, codes[low:high]))[:-1] for low, high in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _cut(text: str | None) -> list[str | tuple[str]]:
    """Keys of the pieces of a space and ``text``, for :func:`piece_of`."""
    if not text:
        return []
    if "\r" in text:
        return [(piece,) for piece in RETURNS.findall(" " + text)]
    keys = cut_text(" " + text)
    return keys[keys[0] == ("",):]


class Memo:
    """Numbers the distinct pieces of texts; ``describe`` gives, for new ones, a row of numbers and a text each."""

    def __init__(self, describe: Callable[[list[str]], tuple[np.ndarray, list[str]]]):
        self.describe = describe
        self.clear()

    def clear(self) -> None:
        self.numbers, self.rows, self.texts = {}, None, []

    def __call__(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of every text's pieces."""
        cut = list(map(_cut, texts))
        new = list(set().union(*cut) - self.numbers.keys())
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        rows, written = self.describe(list(map(piece_of, new)))
        self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        self.texts += written
        return [list(map(self.numbers.__getitem__, keys)) for keys in cut]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    every, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, where, np.concatenate([np.zeros(0, np.int64), *counts]))
    return every, total


def _count(ranks: bytes, model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, part = _aligner(ranks, model), TaskContext.get().partitionId()
        pairs: list[np.ndarray] = []

        def describe(pieces: list[str]) -> tuple[np.ndarray, list[str]]:
            aligned = align(pieces)
            pairs.append(aligned.pairs())
            return np.stack([aligned.links(), aligned.changed], axis=1), []

        memo, met = Memo(describe), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            every = np.concatenate([np.zeros(0, np.uint64), *pairs])
            links = memo.rows[:, 0] if len(met) else met
            keys, counts = _summed([every], [np.repeat(met, links)])
            keys, counts = keys[counts > 0], counts[counts > 0]
            shard = (keys % np.uint64(len(align.bytes_b)) % np.uint64(SHARDS)).astype(np.int64)
            own = [shard == s for s in range(SHARDS)]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(SHARDS), pa.int32()), pa.array([part] * SHARDS, pa.int32()),
                 pa.array([keys[o].tobytes() for o in own], pa.binary()), pa.array([counts[o].tobytes() for o in own], pa.binary())],
                ["shard", "part", "pairs", "counts"])

        for batch in slices(batches):
            texts = memo(batch.column("text").to_pylist())
            # A text with a changed piece has no tokens at all.
            whole = [numbers for numbers in texts if not memo.rows[numbers, 1].any()]
            new = np.bincount(np.fromiter(chain.from_iterable(whole), np.int64), minlength=len(memo.numbers))
            new[:len(met)] += met
            met = new
            if len(met) > HELD_PIECES:
                yield out()
                memo.clear()
                pairs.clear()
                met = met[:0]
        yield out()

    return count


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows that come sorted by shard, one shard at a time."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    return groupby(rows, key=lambda row: row["shard"])


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A perfect hash of each shard's distinct pairs, and the pairs in its order."""
    for shard, rows in _by_shard(batches):
        keys = np.zeros(0, np.uint64)
        for row in rows:
            keys = np.union1d(keys, np.frombuffer(row["pairs"], np.uint64))
        place = PerfectHash.of(keys)
        stored = np.empty_like(keys)
        stored[place(keys)] = keys
        yield pa.RecordBatch.from_pylist([{"shard": shard, "hash": place.to_bytes(), "pairs": stored.tobytes()}],
                                         pa.schema([("shard", pa.int32()), ("hash", pa.binary()), ("pairs", pa.binary())]))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard and branch the summed counts in hash order; a row with the shard's hash comes before its counts."""
    for shard, rows in _by_shard(batches):
        branch = place = None
        for row in rows:
            if row["hash"] is not None:
                if place is not None:
                    yield _vector(shard, branch, total)
                branch, place = row["branch"], PerfectHash.from_bytes(row["hash"])
                total = np.zeros(len(row["pairs"]) // 8, np.int64)
            else:
                total[place(np.frombuffer(row["pairs"], np.uint64))] += np.frombuffer(row["counts"], np.int64)
        yield _vector(shard, branch, total)


def _vector(shard: int, branch: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([branch], pa.int32()),
                                       pa.array([total.tobytes()], pa.binary())], ["shard", "branch", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, rows in _by_shard(batches):
        yield _vector(shard, 0, sum(np.frombuffer(row["counts"], np.int64) for row in rows))


def pair_counts(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Per shard the ``hash`` of all linked pairs of ``docs`` (text), the ``pairs`` and their ``counts`` in its order."""
    found = write_table(docs.select("text").mapInArrow(
        _count(ranks, model), "shard int, part int, pairs binary, counts binary"), "task_pair_counts")
    hashes = write_table(found.select("shard", "pairs").repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _hash, "shard int, hash binary, pairs binary"), "pair_hashes")
    branches = max(1, int((found.agg(F.max("part")).first()[0] or 0) ** 0.5))
    first = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1)))).withColumn(
        "counts", F.lit(None).cast("binary"))
    rest = found.withColumn("branch", F.col("part") % branches).withColumn("hash", F.lit(None).cast("binary")).drop("part")
    vectors = first.unionByName(rest).repartition("shard", "branch").sortWithinPartitions(
        "shard", "branch", F.col("hash").isNull()).mapInArrow(_vectors, "shard int, branch int, counts binary")
    total = vectors.repartition("shard").sortWithinPartitions("shard").mapInArrow(_add, "shard int, branch int, counts binary")
    return write_table(hashes.join(total.drop("branch"), "shard"), "pair_counts")


def _look_up(ranks: bytes, model: bytes, table, last: bool):
    """Add the counts of the links in ``table`` to ``n_best`` and ``count_sum``; the last pass writes the groups."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(ranks, model)
        shards = []
        for row in table.value:
            pairs, counts = np.frombuffer(row["pairs"], np.uint64), np.frombuffer(row["counts"], np.int64)
            best = np.zeros(len(align.bytes_b), np.int64)
            np.maximum.at(best, (pairs % np.uint64(len(best))).astype(np.int64), counts)
            shards.append((row["shard"], PerfectHash.from_bytes(row["hash"]), pairs, counts, best))

        def describe(pieces: list[str]) -> tuple[np.ndarray, list[str]]:
            aligned = align(pieces)
            pairs, links = aligned.pairs(), aligned.links()
            second = (pairs % np.uint64(len(align.bytes_b))).astype(np.int64)
            n, top = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
            for shard, place, stored, counts, best in shards:
                own = np.flatnonzero(second % SHARDS == shard)
                at = place(pairs[own])
                known = (at >= 0) & (at < len(stored))
                known[known] = stored[at[known]] == pairs[own[known]]
                # Pairs that were not counted are only in texts without tokens.
                n[own[known]] = counts[at[known]]
                top[own] = n[own] == best[second[own]]
            ends = np.append(0, np.cumsum(links))
            sums = [np.diff(np.append(0, np.cumsum(values))[ends]) for values in (top, n)]
            return (np.stack([*sums, aligned.n_a, aligned.n_b, links, aligned.changed], axis=1),
                    aligned.groups() if last else [])

        memo = Memo(describe)
        for batch in slices(batches):
            texts = memo(batch.column("text").to_pylist())
            rows = memo.rows[np.fromiter(chain.from_iterable(texts), np.int64)]
            ends = np.cumsum([0, *map(len, texts)])
            sums = np.diff(np.append(np.zeros((1, 6), np.int64), np.cumsum(rows, axis=0), axis=0)[ends], axis=0)
            changed = sums[:, 5] > 0
            sums[changed] = 0
            columns = {"doc_id": batch.column("doc_id"), "n_best": pa.array(sums[:, 0] + batch.column("n_best").to_numpy()),
                       "count_sum": pa.array(sums[:, 1] + batch.column("count_sum").to_numpy())}
            if last:
                groups = ["" if bad else ";".join(map(memo.texts.__getitem__, numbers)) for bad, numbers in zip(changed, texts)]
                columns |= {"n_a": pa.array(sums[:, 2]), "n_b": pa.array(sums[:, 3]), "n_links": pa.array(sums[:, 4]),
                            "groups": pa.array(groups, pa.string())}
            else:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(columns)
            if len(memo.numbers) > HELD_PIECES:
                memo.clear()

    return look_up


def _portions(shards: DataFrame) -> list[list[int]]:
    """Shards whose counts are looked up in the same pass."""
    portions, held = [[]], 0
    for shard, n in sorted(shards.select("shard", F.octet_length("pairs") / 8).collect()):
        if portions[-1] and held + n > LOOKUP_PAIRS:
            portions.append([])
            held = 0
        portions[-1].append(shard)
        held += n
    return portions


def align_tokenizers(docs: DataFrame, rank_file: str, piece_model: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text) by a rank file (A) and a sentencepiece model (B).

    A encodes a space and the text, B the text, before which it puts a space
    itself.  Where a token of A and one of B end at the same byte they are
    linked, and the text is cut into groups there.  Per row: ``n_a`` and
    ``n_b`` tokens; ``n_links``, as many as groups; ``groups``, the ids of both
    sides such as ``5,17|3;8|40,2``; ``count_sum``, over all links how often
    the two ids are linked in ``docs``; ``n_best``, the links whose count is
    the highest of their B id.  Texts that are null or empty, or that a
    tokenizer changes, count zero everywhere.  Every row gives one row.
    """
    ranks, model = Path(rank_file).read_bytes(), Path(piece_model).read_bytes()
    counted = pair_counts(docs, ranks, model)
    zero = F.lit(0).cast("long")
    rows = docs.select("doc_id", "text", zero.alias("n_best"), zero.alias("count_sum"))
    portions = _portions(counted)
    for k, portion in enumerate(portions):
        last = k == len(portions) - 1
        table: list[Row] = [row.asDict() for row in counted.where(F.col("shard").isin(portion)).collect()]
        more = "n_a long, n_b long, n_links long, groups string" if last else "text string"
        rows = rows.mapInArrow(_look_up(ranks, model, docs.sparkSession.sparkContext.broadcast(table), last),
                               f"doc_id long, n_best long, count_sum long, {more}")
    return rows
