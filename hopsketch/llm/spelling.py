"""Spelling variants: words one edit apart, found by products of letter counts.

1. Words are counted inside each task first, so a word that fills a third of
   the corpus costs one row per task.
2. One edit leaves most of a word alone: cut into four parts, all characters
   before and after one part are unchanged.  Each word gets a key per part, for
   its own length and for the length below, so words one edit apart share a key.
3. Words that share keys are put together in blocks.  NumPy multiplies a
   block's letter counts with themselves, which gives all squared distances at
   once; a replaced letter makes 2, an extra letter 1.
4. The pairs left are verified character by character.

Words under a crowded key are dealt over tiles, and each pair of tiles is
compared in a group of its own, so no task holds all words of a key.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hopsketch.functions.spread import spread_lookup
from hopsketch.llm.texts import slices, utf8
from hopsketch.sources.sinks import write_table

RUN = re.compile("[a-zÀ-ÿ]+")
LETTERS = 26 + 64
#: Parts that a word is cut into; an edit falls into one of them.
PARTS = 4
#: Words multiplied at once.
BLOCK = 512
#: Words of a crowded key that are compared in one group with as many others.
TILE = 4096
#: Different words that a task counts before it passes them on.
HELD_WORDS = 1 << 20

Rewrite = Callable[[int | None, str], str]


def drop_letters(modulus: int) -> Rewrite:
    """A rewriting that deletes one letter of about one in ``modulus`` words of a document.

    The crc32 ``h`` of ``<doc_id>:<word>`` decides: if ``modulus`` divides it, the letter at ``h % length`` goes.
    """

    def rewrite(doc_id: int | None, word: str) -> str:
        h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        if h % modulus:
            return word
        at = h % len(word)
        return word[:at] + word[at + 1:]

    return rewrite


def _count(min_chars: int, rewrite: Rewrite | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                              ["word", "n"])

        for batch in slices(batches):
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                if rewrite is None:
                    held.update(RUN.findall(text))
                else:
                    for word, n in Counter(RUN.findall(text)).items():
                        held[rewrite(doc_id, word)] += n
            if len(held) > HELD_WORDS:
                yield out()
                held = Counter()
        yield out()

    def long_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count(batches):
            yield batch.filter(pc.greater_equal(pc.utf8_length(batch.column("word")), min_chars))

    return long_enough


def count_words(docs: DataFrame, min_chars: int = 5, min_count: int = 3, rewrite: Rewrite | None = None) -> DataFrame:
    """``word``, ``n`` of all runs of Latin letters in ``docs`` (doc_id, text), A-Z in lower case.

    Null texts have no words.  Words below either limit are left out.  ``rewrite`` may change each document's words.
    """
    found = docs.select("doc_id", "text").mapInArrow(_count(min_chars, rewrite), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keyed(words: DataFrame, min_chars: int) -> DataFrame:
    """``words`` under the keys of their parts; ``extra`` is 1 if the word is the longer one of a pair there."""
    rows = words.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1)))).selectExpr(
        "word", "n", f"i % {PARTS} AS part", f"i div {PARTS} AS extra").withColumn(
        "size", F.length("word") - F.col("extra")).where(F.col("size") >= min_chars)
    key = f"""xxhash64(size, part, substr(word, 1, int(size * part div {PARTS})),
                       right(word, int(size - size * (part + 1) div {PARTS})))"""
    keyed = rows.selectExpr("encode(word, 'ISO-8859-1') AS word", "n", "int(part) AS part", "int(extra) AS extra", f"{key} AS key")
    crowded = keyed.groupBy(F.col("key").alias("crowded")).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).where("tiles > 1")
    tiled = keyed.join(crowded, F.col("key") == F.col("crowded"), "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("tiles"))
    tiled = tiled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return tiled.selectExpr("xxhash64(key, least(own, other), greatest(own, other)) AS key", "int(sign(own - other)) AS tile",
                            "part", "extra", "word", "n")


def _near_in_block(key, tile, part, extra, data, offsets) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of a block that are one edit apart, each pair once."""
    sizes = np.diff(offsets)
    rows, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    letter = np.where(data < 128, data.astype(np.int64) - ord("a"), data.astype(np.int64) - 0xC0 + 26)
    counts = np.bincount(rows * LETTERS + letter, minlength=len(sizes) * LETTERS).reshape(-1, LETTERS).astype(float)
    squares = (counts * counts).sum(axis=1)
    found = []
    for low in range(0, len(sizes), BLOCK):
        high = min(low + BLOCK, len(sizes))
        last = int(np.searchsorted(key, key[high - 1], "right"))
        distance = squares[low:high, None] + squares[low:last] - 2 * counts[low:high] @ counts[low:last].T
        i, j = np.nonzero((distance <= 2) & (key[low:high, None] == key[low:last]))
        found.append(np.stack([i, j])[:, i < j] + low)
    i, j = np.concatenate(found, axis=1)
    fits = ((extra[i] == 0) | (extra[j] == 0)) & (sizes[i] - extra[i] == sizes[j] - extra[j]) & (part[i] == part[j])
    fits &= (tile[i] == 0) | (tile[i] != tile[j])
    i, j = i[fits], j[fits]

    def shared(order: np.ndarray) -> np.ndarray:
        """Equal characters at the start, with each word's characters written in ``order``."""
        page = np.zeros((len(sizes), int(sizes.max()) + 1), np.uint8)
        page[rows, order] = data
        differ = page[i] != page[j]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), sizes[i])

    before, after = shared(place), shared(np.repeat(sizes, sizes) - 1 - place)
    size = np.minimum(sizes[i], sizes[j])
    edits = np.where(sizes[i] == sizes[j], before + after == size - 1, before + after >= size)
    # A pair may share several keys; the first part that can hold the edit reports it.
    earlier = after >= size - size * part[i] // PARTS
    kept = edits & ~(earlier & (part[i] > 0))
    return i[kept], j[kept]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, in both directions, of rows sorted by key."""

    def blocks(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key = rows.column("key").to_numpy()
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(heads, append=len(key))
        rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))  # a word alone has no partner
        ends = np.cumsum(sizes[sizes > 1])
        first = 0
        while first < rows.num_rows:
            last = int(ends[max(np.searchsorted(ends, first + BLOCK, "right") - 1, np.searchsorted(ends, first, "right"))])
            yield rows.slice(first, last - first).combine_chunks().to_batches()[0]
            first = last

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows):
            i, j = _near_in_block(*(block.column(c).to_numpy() for c in ("key", "tile", "part", "extra")), *utf8(block.column("word")))
            both, other = pa.array(np.append(i, j)), pa.array(np.append(j, i))
            yield pa.RecordBatch.from_arrays(
                [block.column("word").take(both), block.column("word").take(other), block.column("n").take(other)],
                ["word", "near", "near_n"])

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            key = held.column("key")
            start = pc.index(key, key[-1]).as_py()
            if start:
                yield from pairs(held.slice(0, start))
                held = held.slice(start)
    if held is not None:
        yield from pairs(held)


def near_words(words: DataFrame, min_chars: int = 5) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of ``words`` (word, n) exactly one edit apart, in both directions.

    An edit inserts, deletes or replaces one character.  ``words`` holds each word once.
    """
    pairs = _keyed(words, min_chars).repartition("key").sortWithinPartitions("key").mapInArrow(
        _near, "word binary, near binary, near_n long")
    return pairs.select(*[F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "near")], "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root`` for ``forms`` (word, form): where following the forms ends.  Each step doubles the way."""
    roots, left = write_table(forms.select("word", F.col("form").alias("root")), "roots"), 1
    while left:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("next"))
        step = spread_lookup(roots, "root", further, "_word", "left")
        roots = write_table(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            "roots")
        left = roots.where("moved").count()
        roots = roots.select("word", "root")
    return roots


def spelling_variants(words: DataFrame, min_chars: int = 5, ratio: int = 2) -> DataFrame:
    """Group the rare spellings of ``words`` (word, n) with the usual one.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else
    null; ``form_n`` is its count and ``n_near`` the number of words one edit
    away.  ``root`` is where following the forms ends, the word itself if it
    has none.  Every word of ``words`` gives one row.
    """
    if ratio < 2:
        raise ValueError("a form has to be at least twice as frequent, else forms could lead in circles")
    words = write_table(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = write_table(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
