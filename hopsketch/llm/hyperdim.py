"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is bound
by multiplying its letters' vectors, each rotated by its place; a text bundles
(sums) the vectors of its trigrams, and a language those of its texts.  A text
gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hopsketch.llm.texts import slices

SIZE = 1024
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each code point that is a letter, 0 for others."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for k in range(sys.maxunicode + 1):
        c = chr(k)
        if c.isalpha():
            table[k] = ord(c.lower()[0])
    return table


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the letter trigrams of all texts, the row of each, and whether a row has a letter.

    Letters are lower-cased; other characters count as one blank between words, and a blank ends each text.
    """
    texts = [t or "" for t in texts]
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    letters = _letters()[codes]
    stay = letters > 0
    stay[1:] |= stay[:-1]
    letters, row = letters[stay].astype(np.uint64), row[stay]
    has_letter = np.bincount(row, minlength=len(texts)) > 0
    keys = letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]
    return keys[row[:-2] == row[2:]], row[:-2][row[:-2] == row[2:]], has_letter


def gram_vectors(keys: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram key, as float32 rows of +1 and -1."""
    letters = np.stack([keys >> np.uint64(42), keys >> np.uint64(21), keys]) & np.uint64((1 << 21) - 1)
    distinct, place = np.unique(letters, return_inverse=True)
    base = np.stack([np.random.default_rng(int(c)).integers(0, 2, SIZE, np.int8) * 2 - 1 for c in distinct]) \
        if len(distinct) else np.zeros((0, SIZE), np.int8)
    a, b, c = place.reshape(3, -1)
    return (np.roll(base, 2, axis=1)[a] * np.roll(base, 1, axis=1)[b] * base[c]).astype(np.float32)


def profiles(texts: list[str | None], part: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text, and whether it has a letter."""
    keys, row, has_letter = trigrams(texts)
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.zeros((len(texts), SIZE), np.float32)
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    for first in range(0, len(distinct), part):
        a, b = np.searchsorted(place, [first, first + part])
        some = distinct[first:first + part]
        counts = np.bincount(row[a:b] * len(some) + place[a:b] - first, minlength=len(texts) * len(some))
        total += counts.reshape(len(texts), -1).astype(np.float32) @ gram_vectors(some)
    return total, has_letter


def learns(held_out: int = 2, parts: int = 4) -> F.Column:
    """True for rows whose language may be learnt from: crc32 of the id as text, modulo ``parts``, isn't ``held_out``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != held_out


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in set(langs):
            keys, counts = np.unique(trigrams(list(texts[langs == lang]))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()),
                                              pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        keys, n = batch.column("gram").to_numpy().view(np.uint64), batch.column("n").to_numpy()
        for lang in set(langs):
            own = np.flatnonzero(langs == lang)
            total = sum((n[p].astype(np.float64) @ gram_vectors(keys[p]) for p in np.array_split(own, len(own) // 4096 + 1)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * SIZE, pa.string()), pa.array(np.arange(SIZE, dtype=np.int32)),
                                              pa.array(total)], ["lang", "place", "value"])


def language_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang) and a row of unit length for each.

    Counts cover all rows with a language and a text; one vector per language reaches the driver.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    grams = known.mapInArrow(_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = (grams.mapInArrow(_bundles, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    table = rows.pivot(index="lang", columns="place", values="value").sort_index()
    values = table.to_numpy(np.float64).reshape(-1, SIZE)
    return list(table.index), values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the best cosine, 0 to 1) for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``und`` and 0, as does every text if no language was learnt.
    """
    prototypes = prototypes.astype(np.float32)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            found, known = profiles(batch.column("text").to_pylist())
            if langs:
                cosines = found @ prototypes.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
            else:
                known, best, score = known & False, np.zeros(len(known), int), np.zeros(len(known))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
