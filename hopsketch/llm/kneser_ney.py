"""Perplexity by an interpolated modified Kneser-Ney model of words, which spells unknown words.

The model counts the three-word sequences of trusted texts, per language, so it
knows which words follow each other.  Below single words it falls back on the
four-character sequences of the same texts.  It keeps a probability for each
sequence met and a back-off weight for each context.  Documents are dealt into
blocks; each block asks once for every distinct sequence it holds.  The
requests meet the model in a join sharded by sequence: one sorted, compressed
list of keys per block and shard, answered by the values in the same order.
A document is kept if its perplexity is at most a high quantile of trusted
texts in its language, each scored by a model that has not learnt from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hopsketch.llm.texts import SEPARATORS, hash_words, mix, slices, utf8
from hopsketch.sources.sinks import write_table

ORDER = 4
WORD_ORDER = 3
#: Kinds of the word model: 20 + n for sequences of n words and 30 + n for their contexts.
WORDS = 20
START, END = "\x02", "\x03"
#: Values of the model in a shard, on average, and the bits that tell places within a shard apart: a sequence that
#: the model has not met takes the value of another one in about one of 200 million cases.
SHARD_KEYS = 1 << 20
PLACE_BITS = 48
#: Bytes of text in a block, on average.
BLOCK_BYTES = 16 << 20
#: A dense table of at most so many cells replaces sorting.
CELLS = 1 << 25


def _dense(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values below ``size`` in order, and the place of each value among them."""
    if size > CELLS:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[values] = True
    found, place = np.flatnonzero(seen), np.zeros(size, np.int32)
    place[found] = np.arange(len(found))
    return found, place[values]


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct four-character sequences (16 bits per UTF-16 unit), the place of each one met, and the ends per text.

    Every text is led by three start marks and closed by an end mark, so a text of n units has n + 1 sequences.
    """
    lead = START * (ORDER - 1)
    parts = [lead + (t or "") + END for t in texts]
    units = np.frombuffer("".join(parts).encode("utf-16-le"), np.uint16).astype(np.int64)
    symbols, a = _dense(units, 1 << 16)
    pairs, p = _dense(a[:-1].astype(np.int64) * len(symbols) + a[1:], len(symbols) ** 2)
    last = np.ones(len(units) - ORDER + 1, bool)
    sizes = np.array([len(x.encode("utf-16-le")) // 2 if not x.isascii() else len(x) for x in parts])
    heads = np.cumsum(sizes)[:-1]
    for k in range(ORDER - 1):  # sequences that end in the start marks of the next text
        last[heads - 1 - k] = False
    fours = (p[:-2].astype(np.int64) * len(pairs) + p[2:])[last]
    found, place = _dense(fours, len(pairs) ** 2)
    pair = (symbols[pairs // len(symbols)].astype(np.uint64) << np.uint64(16)
            | symbols[pairs % len(symbols)].astype(np.uint64))
    keys = pair[found // len(pairs)] << np.uint64(32) | pair[found % len(pairs)]
    return keys.view(np.int64), place, np.cumsum(sizes - ORDER + 1)


def word_sequences(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Per word the keys of its sequences of 1 to 3 words and of their contexts, its first unit and the unit that ends it.

    The separator or end mark after a word belongs to it.  Units count as in ``sequences``; key 0 stands before a text.
    """
    parts = [(t or "") + END for t in texts]
    units = np.frombuffer("".join(parts).encode("utf-16-le"), np.uint16)
    ends = np.cumsum([len(x) if x.isascii() else len(x.encode("utf-16-le")) // 2 for x in parts]) - 1
    apart = np.isin(units, SEPARATORS)
    apart[ends] = True
    edge = np.diff(np.concatenate([[True], apart]).astype(np.int8))
    first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    words, _, heads = hash_words(*utf8(pa.array(texts, pa.string())))
    one = mix(words ^ mix(units[last].astype(np.uint64) + np.uint64(1)))
    heads = heads[:-1][np.diff(heads) > 0]

    def before(keys: np.ndarray) -> np.ndarray:
        keys = np.roll(keys, 1)
        keys[heads] = 0
        return keys

    grams, contexts = [one], [one * np.uint64(0)]
    for order in range(2, WORD_ORDER + 1):
        contexts.append(before(grams[-1]))
        grams.append(mix(mix(contexts[-1] + np.uint64(order)) ^ one))
    return [g.view(np.int64) for g in grams], [c.view(np.int64) for c in contexts], first, last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's three-word sequence and what the shorter ones need."""
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in set(langs):
            (one, two, three), (_, middle, context), _, _ = word_sequences(list(texts[langs == lang]))
            found, at, n = np.unique(three, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), *[pa.array(v) for v in (
                    found, context[at], two[at], middle[at], one[at], n)]],
                ["lang", "gram", "context", "two", "middle", "one", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in set(langs):
            grams, place, _ = sequences(list(texts[langs == lang]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(np.bincount(place))], ["lang", "gram", "n"])


def _lookups(grams: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """What the probability of four-character sequences needs: (kind, key) from order 1 to 4.

    Kind n holds probabilities of sequences of n characters, kind 10 + n the back-off weights of their contexts.
    """
    found = []
    for order in range(1, ORDER + 1):
        tail = grams & ((1 << 16 * order) - 1) if order < ORDER else grams
        context = (tail.view(np.uint64) >> np.uint64(16)).view(np.int64) if order > 1 else tail * 0
        found += [(10 + order, context), (order, tail)]
    return found


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch and block as one compressed Arrow stream, which halves what is shuffled."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks, order = batch.column("block").to_numpy(), np.argsort(batch.column("block").to_numpy(), kind="stable")
        found, first = np.unique(blocks[order], return_index=True)
        bundles = []
        for rows in np.split(order, first[1:]) if len(found) else []:
            sink = pa.BufferOutputStream()
            own = batch.select(["doc_id", "lang", "text"]).take(pa.array(rows))
            with pa.ipc.new_stream(sink, own.schema, options=options) as stream:
                stream.write_batch(own)
            bundles.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(bundles, pa.binary())], ["block", "rows"])


def _open(bundles: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """The batches of bundled rows."""
    for bundle in bundles:
        yield from pa.ipc.open_stream(bundle.as_buffer())


def _half(side: int) -> Column:
    """Whether a document is on this side of the split of all documents into two halves."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == side


def _places(model: str, kind: int, keys: np.ndarray, shift: int) -> np.ndarray:
    """Where sequences stand in the key space of all models: the leading bits of a hash.

    A sequence has one place for its own value and for its weight as a context, so kinds n and 11 + n share places.
    """
    length = kind - 11 if kind // 10 % 2 else kind
    seed = int.from_bytes(blake2b(f"{length} {model}".encode(), digest_size=8).digest())
    return mix(mix(keys.view(np.uint64) ^ np.uint64(seed))) >> np.uint64(shift)


def _shards(places: np.ndarray, shards: int, shift: int) -> list[tuple[int, slice]]:
    """The shards that sorted places fall into, each a range of the key space."""
    shard = (places >> np.uint64(32 - shift)) * np.uint64(shards) >> np.uint64(32)
    found, first = np.unique(shard, return_index=True)
    return [(int(k), slice(a, b)) for k, a, b in zip(found, first, [*first[1:], len(places)])]


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes in front, then all second ones and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(kind).ravel()


#: Messages between blocks and shards: ``n`` sorted places as differences, or the values at such places.
#: Those of the model come first in a shard: block -1 for values of sequences, -2 for weights of contexts.
MESSAGE = "shard int, block int, n int, places binary, own binary, back binary"


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 3 + [pa.binary()] * 3
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["shard", "block", "n", "places", "own", "back"])


def _model_messages(batches: Iterator[pa.RecordBatch], shards: int, shift: int) -> Iterator[pa.RecordBatch]:
    """The values of a model (lang, kind, gram, value) for the shards that answer requests."""
    for batch in batches:
        models, kinds = batch.column("lang").to_numpy(zero_copy_only=False), batch.column("kind").to_numpy()
        grams, values = batch.column("gram").to_numpy(), batch.column("value").to_numpy().astype(np.float32)
        places = np.zeros(len(grams), np.uint64)
        for model in set(models):
            for kind in set(kinds[models == model]):
                own = (models == model) & (kinds == kind)
                places[own] = _places(model, int(kind), grams[own], shift)
        for block, rows in ((-1, kinds // 10 % 2 == 0), (-2, kinds // 10 % 2 == 1)):
            order = np.flatnonzero(rows)[np.argsort(places[rows])]
            yield _messages([(k, block, len(order[s]), _squeeze(np.diff(places[order[s]], prepend=np.uint64(0))),
                              _squeeze(values[order[s]]), None) for k, s in _shards(places[order], shards, shift)])


def _by_model(batch: pa.RecordBatch, block: int) -> Iterator[tuple[str, np.ndarray, list[str | None]]]:
    """The rows and texts of a block by the model that scores them, the one that learnt from the other half."""
    langs, texts = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "text"))
    for lang in sorted(set(langs)):
        rows = np.flatnonzero(langs == lang)
        yield f"{lang}/{1 - block % 2}", rows, list(texts[rows])


def _wanted(bundles: pa.Array | pa.ChunkedArray, block: int, shift: int) -> np.ndarray:
    """The distinct places of all sequences in bundled rows of a block."""
    found = [np.zeros(0, np.uint64)]
    for batch in slices(_open(bundles)):
        for model, _, texts in _by_model(batch, block):
            keys = [(kind, np.unique(k)) for kind, k in _lookups(sequences(texts)[0])]
            grams, contexts, _, _ = word_sequences(texts)
            keys += [(WORDS + n, np.unique(k)) for n, k in enumerate(grams, 1)]
            keys += [(WORDS + 10 + n, k[k == 0][:1]) for n, k in enumerate(contexts, 1)]  # nothing stands before a text
            found.append(np.unique(np.concatenate([_places(model, kind, k, shift) for kind, k in keys])))
    return np.unique(np.concatenate(found))


def _ask(batches: Iterator[pa.RecordBatch], shards: int, shift: int) -> Iterator[pa.RecordBatch]:
    """One request per block and shard; rows come sorted by block."""
    held, found = None, []

    def out() -> pa.RecordBatch:
        places = np.unique(np.concatenate(found))
        return _messages([(k, held, len(places[s]), _squeeze(np.diff(places[s], prepend=np.uint64(0))), None, None)
                          for k, s in _shards(places, shards, shift)])

    for batch in batches:
        for k, block in enumerate(batch.column("block").to_pylist()):
            if found and block != held:
                yield out()
                found = []
            held = block
            found.append(_wanted(batch.column("rows").slice(k, 1), block, shift))
    if found:
        yield out()


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values at all requested places, 0 where the model has none; rows come sorted, the model first in each shard."""
    shard, parts, model = None, {}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard, parts, model = row["shard"], {-1: [], -2: []}, None
            places = np.cumsum(_unsqueeze(row["places"], row["n"], np.uint64), dtype=np.uint64)
            if row["block"] < 0:
                parts[row["block"]].append((places, _unsqueeze(row["own"], row["n"], np.float32)))
                continue
            if model is None:
                model = []
                for own in (parts[-1], parts[-2]):
                    known, values = (np.concatenate(c) for c in zip((places[:0], np.zeros(0, np.float32)), *own))
                    order = np.argsort(known)
                    model.append((known[order], values[order]))
                parts = {}
            answers = []
            for known, values in model:
                found = np.zeros(len(places), np.float32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, places), len(known) - 1)
                    found = np.where(known[at] == places, values[at], np.float32(0))
                answers.append(_squeeze(found))
            yield _messages([(shard, row["block"], row["n"], None, *answers)])


def _tail(gram: Column, order: int) -> Column:
    """The last ``order`` characters of a sequence."""
    return gram.bitwiseAND(F.lit((1 << 16 * order) - 1)) if order < ORDER else gram


def _discounted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The contexts of ``rows`` (lang, context, gram, n) with their back-off weight ``back``, and the rows with both
    ``back`` and ``part``, the share of their context that is left after the discount."""
    seen = rows.groupBy("lang").agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"s{k}") for k in (1, 2, 3, 4)])
    y = F.col("s1") / F.nullif(F.col("s1") + 2 * F.col("s2"), F.lit(0))
    for k in (1, 2, 3):  # few counts leave a discount undefined: half of its largest value then
        d = k - (k + 1) * y * F.col(f"s{k + 1}") / F.nullif(F.col(f"s{k}"), F.lit(0))
        seen = seen.withColumn(f"d{k}", F.when((d > 0) & (d < k), d).otherwise(k / 2))
    contexts = rows.groupBy("lang", "context").agg(
        F.sum("n").alias("total"), *[F.count(F.when(F.least("n", F.lit(3)) == k, 1)).alias(f"c{k}") for k in (1, 2, 3)])
    back = sum(F.col(f"d{k}") * F.col(f"c{k}") for k in (1, 2, 3)) / F.col("total")
    contexts = write_table(contexts.join(seen, "lang").select("lang", "context", "total", "d1", "d2", "d3",
                                                              back.alias("back")), "contexts")
    less = F.element_at(F.array("d1", "d2", "d3"), F.least("n", F.lit(3)).cast("int"))
    return contexts, rows.join(contexts, ["lang", "context"]).withColumn("part", (F.col("n") - less) / F.col("total"))


def train_words(counts: DataFrame) -> DataFrame:
    """``lang``, ``kind``, ``gram``, ``value`` of the word model from the counts of ``_count_words``.

    A word's probability is its part in each context plus the context's back-off weight times that of the next shorter one.
    """
    three = write_table(counts.groupBy("lang", "gram", "context", "two", "middle", "one").agg(F.sum("n").alias("n")), "word_counts")
    two = write_table(three.groupBy("lang", F.col("two").alias("gram"), F.col("middle").alias("context"), "one").agg(
        F.count(F.lit(1)).alias("n")), "word_counts")
    one = write_table(two.groupBy("lang", F.col("one").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("context", F.lit(0).cast("long")), "word_counts")
    model = []
    for order, own in enumerate((one, two, three), 1):
        contexts, rows = _discounted(own.select("lang", "gram", "context", "n"))
        model += [contexts.select("lang", F.lit(30 + order).alias("kind"), F.col("context").alias("gram"), F.col("back").alias("value")),
                  rows.select("lang", F.lit(20 + order).alias("kind"), "gram", F.col("part").alias("value"))]
    return reduce(DataFrame.unionByName, model)


def train_model(counts: DataFrame) -> DataFrame:
    """``lang``, ``kind``, ``gram``, ``value`` (see ``_lookups``) from the counts (lang, gram, n) of trusted texts.

    Orders 4 to 1 are interpolated with the three discounts of modified
    Kneser-Ney; shorter sequences count the different characters before them,
    and below order 1 every 16-bit unit is equally likely.
    """
    own = {ORDER: write_table(counts, "sequence_counts")}
    for order in range(ORDER - 1, 0, -1):
        own[order] = write_table(own[order + 1].select("lang", _tail(F.col("gram"), order).alias("gram"))
                                 .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")), "sequence_counts")
    lower, model = None, []
    for order in range(1, ORDER + 1):
        context = F.shiftrightunsigned("gram", 16) if order > 1 else F.lit(0).cast("long")
        rows = own[order].withColumn("context", context)
        contexts, rows = _discounted(rows)
        if lower is None:
            shorter = F.lit(1 / (1 << 16))
        else:
            rows = rows.withColumn("tail", _tail(F.col("gram"), order - 1)).join(
                lower.select("lang", F.col("gram").alias("tail"), F.col("value").alias("shorter")), ["lang", "tail"])
            shorter = F.col("shorter")
        p = F.col("part") + F.col("back") * shorter
        lower = write_table(rows.select("lang", F.lit(order).alias("kind"), "gram", p.alias("value")), "probabilities")
        model += [contexts.select("lang", F.lit(10 + order).alias("kind"), F.col("context").alias("gram"),
                                  F.col("back").alias("value")), lower]
    return reduce(DataFrame.unionByName, model)


def _score(docs: pa.Table, answers: pa.Table, shift: int) -> pa.Table:
    """Perplexity of every document of a block; the answers of all shards follow the order of the places asked for."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("perplexity", pa.float64())])
    if not docs.num_rows:
        return schema.empty_table()
    block = docs["block"][0].as_py()
    places = _wanted(docs["rows"], block, shift)
    own, back = (np.concatenate([_unsqueeze(r[c], r["n"], np.float32) for r in answers.sort_by("shard").to_pylist()])
                 for c in ("own", "back"))

    def values_of(model: str, kind: int, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
        """Values of sequences or weights of contexts, and ``other`` where the model has none."""
        value = (back if kind // 10 % 2 else own)[np.searchsorted(places, _places(model, kind, wanted, shift))].astype(float)
        return np.where(value > 0, value, other)

    def log_p(model: str, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / (1 << 16))
        for kind, wanted in _lookups(grams):
            p = p * values_of(model, kind, wanted, 1) if kind > 10 else values_of(model, kind, wanted, p)
        return np.log(p)

    def with_words(model: str, texts: list[str | None], spelt: np.ndarray) -> np.ndarray:
        """Log probability per unit, that of a whole word at its first one; ``spelt`` has those of the characters."""
        grams, contexts, first, last = word_sequences(texts)
        total = np.append(0, np.cumsum(spelt))
        p = total[last + 1] - total[first]
        with np.errstate(divide="ignore"):
            for order, (gram, context) in enumerate(zip(grams, contexts), 1):
                p = np.logaddexp(np.log(values_of(model, WORDS + order, gram, 0)),
                                 np.log(values_of(model, WORDS + 10 + order, context, 1)) + p)
        inside = np.zeros(len(spelt) + 1, np.int64)
        inside[first] += 1
        inside[last + 1] -= 1
        spelt = np.where(np.cumsum(inside)[:-1] > 0, 0, spelt)
        spelt[first] = p
        return spelt

    parts = []
    for batch in slices(_open(docs["rows"])):
        mean = np.zeros(batch.num_rows)
        for model, rows, texts in _by_model(batch, block):
            grams, place, ends = sequences(texts)
            total = np.cumsum(with_words(model, texts, log_p(model, grams)[place]))[ends - 1]
            mean[rows] = np.diff(total, prepend=0) / np.diff(ends, prepend=0)
        parts.append(pa.table([batch.column("doc_id"), batch.column("lang"), pa.array(np.exp(-mean))], schema=schema))
    return pa.concat_tables(parts)


def _marked(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in ``trusted``, an exact bitmap of 64 ids a row."""
    word, bit = F.expr("shiftright(doc_id, 6)"), F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    marks = write_table(trusted.groupBy(word.alias("mark_word")).agg(F.bit_or(bit).alias("mark_bits")), "trusted_ids")
    return rows.join(marks, word == F.col("mark_word")).where(F.col("mark_bits").bitwiseAND(bit) != 0).select(
        *[rows[c] for c in rows.columns])


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` for every row of ``docs`` (doc_id, text, lang).

    Documents fall into two halves by their ids.  Each half has a model of its
    documents whose ids are in ``trusted`` (doc_id), which scores the other
    half, so no text meets a model that has learnt it.  A null language is one
    of its own, ``und``, and a null text is empty; a model without a trusted
    text in a language finds every character of it equally unlikely.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    learnt = _marked(rows, trusted).withColumn("lang", F.concat("lang", F.when(_half(0), "/0").otherwise("/1")))
    counts = learnt.mapInArrow(_count, "lang string, gram long, n long")
    characters = train_model(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    words = train_words(learnt.mapInArrow(
        _count_words, "lang string, gram long, context long, two long, middle long, one long, n long"))
    model = write_table(characters.unionByName(words), "language_model")
    shards = max(model.count() // SHARD_KEYS + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shift = max(0, 64 - PLACE_BITS - shards.bit_length())
    # an even number of blocks, so that all documents of a block are in the same half
    block = F.pmod(F.xxhash64("doc_id"), F.lit(2 * (size // (2 * BLOCK_BYTES) + 1))).cast("int")
    dealt = rows.withColumn("block", block).mapInArrow(_bundle, "block int, rows binary").repartition("block")
    asked = dealt.sortWithinPartitions("block").mapInArrow(lambda batches: _ask(batches, shards, shift), MESSAGE)
    known = model.mapInArrow(lambda batches: _model_messages(batches, shards, shift), MESSAGE)
    answers = known.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(_answer, MESSAGE)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda own, found: _score(own, found, shift), "doc_id long, lang string, perplexity double")


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """:func:`perplexities` with ``threshold``, a quantile of trusted texts per language, and ``kept``.

    A few texts hardly show their quantile.  So the threshold is at least what
    a normal distribution of their log perplexities foretells for one more text.
    Documents in a language without trusted texts have no threshold and are kept.
    """
    scored = write_table(perplexities(docs, trusted), "perplexities")
    log, far = F.log("perplexity"), F.lit(NormalDist().inv_cdf(quantile))
    foretold = F.exp(F.mean(log) + far * F.stddev(log) * F.sqrt(1 + 1 / F.count(log)))
    limits = _marked(scored, trusted).groupBy("lang").agg(F.greatest(
        F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)), foretold).alias("threshold"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))
