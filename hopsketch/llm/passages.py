"""Repeated passages by chaining of shared word runs.

1. Seeds: runs of 4 words whose lowest word hash stands first or last.  The
   choice depends on the run alone, so an unchanged run is picked in both texts.
   They are shuffled once, by ranges of their hashes, in packed bundles.
2. Matches: each seed is matched with its first occurrence (lowest document
   id), never with all others, so a passage in n documents gives n matches.
   So is each run as long as the shortest passage, which finds every exact repeat.
   A run that fills much of a bundle is matched with its first occurrence there,
   and only that one is matched further, so no task gets all of a common run.
3. Chains: matches of two documents on one diagonal form stretches, and
   stretches that lie in the same order in both texts are chained.  Fenwick
   trees over the diagonals find the best predecessor of each stretch.
4. Alignment: each chain's words and a margin are fetched from both texts.  The
   stretches tell which words face each other, the best scoring parts are cut
   out, and the longest common subsequence decides if a part is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hopsketch.llm.prefilter import likely_partners, split_by_partners
from hopsketch.llm.texts import SLICE_BYTES, hash_words, slices, utf8, windows
from hopsketch.sources.sinks import write_table

SEED_WORDS = 4
#: Bytes of text per range of hashes; the seeds of a range, at most one to two bytes, are sorted in one piece.
RANGE_BYTES = 32 << 20
#: Occurrences of a run in one bundle from which on they are matched there.
COMMON = 512
#: Longest stretch, in words, that a chain crosses without a seed.
GAP = 32
#: Parts of one text that are fetched together.
SPANS = 1000
#: Words fetched on either side of a chain, in which its ends are extended.
MARGIN = 96
#: Score of a word in a chain, where a skipped word costs 1.
WORD = 8
#: What a word without an equal partner costs, where an equal one scores 1.
COST = 2


def seed_places(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed; ``firsts`` holds the first word of each text."""
    runs = windows(words, SEED_WORDS)
    n = len(runs)
    least = np.minimum.reduce([words[k:k + n] for k in range(SEED_WORDS)]) if n else runs
    picked = (words[:n] == least) | (words[SEED_WORDS - 1:] == least) if n else np.zeros(0, bool)
    crossing = (firsts[1:-1, None] - np.arange(1, SEED_WORDS)).ravel()
    picked[crossing[(crossing >= 0) & (crossing < n)]] = False
    places = np.flatnonzero(picked)
    return places, runs[places]


def _pack(values: np.ndarray) -> bytes:
    """The values as planes of their bytes, of which compression leaves little where numbers are small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


BUNDLES = "range int, runs binary, doc_ids binary, words binary, from_ids binary, from_words binary"


def _order(runs: np.ndarray, ids: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by run, document and word, where each run starts in it, and the place of each row's run start."""
    order = np.lexsort((words, ids, runs))
    runs = runs[order]
    new = np.append(True, runs[1:] != runs[:-1])[:len(runs)]
    heads = np.flatnonzero(new)
    return order, heads, heads[np.cumsum(new) - 1]


def _bundles(runs: np.ndarray, ids: np.ndarray, words: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The runs of a slice of texts, packed per range of hashes, and matches of those that are common in it."""
    order, heads, head = _order(runs, ids, words)
    runs, ids, words = runs[order], ids[order], words[order].astype(np.int32)
    later = np.repeat(np.diff(heads, append=len(runs)) > COMMON, np.diff(heads, append=len(runs)))
    later[heads] = False
    rows = []
    if later.any():
        at = later & (ids != ids[head])
        rows.append({"range": int(runs[heads[0]] % np.uint64(ranges)), "doc_ids": _pack(ids[at]), "words": _pack(words[at]),
                     "from_ids": _pack(ids[head[at]]), "from_words": _pack(words[head[at]])})
        runs, ids, words = runs[~later], ids[~later], words[~later]
    cuts = np.searchsorted(runs, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)) if ranges > 1 else []
    for k, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(runs)])):
        if low < high:
            rows.append({"range": k, "runs": _pack(np.diff(runs[low:high], prepend=np.uint64(0))),
                         "doc_ids": _pack(ids[low:high]), "words": _pack(words[low:high])})
    return pa.RecordBatch.from_pylist(rows, pa.schema(
        [("range", pa.int32())] + [(c, pa.binary()) for c in ("runs", "doc_ids", "words", "from_ids", "from_words")]))


def _seeds(ranges: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 * SLICE_BYTES):
            words, _, firsts = hash_words(*utf8(batch.column("text")), lower=True)
            places, hashes = seed_places(words, firsts)
            row = np.searchsorted(firsts, places, "right") - 1
            yield _bundles(hashes, batch.column("doc_id").to_numpy()[row], places - firsts[row], ranges)

    return seeds


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of the bundles, which come sorted by range, with its first occurrence in another document."""
    names = ["doc_id", "from_id", "word", "from_word"]
    rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
    for _, bundles in groupby(rows, key=lambda row: row["range"]):
        held = []
        for row in bundles:
            ids, words = _unpack(row["doc_ids"], "<i8"), _unpack(row["words"], "<i4")
            if row["runs"] is None:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    ids, _unpack(row["from_ids"], "<i8"), words, _unpack(row["from_words"], "<i4"))], names)
            else:
                held.append((np.cumsum(_unpack(row["runs"], "<u8"), dtype=np.uint64), ids, words))
        if held:
            runs, ids, words = map(np.concatenate, zip(*held))
            order, _, head = _order(runs, ids, words)
            ids, words = ids[order], words[order]
            at = np.flatnonzero(ids != ids[head])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[at], ids[head[at]], words[at], words[head[at]])], names)


def _first_matches(bundles: DataFrame, ranges: int) -> DataFrame:
    """``doc_id``, ``from_id``, ``word``, ``from_word``: each bundled run with its first occurrence."""
    tasks = min(ranges, 1 << 15)
    return bundles.repartitionById(tasks, F.col("range") % tasks).sortWithinPartitions("range").mapInArrow(
        _match, "doc_id long, from_id long, word int, from_word int")


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def _long_runs(min_words: int, window: int, ranges: int):
    """Functions that give the anchors of all runs of ``min_words`` words, and the runs themselves."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _, firsts = hash_words(*utf8(batch.column("text")), lower=True)
            n = max(0, len(words) - min_words + 1)
            least = _sliding_min(windows(words, min_words - window + 1), window)[:n] if n else words[:0]
            row = np.searchsorted(firsts, np.arange(n), "right") - 1
            whole = np.arange(n) + min_words <= firsts[row + 1]
            least, row, word = least[whole], row[whole], (np.arange(n) - firsts[row])[whole]
            heads = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))) if len(row) else row
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[heads].view(np.int64)), batch.column("doc_id").take(pa.array(row[heads])),
                 pa.array(word[heads].astype(np.int32)), pa.array(np.diff(heads, append=len(row)).astype(np.int32))],
                ["anchor", "doc_id", "word", "n"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _, firsts = hash_words(*utf8(batch.column("text")), lower=True)
            hashes, wanted = windows(words, min_words), np.zeros(len(words) + 1, np.int32)
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            low, n = (spans.flatten().field(c).to_numpy() for c in ("word", "n"))
            last = firsts[row + 1] - min_words + 1
            np.add.at(wanted, np.clip(firsts[row] + low, 0, np.maximum(last, 0)), 1)
            np.add.at(wanted, np.clip(firsts[row] + low + n, 0, np.maximum(last, 0)), -1)
            places = np.flatnonzero(np.cumsum(wanted)[:len(hashes)] > 0)
            row = np.searchsorted(firsts, places, "right") - 1
            yield _bundles(hashes[places], batch.column("doc_id").to_numpy()[row], places - firsts[row], ranges)

    return anchors, runs


def _exact_matches(texts: DataFrame, min_words: int, ranges: int) -> DataFrame:
    """Matches along every run of ``min_words`` words that an earlier document has, with the run's first occurrence.

    Seeds alone would miss a repeat that is made of phrases which each occur
    earlier elsewhere.  Only runs whose anchor, the part with the lowest hash,
    is in several documents are compared.
    """
    window = 1 << (max(1, 2 * min_words // 3).bit_length() - 1)
    anchors, runs = _long_runs(min_words, window, ranges)
    found = write_table(texts.mapInArrow(anchors, "anchor long, doc_id long, word int, n int"), "anchors")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    spans = write_table(found.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.struct("word", "n")).alias("spans")), "shared_spans")
    keyed = likely_partners(texts, spans, "doc_id").join(spans, "doc_id").mapInArrow(runs, BUNDLES)
    # Runs of one diagonal that start within a window overlap, so the first and the last stand for all.
    ends = _first_matches(keyed, ranges).groupBy(
        "doc_id", "from_id", (F.col("from_word") - F.col("word")).alias("shift"), F.expr(f"word div {window}")).agg(
        F.min("word").alias("low"), (F.max("word") + max(0, min_words - SEED_WORDS)).alias("high"))
    word = F.explode(F.array_union(F.sequence("low", "high", F.lit(GAP // 2)), F.array("high")))
    return ends.select("doc_id", "from_id", "shift", word.alias("word")).selectExpr(
        "doc_id", "from_id", "word", "word + shift as from_word")


class HighestBefore:
    """A Fenwick tree: the highest value put at or before a place."""

    def __init__(self, size: int):
        self.best = [(-(1 << 62), -1)] * (size + 1)

    def put(self, place: int, value: tuple[int, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def get(self, place: int) -> tuple[int, int]:
        place, found = place + 1, self.best[0]
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def stretches(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """(first x, last x, y - x) of the matches of one diagonal that lie at most GAP words apart, by first x."""
    order = np.lexsort((x, y - x))
    x, d = x[order], (y - x)[order]
    cuts = np.flatnonzero((np.diff(d) != 0) | (np.diff(x) > GAP)) + 1
    firsts, lasts = np.append(0, cuts), np.append(cuts, len(x)) - 1
    return sorted(zip(x[firsts].tolist(), x[lasts].tolist(), d[firsts].tolist()))


def best_predecessors(parts: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Score of the best chain that ends with each stretch, and the stretch before it (-1: none).

    A word of a stretch scores WORD, a word skipped between two stretches
    costs 1, a change of the diagonal by one costs WORD.  Stretches that end
    before the next one begins are put into two trees, one that is asked for
    smaller and one for larger shifts, so costs split into a part of either end.
    """
    rank = {shift: k for k, shift in enumerate(sorted({shift for _, _, shift in parts}))}
    smaller, larger = HighestBefore(len(rank)), HighestBefore(len(rank))
    ended, waiting = 0, sorted(range(len(parts)), key=lambda i: parts[i][1])
    score, back = [0] * len(parts), [-1] * len(parts)
    for i, (low, high, shift) in enumerate(parts):
        while parts[waiting[ended]][1] < low:
            j = waiting[ended]
            _, end, other = parts[j]
            smaller.put(rank[other], (score[j] + end + WORD * other, j))
            larger.put(len(rank) - 1 - rank[other], (score[j] + end - WORD * other, j))
            ended += 1
        best = 0
        for tree, place, sign in ((smaller, rank[shift], -1), (larger, len(rank) - 1 - rank[shift], 1)):
            value, j = tree.get(place)
            # Under a larger shift the stretch before may end too late in the other text.
            if value + sign * WORD * shift - low > best and parts[j][1] + parts[j][2] < low + shift:
                best, back[i] = value + sign * WORD * shift - low, j
        score[i] = best + WORD * (high - low + SEED_WORDS)
    return score, back


def chain(x: np.ndarray, y: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of the matches (x[i], y[i]), best first, as :func:`stretches`; a single seed is none."""
    parts = stretches(x, y)
    score, back = best_predecessors(parts) if len(parts) > 1 else ([0], [-1])
    used, chains = [False] * len(parts), []
    for i in sorted(range(len(parts)), key=score.__getitem__, reverse=True):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(parts[i])
            i = back[i]
        if len(path) > 1 or path and path[0][0] < path[0][1]:
            chains.append(path[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of rows that come sorted by pair of documents and word."""
    held: list[np.ndarray] = []

    def out(rows: np.ndarray) -> pa.RecordBatch:
        a, b, x, y = rows
        # A match without another one of its pair nearby can't be in a chain.
        close = (a[1:] == a[:-1]) & (b[1:] == b[:-1]) & (x[1:] - x[:-1] <= GAP)
        kept = np.append(close, False) | np.append(False, close) if len(a) else np.zeros(0, bool)
        a, b, x, y = rows[:, kept]
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (x[1:] - x[:-1] > GAP)) + 1
        found = [(a[p], b[p], c[0][0], c[-1][1], c[0][0] + c[0][2], c[-1][1] + c[-1][2], [v for part in c for v in part])
                 for p, q in zip([0, *cuts], [*cuts, len(a)]) if p < q for c in chain(x[p:q], y[p:q])]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in found], pa.list_(pa.int64()) if k == 6 else pa.int64()) for k in range(7)],
            ["doc_id", "from_id", "first", "last", "from_first", "from_last", "parts"])

    for batch in batches:
        if batch.num_rows:
            rows = np.array([batch.column(c).to_numpy() for c in ("doc_id", "from_id", "word", "from_word")], np.int64)
            if held and (held[-1][:2, -1] != rows[:2, 0]).any():
                yield out(np.concatenate(held, axis=1))
                held = []
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            if len(last):
                yield out(np.concatenate([*held, rows[:, :last[-1] + 1]], axis=1))
                held, rows = [], rows[:, last[-1] + 1:]
            held.append(rows)
    if held:
        yield out(np.concatenate(held, axis=1))


CHAIN_TEXT = ("chain long, other boolean, doc_id long, from_id long, low long, start long, parts array<long>, passage binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words from ``first`` to ``last`` of each span, with MARGIN more on either side."""
    schema = pa.schema([("chain", pa.int64()), ("other", pa.bool_()), ("doc_id", pa.int64()), ("from_id", pa.int64()),
                        ("low", pa.int64()), ("start", pa.int64()), ("parts", pa.list_(pa.int64())), ("passage", pa.binary())])
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        _, starts, heads = hash_words(data, offsets)
        rows, raw = [], data.tobytes()
        for i, (doc_id, spans) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist())):
            own = np.append(starts[heads[i]:heads[i + 1]], offsets[i + 1])
            for span in spans:
                low, high = max(0, span["first"] - MARGIN), min(len(own) - 1, span["last"] + SEED_WORDS + MARGIN)
                if low < high:
                    rows.append((span["chain"], span["other"], doc_id, span["from_id"], low, own[low] - offsets[i],
                                 span["parts"], raw[own[low]:own[high]]))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(schema)],
                                         schema=schema)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    bits: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        bits[word] = bits.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & bits.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def common_parts(a: np.ndarray, b: np.ndarray, parts: list[tuple[int, int, int]], min_words: int,
                 percent: int) -> list[tuple[int, int, int]]:
    """(first word, end, equal words) of the parts of ``a`` that ``b`` repeats; ``parts`` is a chain."""
    n = len(a)

    def equal(shift: int) -> np.ndarray:
        same, low, high = np.zeros(n, bool), max(0, -shift), min(n, len(b) - shift)
        if low < high:
            same[low:high] = a[low:high] == b[low + shift:high + shift]
        return same

    shift = np.full(n, parts[0][2])
    same, skipped = equal(parts[0][2]), np.zeros(n + 1, np.int64)
    for (_, end, old), (begin, _, new) in zip(parts[:-1], parts[1:]):
        if new == old or begin >= n:
            continue
        # The diagonal changes where most words between the two stretches find a partner.
        fresh, back = equal(new), max(0, old - new)
        before = np.cumsum(np.append(0, same[end:begin - back]))
        after = np.cumsum(np.append(0, fresh[end + back:begin]))
        at = end + int((before - after).argmax())
        same[at:at + back], same[at + back:], shift[at:] = False, fresh[at + back:], new
        skipped[at] = max(0, new - old)
    total = np.append(0, np.cumsum(np.where(same, 1, -COST)))
    jumps = COST * np.append(0, np.cumsum(skipped))
    ends, begins = total - jumps[:-1], total - jumps[1:]
    found, open_parts = [], [(0, n)]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < min_words:
            continue
        gain = ends[low + 1:high + 1] - np.minimum.accumulate(begins[low:high])
        q = low + 1 + int(gain.argmax())
        p = low + int(begins[low:q].argmin())
        if gain[q - low - 1] <= 0:
            continue
        open_parts += [(low, p), (q, high)]
        if q - p >= min_words:
            x, y = a[p:q], b[p + shift[p]:q + shift[q - 1]]
            count = common_words(x, y)
            if 100 * count >= percent * max(len(x), len(y)):
                found.append((p, q, count))
            else:  # too much between two good parts: leave out what costs most
                fall = np.maximum.accumulate(ends[p:q]) - ends[p:q]
                v = p + int(fall.argmax())
                u = p + int(ends[p:v + 1].argmax())
                if p < u < v < q:
                    open_parts += [(p, u), (v, q)]
    return found


def _align(min_words: int, percent: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by chain, the texts that repeat something before those that have it first."""
        now, held = None, []
        for batch in slices(batches, "passage"):
            data, offsets = utf8(batch.column("passage"))
            words, starts, heads = hash_words(data, offsets, lower=True)
            rows = []
            for i, (chain, other, doc_id, from_id, low, at, flat) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("chain", "other", "doc_id", "from_id", "low", "start", "parts")))):
                if chain != now:
                    now, held = chain, []
                own = words[heads[i]:heads[i + 1]]
                if not other:
                    places = np.append(starts[heads[i]:heads[i + 1]], offsets[i + 1]) - offsets[i] + at
                    held.append((own, places, doc_id, from_id, low, flat))
                    continue
                for text, places, doc, from_doc, first, flat in held:
                    parts = [(x - first, z - first, d + first - low) for x, z, d in zip(flat[::3], flat[1::3], flat[2::3])]
                    rows += [(doc, places[p], places[q], q - p, from_doc, same)
                             for p, q, same in common_parts(text, own, parts, min_words, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(6)],
                                             ["doc_id", "start", "end", "n_words", "from_id", "n_equal"])

    return align


def _spans(chains: DataFrame) -> DataFrame:
    """``doc_id``, ``spans``: the parts of its text that chains need, at most about SPANS in one row."""
    none = F.lit(None)
    wanted = chains.select("doc_id", F.struct("chain", F.lit(False).alias("other"), "first", "last", "from_id", "parts").alias("s"))
    wanted = wanted.unionByName(chains.select(F.col("from_id").alias("doc_id"), F.struct(
        "chain", F.lit(True).alias("other"), F.col("from_first").alias("first"), F.col("from_last").alias("last"),
        none.cast("long").alias("from_id"), none.cast("array<long>").alias("parts")).alias("s")))
    busy = wanted.groupBy(F.col("doc_id").alias("busy")).agg(F.ceil(F.count(F.lit(1)) / SPANS).alias("rows")).where("rows > 1")
    dealt = wanted.join(busy, F.col("doc_id") == F.col("busy"), "left")
    return dealt.groupBy("doc_id", F.pmod("s.chain", F.coalesce("rows", F.lit(1))).alias("row")).agg(
        F.collect_list("s").alias("spans")).drop("row")


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document holds too.

    One row per passage and earlier document: ``doc_id``; ``start`` and
    ``end``, UTF-8 byte offsets in the text, from a word's first byte to the
    next word; ``n_words``; ``from_id``, the document with the lower id that
    has it; ``n_equal``, the words that align.  A passage has at least
    ``min_words`` words, of which ``percent`` % align.  Repeats within one
    document don't count.  Texts that are null, empty or shorter, and rows
    without an id, have none.  Of rows that repeat an id, each is searched.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 << (size // RANGE_BYTES).bit_length()
    matches = _first_matches(texts.mapInArrow(_seeds(ranges), BUNDLES), ranges).unionByName(
        _exact_matches(texts, min_words, ranges))
    chains = write_table(
        matches.repartition("doc_id").sortWithinPartitions("doc_id", "from_id", "word", "from_word").mapInArrow(
            _chains, "doc_id long, from_id long, first long, last long, from_first long, from_last long, parts array<long>")
        .withColumn("chain", F.monotonically_increasing_id()), "chains")
    ids = chains.select("doc_id").union(chains.select("from_id"))
    found = likely_partners(texts, ids, "doc_id").join(_spans(chains), "doc_id").mapInArrow(_cut, CHAIN_TEXT)
    return found.repartition("chain").sortWithinPartitions("chain", "other").mapInArrow(
        _align(min_words, percent), "doc_id long, start long, end long, n_words long, from_id long, n_equal long").distinct()


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the spans ``passages`` (doc_id, start, end) cut out of ``text``; other columns stay."""
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = passages.select("doc_id", "start", "end").unionByName(
        passages.select("doc_id").distinct().selectExpr("doc_id", "2147483647L as start", "2147483647L as end"))
    kept = (spans.withColumn("begin", F.coalesce(F.max("end").over(before), F.lit(0))).where("start > begin")
            .groupBy(F.col("doc_id").alias("cut_doc"))
            .agg(F.sort_array(F.collect_list(F.struct("begin", "start"))).alias("kept_spans")))
    docs, untouched = split_by_partners(docs, passages, "doc_id")
    joined = docs.join(kept, docs["doc_id"] == kept["cut_doc"], "left")
    piece = F.transform(kept["kept_spans"], lambda s: F.substring(
        docs["text"].cast("binary"), (s["begin"] + 1).cast("int"), (s["start"] - s["begin"]).cast("int")).cast("string"))
    text = F.when(kept["cut_doc"].isNull(), docs["text"]).otherwise(F.array_join(piece, ""))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns]).union(untouched)
