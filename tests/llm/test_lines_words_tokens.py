"""Shared lines, spelling variants and aligned tokenizers against plain versions over small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from hopsketch.llm import alignment, line_dedup, queries, spelling
from hopsketch.llm.tokens import tokenizer_file
from hopsketch.sources.sinks import write_table
from tests.compare import rows_of_spark, steps
from tests.conftest import data_dir

DOCS = "doc_id long, text string, line string, document long, switches string"


def stored(spark, rows, schema=DOCS):
    """The rows as a written table, with columns named like those the operators use."""
    full = [(*row, "x", 1, "y") for row in rows] if schema == DOCS else rows
    return write_table(spark.createDataFrame(full, schema), "test_rows")


def without_common(rows, min_docs):
    white = " \t\n\x0b\f\r"

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(white))

    texts = [(text or "").split("\n") for _, text in rows]
    documents = defaultdict(set)
    for row, lines in zip(rows, texts):
        for line in lines:
            documents[key(line)].add(row)
    kept = [[line for line in lines if not key(line) or len(documents[key(line)]) < min_docs] for lines in texts]
    return [(row[0], "\n".join(k), len(lines), len(lines) - len(k)) for row, lines, k in zip(rows, texts, kept)]


def test_common_lines(spark):
    rng = random.Random(3)
    pool = ["Home", " home\t", "HOME", "É", "é", "", " ", "a b", "menu\x0b", "\x1cmenu", "x" * 5000] + [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(12)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "Home\nhome"), (73, "\n\n"), (None, "home"), (None, "home\nz"), (5, "other\nhome"),
             (80, "q\n" * 3000 + "home"), (81, "same\nhome"), (81, "same\nhome")]
    got = line_dedup.drop_common_lines(stored(spark, rows), min_docs=8)
    assert got.columns == ["doc_id", "text", "line", "document", "switches", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(without_common(rows, 8), key=repr)
    assert any(r[3] for r in found)
    assert line_dedup.drop_common_lines(stored(spark, rows).where("doc_id < 0")).count() == 0


def test_common_lines_job_matches_sql(spark):
    import duckdb

    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        want = sorted(con.execute(queries.COMMON_LINES_SQL).fetchall(), key=repr)
        ids = [r[0] for r in want]
        got = rows_of_spark(queries.common_lines_of_documents(spark, folder))
        assert [r[0] for r in got] == ids and got == want


def test_common_lines_need_no_python(spark):
    plan = line_dedup.drop_common_lines(stored(spark, [(1, "a")]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_line_bitmaps_are_never_broadcast(spark):
    found = line_dedup.drop_common_lines(stored(spark, [(k, "same line") for k in range(20)]))
    assert {r.n_dropped for r in found.collect()} == {1}
    assert "SortMergeJoin" in {name for name, _ in steps(found)}


def variants(counts):
    """word -> (form, root, n, n_near, form_n), with near words found through their deletions."""
    near, cut = defaultdict(set), defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            rest = word[:k] + word[k + 1:]
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
            cut[k, rest].add(word)
    for group in cut.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words(rng, n):
    """Words of few syllables with random edits, so that many are near each other."""
    words = set()
    while len(words) < n:
        word = "".join(rng.choices(["ba", "no", "tir", "é", "ÿs", "a"], k=rng.randrange(2, 6)))
        at = rng.randrange(len(word))
        words.add(rng.choice([word, word[:at] + rng.choice("abné") + word[at:], word[:at] + word[at + 1:]]))
    return [w for w in words if len(w) >= 5]


@pytest.mark.parametrize("tile", [4096, 3])
def test_spelling_variants(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(5)
    counts = {w: min(10**6, int(3 * 1.5 ** rng.randrange(30))) for w in made_up_words(rng, 700)}
    counts |= {"y" * 3000: 9, "y" * 3001: 90, "aaaaa": 4, "aaaaaa": 8, "aaaaaaa": 16, "aaaaaaaa": 40}
    words = stored(spark, list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert got == variants(counts)
    assert got["aaaaa"][1] == "aaaaaaaa"


def test_words_are_counted_after_letters_were_dropped(spark):
    rng = random.Random(6)
    pool = ["Straße", "ÉCOLE", "école", "x×y", "abcde", "ABCDE", "don't", "ok", "naïve", "z" * 9000]
    rows = [(i, " ".join(rng.choices(pool, k=200))) for i in range(40)] + [(90, None), (91, ""), (None, "abcde " * 5)]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 7 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            want[word] += 1
    got = spelling.count_words(stored(spark, rows), rewrite=spelling.drop_letters(7))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(got.where("n < 0")).count() == 0


def byte_letters():
    """The letter that stands for each byte in byte-level tokens."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(rows):
    first = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = byte_letters()

    def ends(parts):
        at, found = 0, []
        for i, data in parts:
            at += len(data)
            found.append((at, i))
        return found

    aligned, counts = [], Counter()
    for doc_id, text in rows:
        raw = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(d for _, d in a) != raw or b"".join(d for _, d in b) != raw:
            a, b = [], []
        a, b = ends(a), ends(b)
        cuts = sorted(dict(a).keys() & dict(b).keys())
        links = [(dict(a)[c], dict(b)[c]) for c in cuts]
        groups = ";".join("|".join(",".join(str(i) for at, i in side if low < at <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts))
        counts.update(links)
        aligned.append((doc_id, len(a), len(b), links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(((d, a, b, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), g)
                   for d, a, b, links, g in aligned), key=repr)


@pytest.mark.parametrize("at_once", [1 << 24, 20])
def test_aligned_tokenizers(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LOOKUP_PAIRS", at_once)
    rng = random.Random(8)
    pool = ["the", "Weather", "naïve", "日本語", "😀", "\x1c", "\t", "  ", "\n\n", "a▁b", "ﬁ", "<s>", "<|endoftext|>", "<0x41>",
            "12345", "\r", "\r\n", ");\r\n", "don't", "\x00", "ü", "--", "̀"]
    rows = [(i, rng.choice(["", " "]).join(rng.choices(pool[:9] + pool[10:], k=rng.randrange(30)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, " "), (73, "a▁b"), (None, "the weather"), (72, "the"), (75, "the " * 20000), (1, rows[1][1])]
    small = [r for r in rows if len(r[1] or "") < 10**4]
    found = alignment.align_tokenizers(stored(spark, small), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    got = [(r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()]
    assert sorted(got, key=repr) == plain_alignment(small)
    if at_once > 20:
        long = alignment.align_tokenizers(stored(spark, rows), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
        assert long.where("doc_id = 75").first().n_links >= 20000
        none = stored(spark, rows).where("doc_id < 0")
        assert alignment.align_tokenizers(none, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_perfect_hash():
    import numpy as np

    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64))
    place = alignment.PerfectHash.from_bytes(alignment.PerfectHash.of(keys).to_bytes())
    assert sorted(place(keys).tolist()) == list(range(len(keys)))
    assert len(alignment.PerfectHash.of(keys[:0])(keys[:5])) == 5
