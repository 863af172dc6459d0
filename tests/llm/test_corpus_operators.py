"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopsketch.llm import (binary_packing, duck_bpe, hamming_join, hyperdim, id_coder, kneser_ney, line_rules, passages,
                           quotient_filter, token_files, toxicity)
from hopsketch.llm.tokens import WORDS, json_encoder, rank_encoder, tokenizer_file
from hopsketch.operators.components import connected_components

SCHEMA = ("doc_id long, text string, lang string, source string, keep_id long, size long, key long, block int, seed long, "
          "task long, node long, component long, fingerprint long, start long, ids binary, score double, value string")


def words(seed: int, n: int, letters: str = "aeioustrnl") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(spark, rows):
    """Rows (doc_id, text[, lang]) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "en", *[None] * 14) for r in rows], SCHEMA)


BASE = words(1, 300)
LONG = " ".join(words(2, 30_000))
ROWS = [(1, " ".join(BASE)), (2, " ".join(BASE[:290] + words(3, 10))), (3, " ".join(BASE)), (4, None), (5, ""),
        (6, " \n\t "), (7, "Two words"), (8, "two WORDS"), (9, "a  b\n\nc <|endoftext|> é 日本 😀"), (10, LONG), (11, LONG + "x"),
        (12, " ".join(words(4, 80) + BASE[100:170] + words(5, 80))), (13, "x" * 3000), (14, "a a a a a a a a a a a a")]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


OPERATORS = {
    "near duplicates": hamming_join.near_duplicates,
    "exact duplicates": quotient_filter.exact_duplicates,
    "line rules": line_rules.clean_lines,
    "packing": lambda d: binary_packing.pack_documents(d, tokenizer_file("byte_bpe_50k.tiktoken")),
    "token files": lambda d: token_files.read_token_files(
        token_files.write_token_files(d, tokenizer_file("word_bpe_49k.json"), 2)),
    "byte-level BPE": lambda d: duck_bpe.encode_documents(d, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    "languages": lambda d: hyperdim.identify_languages(d, *hyperdim.language_prototypes(d)),
    "perplexity": lambda d: kneser_ney.judge_by_perplexity(d, d.select("doc_id")),
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.train_toxicity(
        d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables_have_a_result(spark, name):
    odd = documents(spark, [(1, "some text here", None), (1, "some text here", None), (None, "no id", "en"), (None, None), (2, None)])
    found = OPERATORS[name](odd)
    assert len({tuple(r) for r in found.select("doc_id").collect()}) == 3
    assert found.count() >= 5
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_passages_of_odd_tables(spark):
    odd = documents(spark, [(1, None), (None, " ".join(BASE)), (2, " ".join(BASE)), (2, " ".join(BASE))])
    assert passages.repeated_passages(odd).count() == 0
    assert passages.repeated_passages(odd.where("false")).count() == 0


def test_components(spark):
    pairs = [(k, k + 1) for k in range(1, 40)] + [(50, 52), (52, 51), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 1) for k in range(2, 41)} | {(51, 50), (52, 50)}


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_near_duplicates_equal_brute_force(spark, docs):
    chain = [(100 + k, " ".join(BASE[4 * k:4 * k + 150])) for k in range(12)]
    rows = ROWS + chain
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = hamming_join.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_exact_duplicates_keep_the_largest_id(docs):
    found = {r.doc_id: r for r in quotient_filter.exact_duplicates(docs).collect()}
    assert [(r.keep_id, r.group_size, r.kept) for r in (found[1], found[3], found[4], found[5], found[2])] == [
        (3, 2, False), (3, 2, True), (5, 2, False), (5, 2, True), (2, 1, True)]
    assert all(r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
               for (i, t) in ROWS for r in [found[i]])


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**60, 500, dtype=np.uint64) | np.uint64(1 << 60)
    parts = [rng.choice(values, 400) for _ in range(3)]
    filters = [quotient_filter.QuotientFilter(part, np.ones(len(part), np.int64), 3).to_bytes() for part in parts]
    merged = quotient_filter.QuotientFilter.merged([quotient_filter.QuotientFilter.from_bytes(f, 3) for f in filters], 0, 3)
    expected, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints(0) == expected).all() and (merged.counts == counts).all()


def test_repeated_passages_are_found_and_cut(docs):
    found = passages.repeated_passages(docs)
    pairs = {(r.doc_id, r.from_id): r for r in found.collect()}
    assert {(2, 1), (3, 1), (11, 10), (12, 1)} <= set(pairs) and {p[0] for p in pairs} == {2, 3, 11, 12}
    assert 70 <= pairs[12, 1].n_words <= 72
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[3] == "" and left[1] == ROWS[0][1] and left[4] is None
    assert left[12].split()[:80] == words(4, 80) and not set(BASE[105:165]) & set(left[12].split()) - set(words(4, 80) + words(5, 80))


def planted(n: int, size: int, change=lambda rng, passage: passage):
    """``n`` pairs of random texts that share a passage of ``size`` words; ``change`` edits the second copy."""
    rng, rows = random.Random(size), []
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    for k in range(n):
        passage = fresh(size)
        rows += [(2 * k, " ".join(fresh(60) + passage + fresh(60))),
                 (2 * k + 1, " ".join(fresh(45) + change(rng, passage) + fresh(70)))]
    return rows


def test_every_exact_repeat_of_50_words_is_found(spark):
    found = passages.repeated_passages(documents(spark, planted(600, 50))).collect()
    assert {(r.doc_id, r.from_id, r.n_words) for r in found} == {(2 * k + 1, 2 * k, 50) for k in range(600)}


@pytest.mark.parametrize("equal, least", [(95, 0.99), (90, 0.98), (85, 0.9), (80, 0.9)])
def test_changed_passages_are_found(spark, equal, least):
    def change(rng, passage):
        changed = set(rng.sample(range(len(passage)), len(passage) * (100 - equal) // 100))
        return [f"x{rng.randrange(10**9)}" if k in changed else w for k, w in enumerate(passage)]

    found = passages.repeated_passages(documents(spark, planted(300, 100, change))).collect()
    assert len({r.doc_id for r in found}) >= least * 300 and all(r.from_id == r.doc_id - 1 for r in found)


def test_passages_of_long_words_are_found_whole(spark):
    long = [(i, re.sub(r"(\w+)", r"\1" + "z" * 60, text)) for i, text in planted(50, 50)]
    found = passages.repeated_passages(documents(spark, long)).collect()
    assert {(r.doc_id, r.from_id, r.n_words) for r in found} == {(2 * k + 1, 2 * k, 50) for k in range(50)}


def test_repeats_made_of_known_phrases_are_found(spark):
    rng, rows = random.Random(5), []
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    for k in range(0, 400, 4):
        one, two = fresh(40), fresh(40)
        rows += [(k + i, " ".join(fresh(30) + part + fresh(30))) for i, part in enumerate((one, two, one + two, one + two))]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.from_id, r.n_words) for r in found} == {(k + 3, k + 2, 80) for k in range(0, 400, 4)}


@pytest.mark.parametrize("common", [512, 3])
def test_every_exact_repeat_equals_brute_force(spark, monkeypatch, common):
    """All words in 50-word runs that an earlier document has, among texts made of shared phrases and whole copies."""
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "RANGE_BYTES", 1 << 16)
    rng = random.Random(9)
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    phrases = [fresh(n) for n in (5, 12, 30, 49, 50, 51, 70, 200)]
    texts = [[w for _ in range(rng.randrange(9)) for w in rng.choice([rng.choice(phrases), fresh(15)])] for _ in range(150)]
    texts += [texts[0], texts[0], phrases[-1] * 3]
    first, want = {}, {}
    for i, text in enumerate(texts):
        runs = [tuple(text[k:k + 50]) for k in range(len(text) - 49)]
        want[i] = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(50)}
        for run in runs:
            first.setdefault(run, i)
    found = {i: set() for i in want}
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    for r in passages.repeated_passages(documents(spark, rows)).collect():
        begin = len(rows[r.doc_id][1].encode()[:r.start].split())
        found[r.doc_id] |= set(range(begin, begin + r.n_words))
    assert all(want[i] <= found[i] for i in want) and any(want.values())


def test_chains_score_like_all_predecessors_compared():
    """The trees find the best predecessor unless only a stretch that ends too late in the other text scores higher."""
    rng, equal, total = np.random.default_rng(4), 0, 0
    for _ in range(60):
        x = np.sort(rng.integers(0, 300, 80))
        parts = passages.stretches(x, x + rng.choice([0, 0, 3, -2, 40], 80))
        score, back = passages.best_predecessors(parts)
        best = []
        for low, high, shift in parts:
            before = [best[j] - passages.WORD * abs(d - shift) - (low - end) for j, (_, end, d) in enumerate(parts[:len(best)])
                      if end < low and end + d < low + shift]
            best.append(max([0, *before]) + passages.WORD * (high - low + passages.SEED_WORDS))
        assert all(s <= b for s, b in zip(score, best))
        for i, j in enumerate(back):
            assert j < 0 or (parts[j][1] < parts[i][0] and parts[j][1] + parts[j][2] < parts[i][0] + parts[i][2])
        equal, total = equal + sum(s == b for s, b in zip(score, best)), total + len(best)
    assert equal > 0.97 * total


def test_common_words_equal_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(20):
        a, b = rng.integers(0, 6, 30), rng.integers(0, 6, 25)
        table = np.zeros((31, 26), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = table[i - 1, j - 1] + 1 if x == y else max(table[i - 1, j], table[i, j - 1])
        assert passages.common_words(a, b) == table[-1, -1]


def test_packing_holds_every_id_once(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = binary_packing.pack_documents(docs, path).toPandas().sort_values("start")
    assert rows.sequence_id.is_unique and (rows.offset == 0).all()
    assert set(rows.length) <= {1 << k for k in range(11)}
    for doc_id, text in ROWS:
        own = rows[rows.doc_id == doc_id]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes() and (own.doc_tokens == len(ids)).all()


def test_token_files_round_trip(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    for row in sorted(OPERATORS["token files"](docs).collect()):
        ids = tokenizer.encode(dict(ROWS)[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_cut_texts_have_the_ids_of_whole_ones():
    """Odd strings made up for the test, with control characters that only Python takes for white space."""
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(2)
    pool = ["a", "The", "é", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", " ", "\n", "\r", "\t", "\xa0", "\u3000", "日", "😀", "'s", "12", "!", "<|endoftext|>"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(4000)]
    got = json_encoder(Path(path).read_text())(texts)
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, g, w in zip(texts, got, want) if g != w] == []


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 1 << 16, 9000), rng.integers(0, 40, 20_000), np.zeros(5000, int), np.zeros(0, int)):
        assert (id_coder.decode_ids(id_coder.encode_ids(ids)) == ids).all()
    data = bytearray(id_coder.encode_ids(rng.integers(0, 40, 5000)))
    data[200] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode_ids(bytes(data))


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encode = rank_encoder(file.read())
    found = duck_bpe.decode_documents(duck_bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: bytes(r.ids) for r in found} == dict(zip([i for i, _ in ROWS], encode([t for _, t in ROWS])))
    assert {r.doc_id: bytes(r.decoded) for r in found} == {i: (t or "").encode() for i, t in ROWS}
    assert tiktoken.Encoding and WORDS


def test_line_rules_count_like_plain_python(docs):
    for r in line_rules.clean_lines(docs).collect():
        text = dict(ROWS)[r.doc_id] or ""
        found, places = re.findall(r"[^\x20\x09-\x0D]+", text), {}
        for k in range(len(found) - 4):
            places.setdefault(tuple(found[k:k + 5]), []).append(k)
        repeated = {q for at in places.values() if len(at) > 1 for k in at for q in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert r.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))


def test_line_rules_remove_menus_and_boilerplate(spark):
    prose = "The river rose all night and the town slept on."
    text = "\n".join([prose, "Home | News | Sport | Contact us", prose, "We use cookies.", "WIN!! CASH!! NOW!!", prose])
    row = line_rules.clean_lines(documents(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join([prose] * 3) and row.n_dup_lines == 2


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "aeioustrnl", "bb": "äöübcdfgh", "cc": "кирлцаопт"}
    rows = [(k, " ".join(words(k, 40, alphabets[lang])), lang) for k in range(60) for lang in [sorted(alphabets)[k % 3]]]
    learnt = hyperdim.language_prototypes(documents(spark, rows[:45]))
    found = {r.doc_id: r for r in hyperdim.identify_languages(documents(spark, rows[45:] + [(99, "123 !"), (98, None)]), *learnt).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[45:]) and found[99].lang_pred == found[98].lang_pred == "und"


def test_perplexity_tells_noise_from_text(spark):
    rows = [(k, " ".join(words(k, 60, "abc")), "en") for k in range(40)] + [(90, "#%&$ " * 60, "en"), (91, "anything", "xx")]
    found = {r.doc_id: r for r in kneser_ney.judge_by_perplexity(documents(spark, rows), documents(spark, rows[:30])).collect()}
    assert not found[90].kept and found[91].kept and all(found[k].kept for k in range(30))
    assert found[35].perplexity < 6 < found[90].perplexity


def test_perplexity_sees_senseless_order_and_repetition(spark):
    rng, vocabulary = random.Random(4), words(11, 200)

    def text(k: int) -> list[str]:  # each word has two that may follow it
        at, found = rng.randrange(200), []
        for _ in range(120):
            found.append(vocabulary[at])
            at = (7 * at + rng.choice((1, 50))) % 200
        return found

    good = [text(k) for k in range(350)]
    rows = [(k, " ".join(t)) for k, t in enumerate(good)]
    rows += [(1000 + k, " ".join(rng.sample(t, len(t)))) for k, t in enumerate(good[:30])]
    rows += [(2000 + k, " ".join([vocabulary[k]] * 120)) for k in range(1, 30) if (6 * k + 1) % 200 and (6 * k + 50) % 200]
    found = kneser_ney.judge_by_perplexity(documents(spark, rows), documents(spark, rows[:300])).collect()
    assert not any(r.kept for r in found if r.doc_id >= 1000)
    assert sum(r.kept for r in found if 300 <= r.doc_id < 350) >= 45


def plain_kneser_ney(trusted: list[str], text: str) -> float:
    """Perplexity per character by dictionaries, for texts of words between single spaces."""
    def discounts(counts):
        s = [0] + [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
        y = s[1] / (s[1] + 2 * s[2]) if s[1] + 2 * s[2] else None
        d = [k - (k + 1) * y * s[k + 1] / s[k] if s[k] and y is not None else 0 for k in (1, 2, 3)]
        return [x if 0 < x < k else k / 2 for k, x in enumerate(d, 1)]

    def levels(texts, order, lead):
        counts = [Counter(g for t in texts for g in lead(t))]
        while len(counts) < order:
            counts.append(Counter(g[1:] for g in counts[-1]))
        return [(c, discounts(c)) for c in reversed(counts)]

    def characters(t):
        t = "\x02" * 3 + t + "\x03"
        return [tuple(t[k:k + 4]) for k in range(len(t) - 3)]

    def of_words(t):
        t = [None, None, *[w + " " for w in t.split(" ")[:-1]], t.split(" ")[-1] + "\x03"]
        return [tuple(t[k:k + 3]) for k in range(len(t) - 2)]

    def probability(model, gram, p):
        for order, (counts, less) in enumerate(model, 1):
            own, context = gram[len(gram) - order:], gram[len(gram) - order:-1]
            after = [n for g, n in counts.items() if g[:-1] == context]
            if after:
                back = sum(less[min(n, 3) - 1] for n in after) / sum(after)
                n = counts.get(own, 0)
                p = (n - less[min(n, 3) - 1] if n else 0) / sum(after) + back * p
        return p

    spelling, speech = levels(trusted, 4, characters), levels(trusted, 3, of_words)
    spelt, total = [probability(spelling, g, 1 / 65536) for g in characters(text)], 0.0
    for gram in of_words(text):
        own, spelt = spelt[:len(gram[-1])], spelt[len(gram[-1]):]
        total += math.log(probability(speech, gram, math.prod(own)))
    return math.exp(-total / (len(text) + 1))


def test_perplexity_equals_plain_model(spark):
    rows = [(k, " ".join(words(k % 9, 30, "abcd")[k % 5:] + words(k, 6, "abc")), "en") for k in range(24)]
    docs = documents(spark, rows)
    half = {r.doc_id: r.half for r in docs.select("doc_id", F.expr("pmod(xxhash64(doc_id), 2)").alias("half")).collect()}
    found = {r.doc_id: r.perplexity for r in kneser_ney.perplexities(docs, documents(spark, rows[:16])).collect()}
    for k, text, _ in rows:
        assert found[k] == pytest.approx(plain_kneser_ney([t for i, t, _ in rows[:16] if half[i] != half[k]], text), rel=1e-4)


def test_few_trusted_texts_keep_similar_ones(spark):
    rng, vocabulary = random.Random(8), words(12, 60)
    rows = [(k, " ".join(rng.choices(vocabulary, k=150)), "en") for k in range(60)] + [(90, "#%&$ " * 60, "en")]
    found = {r.doc_id: r.kept for r in kneser_ney.judge_by_perplexity(documents(spark, rows), documents(spark, rows[:5])).collect()}
    assert sum(found[k] for k in range(5, 60)) >= 40 and not found[90]


def test_probabilities_sum_to_one(spark):
    counts = spark.createDataFrame([("en", int.from_bytes("".join(g).encode("utf-16-be")), n) for g, n in (
        ("abca", 3), ("abcb", 1), ("bcab", 2), ("cabc", 4), ("abcc", 1))], "lang string, gram long, n long")
    model = {(r.kind, r.gram): r.value for r in kneser_ney.train_model(counts).collect()}
    context = int.from_bytes("abc".encode("utf-16-be"))
    total = 0.0
    for unit in range(1 << 16):
        p = 1 / (1 << 16)
        for kind, (key,) in kneser_ney._lookups(np.array([context << 16 | unit])):
            p = model.get((kind, int(key)), None if kind < 10 else 1.0) * (p if kind > 10 else 1) if (
                kind > 10 or (kind, int(key)) in model) else p
        total += p
    assert total == pytest.approx(1, abs=1e-6)


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    # "grobble" and "snark" stand for insults; they are made up for the test.
    rows = [(k, " ".join(words(k, 50) + (["grobble", "snark"] if k % 4 == 0 else []))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    table = documents(spark, rows)
    found = toxicity.toxicity_scores(table, toxicity.train_toxicity(table, labels)).collect()
    right = [(r.score >= toxicity.TOXIC) == (r.doc_id % 4 == 0) for r in found]
    assert sum(right) >= 0.97 * len(right)


def test_toxicity_learns_a_rare_language(spark):
    """Held-out texts in a language that a twentieth of the texts are in; its made-up insults differ in their endings."""
    def text(k: int) -> str:
        rare, toxic = k % 20 == 0, k // 20 % 4 == 0
        insult = ["zadruckelt" + end for end in ("a", "on", "iri", "ef", "umo")][k // 80 % 5] if rare else "snarkle"
        return " ".join(words(k, 40, "бвгдежз" if rare else "aeioustrnl") + [insult] * toxic)

    rows = [(k, text(k)) for k in range(6000)]
    labels = spark.createDataFrame([(k, int(k // 20 % 4 == 0)) for k in range(0, 6000) if k % 3], "doc_id long, toxic int")
    table = documents(spark, rows)
    found = toxicity.toxicity_scores(table, toxicity.train_toxicity(table, labels)).where(~toxicity.learns()).collect()
    rare = [r for r in found if r.doc_id % 20 == 0]
    caught = [r.score >= toxicity.TOXIC for r in rare if r.doc_id // 20 % 4 == 0]
    assert sum(caught) >= 0.9 * len(caught) > 9
    assert not any(r.score >= toxicity.TOXIC for r in found if r.doc_id // 20 % 4)
