"""Line-first cleaning in Spark's own expressions.

Every line of a text is judged by itself: does it end like a sentence, is it a
menu, is it boilerplate.  Lines that fail are removed, and a document that
loses too much of its text this way is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MENU_MARKS = "|>»›•·"
#: A line that holds one of these phrases and few words is boilerplate.
BOILERPLATE = ["all rights reserved", "click here", "cookie", "javascript", "licensed under", "log in", "powered by",
               "privacy policy", "released under", "sign in", "sign up", "subscribe", "terms of service", "terms of use"]
BOILERPLATE_WORDS = 25
#: A line without an end mark passes if it has this many words, as wrapped prose does.
OPEN_LINE_WORDS = 8
#: Largest share, in %, of marks among a line's characters, and of a text's characters in removed lines.
MARKS_PERCENT = 15
LOST_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(words: Column, size: int = 5) -> Column:
    """Words that lie in a ``size``-word window found at least twice, the first one included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.try_element_at(p, F.greatest(k, F.lit(1)))["h"] == x["h"]))
            | F.coalesce(F.try_element_at(p, k + 2)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(places, state, lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(size), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))
        return F.when(F.size(w) > size, _let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return _let(words, count)


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose: an end mark or enough words, few other marks, no menu, no boilerplate."""
    letters = F.length(_without(line, SPACES))
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    n_words = F.size(_words(line))
    ends = F.rtrim(line).rlike(r"[.!?…。！？:;][\"'”’»)\]]*$")
    menu = (F.length(line) - F.length(_without(line, MENU_MARKS)) >= 3)
    boilerplate = (n_words < BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (ends | (n_words >= OPEN_LINE_WORDS)) & (100 * marks <= MARKS_PERCENT * letters) & ~menu & ~boilerplate


def clean_lines(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text), with counts, the verdict and the cleaned text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words``; ``base_failed`` for
    texts under 10 words or with over 20 % repeated words; ``kept``;
    ``clean_text``, the lines that pass.  Null counts as empty, which fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    counted = docs.select(
        "doc_id", F.size(_words(text)).cast("long").alias("n_words"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(_words(text)).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.length(_without(F.col("clean_text"), SPACES))
    enough = 100 * left >= (100 - LOST_PERCENT) * F.col("word_chars")
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text")
