"""Lines that many documents share, dropped by compressed bitmaps instead of copied texts.

1. Every line becomes a row: its key's hash, its document and its place in it.
   Rows are partitioned by ranges of (line, document), so a line that fills a
   third of the corpus spreads over many partitions, and sorted by place.
2. The first occurrence of a line in each document streams out of that order;
   counting those gives the number of documents per line.
3. The places of common lines are folded into one bitmap per document, stored
   as the places where it switches.  Texts are only touched when it is applied.

All of it is built-in column functions.  A document is told apart by its id and
its text, so rows without an id count too, and rows that repeat both are one
document and get the same bitmap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from hopsketch.functions.spread import spread_lookup
from hopsketch.llm.prefilter import likely_partners, split_by_partners
from hopsketch.sources.sinks import write_table

WHITE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column | str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _key(line: Column | str) -> Column:
    """A line without white space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _first_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """``line``, ``document``, ``place`` of every line, and whether it is the document's ``first`` one with that key."""
    rows = docs.select(_document().alias("document"), F.posexplode(_lines()).alias("place", "text"))
    keyed = rows.withColumn("key", _key("text")).where(F.length("key") >= max(1, min_chars))
    # Two hashes together: 96 bits tell the lines of any corpus apart.
    keyed = keyed.select(F.struct(F.xxhash64("key").alias("a"), F.hash("key").alias("b")).alias("line"), "document", "place")
    keyed = write_table(keyed, "line_keys")  # ranges are chosen by a first look at the keys
    # Neither the removal of rows that a repeated document adds nor the window, which sorts, moves rows again.
    spread = keyed.repartitionByRange("line", "document").distinct()
    earlier = Window.partitionBy("line", "document").orderBy("place")
    return spread.withColumn("first", F.row_number().over(earlier) == 1)


def common_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``document``, ``switches`` of every document of ``docs`` (doc_id, text) with a line that ``min_docs`` documents have.

    ``switches`` is the keep bitmap of its lines: the places, counted from 0,
    where kept and dropped lines take turns, beginning with kept ones.  Lines
    are compared without white space around them and in lower case (A-Z only);
    those with fewer than ``min_chars`` characters, one at least, always stay.
    """
    places = write_table(_first_places(docs, min_chars), "line_places")
    common = places.where("first").groupBy(F.col("line").alias("common_line")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_docs).select("common_line")
    common = write_table(common, "common_lines")
    some = likely_partners(places, common.withColumnRenamed("common_line", "line"), "line").select("line", "document", "place")
    dropped = spread_lookup(some, "line", common, "common_line").select("document", "place")

    # Neighbouring places less their rank are equal, so each such value is one run of dropped lines.
    in_order = Window.partitionBy("document").orderBy("place")
    spans = dropped.withColumn("run", F.col("place") - F.row_number().over(in_order)).groupBy("document", "run").agg(
        F.min("place").alias("low"), F.count(F.lit(1)).cast("int").alias("n"))
    per_document = spans.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("low", "n"))).alias("s"))
    return per_document.select("document", F.expr("flatten(transform(s, x -> array(x.low, x.low + x.n)))").alias("switches"))


def _kept_lines(lines: Column, switches: Column) -> Column:
    """``lines`` at the places that the bitmap ``switches`` keeps."""

    def kept(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(switches, i - 1))
        return F.slice(lines, start + 1, F.coalesce(F.get(switches, i), F.size(lines)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(switches), F.lit(2)), kept))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them have; see :func:`common_line_bitmaps`.

    Two columns are put after those of ``docs``: ``n_lines``, the lines before,
    and ``n_dropped``.  Null texts become empty and count as one empty line;
    a text that loses all its lines becomes empty.  Every row stays.
    """
    bitmaps = write_table(common_line_bitmaps(docs, min_docs, min_chars), "line_bitmaps")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _document().alias("document"))
    touched, rest = split_by_partners(rows, bitmaps, "document")
    # Stored bitmaps take a small part of the room that they need in memory, so they are never broadcast.
    touched = touched.join(bitmaps.hint("merge"), "document", "left").select("row", "switches")
    rows = touched.unionByName(rest.select("row", F.lit(None).cast("array<int>").alias("switches")))
    lines, switches = _lines("row.text"), F.col("switches")
    text = F.when(switches.isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(_kept_lines(lines, switches), "\n"))
    dropped = F.aggregate(F.transform(switches, lambda p, i: F.when(i % 2 == 1, p).otherwise(-p)), F.lit(0), lambda a, b: a + b)
    return rows.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"))
