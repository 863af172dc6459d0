"""A bitmap filter that spares a join from shuffling rows that have no partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Rows of the broadcast bitmap at most, with 64 bits each: 4 MB, however many keys there are.
BITMAP_ROWS = 1 << 18


def split_by_partners(rows: DataFrame, others: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` may occur in ``others``, and the rest.

    The first part holds all that do occur, and few others unless keys are many.
    """
    place = F.pmod(F.xxhash64(column), F.lit(64 * BITMAP_ROWS))
    word, bit = (place / 64).cast("int"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), 64) as int))")
    bitmap = others.groupBy(word.alias("bitmap_word")).agg(F.bit_or(bit).alias("bitmap_bits"))
    marked = rows.join(F.broadcast(bitmap), word == F.col("bitmap_word"), "left")
    hit = F.coalesce(F.col("bitmap_bits").bitwiseAND(bit) != 0, F.lit(False))
    own = [rows[c] for c in rows.columns]
    return marked.where(hit).select(own), marked.where(~hit).select(own)


def likely_partners(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """The first part of :func:`split_by_partners`."""
    return split_by_partners(rows, others, column)[0]
