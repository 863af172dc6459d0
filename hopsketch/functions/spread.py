"""Joins to a table with one row per key, when some keys hold a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F


def salts(spark: SparkSession) -> int:
    """Partitions that the rows of one key are spread over: the square root of all, as the table is repeated as often."""
    return 1 + math.isqrt(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def spread_lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``table``, whose ``table_key`` equals their ``key``.

    Rows are salted by their content and the table is repeated per salt, so no partition holds all rows of a key.
    """
    n = salts(rows.sparkSession)
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(n)).cast("int")
    return rows.join(salted, (F.col(key) == F.col(table_key)) & (spread == F.col("_salt")), how).drop(
        table_key, "_salt")


#: Rows of one key that one partition may hold.
HUB_ROWS = 100_000


def hub_lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "inner",
               counted: DataFrame | None = None) -> DataFrame:
    """:func:`spread_lookup` for ``rows`` that can be read twice, such as a written table.

    Keys are counted first, in ``counted`` if ``rows`` are taken from it by some costly step, and only those with over ``HUB_ROWS`` rows are spread.  So the table is repeated for few
    keys, by their size.  It is never broadcast: stored sketches take a small part of the room that they need in memory.
    """
    copies = (F.col("_rows") / HUB_ROWS).cast("int") + 1
    hubs = F.broadcast((rows if counted is None else counted).groupBy(F.col(key).alias("_hub")).agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_rows") > HUB_ROWS).select("_hub", copies.alias("_copies")))
    n = F.coalesce("_copies", F.lit(1))
    spread = rows.join(hubs, F.col(key) == F.col("_hub"), "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), n).cast("int").alias("_spread"))
    salted = table.join(hubs, F.col(table_key) == F.col("_hub"), "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n - 1)).alias("_salt"))
    return spread.join(salted.hint("merge"), (F.col(key) == F.col(table_key)) & (F.col("_spread") == F.col("_salt")), how).drop(
        table_key, "_salt", "_spread")
