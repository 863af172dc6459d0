"""The raw edge log and the current graph derived from it.

Rules of the current graph: a row is invalid when ``dst`` is null or ``weight``
is null, NaN or negative; invalid rows go to a quarantine with their reason.
Each ``(src, dst)`` keeps the valid row with the latest ``observed_at``, then
the latest ``ingested_at``, then the largest weight.  A kept weight of 0 means
no edge.  Direction is kept and self-loops are kept as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

REASON_NULL_DST = "null_dst"
REASON_NULL_WEIGHT = "null_weight"
REASON_NAN_WEIGHT = "nan_weight"
REASON_NEGATIVE_WEIGHT = "negative_weight"


def invalid_reason(dst: Column | str = "dst", weight: Column | str = "weight") -> Column:
    """The first rule a raw edge row breaks, or null for a valid row."""
    dst = F.col(dst) if isinstance(dst, str) else dst
    weight = F.col(weight) if isinstance(weight, str) else weight
    return (
        F.when(dst.isNull(), F.lit(REASON_NULL_DST))
        .when(weight.isNull(), F.lit(REASON_NULL_WEIGHT))
        .when(F.isnan(weight), F.lit(REASON_NAN_WEIGHT))
        .when(weight < 0, F.lit(REASON_NEGATIVE_WEIGHT))
    )


def valid_edges(edges: DataFrame) -> DataFrame:
    """Raw rows that pass the validity rules."""
    return edges.where(invalid_reason().isNull())


def quarantined_edges(edges: DataFrame) -> DataFrame:
    """Every invalid raw row, as often as it occurs, with its reason."""
    return edges.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def latest_per_pair(rows: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Keep, per (src, dst), the row with the latest time, then ingestion, then weight.

    A grouped max over a struct: Spark combines it map-side, so a hot source
    node is reduced inside each input partition before the shuffle.
    """
    best = F.max(F.struct(F.col(time_col).alias("t"), F.col("ingested_at").alias("i"), F.col("weight").alias("w")))
    return (
        rows.groupBy("src", "dst")
        .agg(best.alias("k"))
        .select("src", "dst", F.col("k.w").alias("weight"), F.col("k.t").alias(time_col))
    )


def current_graph(edges: DataFrame) -> DataFrame:
    """The current weighted directed graph G: src, dst, weight, observed_at."""
    kept = latest_per_pair(valid_edges(edges).select("src", "dst", "weight", "observed_at", "ingested_at"))
    return kept.where(F.col("weight") != 0)


def utc_instant(moment: dt.datetime) -> Column:
    """A timestamp literal for ``moment``, read as UTC when it carries no zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)))


def known_at(edges: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows of the log that had arrived before ``moment`` (UTC)."""
    return edges.where(F.col("ingested_at") < utc_instant(moment))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def adjacency(graph: DataFrame) -> DataFrame:
    """G as sparse matrix cells: node (row), element (column), weight."""
    return graph.select(F.col("src").alias("node"), F.col("dst").alias("element"), "weight")


def propagation_edges(graph: DataFrame) -> DataFrame:
    """Edges that carry sketch messages: weight exactly 1 and not a self-loop."""
    return graph.where((F.col("weight") == 1.0) & (F.col("src") != F.col("dst"))).select("src", "dst")


def neighbor_lists(graph: DataFrame) -> DataFrame:
    """Per source node, its weight-one destinations in ascending order (self included)."""
    unit = F.when(F.col("weight") == 1.0, F.col("dst"))
    return graph.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_set(unit)).alias("neighbors")
    )


def normalized_source(source: Column | str = "source") -> Column:
    source = F.col(source) if isinstance(source, str) else source
    return F.lower(F.trim(source))


def is_late(ingested: Column | str = "ingested_at", observed: Column | str = "observed_at") -> Column:
    """Arrived more than 24 hours after it was observed."""
    ingested = F.col(ingested) if isinstance(ingested, str) else ingested
    observed = F.col(observed) if isinstance(observed, str) else observed
    return (F.unix_micros(ingested) - F.unix_micros(observed)) > F.lit(86_400_000_000)


RAW_COLUMNS = ("src", "dst", "weight", "observed_at", "ingested_at", "source")
QUALITY_PROBLEMS = ("all", "null_dst", "null_weight", "nan_weight", "negative_weight", "zero_weight",
                    "self_loop", "exact_repeat", "reobserved", "late")


def quality_report(edges: DataFrame) -> DataFrame:
    """source (normalized), problem, rows: raw rows per data problem, a row counting under each it has.

    Identical raw rows are first counted together (one grouped aggregate), and
    the pair-level check runs on those counts, so no step holds a node's rows.
    """
    copies = edges.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    pair_rows = copies.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_variants"))
    with_pairs = copies.join(pair_rows, ["src", "dst"], "left")
    w = F.col("weight")
    flags = [
        ("all", F.lit(True), F.col("copies")),
        ("null_dst", F.col("dst").isNull(), F.col("copies")),
        ("null_weight", w.isNull(), F.col("copies")),
        ("nan_weight", F.isnan(w), F.col("copies")),
        ("negative_weight", w < 0, F.col("copies")),
        ("zero_weight", w == 0, F.col("copies")),
        ("self_loop", F.col("src") == F.col("dst"), F.col("copies")),
        ("exact_repeat", F.col("copies") > 1, F.col("copies") - 1),
        ("reobserved", F.col("dst").isNotNull() & (F.col("_variants") > 1), F.col("copies")),
        ("late", is_late(), F.col("copies")),
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("problem"), F.when(F.coalesce(cond, F.lit(False)), n).alias("n"))
        for name, cond, n in flags
    ])
    exploded = with_pairs.select(normalized_source().alias("source"), F.explode(entries).alias("p"))
    return (
        exploded.where(F.col("p.n").isNotNull() & (F.col("p.n") > 0))
        .groupBy("source", F.col("p.problem").alias("problem"))
        .agg(F.sum("p.n").cast("bigint").alias("rows"))
    )


def late_report(edges: DataFrame) -> DataFrame:
    """Per UTC day of observed_at: rows, late_rows, max_delay_seconds."""
    return edges.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_late(), 1)).alias("late_rows"),
        F.max(whole_seconds_between("ingested_at", "observed_at")).alias("max_delay_seconds"),
    )


def graph_nodes(graph: DataFrame) -> DataFrame:
    """Distinct nodes that appear as src or dst of a graph."""
    return graph.select(F.col("src").alias("node")).unionByName(graph.select(F.col("dst").alias("node"))).distinct()
