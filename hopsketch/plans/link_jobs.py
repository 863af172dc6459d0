"""Jobs that follow links between similar nodes: their groups, and whether similarity foretells new links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hopsketch.functions.spread import spread_lookup
from hopsketch.operators import similarity
from hopsketch.operators.components import connected_components
from hopsketch.operators.sketch import sketch_long
from hopsketch.plans import graph_jobs, oracle, run_jobs, similarity_jobs
from hopsketch.sources import edge_log, sinks
from hopsketch.sources.tables import read_table


def similar_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nodes joined by chains of similar links; the links are written with their agreement.

    One row per end of a similar link: node, group_min, group_size, similar_nodes.
    """
    return link_groups(sinks.write_table(similarity_jobs.similar_links(spark, folder), "similar_links"))


def link_groups(links: DataFrame) -> DataFrame:
    """Groups of the nodes of ``links`` (src, dst), read in both directions."""
    ends = links.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
        links.select(F.col("dst").alias("node"), F.col("src").alias("other"))).distinct()
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("similar_nodes"))
    found = connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    groups = degrees.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group_min"), "similar_nodes")
    sizes = groups.groupBy(F.col("group_min").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return spread_lookup(groups, "group_min", sizes, "_group").select("node", "group_min", "group_size", "similar_nodes")


SIMILAR_LINK_GROUPS_SQL = f"""WITH RECURSIVE links AS MATERIALIZED ({similarity_jobs.SIMILAR_LINKS_SQL}),
ends AS MATERIALIZED (SELECT src AS node, dst AS other FROM links UNION SELECT dst, src FROM links),
reach AS (SELECT node, node AS other FROM ends UNION SELECT r.node, e.other FROM reach r JOIN ends e ON e.node = r.other),
g AS (SELECT node, min(other) AS group_min, count(*) AS group_size FROM reach GROUP BY node)
SELECT node, group_min, group_size, (SELECT count(*) FROM ends e WHERE e.node = g.node) AS similar_nodes FROM g"""


def future_link_check(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement along links not yet known at each month start, against that of any two nodes.

    The mean over all pairs of nodes comes from the counts of nodes that hold
    the same element in the same slot; no pairs are formed.
    """
    edges = read_table(spark, folder, "edges")
    graphs = sinks.write_table(run_jobs.monthly_graphs(edges), "monthly_graphs")
    sketches = sinks.write_table(run_jobs.monthly_sketches(graphs), "monthly_sketches")
    dim = float(graph_jobs.BASE_MD5.dim)

    known = graphs.groupBy("src", "dst").agg(F.collect_set("snapshot").alias("known"))
    months = run_jobs.snapshot_moments()
    unknown = F.array_except(months, F.coalesce("known", F.array().cast("array<timestamp>")))
    new = edge_log.current_graph(edges).where("src <> dst").join(known, ["src", "dst"], "left").select(
        "src", "dst", F.explode(unknown).alias("snapshot"))
    keyed = new.select("snapshot", *[F.struct("snapshot", F.col(end).alias("node")).alias(end) for end in ("src", "dst")])
    links = similarity.edge_agreement(keyed, sketches).groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("new_links"), (F.sum("agreement") / F.count(F.lit(1)) / dim).alias("link_agreement"))

    held = sketch_long(sketches).groupBy("node.snapshot", "slot", "element").agg(
        F.count(F.lit(1)).cast("double").alias("c"))
    equal = held.groupBy("snapshot").agg(F.sum(F.col("c") * (F.col("c") - 1)).alias("equal"))
    nodes = sketches.groupBy("node.snapshot").agg(F.count(F.lit(1)).alias("nodes"))
    every = spark.range(1).select(F.explode(months).alias("snapshot"))
    joined = every.join(nodes, "snapshot", "left").join(links, "snapshot", "left").join(equal, "snapshot", "left")
    n = F.col("nodes").cast("double")
    out = joined.withColumn("any_agreement", F.when(n > 1, F.col("equal") / (n * (n - 1) * dim)))
    return out.select(
        "snapshot", F.coalesce("nodes", F.lit(0)).alias("nodes"), F.coalesce("new_links", F.lit(0)).alias("new_links"),
        "link_agreement", "any_agreement",
        F.when(F.col("any_agreement") > 0, F.col("link_agreement") / F.col("any_agreement")).alias("lift"))


_MONTHS = [f"TIMESTAMPTZ '{m} 00:00:00+00'" for m in run_jobs.SNAPSHOT_MONTHS]
_KNOWN = "\nUNION ALL\n".join(
    f"SELECT {m} AS snapshot, src, dst FROM (WITH "
    + oracle.GRAPH_CTE.replace("FROM edges", f"FROM (SELECT * FROM edges WHERE ingested_at < {m})")
    + " SELECT * FROM graph)" for m in _MONTHS)
_SHARE = "len(list_filter(range(1, 17), lambda j: a.sketch[j] = b.sketch[j])) / 16.0"

FUTURE_LINK_CHECK_SQL = f"""WITH sk AS MATERIALIZED ({run_jobs.MONTHLY_EMBEDDING_SNAPSHOTS_SQL}),
known AS MATERIALIZED ({_KNOWN}),
{oracle.GRAPH_CTE},
n AS (SELECT snapshot, count(*) AS nodes FROM sk GROUP BY snapshot),
l AS (SELECT a.snapshot, count(*) AS new_links, avg({_SHARE}) AS link_agreement
      FROM graph g JOIN sk a ON a.node = g.src JOIN sk b ON b.node = g.dst AND b.snapshot = a.snapshot
      ANTI JOIN known k ON k.snapshot = a.snapshot AND k.src = g.src AND k.dst = g.dst
      WHERE g.src <> g.dst GROUP BY a.snapshot),
p AS (SELECT a.snapshot, avg({_SHARE}) AS any_agreement
      FROM sk a JOIN sk b ON a.snapshot = b.snapshot AND a.node < b.node GROUP BY a.snapshot)
SELECT snapshot, coalesce(nodes, 0) AS nodes, coalesce(new_links, 0) AS new_links, link_agreement, any_agreement,
       link_agreement / nullif(any_agreement, 0) AS lift
FROM (SELECT unnest([{', '.join(_MONTHS)}]) AS snapshot) LEFT JOIN n USING (snapshot) LEFT JOIN l USING (snapshot)
LEFT JOIN p USING (snapshot)"""
