"""Jobs that use the embeddings: pair scores, exact Jaccard, similarity joins,
similarity search, agreement along links and threshold or setting choices.

Unless stated otherwise the sketches are those of the published recursion at
order 3 (16 slots, md5 seed 42, fractional propagation) over the current graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hopsketch.functions.hashing import LCG1024, MD5
from hopsketch.operators import similarity
from hopsketch.operators.embed import EmbeddingSettings, default_edges, embedding_rounds, low_order_embedding, node_embedding
from hopsketch.operators.propagate import PROPAGATIONS
from hopsketch.operators.sketch import sketch_long
from hopsketch.plans import graph_jobs, oracle
from hopsketch.sources import edge_log, sinks
from hopsketch.sources.tables import read_table

DIM = 16
# Busy nodes whose neighbourhoods the similarity search reports.
QUERY_NODES = (1, 2, 3, 5, 8, 13, 21, 34)
SEARCH_DEPTH = 20


def published(spark: SparkSession, folder: str) -> DataFrame:
    return graph_jobs.embed(spark, folder, graph_jobs.PUBLISHED)


def node_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = read_table(spark, folder, "node_pairs")
    return pairs.withColumn("split", F.lower(F.trim("split")))


def links_and_sketches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The weight-one links and the published sketches of one written graph."""
    cells = graph_jobs.written_cells(spark, folder)
    return default_edges(cells), node_embedding(cells, graph_jobs.PUBLISHED)


def label_of(community) -> F.Column:
    c = F.lower(F.trim(community))
    return F.when(c != "", c)


def pair_sketch_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Slot agreement and similarity of every listed node pair."""
    scored = similarity.pair_agreement(node_pairs(spark, folder), published(spark, folder))
    return scored.select("pair_id", "agreement", "similarity")


_PUB = oracle.graph_embedding_sql(3, 16, 0.2, MD5, "fractional")


def _agree_sql(a: str, b: str, dim: int = DIM) -> str:
    return f"len(list_filter(range(1, {dim + 1}), lambda j: {a}[j] = {b}[j]))::INTEGER"


PAIR_SKETCH_SIMILARITY_SQL = f"""WITH sk AS ({_PUB})
SELECT p.pair_id, {_agree_sql('a.sketch', 'b.sketch')} AS agreement,
       {_agree_sql('a.sketch', 'b.sketch')} / 16.0 AS similarity
FROM node_pairs p LEFT JOIN sk a ON p.node_a = a.node LEFT JOIN sk b ON p.node_b = b.node"""


def pair_exact_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Exact weighted Jaccard of each listed pair's rows of M, and their shared elements."""
    return similarity.weighted_jaccard(node_pairs(spark, folder), graph_jobs.written_cells(spark, folder))


def jaccard_sql(pairs: str, key: str, a: str, b: str) -> str:
    return f"""rows AS (SELECT src AS node, dst AS element, weight FROM graph),
st AS (SELECT node, sum(weight) AS total FROM rows GROUP BY node),
sh AS (SELECT p.{key} AS k, sum(least(x.weight, y.weight)) AS smin, count(*) AS shared
       FROM {pairs} p JOIN rows x ON x.node = p.{a} JOIN rows y ON y.node = p.{b} AND y.element = x.element
       GROUP BY p.{key}),
jac AS (SELECT p.{key} AS k,
        CASE WHEN sa.node IS NOT NULL AND sb.node IS NOT NULL
             THEN coalesce(sh.smin, 0) / (sa.total + sb.total - coalesce(sh.smin, 0)) END AS jaccard,
        CASE WHEN sa.node IS NOT NULL AND sb.node IS NOT NULL THEN coalesce(sh.shared, 0) END AS shared
       FROM {pairs} p LEFT JOIN st sa ON sa.node = p.{a} LEFT JOIN st sb ON sb.node = p.{b}
       LEFT JOIN sh ON sh.k = p.{key})"""


PAIR_EXACT_JACCARD_SQL = (f"WITH {oracle.GRAPH_CTE},\n{jaccard_sql('node_pairs', 'pair_id', 'node_a', 'node_b')}\n"
                          "SELECT k AS pair_id, jaccard, shared FROM jac")

JACCARD_DIMS = (16, 64, 128)


def sketch_jaccard_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of base-sketch agreement against exact Jaccard along all weight-one links.

    One 128-slot sketch per hash serves all lengths: slot j of a sketch does
    not depend on its length, so a shorter sketch is a prefix of a longer one.
    """
    g = sinks.write_table(graph_jobs.graph(spark, folder), "graph")
    cells = edge_log.adjacency(g)
    edges = edge_log.propagation_edges(g).withColumn("_edge", F.struct("src", "dst"))
    exact = sinks.write_table(similarity.weighted_jaccard(edges, cells, key="_edge", a="src", b="dst"), "exact_jaccard")
    longest = max(JACCARD_DIMS)
    out = None
    for kind in (LCG1024, MD5):
        sk = low_order_embedding(cells, EmbeddingSettings(order=2, dim=longest, hash_kind=kind, seed=42))
        with_s = similarity.attach_sketches(edges, sk, "src", "dst").join(exact, "_edge")
        valid = with_s.where(F.col("sketch_a").isNotNull() & F.col("sketch_b").isNotNull() & F.col("jaccard").isNotNull())
        aggs = []
        for dim in JACCARD_DIMS:
            est = similarity.agreement(F.slice("sketch_a", 1, dim), F.slice("sketch_b", 1, dim)) / F.lit(float(dim))
            diff = est - F.col("jaccard")
            aggs += [F.avg(F.abs(diff)).alias(f"mae_{dim}"), F.avg(diff).alias(f"me_{dim}")]
        stats = valid.agg(F.count(F.lit(1)).alias("pairs"), *aggs)
        rows = stats.select(F.explode(F.array(*[
            F.struct(F.lit(dim).alias("dim"), F.col(f"mae_{dim}").alias("mae"), F.col(f"me_{dim}").alias("me"))
            for dim in JACCARD_DIMS])).alias("r"), "pairs")
        part = rows.select(F.lit(kind).alias("hash"), F.col("r.dim").cast("int").alias("dim"), "pairs",
                           F.col("r.mae").alias("mean_abs_error"), F.col("r.me").alias("mean_error"))
        out = part if out is None else out.unionByName(part)
    return out


def _base_sql(kind: str, dim: int) -> str:
    return oracle.graph_embedding_sql(2, dim, 0.2, kind, "fractional")


SKETCH_JACCARD_ERROR_SQL = f"""WITH {oracle.GRAPH_CTE},
pe AS (SELECT row_number() OVER () AS eid, src, dst FROM graph WHERE weight = 1 AND src <> dst),
{jaccard_sql('pe', 'eid', 'src', 'dst')},
sl AS ({_base_sql(LCG1024, 128)}),
sm AS ({_base_sql(MD5, 128)}),
est AS (
  SELECT h.hash, d.dim, j.jaccard,
         len(list_filter(range(1, d.dim + 1), lambda i: a.sketch[i] = b.sketch[i])) / d.dim::DOUBLE AS e
  FROM pe JOIN jac j ON j.k = pe.eid
  CROSS JOIN (VALUES ('lcg1024'), ('md5')) h(hash) CROSS JOIN (VALUES (16), (64), (128)) d(dim)
  JOIN (SELECT 'lcg1024' AS hash, * FROM sl UNION ALL SELECT 'md5', * FROM sm) a ON a.hash = h.hash AND a.node = pe.src
  JOIN (SELECT 'lcg1024' AS hash, * FROM sl UNION ALL SELECT 'md5', * FROM sm) b ON b.hash = h.hash AND b.node = pe.dst
  WHERE j.jaccard IS NOT NULL)
SELECT hash, dim::INTEGER AS dim, count(*) AS pairs, avg(abs(e - jaccard)) AS mean_abs_error,
       avg(e - jaccard) AS mean_error FROM est GROUP BY hash, dim"""


def identical_sketch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that share their whole sketch with another node, with the group's smallest node and size."""
    return similarity.identical_groups(published(spark, folder))


IDENTICAL_SKETCH_GROUPS_SQL = f"""WITH sk AS ({_PUB})
SELECT node, min(node) OVER (PARTITION BY sketch) AS group_min, count(*) OVER (PARTITION BY sketch) AS group_size
FROM sk QUALIFY count(*) OVER (PARTITION BY sketch) > 1"""

SIMILAR_AT_LEAST = 12


def similar_links(spark: SparkSession, folder: str) -> DataFrame:
    """Weight-one links whose two ends agree in at least 12 of 16 slots: at most one row per link."""
    pairs = similarity.attach_sketches(*links_and_sketches(spark, folder), "src", "dst")
    return pairs.select("src", "dst", similarity.agreement("sketch_a", "sketch_b").alias("agreement")).where(
        F.col("agreement") >= SIMILAR_AT_LEAST)


SIMILAR_LINKS_SQL = f"""WITH {oracle.GRAPH_CTE}, sk AS ({_PUB})
SELECT g.src, g.dst, {_agree_sql('a.sketch', 'b.sketch')} AS agreement
FROM graph g JOIN sk a ON a.node = g.src JOIN sk b ON b.node = g.dst
WHERE g.weight = 1 AND g.src <> g.dst AND {_agree_sql('a.sketch', 'b.sketch')} >= 12"""


def hub_similar_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nodes closest to each busy query node by slot agreement (ties to the lower node).

    Agreement of at least one slot comes from an equi-join of single slots
    against the query sketches, which are few and broadcast.  When a query has
    fewer than 20 such partners, the rest are the smallest sketched nodes it
    shares nothing with; they are among the 21 smallest sketched nodes overall.
    """
    sk = sinks.write_table(published(spark, folder), "sketches")
    queries = sk.where(F.col("node").isin(*QUERY_NODES)).select(F.col("node").alias("query"), "sketch")
    q_long = F.broadcast(sketch_long(queries.withColumnRenamed("query", "node")).withColumnRenamed("node", "query"))
    matches = sinks.write_table(sketch_long(sk).join(q_long, ["slot", "element"]).where(F.col("node") != F.col("query"))
               .groupBy("query", F.col("node").alias("neighbor")).agg(F.count(F.lit(1)).cast("int").alias("agreement")), "matches")
    order = [F.col("agreement").desc(), F.col("neighbor").asc()]
    best = similarity.top_k(matches, "query", order, SEARCH_DEPTH, salt_of="neighbor").drop("rank")
    smallest = sk.select(F.col("node").alias("neighbor")).orderBy("neighbor").limit(SEARCH_DEPTH + 1)
    # Both sides are bounded: at most 8 query nodes and 21 candidates.
    fill = (F.broadcast(queries.select("query")).crossJoin(F.broadcast(smallest))
            .where(F.col("query") != F.col("neighbor"))
            .join(matches.select("query", "neighbor"), ["query", "neighbor"], "left_anti")
            .withColumn("agreement", F.lit(0)))
    ranked = similarity.top_k(best.unionByName(fill), "query", order, SEARCH_DEPTH)
    return ranked.select("query", "rank", "neighbor", "agreement")


HUB_SIMILAR_NODES_SQL = f"""WITH sk AS ({_PUB})
SELECT * FROM (
  SELECT q.node AS query, row_number() OVER (PARTITION BY q.node ORDER BY {_agree_sql('q.sketch', 'w.sketch')} DESC,
         w.node)::INTEGER AS rank, w.node AS neighbor, {_agree_sql('q.sketch', 'w.sketch')} AS agreement
  FROM sk q JOIN sk w ON q.node <> w.node WHERE q.node IN {QUERY_NODES}) WHERE rank <= {SEARCH_DEPTH}"""

QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def similarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of slot agreement share along weight-one links (rank error under 1%)."""
    s = similarity.edge_agreement(*links_and_sketches(spark, folder))
    stats = s.agg(F.percentile_approx("similarity", list(QUANTILES), 10000).alias("v"),
                  F.count(F.lit(1)).alias("pairs"))
    return stats.select(F.posexplode("v").alias("i", "value"), "pairs").select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), "value", "pairs")


def catalog_kinds(spark: SparkSession, folder: str) -> DataFrame:
    cat = read_table(spark, folder, "node_catalog")
    return cat.select(F.col("node_id").alias("node"), F.lower(F.trim("kind")).alias("kind"),
                      label_of(F.col("community")).alias("community"))


def kind_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean slot agreement share along weight-one links per (source kind, destination kind)."""
    s = similarity.edge_agreement(*links_and_sketches(spark, folder))
    kinds = catalog_kinds(spark, folder)
    ks = kinds.select(F.col("node").alias("src"), F.col("kind").alias("src_kind"))
    kd = kinds.select(F.col("node").alias("dst"), F.col("kind").alias("dst_kind"))
    return s.join(ks, "src", "left").join(kd, "dst", "left").groupBy("src_kind", "dst_kind").agg(
        F.count(F.lit(1)).alias("edges"), F.avg("similarity").alias("mean_similarity"))


_EDGE_SIM_CTE = f"""sk AS ({_PUB}),
es AS (SELECT e.src, e.dst, {_agree_sql('a.sketch', 'b.sketch')} / 16.0 AS s
       FROM (SELECT src, dst FROM graph WHERE weight = 1 AND src <> dst) e
       JOIN sk a ON a.node = e.src JOIN sk b ON b.node = e.dst)"""
_KINDS_CTE = """kc AS (SELECT node_id AS node, lower(trim(kind)) AS kind,
       nullif(lower(trim(community)), '') AS community FROM node_catalog)"""

KIND_PAIR_SIMILARITY_SQL = f"""WITH {oracle.GRAPH_CTE}, {_EDGE_SIM_CTE}, {_KINDS_CTE}
SELECT ka.kind AS src_kind, kb.kind AS dst_kind, count(*) AS edges, avg(s) AS mean_similarity
FROM es LEFT JOIN kc ka ON ka.node = es.src LEFT JOIN kc kb ON kb.node = es.dst GROUP BY 1, 2"""


def community_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Mean agreement along links inside each labelled community against links leaving it."""
    s = similarity.edge_agreement(*links_and_sketches(spark, folder))
    kinds = catalog_kinds(spark, folder)
    la = kinds.select(F.col("node").alias("src"), F.col("community").alias("ca"))
    lb = kinds.select(F.col("node").alias("dst"), F.col("community").alias("cb"))
    labelled = s.join(la, "src").join(lb, "dst").where(F.col("ca").isNotNull() & F.col("cb").isNotNull())
    same = F.col("ca") == F.col("cb")
    ends = F.when(same, F.array(F.struct(F.col("ca").alias("c"), F.lit(True).alias("within")))).otherwise(
        F.array(F.struct(F.col("ca").alias("c"), F.lit(False).alias("within")),
                F.struct(F.col("cb").alias("c"), F.lit(False).alias("within"))))
    per_end = labelled.select("similarity", F.explode(ends).alias("e"))
    return per_end.groupBy(F.col("e.c").alias("community")).agg(
        F.count(F.when(F.col("e.within"), 1)).alias("within_edges"),
        F.avg(F.when(F.col("e.within"), F.col("similarity"))).alias("within_mean"),
        F.count(F.when(~F.col("e.within"), 1)).alias("across_edges"),
        F.avg(F.when(~F.col("e.within"), F.col("similarity"))).alias("across_mean"),
    )


COMMUNITY_COHESION_SQL = f"""WITH {oracle.GRAPH_CTE}, {_EDGE_SIM_CTE}, {_KINDS_CTE},
lab AS (SELECT es.s, ka.community AS ca, kb.community AS cb FROM es JOIN kc ka ON ka.node = es.src
        JOIN kc kb ON kb.node = es.dst WHERE ka.community IS NOT NULL AND kb.community IS NOT NULL),
ends AS (SELECT ca AS c, ca = cb AS within, s FROM lab
         UNION ALL SELECT cb, false, s FROM lab WHERE ca <> cb)
SELECT c AS community, count(*) FILTER (WHERE within) AS within_edges, avg(s) FILTER (WHERE within) AS within_mean,
       count(*) FILTER (WHERE NOT within) AS across_edges, avg(s) FILTER (WHERE NOT within) AS across_mean
FROM ends GROUP BY c"""

THRESHOLDS = 18


def link_threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The agreement threshold that best separates linked training pairs, applied to the pairs to score."""
    scored = similarity.pair_agreement(node_pairs(spark, folder), published(spark, folder))
    train = scored.where((F.col("split") == "train") & F.col("linked").isNotNull() & F.col("agreement").isNotNull())
    hist = train.groupBy("agreement", "linked").agg(F.count(F.lit(1)).alias("n"))
    # The histogram has at most 17 x 2 rows and there are 18 thresholds.
    grid = F.broadcast(spark.range(THRESHOLDS).select(F.col("id").cast("int").alias("threshold")))
    correct = F.when((F.col("agreement") >= F.col("threshold")) == (F.col("linked") == 1), F.col("n")).otherwise(0)
    sweep = grid.crossJoin(F.broadcast(hist)).groupBy("threshold").agg(F.sum(correct).alias("correct"))
    with_all = grid.join(sweep, "threshold", "left").select("threshold", F.coalesce("correct", F.lit(0)).alias("correct"))
    best = with_all.orderBy(F.col("correct").desc(), F.col("threshold").asc()).limit(1).select("threshold")
    score = scored.where(F.col("split") == "score")
    predicted = F.when(F.col("agreement") >= F.col("threshold"), 1).otherwise(0).cast("int")
    return score.crossJoin(F.broadcast(best)).select("pair_id", F.col("threshold").cast("int"), predicted.alias("predicted"))


LINK_THRESHOLD_CALIBRATION_SQL = f"""WITH sk AS ({_PUB}),
sc AS (SELECT p.pair_id, lower(trim(p.split)) AS split, p.linked, {_agree_sql('a.sketch', 'b.sketch')} AS agreement
       FROM node_pairs p LEFT JOIN sk a ON p.node_a = a.node LEFT JOIN sk b ON p.node_b = b.node),
tr AS (SELECT * FROM sc WHERE split = 'train' AND linked IS NOT NULL AND agreement IS NOT NULL),
best AS (SELECT t.t AS threshold FROM range({THRESHOLDS}) t(t) LEFT JOIN tr ON true
         GROUP BY t.t ORDER BY count(*) FILTER (WHERE (tr.agreement >= t.t) = (tr.linked = 1)) DESC, t.t LIMIT 1)
SELECT pair_id, threshold::INTEGER AS threshold,
       (CASE WHEN agreement >= threshold THEN 1 ELSE 0 END)::INTEGER AS predicted
FROM sc, best WHERE split = 'score'"""


def auc_from_scores(scored: DataFrame, group: list[str], score: str = "agreement", label: str = "linked") -> DataFrame:
    """group..., pairs, auc: the chance a positive outranks a negative, ties counting one half.

    Scores are few distinct integers, so the rows reduce to a histogram per
    group first and the ranking runs over that histogram.
    """
    hist = scored.groupBy(*group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))
    below = Window.partitionBy(*group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return ranked.groupBy(*group).agg(
        (F.sum("pos") + F.sum("neg")).alias("pairs"),
        (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))) / (F.sum("pos") * F.sum("neg"))).alias("auc"),
    )


def link_auc_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of slot agreement for labelled pairs, per order (2 to 4) and propagation mode."""
    cells = graph_jobs.written_cells(spark, folder)
    pairs = node_pairs(spark, folder).where(F.col("linked").isNotNull())
    parts = None
    for mode in PROPAGATIONS:
        settings = EmbeddingSettings(order=4, dim=DIM, decay=0.2, hash_kind=MD5, seed=42, propagation=mode)
        for k, sk in embedding_rounds(cells, settings, cut_lineage=True):
            scored = similarity.pair_agreement(pairs, sk).where(F.col("agreement").isNotNull())
            part = scored.select(F.lit(k).cast("int").alias("order"), F.lit(mode).alias("propagation"),
                                 "agreement", "linked")
            parts = part if parts is None else parts.unionByName(part)
    return auc_from_scores(parts, ["order", "propagation"]).select("order", "propagation", "pairs", "auc")


def _auc_sql_part(order: int, mode: str) -> str:
    return f"""SELECT {order} AS "order", '{mode}' AS propagation, {_agree_sql('a.sketch', 'b.sketch')} AS agreement,
       p.linked FROM node_pairs p JOIN ({oracle.graph_embedding_sql(order, 16, 0.2, MD5, mode)}) a ON a.node = p.node_a
       JOIN ({oracle.graph_embedding_sql(order, 16, 0.2, MD5, mode)}) b ON b.node = p.node_b WHERE p.linked IS NOT NULL"""


LINK_AUC_BY_SETTING_SQL = "WITH sc AS (" + "\nUNION ALL\n".join(
    _auc_sql_part(k, m) for m in PROPAGATIONS for k in (2, 3, 4)) + """)
SELECT "order"::INTEGER AS "order", propagation, count(*) AS pairs,
  (SELECT avg(CASE WHEN x.agreement > y.agreement THEN 1.0 WHEN x.agreement = y.agreement THEN 0.5 ELSE 0.0 END)
   FROM sc x JOIN sc y ON x."order" = y."order" AND x.propagation = y.propagation
   WHERE x.linked = 1 AND y.linked = 0 AND x."order" = s."order" AND x.propagation = s.propagation) AS auc
FROM sc s GROUP BY "order", propagation"""


def labeled_embedding_export(spark: SparkSession, folder: str) -> DataFrame:
    """Published order-4, 32-slot embeddings with catalog name and kind; written for search."""
    sk = graph_jobs.embed(spark, folder, graph_jobs.PUBLISHED_ORDER4)
    cat = read_table(spark, folder, "node_catalog").select(
        F.col("node_id").alias("node"), F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name"),
        F.lower(F.trim("kind")).alias("kind"))
    export = sk.join(cat, "node", "left").select("node", "name", "kind", "sketch")
    return sinks.write_table(export, "labeled_embedding_export")


LABELED_EMBEDDING_EXPORT_SQL = rf"""WITH sk AS ({oracle.graph_embedding_sql(4, 32, 0.2, MD5, 'fractional')})
SELECT sk.node, regexp_replace(c.name, '^\s+|\s+$', '', 'g') AS name, lower(trim(c.kind)) AS kind, sk.sketch
FROM sk LEFT JOIN node_catalog c ON c.node_id = sk.node"""


def slot_agreement_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of weight-one links per slot agreement 0..16 of their two ends' sketches.

    The exact distribution behind similarity_quantiles, for choosing agreement
    thresholds; links with an unsketched end are left out.
    """
    s = similarity.edge_agreement(*links_and_sketches(spark, folder))
    return s.groupBy("agreement").agg(F.count(F.lit(1)).alias("links"))


SLOT_AGREEMENT_HISTOGRAM_SQL = f"""WITH {oracle.GRAPH_CTE}, {_EDGE_SIM_CTE}
SELECT round(s * 16)::INTEGER AS agreement, count(*) AS links FROM es GROUP BY 1"""
