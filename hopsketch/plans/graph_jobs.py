"""Jobs over the current edge graph: cleaning, neighbourhoods and embeddings.

G is the current graph of :func:`hopsketch.sources.edge_log.current_graph`,
read as matrix cells ``M[src][dst] = weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hopsketch.functions.hashing import LCG1024, MD5, SlotHash
from hopsketch.operators import layout
from hopsketch.operators.embed import EmbeddingSettings, default_edges, low_order_embedding, node_embedding
from hopsketch.operators.propagate import (
    FRACTIONAL, TRUNCATED, decayed_distribution, k_order_adjacency, neighbor_messages, sketch_histogram,
)
from hopsketch.operators.sketch import sampling_scores as cell_scores, sketch_long, weighted_sketch
from hopsketch.plans import oracle
from hopsketch.sources import edge_log, sinks
from hopsketch.sources.tables import read_table

# Classic settings: order 3, 16 slots, the linear hash, integer-division (truncated) propagation.
CLASSIC = EmbeddingSettings(order=3, dim=16, decay=0.2, hash_kind=LCG1024, propagation=TRUNCATED)
# Settings of the published recursion: order 3, 16 slots, md5 with seed 42, fractional propagation.
PUBLISHED = EmbeddingSettings(order=3, dim=16, decay=0.2, hash_kind=MD5, seed=42, propagation=FRACTIONAL)
BASE_LCG = CLASSIC.at_order(2)
BASE_MD5 = PUBLISHED.at_order(2)


def graph(spark: SparkSession, folder: str) -> DataFrame:
    """G, lazily: src, dst, weight, observed_at."""
    return edge_log.current_graph(read_table(spark, folder, "edges"))


def cells(spark: SparkSession, folder: str) -> DataFrame:
    """G as matrix cells: node, element, weight."""
    return edge_log.adjacency(graph(spark, folder))


def current_edge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw edge log into the current graph; write it and its quarantine.

    Invalid rows (null dst; null, NaN or negative weight) go to the quarantine
    table with a reason.  The rest reduce to one row per (src, dst): the latest
    observation wins, a kept weight of 0 drops the pair.
    """
    edges = read_table(spark, folder, "edges")
    sinks.write_table(edge_log.quarantined_edges(edges), "edge_quarantine")
    return sinks.write_table(edge_log.current_graph(edges), "current_edge_graph")


CURRENT_EDGE_GRAPH_SQL = f"WITH {oracle.GRAPH_CTE} SELECT * FROM graph"


def neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per source node of G, its weight-one destinations, ascending (self included)."""
    return edge_log.neighbor_lists(graph(spark, folder))


NEIGHBOR_LISTS_SQL = f"""WITH {oracle.GRAPH_CTE}
SELECT src AS node, coalesce(list(DISTINCT dst ORDER BY dst) FILTER (WHERE weight = 1), []) AS neighbors
FROM graph GROUP BY src"""


def propagation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edges sketches travel along: weight exactly one, not a self-loop."""
    return edge_log.propagation_edges(graph(spark, folder))


PROPAGATION_EDGES_SQL = f"WITH {oracle.GRAPH_CTE} SELECT src, dst FROM graph WHERE weight = 1 AND src <> dst"


def sampling_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of G in every one of 16 slots with its linear hash and score."""
    return cell_scores(cells(spark, folder), 16, SlotHash(LCG1024))


SAMPLING_SCORES_SQL = f"""WITH {oracle.GRAPH_CTE}
SELECT node, slot::INTEGER AS slot, element, t::DOUBLE / 1024.0 AS h,
       CASE WHEN t > 0 THEN -ln(t::DOUBLE / 1024.0) / weight ELSE 'inf'::DOUBLE END AS score
FROM (SELECT src AS node, dst AS element, weight, slot, {oracle.lcg_t('dst', 'slot')} AS t
      FROM graph, range(16) r(slot))"""


def low_order_embedding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base-case sketch of every node's own row of G, with the linear hash, 16 slots."""
    return low_order_embedding(cells(spark, folder), BASE_LCG)


LOW_ORDER_EMBEDDING_SQL = oracle.graph_embedding_sql(2, 16, 0.2, LCG1024, TRUNCATED)


def in_link_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted min-hash of each node's incoming links, keyed by the receiving node."""
    g = graph(spark, folder)
    incoming = g.select(F.col("dst").alias("node"), F.col("src").alias("element"), "weight")
    return weighted_sketch(incoming, 16, SlotHash(MD5, 42))


IN_LINK_SKETCH_SQL = f"""WITH {oracle.GRAPH_CTE},
c2 AS (SELECT dst AS node, src AS element, weight FROM graph),
{oracle.hash_ctes(MD5, 16)},
{oracle.sketch_cte(2, 16)}
SELECT node, list(element ORDER BY slot) AS sketch FROM s2 GROUP BY node"""


def written_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of G, written once for jobs that read them several times."""
    return sinks.write_table(cells(spark, folder), "graph_cells")


def embed(spark: SparkSession, folder: str, settings: EmbeddingSettings) -> DataFrame:
    """Sketches of G at ``settings``.

    From order 3 on, G's cells feed the base sketch, every round's vectors and
    the propagation edges; they are written once, so the edge log is cleaned
    once rather than once per use.
    """
    adj = written_cells(spark, folder) if settings.order >= 3 else cells(spark, folder)
    return node_embedding(adj, settings)


def edge_graph_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every node of G by the published recursion at order 3 and write the sketches."""
    return sinks.write_table(embed(spark, folder, PUBLISHED), "edge_graph_embedding")


EDGE_GRAPH_EMBEDDING_SQL = oracle.graph_embedding_sql(3, 16, 0.2, MD5, FRACTIONAL)


def node_embedding_classic(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches at the classic settings: order 3, linear hash, truncated propagation."""
    return embed(spark, folder, CLASSIC)


NODE_EMBEDDING_CLASSIC_SQL = oracle.graph_embedding_sql(3, 16, 0.2, LCG1024, TRUNCATED)

PUBLISHED_ORDER4 = EmbeddingSettings(order=4, dim=32, decay=0.2, hash_kind=MD5, seed=42, propagation=FRACTIONAL)


def node_embedding_published(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches by the published equation at order 4 and length 32."""
    return embed(spark, folder, PUBLISHED_ORDER4)


NODE_EMBEDDING_PUBLISHED_SQL = oracle.graph_embedding_sql(4, 32, 0.2, MD5, FRACTIONAL)


def sketch_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each element occurs in each node's base sketch (linear hash)."""
    return sketch_histogram(low_order_embedding_job(spark, folder))


_BASE_LCG_CTES = f"""WITH {oracle.GRAPH_CTE},
{oracle.CELLS_CTE},
{oracle.PEDGES_CTE},
{oracle.embedding_ctes(2, 16, 0.2, LCG1024, TRUNCATED)}"""
_BASE_MD5_CTES = f"""WITH {oracle.GRAPH_CTE},
{oracle.CELLS_CTE},
{oracle.PEDGES_CTE},
{oracle.embedding_ctes(2, 16, 0.2, MD5, FRACTIONAL)}"""

SKETCH_HISTOGRAM_SQL = _BASE_LCG_CTES + "\nSELECT node, element, count(*) AS cnt FROM s2 GROUP BY node, element"


def decayed_distribution_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """What each node sends under integer division: units = cnt div 16, mass = 0.2 * units."""
    return decayed_distribution(sketch_histogram_job(spark, folder), 16, 0.2, TRUNCATED)


DECAYED_DISTRIBUTION_TRUNCATED_SQL = _BASE_LCG_CTES + """
SELECT node, element, units, 0.2::DOUBLE * units AS mass FROM (
  SELECT node, element, count(*) // 16 AS units FROM s2 GROUP BY node, element) WHERE units > 0"""


def md5_base(spark: SparkSession, folder: str) -> DataFrame:
    return low_order_embedding(cells(spark, folder), BASE_MD5)


def decayed_distribution_fractional(spark: SparkSession, folder: str) -> DataFrame:
    """What each node sends under the published equation: mass = 0.2 * cnt / 16."""
    return decayed_distribution(sketch_histogram(md5_base(spark, folder)), 16, 0.2, FRACTIONAL)


DECAYED_DISTRIBUTION_FRACTIONAL_SQL = _BASE_MD5_CTES + """
SELECT node, element, count(*) AS units, 0.2::DOUBLE * count(*) / 16.0 AS mass FROM s2 GROUP BY node, element"""


def sketch_neighbor_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's base sketch beside its list of weight-one neighbours."""
    g = graph(spark, folder)
    sketches = low_order_embedding(edge_log.adjacency(g), BASE_LCG)
    return sketches.join(edge_log.neighbor_lists(g), "node", "inner")


def neighbor_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The md5 base distribution fanned out along every propagation edge."""
    adj = written_cells(spark, folder)
    dist = decayed_distribution(sketch_histogram(low_order_embedding(adj, BASE_MD5)), 16, 0.2, FRACTIONAL)
    return neighbor_messages(dist, default_edges(adj))


NEIGHBOR_MESSAGES_SQL = _BASE_MD5_CTES + """
SELECT e.src, e.dst AS node, h.element, h.units
FROM (SELECT node, element, count(*) AS units FROM s2 GROUP BY node, element) h
JOIN pedges e ON h.node = e.src"""


def _order3_vectors(spark: SparkSession, folder: str, settings: EmbeddingSettings) -> DataFrame:
    adj = written_cells(spark, folder)
    base = low_order_embedding(adj, settings.at_order(2))
    return k_order_adjacency(adj, base, default_edges(adj), settings.dim, settings.decay, settings.propagation)


def k_order_adjacency_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Order-3 vectors of G under truncated propagation (linear hash base sketches)."""
    return _order3_vectors(spark, folder, CLASSIC)


def k_order_adjacency_fractional(spark: SparkSession, folder: str) -> DataFrame:
    """Order-3 vectors of G under fractional propagation (md5 base sketches)."""
    return _order3_vectors(spark, folder, PUBLISHED)


K_ORDER_ADJACENCY_TRUNCATED_SQL = (f"WITH {oracle.GRAPH_CTE},\n{oracle.CELLS_CTE},\n{oracle.PEDGES_CTE},\n"
                                   f"{oracle.hash_ctes(LCG1024, 16)},\n{oracle.sketch_cte(2, 16)},\n"
                                   f"{oracle.round_ctes(3, 16, 0.2, TRUNCATED)}\nSELECT * FROM c3")
K_ORDER_ADJACENCY_FRACTIONAL_SQL = (f"WITH {oracle.GRAPH_CTE},\n{oracle.CELLS_CTE},\n{oracle.PEDGES_CTE},\n"
                                    f"{oracle.hash_ctes(MD5, 16)},\n{oracle.sketch_cte(2, 16)},\n"
                                    f"{oracle.round_ctes(3, 16, 0.2, FRACTIONAL)}\nSELECT * FROM c3")


def embedding_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classic-setting embeddings in the wide text layout: Id, then '0S' .. '15S'."""
    return layout.embedding_table(node_embedding_classic(spark, folder), 16)


def ordered_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty wide rows ordered by Id as text, numbered by pos."""
    return layout.ordered_embeddings(embedding_table_job(spark, folder), 20)


def embedding_long_view(spark: SparkSession, folder: str) -> DataFrame:
    """Published order-3 embeddings as one row per node and slot."""
    return sketch_long(embed(spark, folder, PUBLISHED))


def degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per node of G: out/in degree without self-loops, self-loop flag, out weight, unit out-edges."""
    g = graph(spark, folder)
    off = F.col("src") != F.col("dst")
    out = g.groupBy(F.col("src").alias("node")).agg(
        F.count(F.when(off, 1)).alias("out_degree"),
        F.max(F.when(~off, True)).alias("_self"),
        F.sum(F.when(off, F.col("weight"))).alias("out_weight"),
        F.count(F.when(off & (F.col("weight") == 1.0), 1)).alias("unit_out"),
    )
    inn = g.groupBy(F.col("dst").alias("node")).agg(F.count(F.when(off, 1)).alias("in_degree"))
    joined = out.join(inn, "node", "full_outer")
    return joined.select(
        "node",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("_self", F.lit(False)).alias("self_loop"),
        F.coalesce("out_weight", F.lit(0.0)).alias("out_weight"),
        F.coalesce("unit_out", F.lit(0)).cast("bigint").alias("unit_out"),
    )


DEGREE_PROFILE_SQL = f"""WITH {oracle.GRAPH_CTE},
o AS (SELECT src AS node, count(*) FILTER (WHERE src <> dst) AS out_degree, bool_or(src = dst) AS self_loop,
      coalesce(sum(weight) FILTER (WHERE src <> dst), 0.0) AS out_weight,
      count(*) FILTER (WHERE src <> dst AND weight = 1) AS unit_out FROM graph GROUP BY src),
i AS (SELECT dst AS node, count(*) FILTER (WHERE src <> dst) AS in_degree FROM graph GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree,
       coalesce(self_loop, false) AS self_loop, coalesce(out_weight, 0.0) AS out_weight,
       coalesce(unit_out, 0) AS unit_out
FROM o FULL OUTER JOIN i ON o.node = i.node"""
