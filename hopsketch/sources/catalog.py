"""The node catalog, cleaned into a node table.

Names keep their case and Unicode and only lose surrounding white space
(Unicode white space included); kinds are trimmed, lower-cased and kept only
when they are one of the known kinds; community labels are trimmed, and an
empty label means unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("page", "user", "item", "topic")
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_name(name: Column | str = "name") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    stripped = F.regexp_replace(name, _EDGE_SPACE, "")
    return F.when(stripped != "", stripped)


def clean_kind(kind: Column | str = "kind") -> Column:
    kind = F.col(kind) if isinstance(kind, str) else kind
    k = F.lower(F.trim(kind))
    return F.when(k.isin(*KINDS), k)


def community_label(community: Column | str = "community") -> Column:
    """The label trimmed; null or empty means unlabelled."""
    community = F.col(community) if isinstance(community, str) else community
    c = F.trim(community)
    return F.when(c != "", c)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """node_id, name, kind, community, created_at."""
    return catalog.select(
        "node_id", clean_name().alias("name"), clean_kind().alias("kind"),
        community_label().alias("community"), "created_at",
    )


def coverage(graph_nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """node, problem: graph nodes without a catalog row, and catalog nodes without edges."""
    cat = catalog.select(F.col("node_id").alias("node"), F.lit(True).alias("_cat")).distinct()
    g = graph_nodes.select("node", F.lit(True).alias("_graph"))
    joined = g.join(cat, "node", "full_outer")
    problem = F.when(F.col("_cat").isNull(), F.lit("no_catalog_row")).when(F.col("_graph").isNull(), F.lit("no_edges"))
    return joined.select("node", problem.alias("problem")).where(F.col("problem").isNotNull())
