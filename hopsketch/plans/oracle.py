"""DuckDB SQL that states what the sketch jobs return, used as their test oracle.

The fragments below build common table expressions over the same input tables
(registered as views under their table names).  Each job module composes them
into one top-level constant per job.
"""

from __future__ import annotations

# The current graph: valid rows, latest observation per pair, weight 0 dropped.
GRAPH_CTE = """graph AS (
  SELECT src, dst, weight, observed_at FROM (
    SELECT src, dst, weight, observed_at, row_number() OVER (
      PARTITION BY src, dst ORDER BY observed_at DESC, ingested_at DESC, weight DESC) AS rn
    FROM edges
    WHERE dst IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0
  ) WHERE rn = 1 AND weight <> 0
)"""

CELLS_CTE = "c2 AS (SELECT src AS node, dst AS element, weight FROM graph)"
PEDGES_CTE = "pedges AS (SELECT src, dst FROM graph WHERE weight = 1 AND src <> dst)"


def lcg_t(element: str, slot: str) -> str:
    """The linear hash numerator in DuckDB arithmetic."""
    return (f"coalesce(nullif(((((103244 + {slot}) * ({element} % 4294967296) + 53485543 + {slot} "
            f"+ 2147483648) % 4294967296) - 2147483648) % 1024, 0), 1)")


def md5_h(element: str, slot: str, seed: int) -> str:
    return (f"((('0x' || substr(md5('{seed}:' || {slot} || ':' || {element}), 1, 13))::BIGINT)::DOUBLE + 0.5)"
            f" / 4503599627370496.0")


def hash_ctes(hash_kind: str, dim: int, seed: int = 42, source: str = "c2", name: str = "hashes") -> str:
    """Per (element, slot) hash values h of every element of ``source``."""
    if hash_kind == "lcg1024":
        h = f"{lcg_t('element', 'slot')}::DOUBLE / 1024.0"
    else:
        h = md5_h("element", "slot", seed)
    return (f"{name} AS (SELECT element, slot, {h} AS h FROM (SELECT DISTINCT element FROM {source}) e, "
            f"range({dim}) r(slot))")


def sketch_cte(k: int, dim: int, hashes: str = "hashes") -> str:
    """s{k}(node, slot, element) from cells c{k}(node, element, weight)."""
    return f"""s{k} AS (
  SELECT node, slot, element FROM (
    SELECT c.node, x.slot, c.element,
           CASE WHEN x.h > 0 THEN -ln(x.h) / c.weight ELSE 'inf'::DOUBLE END AS score
    FROM c{k} c JOIN {hashes} x ON c.element = x.element
    WHERE c.weight <> 0
  ) QUALIFY row_number() OVER (PARTITION BY node, slot ORDER BY score, element) = 1
)"""


def round_ctes(k: int, dim: int, decay: float, propagation: str) -> str:
    """c{k} from c2 and s{k-1}: the order-k vectors."""
    units = "count(*)" if propagation == "fractional" else f"count(*) // {dim}"
    mass = (f"{float(decay)!r}::DOUBLE * units / {float(dim)!r}" if propagation == "fractional"
            else f"{float(decay)!r}::DOUBLE * units")
    return f"""h{k} AS (SELECT node, element, {units} AS units FROM s{k - 1} GROUP BY node, element),
m{k} AS (
  SELECT e.dst AS node, h.element, sum(h.units) AS units
  FROM h{k} h JOIN pedges e ON h.node = e.src WHERE h.units > 0 GROUP BY 1, 2
),
c{k} AS (
  SELECT node, element, base + {mass} AS weight FROM (
    SELECT node, element, sum(base) AS base, sum(units) AS units FROM (
      SELECT node, element, weight AS base, 0::BIGINT AS units FROM c2
      UNION ALL SELECT node, element, 0.0::DOUBLE, units FROM m{k}
    ) GROUP BY node, element
  ) WHERE base + {mass} <> 0
)"""


def embedding_ctes(order: int, dim: int, decay: float, hash_kind: str, propagation: str, seed: int = 42) -> str:
    """All CTEs up to s{order}, after ``graph``/``c2``/``pedges`` are defined."""
    parts = [hash_ctes(hash_kind, dim, seed), sketch_cte(2, dim)]
    for k in range(3, max(order, 2) + 1):
        parts.append(round_ctes(k, dim, decay, propagation))
        parts.append(sketch_cte(k, dim))
    return ",\n".join(parts)


def graph_embedding_sql(order: int, dim: int, decay: float, hash_kind: str, propagation: str,
                        seed: int = 42) -> str:
    """node, sketch of the current graph at the given settings."""
    k = max(order, 2)
    return (f"WITH {GRAPH_CTE},\n{CELLS_CTE},\n{PEDGES_CTE},\n"
            f"{embedding_ctes(order, dim, decay, hash_kind, propagation, seed)}\n"
            f"SELECT node, list(element ORDER BY slot) AS sketch FROM s{k} GROUP BY node")
