"""Similarity jobs against DuckDB, and the approximate ones against their error bounds."""

from __future__ import annotations

import pytest

from hopsketch.operators import similarity
from hopsketch.plans import similarity_jobs as sj
from tests.compare import assert_same, rows_of_spark, rows_of_sql, steps
from tests.conftest import data_dir

CASES = [
    (sj.pair_sketch_similarity, sj.PAIR_SKETCH_SIMILARITY_SQL),
    (sj.pair_exact_jaccard, sj.PAIR_EXACT_JACCARD_SQL),
    (sj.sketch_jaccard_error, sj.SKETCH_JACCARD_ERROR_SQL),
    (sj.identical_sketch_groups, sj.IDENTICAL_SKETCH_GROUPS_SQL),
    (sj.similar_links, sj.SIMILAR_LINKS_SQL),
    (sj.hub_similar_nodes, sj.HUB_SIMILAR_NODES_SQL),
    (sj.kind_pair_similarity, sj.KIND_PAIR_SIMILARITY_SQL),
    (sj.community_cohesion, sj.COMMUNITY_COHESION_SQL),
    (sj.link_threshold_calibration, sj.LINK_THRESHOLD_CALIBRATION_SQL),
    (sj.link_auc_by_setting, sj.LINK_AUC_BY_SETTING_SQL),
    (sj.labeled_embedding_export, sj.LABELED_EMBEDDING_EXPORT_SQL),
    (sj.slot_agreement_histogram, sj.SLOT_AGREEMENT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder_name):
    folder = data_dir(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_similarity_quantiles_rank_error(spark):
    folder = data_dir("sf0.001")
    rows = sj.similarity_quantiles(spark, folder).collect()
    values = [r[0] for r in rows_of_sql(folder, f"""WITH {sj.oracle.GRAPH_CTE}, {sj._EDGE_SIM_CTE} SELECT s FROM es""")]
    total = len(values)
    assert len(rows) == 9 and all(r["pairs"] == total for r in rows)
    for r in rows:
        below = sum(1 for v in values if v < r["value"])
        at_most = sum(1 for v in values if v <= r["value"])
        target = r["q"] * total
        assert below - 0.01 * total <= target <= at_most + 0.01 * total


def test_weighted_jaccard_small_rows(spark):
    cells = spark.createDataFrame(
        [(1, 10, 1.0), (1, 11, 2.0), (2, 10, 3.0), (2, 12, 1.0), (3, 99, 1.0)], "node long, element long, weight double")
    pairs = spark.createDataFrame([(1, 1, 2), (2, 1, 1), (3, 1, 3), (4, 1, 7), (5, 2, 1)],
                                  "pair_id long, node_a long, node_b long")
    got = {r[0]: (r[1], r[2]) for r in similarity.weighted_jaccard(pairs, cells).collect()}
    assert got[1] == pytest.approx((1.0 / 6.0, 1)) and got[5] == got[1]
    assert got[2] == (1.0, 2)
    assert got[3] == (0.0, 0)
    assert got[4] == (None, None)


def test_weighted_jaccard_walks_a_hub_once_per_partner(spark):
    cells = spark.createDataFrame([(1, e, 1.0) for e in range(500)] + [(2, e, 1.0) for e in range(100, 500)],
                                  "node long, element long, weight double")
    pairs = spark.createDataFrame([(k, 1, 1 + k % 2) for k in range(400)], "pair_id long, node_a long, node_b long")
    found = similarity.weighted_jaccard(pairs, cells)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {k: (0.8, 400) if k % 2 else (1.0, 500) for k in range(400)}
    assert max(rows for _, rows in steps(found)) <= 900
