"""Fixed hash values, and the layouts that embeddings are handed out in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopsketch.functions.hashing import HASH_KINDS, SlotHash, lcg1024_numerator, md5_unit, score, unit_hash
from hopsketch.operators import propagate, sketch
from hopsketch.operators.embed import EmbeddingSettings, node_embedding
from hopsketch.plans import graph_jobs
from tests.compare import rows_of_spark
from tests.conftest import data_dir

NUMERATORS = {0: [999, 1000, 1001, 1002], 1: [819, 821, 823, 825], 5: [99, 105, 111, 117], 1029: [99, 105, 111, 117],
              1023: [155] * 4, 20282: [799, -422, -619, -816], 20283: [-405, -601, -797, -993]}


def test_linear_hash_repeats_and_overflows(spark):
    table = spark.createDataFrame([(e,) for e in NUMERATORS], "element long")
    rows = table.select("element", *[lcg1024_numerator("element", j).alias(f"t{j}") for j in range(4)]).collect()
    assert {r[0]: list(r[1:]) for r in rows} == NUMERATORS
    assert table.where("element = 5").select(md5_unit(F.lit(7), 3, 42)).first()[0] == 0.8203789222298618


def test_elements_with_an_overflowed_hash_lose(spark):
    cells = [(0, 5), (0, 1029), (1, 7), (1, 20283), (2, 20283), (2, 20284)]
    adjacency = spark.createDataFrame([(a, b, 1.0) for a, b in cells], "node long, element long, weight double")
    found = node_embedding(adjacency, EmbeddingSettings(order=2, dim=4, hash_kind="lcg1024", propagation="truncated"))
    assert rows_of_spark(found) == [(0, (5,) * 4), (1, (7,) * 4), (2, (20283,) * 4)]


@pytest.mark.parametrize("mode,first_of_node_2", [("truncated", 1), ("fractional", 0)])
def test_a_path_tells_the_propagation_modes_apart(spark, mode, first_of_node_2):
    cells = [(a, b, 1.0) for a in range(5) for b in range(5) if abs(a - b) < 2]
    adjacency = spark.createDataFrame(cells, "node long, element long, weight double")
    found = dict(rows_of_spark(node_embedding(adjacency, EmbeddingSettings(
        order=3, dim=32, hash_kind="lcg1024", propagation=mode))))
    assert found[0] == (0,) * 25 + (1,) * 7 and found[3] == (2,) * 32
    assert found[2] == (first_of_node_2,) * 25 + (1,) * 7


def test_wide_ordered_and_long_layouts(spark):
    folder = data_dir("sf0.001")
    sketches = dict(rows_of_spark(graph_jobs.node_embedding_classic(spark, folder)))
    wide = graph_jobs.embedding_table_job(spark, folder)
    assert wide.columns == ["Id", *[f"{j}S" for j in range(16)]]
    assert {r[0]: r[1:] for r in rows_of_spark(wide)} == {str(n): tuple(map(str, s)) for n, s in sketches.items()}
    ordered = [tuple(r) for r in graph_jobs.ordered_embeddings_job(spark, folder).collect()]
    ids = sorted(map(str, sketches))[:20]
    assert sorted(ordered) == [(k, i, *map(str, sketches[int(i)])) for k, i in enumerate(ids, 1)]
    published = rows_of_spark(graph_jobs.embed(spark, folder, graph_jobs.PUBLISHED))
    assert set(rows_of_spark(graph_jobs.embedding_long_view(spark, folder))) == {
        (node, slot, element) for node, sketch in published for slot, element in enumerate(sketch)}


def test_base_sketches_stand_beside_their_neighbours(spark):
    folder = data_dir("sf0.001")
    sketches = dict(rows_of_spark(graph_jobs.low_order_embedding_job(spark, folder)))
    lists = dict(rows_of_spark(graph_jobs.neighbor_lists(spark, folder)))
    joined = graph_jobs.sketch_neighbor_join(spark, folder).select("node", "sketch", "neighbors")
    assert set(rows_of_spark(joined)) == {(n, s, lists[n]) for n, s in sketches.items()}


@pytest.mark.parametrize("kind", HASH_KINDS)
def test_many_elements_are_hashed_as_single_ones(spark, kind):
    elements = [0, 5, 1029, 20283, -3, 123456789012, 2**63 - 1, -2**63]
    table = spark.createDataFrame([(e,) for e in elements], "element long")
    one_by_one = table.select(*[score(unit_hash(kind, "element", j, 7), F.lit(1.0)) for j in range(12)]).collect()
    at_once = np.array(list(SlotHash(kind, 7).energies(np.array(elements), 12))).T
    np.testing.assert_allclose(at_once, np.array(one_by_one), rtol=1e-13)


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_a_sketch_is_the_same_wherever_its_cells_are_parted(monkeypatch, size):
    keys = pa.array([{"graph": g, "node": n} for g, n in [(1, 1)] * 5 + [(1, 2)] * 2 + [(2, 2)] * 4 + [(2, None)] * 3])
    elements, weights = np.arange(14) * 7 % 11, 1.0 + np.arange(14) % 3
    cells = pa.record_batch([keys, pa.array(elements), pa.array(weights)], ["_key", "element", "weight"])
    monkeypatch.setattr(sketch, "STRETCH", size)
    parts = sketch._sketches((cells.slice(k, size) for k in range(0, 14, size)), dim=6, slot_hash=SlotHash("lcg1024"))
    found = [row for part in parts for row in part.to_pylist()]
    energies = list(SlotHash("lcg1024").energies(elements, 6))
    expected = []
    for first, end in ((0, 5), (5, 7), (7, 11), (11, 14)):
        lowest = [min((e[k] / weights[k], elements[k]) for k in range(first, end))[1] for e in energies]
        expected.append({"_key": keys[first].as_py(), "sketch": lowest})
    assert found == expected


def test_cells_are_shuffled_as_they_are(spark, tmp_path):
    """Not as one row of minima each, many times the size of a cell."""
    adjacency = spark.range(1000).selectExpr("id % 10 node", "id element", "1D weight")
    adjacency.write.parquet(f"{tmp_path}/cells")
    plan = node_embedding(spark.read.parquet(f"{tmp_path}/cells"), EmbeddingSettings(order=2))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("Exchange hashpartitioning(") == 1 and "min(" not in text


def test_messages_of_a_large_graph_get_more_partitions(spark, monkeypatch):
    edges = spark.range(100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    cells = edges.select(F.col("src").alias("node"), F.col("dst").alias("element"), F.lit(1.0).alias("weight"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = EmbeddingSettings(order=3, dim=16)
    few = rows_of_spark(node_embedding(cells, settings))
    assert propagate.message_partitions(edges, 16, "fractional") == usual
    monkeypatch.setattr(propagate, "UNFOLDED_CELLS", 100)
    assert propagate.message_partitions(edges, 16, "fractional") == 17 > usual
    base = node_embedding(cells, settings.at_order(2))
    assert propagate.k_order_adjacency(cells, base, edges, 16, 0.2, "fractional").rdd.getNumPartitions() == 17
    assert rows_of_spark(node_embedding(cells, settings)) == few
