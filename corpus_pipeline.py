"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_folder), works on all rows that the
stage before it kept, and returns a DataFrame with the columns of ``docs``;
the last one returns packed sequences.  Results are written to the shared
folder between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hopsketch.llm import binary_packing, hamming_join, passages, quotient_filter, toxicity
from hopsketch.llm.tokens import tokenizer_file
from hopsketch.sources.sinks import write_table
from hopsketch.sources.tables import read_table


def _without(docs: DataFrame, decided: DataFrame, name: str) -> DataFrame:
    """``docs`` less the ids of ``decided``; rows without an id stay."""
    return docs.join(write_table(decided.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables, "labels"))
    scores = toxicity.toxicity_scores(docs, model)
    return _without(docs, scores.where(scores["score"] >= toxicity.TOXIC), "toxic_ids")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, quotient_filter.exact_duplicates(docs).where("not kept"), "copied_ids")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, hamming_join.near_duplicates(docs).where("not kept"), "near_copied_ids")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages out of a text that an earlier document has; documents stay, even if nothing is left."""
    found = write_table(passages.repeated_passages(docs), "passages")
    cut = passages.without_passages(docs, found)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts' token ids into power-of-two sequences."""
    return binary_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
