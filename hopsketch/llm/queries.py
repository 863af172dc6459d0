"""Named corpus jobs over a folder of tables; each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hopsketch.llm import (alignment, binary_packing, duck_bpe, hamming_join, hyperdim, kneser_ney, line_dedup, line_rules,
                           passages, quotient_filter, spelling, token_files, toxicity)
from hopsketch.llm.tokens import tokenizer_file
from hopsketch.sources.tables import read_table


def perplexity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document by a model of those labelled as good, and whether it is kept."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return kneser_ney.judge_by_perplexity(read_table(spark, folder, "documents"), good)


def line_quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether enough of it is left after line cleaning."""
    return line_rules.clean_lines(read_table(spark, folder, "documents")).withColumn(
        "clean_chars", F.length("clean_text")).drop("clean_text")


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to range-coded files and read back, with a checksum per document."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = duck_bpe.decode_documents(duck_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by prototypes learnt from all but the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = hyperdim.identify_languages(docs, *hyperdim.language_prototypes(docs.where(hyperdim.learns())))
    return found.select("doc_id", (~hyperdim.learns()).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into power-of-two sequences of at most 1024 ids, with a checksum per piece."""
    packed = binary_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document, and whether it is the one to keep."""
    return hamming_join.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model of the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (~toxicity.learns()).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one to keep."""
    return quotient_filter.exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that repeats one of an earlier document."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def spelling_variants_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its usual spelling, after one letter in about 97 words was dropped."""
    words = spelling.count_words(read_table(spark, folder, "documents"), rewrite=spelling.drop_letters(97))
    return spelling.spelling_variants(words)


def common_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because ten documents have them, and a digest of the rest."""
    return line_dedup.drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


COMMON_LINES_SQL = f"""WITH lines AS (
  SELECT doc_id, place, line, translate(trim(line, {" || ".join(f"chr({c})" for c in (32, *range(9, 14)))}),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(l) AS line, unnest(range(len(l))) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents))),
common AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE c.key IS NULL), '')) AS kept_sha256
FROM lines l LEFT JOIN common c USING (key) GROUP BY doc_id"""


def aligned_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two tokenizers align in every document, with a digest of its groups."""
    aligned = alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                         tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
