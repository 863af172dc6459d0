"""Reading the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def input_tag(folder: str) -> str:
    """A short stable name for an input folder, under which a job keeps the tables it maintains for it."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
