"""Writing result tables.

Every write goes to a fresh folder, so a write never removes data that an
earlier run or another job left behind; the returned DataFrame reads the
written files back, which also cuts the lineage of the plan that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopsketch import config


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh folder) and read it back."""
    spark = df.sparkSession
    target = path or config.fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
