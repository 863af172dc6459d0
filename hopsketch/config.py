"""Session-level settings the jobs rely on.

Jobs never pick machine-local folders on their own.  Tables they write and
lineage cuts go under the folder the session names in ``spark.checkpoint.dir``
(or the SparkContext's checkpoint folder), which on a cluster is shared storage.
A caller may point written tables elsewhere with ``hopsketch.output.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "hopsketch.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts; raises if the session names none."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running this job"
        )
    return folder


def output_dir(spark: SparkSession) -> str:
    """Base folder of written tables: hopsketch.output.dir, else under the checkpoint folder."""
    folder = spark.conf.get(OUTPUT_DIR_KEY, None)
    if folder:
        return folder.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/hopsketch-tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one write of table ``name``."""
    return f"{output_dir(spark)}/{name}/{uuid.uuid4().hex}"
