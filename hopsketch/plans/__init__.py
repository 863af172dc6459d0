"""Named jobs.  Each is a function of ``(spark, tables_folder)`` returning a DataFrame.

The folder holds one Parquet dataset per input table (``edges.parquet``,
``matrix_lines.parquet``, ...).  Jobs that persist a result write it under the
session's output folder (see :mod:`hopsketch.config`) and return the written table.
"""
