"""hopsketch: graph node embeddings by recursive weighted min-hash sketching on Spark.

Every stage is a DataFrame-to-DataFrame function built from Spark's own
expressions, joins and aggregates, so Catalyst plans it and the work is
partitioned across the cluster.  The modules are:

``sources``    readers and cleaners for the raw inputs (edge log, change feed,
               matrix text files, node catalog, run requests) and the sinks.
``functions``  column expressions: the two hash families and slot agreement.
``operators``  the sketching, propagation and similarity operators.
``plans``      the named jobs, each a function of ``(spark, tables_folder)``.
``streaming``  Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["config"]
