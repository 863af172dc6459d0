"""Structured Streaming jobs: the edge log and the change feed read as streams.

Every job reads with ``readStream``, writes each micro-batch with
``foreachBatch`` and keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off.  Each batch's writes are idempotent (the batch
id names what it writes, and merges take maxima), so a batch that Spark
re-runs after a failure leaves the same tables as a batch that ran once.
"""
