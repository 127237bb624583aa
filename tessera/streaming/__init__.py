"""Incremental versions of the scrub, word-count and post-feature jobs.

Each job reads a folder of Parquet files as a Structured Streaming source,
folds every micro-batch into stored tables with ``foreachBatch`` and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.
Every batch writes only under folders named by its batch id, overwriting
them, so a batch that is replayed after a failure replaces its own output
instead of adding to it.
"""
