"""tessera: market-tick, social-post, corpus and portfolio analytics on Spark.

Every job is a composition of DataFrame -> DataFrame operators built from
Spark SQL expressions, so Catalyst plans them and they scale with the cluster.

Subpackages
-----------
sources    readers and writers (numbered lines, post archives, price tables,
           row-index files, tick text)
functions  column expressions and regular expressions shared by operators
operators  the table transforms (scrub, moments, text features, regression,
           portfolio search, ...)
plans      end-to-end jobs that read input tables from a folder, run the
           operators and write their deliverables
streaming  incremental versions of the scrub, word-count and post-feature jobs
"""

__version__ = "0.1.0"
