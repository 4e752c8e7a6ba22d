"""Enrich property listings with regional climate statistics and risk labels, on Spark.

The package is a set of DataFrame-in, DataFrame-out building blocks:

* ``sources``   read and write the bronze JSON snapshots and the silver and gold Parquet layers;
* ``functions`` column expressions (price cleaning, postal areas, reply cleanup, the risk lexicon)
  and the small per-row helper that parses stored result pages;
* ``operators`` table-level steps (card extraction, climate flattening and statistics, joins,
  flagging, dashboard reports, data-quality reports);
* ``plans``     the layer builds (bronze to silver, silver to gold, full refreshes);
* ``streaming`` incremental versions of the builds on Structured Streaming;
* ``jobs``      runnable jobs of the form ``job(spark, tables_dir)`` over a folder of tables.

Paths, run times and model backends are always arguments; importing has no side effects.
"""

__version__ = "0.1.0"
