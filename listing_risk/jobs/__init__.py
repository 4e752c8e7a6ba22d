"""Runnable jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``listing_snapshots``, ``climate_snapshots``, ``weather_stations``,
``result_pages``, ``model_calls`` and ``gold_listings`` as ``<name>.parquet``. Jobs that write
files put them in a fresh folder under the session's ``spark.checkpoint.dir``.

Some jobs carry a reference query in DuckDB SQL (constants ending in ``_SQL``) over the same
tables registered as views under their names; the tests compare both results.
"""
