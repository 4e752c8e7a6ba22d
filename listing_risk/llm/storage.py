"""Cutting lineage: intermediate rows are kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listing_risk.session import checkpoint_root, new_work_dir


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder.

    Later steps read the stored rows, so a lost executor costs a read and not a recomputation.
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` lets Spark delete them when unused.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """As :func:`kept`, but as a Parquet table, which takes far less room for millions of short rows.

    The table stays in a new folder under the shared one until its owner clears that.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
