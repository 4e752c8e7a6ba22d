"""Where jobs keep the files they write: under the session's ``spark.checkpoint.dir``.

On a cluster that setting names a shared folder every executor can reach; jobs never fall back
to a machine-local folder there. Only a local-mode session without the setting gets a fresh
temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "listing_risk"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set only when unset in local mode.

    A setting that is a plain path is returned with the file system that Spark finds it on.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        # Spark checkpoints into a folder of its own in there, which it names by a full URI
        parent = (current or "").rpartition("/")[0]
        return parent if urlsplit(parent).path == root else root
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="listing-risk-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{job}/{uuid.uuid4().hex}"

