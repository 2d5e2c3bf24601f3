"""Where jobs write intermediate and published tables: the shared folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share.

    Raises RuntimeError when the session has none: a folder of this machine
    would be out of the other executors' reach.
    """
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {_CONF} to a folder that the driver and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of a job under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "coldtrace", purpose, uuid.uuid4().hex)
