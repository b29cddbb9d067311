"""Where jobs keep their tables and checkpoints.

Jobs write under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. A local
session that names none gets one under its SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When unset, a local session gets one under the warehouse; on a cluster that
    folder might be a machine's own, so ``ValueError`` is raised.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one folder per application below the named one.
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    base = warehouse + "/_paylens_checkpoints"
    sc.setCheckpointDir(base)
    return base


def job_folder(spark: SparkSession, job: str, *identity: object) -> str:
    """A stable folder for one job over one data set, under the checkpoint folder."""
    digest = hashlib.sha1("|".join(str(part) for part in identity).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/paylens/{job}/{digest}"
