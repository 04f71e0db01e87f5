"""Where jobs keep files they write: stream checkpoints, sink folders and snapshot tables.

Everything goes under the shared folder named by ``spark.checkpoint.dir``, which every
executor of a cluster can reach. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def base_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when it is missing."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="eventkeep-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``; nothing else writes there."""
    return f"{base_dir(spark)}/eventkeep/{job}/{uuid.uuid4().hex}"


def run_database(spark: SparkSession, job: str) -> str:
    """Create a new catalog database for one run of ``job``, stored under its run folder."""
    name = f"ek_{job}_{uuid.uuid4().hex[:12]}"
    location = run_dir(spark, job) + "/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
