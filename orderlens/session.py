"""Where jobs keep intermediate and published data.

Jobs cut lineage and persist state under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it (tests, notebooks) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private folders chosen for local sessions without the setting, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    SparkContext); on a local master without either a new private folder is
    made, because there every task sees the same disk. On a cluster the
    setting is required.
    """
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="orderlens-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; jobs need a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring the session's setting."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/orderlens/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
