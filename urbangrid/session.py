"""Session construction and the shared working folder.

Jobs that persist intermediate tables (a saved model, the sprawl table, report
files) write them below one working folder. On a cluster that folder must be
shared storage, so it is taken from ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Part of every stored output's folder name; a change of stored layout or
# semantics moves outputs to new folders instead of reusing stale ones.
STORE_VERSION = "3"


def build_session(master: str | None = None, app_name: str = "urbangrid",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    Adaptive query execution re-plans joins at run time (broadcasting a side
    only once its measured size is under the threshold, splitting skewed
    partitions of sort-merge joins) and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Operators checkpoint the inputs of multi-pass work; let Spark remove
        # those files once the checkpointed data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a local one where none is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="urbangrid-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Folder for the outputs of jobs that read ``source_root``.

    Outputs of different inputs never collide: the folder name carries a digest
    of the input location.
    """
    digest = hashlib.sha1(f"{STORE_VERSION}:{source_root.rstrip('/')}".encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "urbangrid", digest, *parts])
