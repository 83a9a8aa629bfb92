"""Where jobs write their output logs, tables and checkpoints.

On a cluster the shared folder is the one named by `spark.checkpoint.dir`
(also used for `DataFrame.checkpoint`).  When a local session has no such
setting, a fresh folder under the system temporary directory is created once
for the session; a cluster session without the setting is an error, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_folders: dict[str, str] = {}  # by application, for local sessions without the setting


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for outputs and checkpoints."""
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    application = spark.sparkContext.applicationId
    if application not in _local_folders:
        _local_folders[application] = tempfile.mkdtemp(prefix="tidelog-")
        spark.sparkContext.setCheckpointDir(_local_folders[application])
    return _local_folders[application]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` inside the shared folder."""
    return f"{shared_folder(spark)}/runs/{job}/{uuid.uuid4().hex}"
