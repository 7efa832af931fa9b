"""Where jobs put their output and state.

Jobs that write results, quarantine folders, stored tables or streaming
checkpoints place them under the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster is a shared file system every executor can reach. Each call gets a
fresh, uniquely named sub-folder, so nothing is overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``.
    Only a local-mode session without the setting gets a fresh folder of
    its own under the system temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-"))
        root = sc.getCheckpointDir()
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet under the work root, for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
