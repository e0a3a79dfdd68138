"""Where jobs put what they write: the cluster's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, object store) that
every executor can reach; outputs, checkpoints and stream state go under it. Only when
the session runs in local mode and no folder is configured does this module create a
private scratch folder, so that tests and one-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="quotebill-")
            spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
        base = _LOCAL_FALLBACK[key]
    return base


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs under the shared root, e.g. ``shared_dir(spark, "monthly_close")``.

    The folder names the package version: stream checkpoints and batch folders written
    by one version are never resumed by another whose layout may differ.
    """
    from .. import __version__

    return os.path.join(shared_root(spark), f"quotebill-{__version__}", *parts)


def dir_for_input(spark: SparkSession, job: str, root: str) -> str:
    """A folder for what a job keeps about the tables in ``root``: a checkpoint matches its source, and
    what was written for one folder of tables is never taken for another's."""
    path = root if "://" in root else os.path.abspath(root)
    path = path.rstrip("/")
    return shared_dir(spark, job, f"{os.path.basename(path) or 'data'}-{hashlib.sha1(path.encode()).hexdigest()[:10]}")
