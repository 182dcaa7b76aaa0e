"""Shared scratch storage for checkpoints and intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from threading import Lock

from pyspark.sql import SparkSession

from branchbook.errors import CheckpointDirError
from branchbook.sources.files import make_folder

_scratch_root_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The session's own folder inside ``spark.checkpoint.dir``.

    Only a single-machine session that names no such folder gets a temporary one.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise CheckpointDirError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="branchbook-")
            )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named scratch directory and return its path."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path
