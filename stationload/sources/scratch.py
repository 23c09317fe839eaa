"""Shared scratch directory for checkpoints and intermediate tables."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, ready for `checkpoint()`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stationload-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint subdirectory that Spark created for this application."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared scratch directory."""
    return f"{ensure_checkpoint_dir(spark)}/stationload/{prefix}-{uuid.uuid4().hex}"
