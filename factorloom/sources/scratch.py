"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="factorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint so that consumers do not recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
