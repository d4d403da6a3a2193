"""Store intermediate results on shared storage that all executors can access and that survives executor loss."""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_scratch_dir(spark: SparkSession) -> str:
    local_dirs = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    return local_dirs.partition(",")[0]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without the setting. It gets a new folder where Spark keeps its own scratch files.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        checkpoint_dir = (
            f"file://{os.path.abspath(_get_scratch_dir(spark))}/speedmend-{uuid4().hex}"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that repeated reads do not recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
