"""Intermediate results stored in the cluster's shared checkpoint directory.

Checkpointed data survives executor loss, so an iterative job resumes from its last checkpoint
instead of recomputing its full lineage.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and compute SQL aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = {f"figure{index}": sql for index, sql in enumerate(aggregates)}
    observed = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    checkpointed = materialize(observed)
    metrics = observation.get
    return checkpointed, [metrics[name] for name in metric_exprs]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed, (n_rows,) = materialize_with_metrics(df, "count(*)")
    return checkpointed, n_rows
