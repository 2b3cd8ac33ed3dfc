"""Checkpoints and temporary storage for intermediate results that must survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starload.filesystem import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local sessions fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starload-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into a reliable checkpoint, so that every later use sees the same rows."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the estimate would grow
    # to millions of digits and stall the planner, so rebuild the DataFrame without it once it exceeds the int64 range.
    plan = checkpointed._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 1 << 63:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregate metrics in the same pass."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an attached ``Observation`` that collects ``metrics`` during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Store ``rows`` as a temporary Parquet table for the duration of a ``with`` block.

    Use this for large results that several steps read: unlike a checkpoint, Parquet
    supports column pruning.
    """
    spark = rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child() as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
