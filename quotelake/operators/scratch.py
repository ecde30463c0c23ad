"""Checkpoints and scratch tables that let intermediate results survive executor loss."""

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import ConfigurationError
from quotelake.operators.writing import writer

LOCAL_FOLDER_VARIABLE = "QUOTELAKE_SCRATCH_DIR"


def _application_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting. It uses the folder that ``QUOTELAKE_SCRATCH_DIR`` names,
    or else one in its warehouse folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = checkpoint_dir or os.environ.get(LOCAL_FOLDER_VARIABLE)
        sc.setCheckpointDir(
            checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to avoid recomputation."""
    _application_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage and read them back.

    The write costs more than :func:`checkpoint`, but downstream plans get accurate size statistics and column pruning.
    """
    path = scratch_path(rows.sparkSession, prefix)
    writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
