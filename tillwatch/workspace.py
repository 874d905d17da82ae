"""Storage for intermediate results that tolerates executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    All paths for one application have the same parent. Lazily evaluated DataFrames may still read
    from them, so cleanup is left to the shared directory's retention policy.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_folder(spark)}/tillwatch-{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new work directory and delete it on exit; no lazy DataFrame may read it afterward."""
    temp_dir = new_work_path(spark, "temporary")
    file_system, path = files.get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark actual size statistics for choosing join strategies.
    """
    spark = frame.sparkSession
    path = new_work_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` while several outputs are written from it; lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillwatch-")
