"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillworks-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """Temporary Parquet tables for a job's intermediate results. As a context manager, deletes them on exit.

    Unlike a checkpoint, a Parquet table supports column pruning and has accurate size statistics, so Spark
    can decide whether to broadcast it before it starts to shuffle the other side of a join.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a scan of the result."""
        path = files.join(self._folder, uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, jvm_path = files.hadoop_path(self._spark, self._folder)
        fs.delete(jvm_path, True)
