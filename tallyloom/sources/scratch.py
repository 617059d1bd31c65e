"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import StoragePath


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    return f"{_application_folder(spark, _shared_root(spark))}/{label}-{uuid4().hex}"


class LazyPath(os.PathLike):
    """A path resolved on first use, so read-only jobs do not need one."""

    def __init__(self, resolve: Callable[[], str]):
        self._resolve = cache(resolve)
        self._resolving = Lock()

    def __fspath__(self) -> str:
        # The lock prevents concurrent jobs from each resolving a different path.
        with self._resolving:
            return self._resolve()

    def __str__(self) -> str:
        return self.__fspath__()

    def __truediv__(self, name: str) -> LazyPath:
        return LazyPath(lambda: f"{self}/{name}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so it broadcasts the result only if it is small.
    """
    return WorkingTable(label).replace(df)


class WorkingTable:
    """A scratch table that each loop iteration recomputes from the previous result."""

    def __init__(self, label: str):
        self._label = label
        self._written: StoragePath | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize and return ``df``, deleting this table's previous version."""
        spark = df.sparkSession
        path = scratch_path(spark, self._label)
        df.write.parquet(path)
        if self._written:
            self._written.remove()
        self._written = StoragePath(spark, path)
        return spark.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    local_dir = StoragePath(spark, tempfile.gettempdir()) / f"tallyloom-{uuid4().hex}"
    local_dir.make_temporary_folder()
    sc.setCheckpointDir(str(local_dir))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, root: str) -> StoragePath:
    app_dir = StoragePath(spark, root) / f"tallyloom-{uuid4().hex}"
    app_dir.make_temporary_folder()
    return app_dir
