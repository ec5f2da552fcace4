"""Shared scratch storage that survives executor loss."""

import functools
import tempfile
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from spokehouse.storage.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INIT_LOCK = threading.Lock()
_MATERIALIZED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def scratch_location(spark: SparkSession, name: str | None = None) -> str:
    """Return a shared scratch path, unique unless ``name`` is given. Its contents are deleted on application exit."""
    with _INIT_LOCK:
        return f"{_scratch_folder(spark, _shared_folder(spark))}/{name or uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so it broadcasts the result only when it is actually small.
    """
    location = scratch_location(rows.sparkSession)
    rows.write.parquet(location)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    _MATERIALIZED[materialized_df] = location
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored, so only directories created by this application are ever deleted.
    """
    for df in dfs:
        if location := _MATERIALIZED.pop(df, None):
            SharedPath(df.sparkSession, location).remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=8)
def _scratch_folder(spark: SparkSession, shared_folder: str) -> SharedPath:
    return SharedPath(spark, shared_folder).new_temporary_folder()
