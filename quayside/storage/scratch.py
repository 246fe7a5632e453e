"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quayside.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, shared_dir)


def _store(rows: DataFrame, temp_dir: TemporaryFolder) -> DataFrame:
    path = f"{temp_dir.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the cluster's shared checkpoint directory. It is deleted on application exit."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives accurate size statistics.
    """
    return _store(rows, _create_temp_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block so streams don't accumulate temporary tables."""
    temp_dir = _create_temp_folder(rows.sparkSession)
    try:
        yield _store(rows, temp_dir)
    finally:
        temp_dir.remove()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
