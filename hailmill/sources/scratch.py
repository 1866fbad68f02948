"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hailmill.sources.storage import Storage, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder under the cluster's shared checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return Storage(spark, checkpoint_dir).temporary_folder(checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is kept until the application exits, and return its path."""
    return temporary_folder(spark).path


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to scratch storage and read it back.

    The copy survives executor loss and truncates the lineage. Unlike a checkpoint, it also gives
    the optimiser accurate size statistics, which avoids poor join plans in iterative algorithms.
    """
    return _write_and_reload(frame, create_scratch_folder(frame.sparkSession))


class IterationState:
    """Materialises the state of an iterative algorithm, retaining only the latest snapshot."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialise ``state_df`` and delete the previous snapshot."""
        previous_folder, self._latest = self._latest, temporary_folder(
            state_df.sparkSession
        )
        snapshot_df = _write_and_reload(state_df, self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return snapshot_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Spark recomputes any lost partitions."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.mode("append").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
