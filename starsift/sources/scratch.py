"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starsift.session import is_local_mode
from starsift.sources.filesystem import TemporaryFolder


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that lasts until the application ends."""
    return TemporaryFolder(
        spark, _get_shared_folder(spark), f"starsift-{purpose}"
    ).qualified()


class ScratchTable:
    """Materializes ``rows`` in a shared folder. As a context manager, it is released on exit.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and has a known size, which joins can use to decide whether to broadcast it.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = TemporaryFolder(
            spark, _get_shared_folder(spark), "starsift-stage"
        )
        path = f"{self._folder.qualified()}/rows"
        rows.write.parquet(path)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete the table's files. Call this only when no pending query needs them."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until the application ends, and read it back."""
    return ScratchTable(rows).rows
