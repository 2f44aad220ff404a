"""Parquet tables written incrementally by streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.operators.ranking import first_per_key
from starsift.sources.filesystem import Location, replacing
from starsift.streaming.landing import read_landing

BATCHES_PER_FULL_COPY = 100


def batch_writer(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` per micro-batch, checkpointing in ``folder``."""
    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


class StagingTable:
    """An intermediate table between two streaming queries.

    Batches are published atomically and never rewritten, as they may already be read downstream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        Location(spark, f"{path}/ready").make_folder()

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = Location(self._spark, f"{self._path}/ready/{batch_id}")
        if not target.exists():
            temp_path = f"{self._path}/drafts/{uuid4().hex}"
            df.to(self._schema).write.parquet(temp_path)
            Location(self._spark, temp_path).move_to(target)

    def stream(self) -> DataFrame:
        return read_landing(self._spark, f"{self._path}/ready", self._schema)


class AppendTable:
    """A table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        Location(spark, path).make_folder()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame that reads it back."""
        path = f"{self._path}/batch_id={batch_id}"
        with replacing(self._spark, path) as temp_path:
            df.to(self._schema).write.parquet(temp_path)
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        folders = Location(self._spark, f"{self._path}/batch_id=*").matches()
        latest_batch_id = max(
            (int(folder.rpartition("=")[2]) for folder in folders), default=0
        )
        return self._resolve(
            self._log(self._first_needed(latest_batch_id), latest_batch_id)
        )

    def _log(self, first: int, last: int) -> DataFrame:
        reader = self._spark.read.schema(
            schemas.schema(self._schema, batch_id=schemas.LONG)
        )
        return reader.parquet(self._path).filter(f"batch_id BETWEEN {first} AND {last}")

    def _first_needed(self, batch_id: int) -> int:
        """Return the earliest batch ID still required while ``batch_id`` is being written."""
        return 0

    def _resolve(self, log_df: DataFrame) -> DataFrame:
        return log_df.select(self._schema.names)


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts rows by key.

    Each batch writes only changed keys, and reads select the latest version of each key.
    Periodically a batch writes a full snapshot, so that readers can skip earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._keys = keys

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % BATCHES_PER_FULL_COPY == 0:
            changes_df = df.to(self._schema).withColumn("batch_id", lit(batch_id))
            history_df = self._log(self._first_needed(batch_id), batch_id - 1)
            df = self._resolve(history_df.union(changes_df))
        return super().write(df, batch_id)

    def _first_needed(self, batch_id: int) -> int:
        return max(batch_id - 1, 0) // BATCHES_PER_FULL_COPY * BATCHES_PER_FULL_COPY

    def _resolve(self, log_df: DataFrame) -> DataFrame:
        return super()._resolve(first_per_key(log_df, self._keys, [desc("batch_id")]))
