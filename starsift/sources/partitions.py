"""Crash-safe partition overwrite for Parquet folders.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a failure
between the two steps loses data. This module stages and commits all new partitions first, and only
then swaps them with the old ones, which are retained. Outside ``_changes`` the folder remains a
plain partitioned table that any tool can read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starsift.sources.filesystem import NULL_PARTITION_VALUE, Location, VersionedFolders

_PARALLEL_MOVES = 16


class PartitionedFolder:
    """A Parquet folder partitioned by the integer ``columns``. Supports one writer at a time.

    A partition is identified by its relative path, such as ``id_block=0/bank_id=7``.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._changes = VersionedFolders(spark, f"{path}/_changes")
        segments = [
            f"concat('{c}=', coalesce(string({c}), '{NULL_PARTITION_VALUE}'))"
            for c in columns
        ]
        self._name = f"concat_ws('/', {', '.join(segments)})"

    def partitions_of(self, df: DataFrame) -> list[str]:
        partitions = df.select(*self._columns).distinct().selectExpr(self._name)
        return sorted(row[0] for row in partitions.collect())

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the partition columns only, which enables partition pruning."""
        return expr(f"{self._name} IN ({', '.join(map(repr, partitions or ['']))})")

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows. A committed change is fully visible even if its swap was interrupted."""
        df = self._spark.read.schema(schema).parquet(self._path)
        if pending := self._waiting():
            staged_df = self._spark.read.schema(schema).parquet(
                f"{self._changes.newest()}/new"
            )
            return df.filter(~self.is_in(pending)).unionByName(staged_df)
        return df

    def overwrite(
        self, partitions: Collection[str], write: Callable[[str], None]
    ) -> None:
        """Overwrite only ``partitions``. ``write`` must write the new data to the path it gets."""
        self.finish()
        with self._changes.adding() as change_dir:
            write(f"{change_dir}/new")
            # A partition with no remaining rows is replaced by an empty folder.
            _for_each(
                partitions,
                lambda name: self._at(f"{change_dir}/new/{name}").make_folder(),
            )
        self.finish()

    def finish(self) -> None:
        """Complete any pending partition swaps from the latest committed change."""
        change_dir = self._changes.newest()

        def swap_partition(name: str) -> None:
            target = self._at(f"{self._path}/{name}")
            if target.exists():
                target.move_to(self._at(f"{change_dir}/old/{name}"))
            self._at(f"{change_dir}/new/{name}").move_to(target)

        _for_each(self._waiting(), swap_partition)

    def _waiting(self) -> list[str]:
        change_dir = self._changes.newest()
        depth = len(self._columns)
        folders = (
            self._at(f"{change_dir}/new{'/*=*' * depth}").matches()
            if change_dir
            else []
        )
        return ["/".join(folder.split("/")[-depth:]) for folder in folders]

    def _at(self, path: str) -> Location:
        return Location(self._spark, path)


def _for_each(partitions: Iterable[str], action: Callable[[str], None]) -> None:
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(action, partitions))
