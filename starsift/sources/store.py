"""The review store: Parquet tables of banks and reviews with atomic writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright, when
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.operators.loading import exclude_rows
from starsift.operators.scaling import lookup_join
from starsift.sources.catalog import CatalogDatabase
from starsift.sources.filesystem import Location, VersionedFolders, without_wildcards
from starsift.sources.partitions import PartitionedFolder

# A partition holds one bank's reviews in a block of 2 ** 26 consecutive ids (~7 GB for all banks).
ID_BLOCK_BITS = 26
# Ids that are negative or beyond this block were not assigned sequentially. They map to block -1.
LAST_ID_BLOCK = (1 << 15) - 1
PARTITION_COLUMNS = ("id_block", "bank_id")
# The partitioned catalog table that backs the ``reviews`` view.
REVIEW_PARTITIONS_DIR = "review_slices"

_ROWS_PER_PAGE = 2_000


class SnapshotTable:
    """A table that writes each replacement as a new versioned snapshot, visible once complete.

    Earlier snapshots are never modified, so an update can read from the table itself, concurrent
    readers are unaffected, and a failed job leaves the old data intact. Until the first write,
    the table contains the rows of ``initial``, which are read in place instead of being copied.
    Supports one writer at a time; ``on_change`` is called after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._initial = initial
        self._on_change = on_change
        self._snapshots = VersionedFolders(spark, path)

    def current_path(self) -> str | None:
        """Return the path of the latest complete snapshot, or None if there is none."""
        return self._snapshots.newest()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table, optionally with a wider ``schema``. Missing columns are null."""
        if path := self.current_path():
            return self._scan(path, schema or self._schema)
        if self._initial is None:
            raise FileNotFoundError(
                f"The store has no table at {self._path}; load it first"
            )
        return self._initial.to(schema or self._schema)

    def create_if_absent(self) -> None:
        if self._initial is None and not self.current_path():
            self.replace(self._spark.createDataFrame([], self._schema).limit(0))

    def own_folder(self) -> str:
        """Return a folder containing only the current rows, writing a snapshot first if needed."""
        self.create_if_absent()
        if not self.current_path():
            self.replace(self.read())
        return self.current_path()

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows.

        Columns outside the table schema, such as an upsert's outcome, are stored in the snapshot
        and returned here, but ``read`` includes them only on request.
        """
        extra_columns = {
            c.name: c.dataType for c in df.schema if c.name not in self._schema.names
        }
        typed_df = df.to(schemas.schema(self._schema, **extra_columns))
        with self._snapshots.adding() as path:
            self._write(typed_df, path)
        self._on_change()
        return self._scan(path, typed_df.schema)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)


class ReviewTable(SnapshotTable):
    """Reviews partitioned by id block and bank, so that an update rewrites only a few partitions.

    Ids are sequential, so new reviews land in the last block, and the block size bounds partition
    size even for large banks. Files are sorted by date so Parquet's page index can skip months.
    """

    def slices_holding(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that contain a row matching ``keys``, including ``feed_id``.

        The lookup scans only the columns of ``keys``, and only in their id blocks or banks.
        Writers call this first, so it also completes any change interrupted by a failed job.
        """
        if not self._is_sliced():
            return self.read(schemas.STORED_REVIEWS_WITH_FEED_ID)
        self._folder().finish()
        return self._read_slices(self._holding(keys))

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert the staged ``df``, replacing all rows with a matching ``review_id``.

        Unaffected partitions keep their files. The files of affected partitions are moved,
        so any scan planned before the upsert must be planned again.
        """
        ids = df.select("review_id")
        df = df.to(schemas.STORED_REVIEWS_WITH_FEED_ID)
        self._rewrite(
            lambda: self._holding(ids),
            lambda existing: lookup_join(existing, ids, ["review_id"], "anti"),
            df,
        )

    def exchange(self, removed: DataFrame, added: DataFrame) -> None:
        """Like ``upsert``, but delete the rows equal to those in ``removed`` and insert ``added``."""
        self._rewrite(
            lambda: self._folder().partitions_of(_with_id_block(removed)),
            lambda existing: exclude_rows(existing, removed),
            added,
        )

    def remove_banks(self, banks: DataFrame) -> None:
        """Atomically delete all reviews for each ``bank_id`` in the staged ``banks``."""
        self._rewrite(
            lambda: self._holding(banks),
            lambda existing: lookup_join(existing, banks, ["bank_id"], "anti"),
        )

    def revise(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows of the partitions where any row matches ``condition``."""

        def find_matching_partitions() -> list[str]:
            matching_df = self.read(schemas.STORED_REVIEWS_WITH_FEED_ID).filter(
                condition
            )
            return self._folder().partitions_of(_with_id_block(matching_df))

        self._rewrite(find_matching_partitions, transform)

    def own_folder(self) -> str:
        self.create_if_absent()
        if not self._is_sliced():
            self.replace(self.read(schemas.STORED_REVIEWS_WITH_FEED_ID))
        self._folder().finish()
        return self.current_path()

    def _rewrite(
        self,
        find_partitions: Callable[[], list[str]],
        transform: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
    ) -> None:
        """Rewrite the affected partitions, applying ``transform`` and then appending ``added``."""

        def apply_changes(existing: DataFrame) -> DataFrame:
            return (
                transform(existing)
                if added is None
                else transform(existing).unionByName(added)
            )

        if not self._is_sliced():
            self.replace(apply_changes(self.read(schemas.STORED_REVIEWS_WITH_FEED_ID)))
            return
        folder = self._folder()
        folder.finish()
        insert_partitions = (
            [] if added is None else folder.partitions_of(_with_id_block(added))
        )
        if affected := {*insert_partitions, *find_partitions()}:
            df = apply_changes(self._read_slices(affected)).to(
                schemas.STORED_REVIEWS_WITH_FEED_ID
            )
            folder.overwrite(affected, lambda path: self._write(df, path))
        self._on_change()

    def _folder(self, columns: Sequence[str] = PARTITION_COLUMNS) -> PartitionedFolder:
        return PartitionedFolder(self._spark, self.current_path(), columns)

    def _holding(self, keys: DataFrame) -> list[str]:
        candidates = self._folder().read(
            _partitioned_schema(schemas.STORED_REVIEWS_WITH_FEED_ID)
        )
        keys_with_block = _with_id_block(keys)
        if pruning_cols := [
            name for name in PARTITION_COLUMNS if name in keys_with_block.columns
        ]:
            folder = self._folder(pruning_cols)
            candidates = candidates.filter(
                folder.is_in(folder.partitions_of(keys_with_block))
            )
        return self._folder().partitions_of(
            lookup_join(candidates, keys, keys.columns, "semi")
        )

    def _read_slices(self, partitions: Collection[str]) -> DataFrame:
        df = self._folder().read(
            _partitioned_schema(schemas.STORED_REVIEWS_WITH_FEED_ID)
        )
        return df.filter(self._folder().is_in(partitions)).select(
            schemas.STORED_REVIEWS_WITH_FEED_ID.names
        )

    def _is_sliced(self) -> bool:
        """Return whether a snapshot exists and is partitioned (has no top-level Parquet files)."""
        path = self.current_path()
        return bool(path) and not Location(self._spark, f"{path}/*.parquet").matches()

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced = _with_id_block(df).hint("rebalance", *PARTITION_COLUMNS)
        writer = rebalanced.sortWithinPartitions(
            *PARTITION_COLUMNS, "review_date"
        ).write.partitionBy(*PARTITION_COLUMNS)
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return PartitionedFolder(self._spark, path, PARTITION_COLUMNS).read(
            _partitioned_schema(schema)
        )[schema.names]


def _partitioned_schema(schema: StructType) -> StructType:
    return schemas.schema(schema, id_block=schemas.LONG)


def _with_id_block(df: DataFrame) -> DataFrame:
    if "review_id" not in df.columns:
        return df
    block = shiftright("review_id", ID_BLOCK_BITS)
    return df.withColumn(
        "id_block", when(block.between(0, LAST_ID_BLOCK), block).otherwise(-1)
    )


class ReviewStore:
    """The ``banks`` and ``reviews`` tables under ``path``, and the last load's ``quarantine``.

    Pass ``banks`` or ``reviews`` to seed a new store from existing tables, which stay unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        banks: DataFrame | None = None,
        reviews: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.banks = SnapshotTable(
            spark,
            f"{path}/banks",
            schemas.STORED_BANKS,
            banks,
            self._follow(self._name_banks),
        )
        self.reviews = ReviewTable(
            spark,
            f"{path}/reviews",
            schemas.STORED_REVIEWS,
            reviews,
            self._follow(self._name_reviews),
        )
        self.quarantine = SnapshotTable(
            spark, f"{path}/quarantine", schemas.QUARANTINED_REVIEWS
        )

    def create_if_absent(self) -> None:
        self.banks.create_if_absent()
        self.reviews.create_if_absent()

    def in_catalog(self, name: str | None = None) -> CatalogDatabase:
        """Register ``banks`` and ``reviews`` in a database of the session catalog, if needed.

        No files are copied, and the entries stay in sync with later writes by jobs that use this
        catalog. Call this again after an external write. ``reviews`` is a view over the table
        ``review_slices``, so a filter on ``bank_id`` scans only that bank's partitions. The
        default database ``name`` is derived from a hash of the store's path.
        """
        digest = sha256(
            Location(self.spark, self.path).qualified().encode()
        ).hexdigest()
        database = self._database(name or f"store_{digest[:12]}")
        for table in self.banks, self.reviews:
            table.own_folder()
        database.create_if_absent()
        self._name_banks(database)
        self._name_reviews(database)
        return database

    def _database(self, name: str) -> CatalogDatabase:
        return CatalogDatabase(self.spark, name, f"{self.path}/databases/{name}")

    def _name_banks(self, database: CatalogDatabase) -> None:
        database.point("banks", self.banks.current_path(), schemas.STORED_BANKS)

    def _name_reviews(self, database: CatalogDatabase) -> None:
        path = self.reviews.current_path()
        database.point(
            REVIEW_PARTITIONS_DIR,
            path,
            _partitioned_schema(schemas.STORED_REVIEWS_WITH_FEED_ID),
            PARTITION_COLUMNS,
        )
        database.project("reviews", REVIEW_PARTITIONS_DIR, schemas.STORED_REVIEWS.names)

    def _follow(
        self, register_table: Callable[[CatalogDatabase], None]
    ) -> Callable[[], None]:
        def sync_catalog() -> None:
            pattern = f"{without_wildcards(self.path)}/databases/*"
            for folder in Location(self.spark, pattern).matches():
                if (database := self._database(folder.rpartition("/")[2])).exists():
                    register_table(database)

        return sync_catalog
