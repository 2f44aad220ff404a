"""Register Parquet directories as tables in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starsift.sources.filesystem import Location
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.statements import quoted

# The current database is session state, shared by all threads that use the session.
_current_database_lock = Lock()


class CatalogDatabase:
    """The database ``name`` in the session's catalog, which must be located at ``folder``.

    The catalog may be in-memory, lasting only as long as the application, or a persistent metastore.
    Tables that a script creates without an explicit location are stored in ``folder``.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        if not re.fullmatch("[a-z_][a-z0-9_]*", name):
            raise ValueError(
                f"A database is named by a-z, 0-9 and underscores, unlike {name!r}"
            )
        self.name = name
        self._spark = spark
        self._folder = Location(spark, folder)

    def exists(self) -> bool:
        if not self._spark.catalog.databaseExists(self.name):
            return False
        return self._lies_at(f"DATABASE {self.name}", self._folder.qualified())

    def create_if_absent(self) -> None:
        if not self._spark.catalog.databaseExists(self.name):
            location = quoted(self._folder.qualified())
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}"
            )
        if not self.exists():
            raise ValueError(f"The database name {self.name} is taken for other data")

    def point(
        self,
        table: str,
        path: str,
        schema: StructType,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Register ``table`` as an external table over the files currently at ``path``."""
        sql = self._spark.sql
        name = f"{self.name}.{table}"
        path = Location(self._spark, path).qualified()
        if self._spark.catalog.tableExists(name) and not self._lies_at(
            f"EXTENDED {name}", path
        ):
            # Dropping an external table removes only its metadata, not its data files.
            if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"The table name {name} is taken for other data")
            sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        )
        sql(f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})
            USING parquet {partition_clause} LOCATION {quoted(path)}""")
        if partitioned_by:
            sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        sql(f"REFRESH TABLE {name}")

    def project(self, view: str, table: str, columns: Sequence[str]) -> None:
        """Create ``view`` selecting ``columns`` from ``table``, unless it already exists."""
        self._spark.sql(f"""CREATE VIEW IF NOT EXISTS {self.name}.{view}
            AS SELECT {', '.join(columns)} FROM {self.name}.{table}""")

    def own_name(self, table: str) -> str | None:
        """Resolve ``table`` and return its unqualified name, or None if not in this database."""
        if not self._spark.catalog.tableExists(table):
            return None
        metadata = self._spark.catalog.getTable(table)
        namespace = [part.lower() for part in metadata.namespace or ()]
        return metadata.name.lower() if namespace == [self.name] else None

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Temporarily set this as the session's current database."""
        with _current_database_lock:
            previous_database = self._spark.catalog.currentDatabase()
            self._spark.catalog.setCurrentDatabase(self.name)
            try:
                yield
            finally:
                self._spark.catalog.setCurrentDatabase(previous_database)

    @contextmanager
    def scratch_table(
        self, schema: StructType, defaults: Mapping[str, str]
    ) -> Iterator[tuple[str, str]]:
        """Yield an empty table's name and path; on exit, drop the table but keep its files."""
        name = f"{self.name}.scratch_{uuid4().hex}"
        path = create_scratch_folder(self._spark, "table")
        columns_ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}"
            + (
                f" DEFAULT {quoted(defaults[column.name])}"
                if column.name in defaults
                else ""
            )
            for column in schema
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {quoted(path)}"
        )
        try:
            yield name, path
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _lies_at(self, target: str, path: str) -> bool:
        """Return whether ``target`` is located at ``path``. Spark URI-encodes some locations."""
        details = {
            row[0]: row[1] for row in self._spark.sql(f"DESCRIBE {target}").collect()
        }
        candidates = (
            [details["Location"], unquote(details["Location"])]
            if "Location" in details
            else []
        )
        return path in [
            Location(self._spark, candidate).qualified() for candidate in candidates
        ]
