"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

# Represents null in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_ARCHIVE_DIR = "_replaced"
_COMPLETE = "_COMPLETE"


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this is a file, or a directory with entries that Spark does not ignore."""
        visible_entries = Location(self._spark, f"{self.qualified()}/[^_.]*")
        return self.is_file() or bool(self._files.globStatus(visible_entries._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified().rstrip('/')}/")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._files.exists(target._path.getParent()):
            self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.qualified()} to {target.qualified()}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def footer(self) -> str:
        """Return the schema in a Parquet file's footer as a string."""
        jvm = self._spark._jvm
        input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(
            input_file_cls.fromPath(self._path, self._files.getConf())
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically."""
        temp_file = Location(self._spark, f"{self.qualified()}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()


class TemporaryFolder(Location):
    """A new directory under ``parent``, deleted on application exit unless removed earlier.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class VersionedFolders:
    """Version directories (``v00000001``, ...) under ``path``, each visible once committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def newest(self) -> str | None:
        markers = Location(self._spark, f"{self._path}/v*/{_COMPLETE}").matches()
        return max(markers).removesuffix(f"/{_COMPLETE}") if markers else None

    @contextmanager
    def adding(self) -> Iterator[str]:
        """Yield the next version's path, and commit it if the block succeeds."""
        version_paths = Location(self._spark, f"{self._path}/v*").matches()
        version = (
            int(max(version_paths).rpartition("/v")[2]) + 1 if version_paths else 1
        )
        path = f"{self._path}/v{version:08d}"
        yield path
        Location(self._spark, f"{path}/{_COMPLETE}").write_text("")


def _get_archive_location(
    spark: SparkSession, path: str, root: str | None
) -> tuple[str, str]:
    """Return the archive directory for previous versions of ``path``, and their relative name."""
    target = Location(spark, path).qualified()
    parent = Location(spark, root).qualified() if root else target.rpartition("/")[0]
    return f"{parent}/{_ARCHIVE_DIR}", target.removeprefix(f"{parent}/")


@contextmanager
def replacing(spark: SparkSession, path: str, root: str | None = None) -> Iterator[str]:
    """Yield an unused path to write to, and publish the result at ``path``.

    Spark's overwrite mode deletes the old output first, so a failed job or a mistyped path loses
    data. Here the old output stays in place until the new one is complete, and is then archived in
    a ``_replaced`` directory: next to it, or in ``root`` if it is part of a larger tree there.
    """
    target = Location(spark, path)
    if not target.exists() and not recover_interrupted_replace(spark, path, root):
        yield str(path)
        return
    archive_dir, name = _get_archive_location(spark, path, root)
    archive_path = f"{archive_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex}/{name}"
    yield f"{archive_path}.new"
    target.move_to(Location(spark, archive_path))
    # A concurrent reader may already have completed the swap.
    if not target.exists():
        Location(spark, f"{archive_path}.new").move_to(target)


def recover_interrupted_replace(
    spark: SparkSession, path: str, root: str | None = None, depth: int = 0
) -> bool:
    """Complete any swap that was interrupted between the two moves in ``replacing``.

    The old output is archived only once the new one is complete, so if both are in the archive, the
    new one is safe to publish. Recover the outputs ``depth`` directory levels under ``path``, and
    return whether there were any.
    """
    archive_dir, name = _get_archive_location(spark, path, root)
    pattern = f"{without_wildcards(archive_dir)}/*/{without_wildcards(name)}{'/*' * depth}.new"
    recovered = False
    for pending_path in Location(spark, pattern).matches():
        archive_path = pending_path.removesuffix(".new")
        relative_path = archive_path.removeprefix(f"{archive_dir}/").partition("/")[2]
        target = Location(spark, archive_dir.removesuffix(_ARCHIVE_DIR) + relative_path)
        if Location(spark, archive_path).exists() and not target.exists():
            Location(spark, pending_path).move_to(target)
            recovered = True
    return recovered
