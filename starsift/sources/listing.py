"""List a folder's files as a DataFrame, so that each task can process many files."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, inline_outer, lit

from starsift.sources.filesystem import Location, without_wildcards
from starsift.sources.scratch import stage
from starsift.sources.workers import ship_library

# File access is I/O-bound, so each task opens this many files concurrently.
PARALLEL_READS = 16
_TASKS_PER_CORE = 2

# Arrow type of a folder listing. ``file`` is null for subfolders.
_ENTRIES_TYPE = pa.list_(pa.struct({"path": pa.string(), "file": pa.string()}))
# The names that Spark's readers skip, and the characters that they escape in a file's URI.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_NEVER_HIDDEN_FOLDERS = ("_metadata", "_common_metadata")
_URI_UNSAFE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files at or below ``path``, with columns ``path`` (plain) and ``file`` (URI).

    Executors list the folders breadth-first, so the driver holds no per-file metadata. Falls back
    to ``list_indexed_files`` for glob patterns and for file systems that PyArrow cannot access.
    """
    root = Location(spark, path).qualified()
    if without_wildcards(root) != root or not is_reachable_folder(root):
        return list_indexed_files(spark, path)
    ship_library(spark)
    num_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    entries = arrow_udf(_list_folders, "array<struct<path:string,file:string>>")("path")
    folders = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    levels = []
    while True:
        levels.append(stage(folders.select(inline_outer(entries))))
        folders = levels[-1].filter("path IS NOT NULL AND file IS NULL")
        if folders.isEmpty():
            return (
                reduce(DataFrame.union, levels)
                .filter("file IS NOT NULL")
                .repartition(num_tasks)
            )
        folders = folders.repartition(num_tasks)


def list_indexed_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``list_files``, but use the driver's file index. Suits files Spark will scan anyway."""
    # Without its content column, this source only lists the files.
    files = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    file_paths = files.select("path", col("_metadata.file_path").alias("file"))
    return file_paths.coalesce(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def map_files(
    func: Callable[[str], object], paths: pa.Array, return_type: pa.DataType
) -> pa.Array:
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        return pa.array(pool.map(func, paths.to_pylist()), return_type)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a listed path, and the path within that file system."""
    origin, fs_path = re.fullmatch(
        r"(\w[\w+.-]*:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    file_system, root = _get_file_system(origin)
    return file_system, root.rstrip("/") + fs_path


def is_reachable_folder(path: str) -> bool:
    """Return whether the fully qualified ``path`` is a folder that PyArrow can access."""
    try:
        file_system, fs_path = resolve_file_system(path)
        return file_system.get_file_info(fs_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_folders(folders: pa.Array) -> pa.Array:
    return map_files(_list_folder, folders, _ENTRIES_TYPE)


def _list_folder(folder: str) -> list[tuple[str, str | None]]:
    file_system, fs_path = resolve_file_system(folder)
    entries = []
    for info in file_system.get_file_info(fs.FileSelector(fs_path)):
        name = info.base_name
        path = f"{folder.rstrip('/')}/{name}"
        is_visible = not _HIDDEN_NAME_PATTERN.fullmatch(name)
        if info.type == fs.FileType.Directory:
            if is_visible or name.startswith(_NEVER_HIDDEN_FOLDERS):
                entries.append((path, None))
        elif is_visible and info.size:
            entries.append((path, _as_uri(path)))
    return entries


def _as_uri(path: str) -> str:
    return _URI_UNSAFE_PATTERN.sub(
        lambda m: quote(unicodedata.normalize("NFC", m[0])), path
    )


@lru_cache(maxsize=8)
def _get_file_system(origin: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{origin}/"))
