"""Discover the schemas and partition columns of many Parquet files on the executors."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    collect_list,
    greatest,
    lit,
    size,
    split,
    substring_index,
    transform,
    when,
)

from starsift.sources.filesystem import Location
from starsift.sources.listing import (
    PARALLEL_READS,
    resolve_file_system,
    map_files,
    list_indexed_files,
)
from starsift.sources.workers import ship_library


class SchemaGroup(NamedTuple):
    """Files that share a schema. ``paths`` is None when a single group needs no file list."""

    first: str
    paths: list[str] | None
    has_folder_columns: bool


def extract_partition_folders(spark: SparkSession, file: Column, root: str) -> Column:
    """Return the ``name=value`` partition directories between ``root`` and a ``file`` under it."""
    depth = len(re.split("/+", Location(spark, root).qualified().rstrip("/")))
    parts = split(file, "/+")
    subdirs = F.slice(parts, depth + 1, greatest(size(parts) - depth - 1, lit(0)))
    partition_dirs = F.filter(subdirs, lambda folder: folder.contains("="))
    return when(file.contains("="), partition_dirs).otherwise(array())


def extract_partition_names(folders: Column) -> Column:
    return transform(folders, lambda folder: substring_index(folder, "=", 1))


def group_by_schema(spark: SparkSession, path: str) -> list[SchemaGroup]:
    """Group Parquet files at or under ``path`` by schema, collecting one row per schema.

    Executors read the footers with PyArrow. Files it cannot access are read through Hadoop instead.
    """
    if Location(spark, path).is_file():
        return [SchemaGroup(path, None, False)]
    ship_library(spark)
    listing = list_indexed_files(spark, path)
    by_schema = listing.select(
        "path",
        arrow_udf(_read_footer_schemas, "string")("path").alias("footer"),
        array_join(
            extract_partition_names(
                extract_partition_folders(spark, listing.path, path)
            ),
            "/",
        ).alias("folders"),
    ).groupBy("footer", "folders")

    schemas = by_schema.agg(F.min("path").alias("first")).collect()
    if len(schemas) == 1 and schemas[0].footer:
        return [SchemaGroup(schemas[0].first, None, bool(schemas[0].folders))]

    groups = defaultdict(list)
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        for footer, partition_names, files in by_schema.agg(
            collect_list("path")
        ).collect():
            if footer:
                groups[footer, partition_names] = files
                continue
            for file, file_schema in zip(
                files, pool.map(lambda f: Location(spark, f).footer(), files)
            ):
                groups[file_schema, partition_names].append(file)
    return sorted(
        SchemaGroup(min(files), files, bool(key[1])) for key, files in groups.items()
    )


def _read_footer_schemas(paths: pa.Array) -> pa.Array:
    return map_files(_read_footer_schema, paths, pa.string())


def _read_footer_schema(path: str) -> str | None:
    try:
        fs, fs_path = resolve_file_system(path)
        schema = pq.read_metadata(fs_path, filesystem=fs).schema
    except (OSError, pa.ArrowException):
        return None
    return repr(
        [(leaf.path, leaf.physical_type, str(leaf.logical_type)) for leaf in schema]
    )
