"""Scan files whose schemas may differ.

Spark infers a directory's schema from one of its files. Here columns are resolved per file: tasks
read each CSV header and each Parquet footer, and each JSON record supplies its own keys. A
``column=value`` directory adds that partition column to the files under it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    nullif,
    regexp_replace,
    replace,
    rlike,
    size,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from starsift.operators.scaling import lookup_join, scanned_bytes
from starsift.schemas import TEXT, DatasetSpec, schema
from starsift.sources.csv_splits import read_csv_files
from starsift.sources.filesystem import NULL_PARTITION_VALUE, without_wildcards
from starsift.sources.footers import (
    extract_partition_names,
    group_by_schema,
    extract_partition_folders,
)
from starsift.sources.headers import read_headers
from starsift.sources.listing import list_indexed_files

# CSV inputs of at least this size have their headers validated before any record is read.
EARLY_CHECK_BYTES = 1 << 30


@dataclass(frozen=True)
class FileScan:
    """A scan and the ``columns`` that its files may provide, keyed by name.

    ``headers`` holds the actual column names for one file per distinct schema; ``keys`` lists each
    record's keys when the schema is not fixed. Text formats also provide an ``is_malformed`` flag
    and the raw ``record``. A staged scan has a stable ``origin`` for each record: its file, its
    split, and a sequence number within that split.
    """

    scan: DataFrame
    columns: dict[str, Column]
    headers: dict[str, list[str]] = field(default_factory=dict)
    keys: Column | None = None
    is_malformed: Column | None = None
    record: Column | None = None
    origin: tuple[str, str, str] | None = None


def infer_format(path: str) -> str:
    """Infer ``parquet`` or ``json`` from the path's extension, defaulting to ``csv``."""
    suffix = str(path).rstrip("/").rpartition(".")[2]
    return {"parquet": "parquet", "json": "json", "jsonl": "json"}.get(suffix, "csv")


def scan_files(spark: SparkSession, path: str, layout: DatasetSpec) -> list[FileScan]:
    """Scan all files at or under ``path``. Text formats are read without type inference."""
    accepted = {
        name: column.dataType if isinstance(column.dataType, ArrayType) else TEXT
        for column in layout.schema
        for name in layout.names_for(column.name)
    }
    if infer_format(path) == "parquet":
        return list(_scan_parquet(spark, path))
    return [
        (_scan_json if infer_format(path) == "json" else _scan_csv)(
            spark, path, accepted
        )
    ]


def prefetch_headers(
    spark: SparkSession, path: str, layout: DatasetSpec
) -> dict[str, list[str]]:
    """Read the ``headers`` up front if ``scan_files`` would need a large scan to find them."""
    if infer_format(path) == "csv":
        listing = list_indexed_files(spark, path)
        if scanned_bytes(listing) >= EARLY_CHECK_BYTES:
            names = [
                name for column in layout.required for name in layout.names_for(column)
            ]
            return _get_distinct_headers(read_headers(listing), path, names)
    return {}


def get_available_columns(spark: SparkSession, path: str) -> Column:
    """Return the ``header`` and partition column names of each ``file`` under ``path``."""
    return concat(
        "header",
        extract_partition_names(extract_partition_folders(spark, col("file"), path)),
    )


def _get_distinct_headers(
    headers: DataFrame, path: str, column_names: Collection[str]
) -> dict[str, list[str]]:
    matched_names = array_intersect(
        lit(list(column_names)), get_available_columns(headers.sparkSession, path)
    )
    distinct_headers = (
        headers.dropna()
        .groupBy(matched_names.alias("names"))
        .agg(F.min("file"))
        .collect()
    )
    return {file: names for names, file in distinct_headers}


def _scan_parquet(spark: SparkSession, path: str) -> Iterator[FileScan]:
    for group in group_by_schema(spark, path):
        reader = spark.read.option("recursiveFileLookup", not group.has_folder_columns)
        if group.paths is None:
            scan = reader.parquet(path)
        else:
            scan = reader.option("basePath", path).parquet(
                *map(without_wildcards, group.paths)
            )
        columns = {name: col(f"`{name.replace('`', '``')}`") for name in scan.columns}
        yield FileScan(scan, columns, {group.first: scan.columns})


def _scan_csv(
    spark: SparkSession, path: str, accepted: dict[str, DataType]
) -> FileScan:
    """Scan CSV files, using null for missing trailing fields and the first of duplicate columns."""
    headers, records = read_csv_files(spark, path)
    headers = headers.withColumn(
        "_folders", extract_partition_folders(spark, col("file"), path)
    )

    # Resolve column names once per file rather than once per record.
    resolved = headers.select(
        "file",
        size("header").alias("header_width"),
        array(*[array_position("header", name) for name in accepted]).alias("places"),
        array(*map(_extract_partition_value, accepted)).alias("given"),
    )

    def get_value(index: int) -> Column:
        position = col("places")[index].cast("int")
        return when(position > 0, get("fields", position - 1)).otherwise(
            col("given")[index]
        )

    return FileScan(
        lookup_join(records, resolved, ["file"]),
        {name: get_value(index) for index, name in enumerate(accepted)},
        _get_distinct_headers(headers, path, accepted),
        is_malformed=col("is_broken") | (col("width") > col("header_width")),
        record=col("text"),
        origin=("file", "split", "record_no"),
    )


def _scan_json(
    spark: SparkSession, path: str, accepted: dict[str, DataType]
) -> FileScan:
    """Scan JSON Lines files. Each non-blank line must be exactly one complete JSON object."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        rlike("value", lit(r"\S"))
    )
    lines = lines.withColumn(
        "_folders", extract_partition_folders(spark, col("_metadata.file_path"), path)
    )
    record = from_json("value", schema(**accepted))
    keys = json_object_keys("value")
    is_single_value = json_array_length(concat(lit("["), "value", lit("]"))).eqNullSafe(
        1
    )
    columns = {name: col("_parsed")[name] for name in accepted}
    string_columns = [name for name in accepted if accepted[name] == TEXT]
    return FileScan(
        lines.withColumn("_parsed", explode_outer(array(record))),
        columns
        | {
            name: coalesce(_extract_partition_value(name), columns[name])
            for name in string_columns
        },
        keys=concat(keys, extract_partition_names("_folders")),
        is_malformed=~is_single_value | keys.isNull(),
        record=col("value"),
    )


def _extract_partition_value(name: str) -> Column:
    """Extract partition ``name`` from ``_folders``, decoding both URI and partition escaping."""
    folder_name = get(
        F.filter("_folders", lambda folder: folder.startswith(f"{name}=")), 0
    )
    value = nullif(substr(folder_name, lit(len(name) + 2)), lit(NULL_PARTITION_VALUE))
    for _ in range(2):
        escaped = regexp_replace(value, r"%(?!\p{XDigit}{2})", "%25")
        value = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return value
