"""Read and write job datasets: CSV with a header, or Parquet or JSON Lines by path extension."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructField

from starsift.operators.ranking import number_rows, with_offsets
from starsift.operators.scaling import BROADCAST_BYTES, lookup_join, scanned_bytes
from starsift.schemas import LEXICON, TEXT, DatasetSpec
from starsift.sources.csv_splits import CsvFiles, read_csv_files
from starsift.sources.filesystem import Location, recover_interrupted_replace, replacing
from starsift.sources.formats import (
    FileScan,
    prefetch_headers,
    infer_format,
    scan_files,
)
from starsift.sources.scratch import stage

# Most tools cannot split a CSV file with multiline fields, so cap the size of each file.
MAX_ROWS_PER_FILE = 1_000_000

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": MAX_ROWS_PER_FILE},
    # JSON has no header, so a column exists only if the records include its key.
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_CSV_READBACK_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    # With a null marker made of Unicode noncharacters, an unquoted empty field is read as null
    # while a quoted one stays an empty string.
    "nullValue": f"{chr(0xFDD0)}null{chr(0xFDEF)}",
    # This defaults to NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_SOURCE_POSITION_COLUMNS = ("_file", "_offset", "_place")


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""


class MalformedRecordsError(ValueError):
    """Raised when a dataset has malformed records and the caller does not quarantine them."""


@dataclass(frozen=True)
class ReadResult:
    """A dataset's valid ``rows``, and the ``file`` and ``record`` of any ``malformed`` ones.

    A CSV record is malformed if it is unterminated or has more fields than its header. Invalid
    JSON lines are also malformed.
    """

    rows: DataFrame
    malformed: DataFrame | None = None
    n_malformed: int = 0

    def all_rows(self) -> DataFrame:
        """Return the rows, or raise ``MalformedRecordsError`` if any record is malformed."""
        if self.n_malformed:
            file = self.malformed.agg(F.min("file")).first()[0]
            raise MalformedRecordsError(
                f"{self.n_malformed} malformed records, first in {file}"
            )
        return self.rows


def open_dataset(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: DatasetSpec,
    *,
    na_strings: Collection[str] = (),
    with_file: bool = False,
) -> ReadResult:
    """Read one or more files or directories into a single table with the schema of ``layout``.

    Columns are resolved by name in each file, so any order and extra columns are allowed. A missing
    required column raises an error. Values that cannot be cast to their declared type, or are in
    ``na_strings``, become null. Source positions are used only if every file and record has one;
    otherwise rows are numbered consecutively across files in path order.
    ``with_file`` adds a ``file`` column with each row's source file.
    """
    for path in _as_path_list(paths):
        check_dataset_exists(spark, path, layout.name)
        _check_headers(prefetch_headers(spark, path, layout), layout)
    parts = [
        part
        for path in _as_path_list(paths)
        for part in scan_files(spark, path, layout)
    ]
    headers = {file: names for part in parts for file, names in part.headers.items()}
    # Empty files are exempt from the required-column check, unless there is no other input.
    if not headers and all(part.keys is None for part in parts):
        headers = {_as_path_list(paths)[0]: []}
    _check_headers(headers, layout)

    projections = [_conform_to_schema(part, layout, na_strings) for part in parts]
    has_positions = not layout.position or all(
        layout.position in names for names in headers.values()
    )
    if has_positions and all(part.is_malformed is None for part in parts):
        file_columns = [col("_metadata.file_path").alias("file")] if with_file else []
        scans = [
            part.scan.select(*columns, *file_columns)
            for part, columns in zip(parts, projections)
        ]
        return ReadResult(reduce(DataFrame.union, scans))

    annotated_dfs = [
        _with_source_metadata(part, columns)
        for part, columns in zip(parts, projections)
    ]
    for part, df in zip(parts, annotated_dfs):
        if part.keys is not None:
            has_positions &= _check_keys(df.where("NOT _is_malformed"), layout)
    records = reduce(DataFrame.union, annotated_dfs)
    malformed_df = (
        records.where("_is_malformed").select("_file", "_record").toDF("file", "record")
    )
    if not has_positions:
        records = _with_row_number(records, layout.position)
    file_columns = [col("_file").alias("file")] if with_file else []
    valid_df = records.where("NOT _is_malformed").select(
        *layout.schema.names, *file_columns
    )
    return ReadResult(valid_df, malformed_df, malformed_df.count())


def read_dataset(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: DatasetSpec,
    *,
    na_strings: Collection[str] = (),
) -> DataFrame:
    """Read a dataset with ``open_dataset``, raising an error if any record is malformed."""
    return open_dataset(spark, paths, layout, na_strings=na_strings).all_rows()


def read_raw_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read a directory of raw CSV files, assigning each a ``file_id`` in ``path`` order."""
    headers, records = read_csv_files(spark, path)
    numbered = number_rows(headers, ["file"], "file_id")
    files = numbered.select(
        "file_id",
        lit("raw").alias("file_kind"),
        "header",
        col("file").alias("path"),
    )
    return CsvFiles(
        files, lookup_join(records, numbered.select("file", "file_id"), ["file"])
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read word valences from a dataset or a ``.txt`` file in the usual sentiment lexicon format.

    Such a file has no header, and each line starts with a token and its valence, tab-separated.
    """
    if not str(path).endswith(".txt"):
        return read_dataset(spark, path, LEXICON)
    check_dataset_exists(spark, path, LEXICON.name)
    lines = spark.read.csv(str(path), LEXICON.schema, sep="\t", quote="")
    return lines.dropna().groupBy("token").agg(avg("valence").alias("valence"))


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return a scan of the written data."""
    with replacing(df.sparkSession, path) as write_path:
        df.write.save(
            write_path, infer_format(path), **_WRITE_OPTIONS[infer_format(path)]
        )
    options = _CSV_READBACK_OPTIONS if infer_format(path) == "csv" else {}
    return df.sparkSession.read.load(
        str(path), infer_format(path), df.schema, **options
    )


def check_no_path_overlap(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str
) -> None:
    """Raise an error if writing to ``output_path`` would overwrite one of the job's inputs."""
    for path in _as_path_list(input_paths):
        if Location(spark, output_path).contains(Location(spark, path)):
            raise ValueError(f"The output {output_path} would replace the input {path}")


def check_dataset_exists(spark: SparkSession, path: str, name: str) -> None:
    """Raise an error unless ``path`` has data or can be recovered from an interrupted replace."""
    if not Location(spark, path).has_data() and not recover_interrupted_replace(
        spark, path
    ):
        raise FileNotFoundError(f"The {name} data set was not found: {path}")


def _as_path_list(paths: str | Sequence[str]) -> list[str]:
    return list(map(str, paths)) if isinstance(paths, (list, tuple)) else [str(paths)]


def _missing_columns_error(
    layout: DatasetSpec, file: str, missing: list[str]
) -> MissingColumnsError:
    return MissingColumnsError(
        f"The {layout.name} data set lacks the columns {missing} in {file}"
    )


def _check_headers(headers: dict[str, list[str]], layout: DatasetSpec) -> None:
    for file, names in sorted(headers.items()):
        if missing := layout.missing_from(names):
            raise _missing_columns_error(layout, unquote(file), missing)


def _check_keys(records: DataFrame, layout: DatasetSpec) -> bool:
    """Check that required keys occur in every file; return whether all records have a position."""

    def has_key(column: str) -> Column:
        return arrays_overlap("_keys", lit(layout.names_for(column)))

    missing = [
        when(~bool_or(has_key(name)), layout.header_name(name))
        for name in layout.required
    ]
    files = records.groupBy("_file").agg(
        sort_array(array_compact(array(*missing))).alias("missing"),
        bool_and(has_key(layout.position) if layout.position else lit(True)).alias(
            "positioned"
        ),
    )
    violation = when(size("missing") > 0, struct("_file", "missing"))
    first_violation, has_positions = files.agg(
        F.min(violation), bool_and("positioned")
    ).first()
    if first_violation:
        raise _missing_columns_error(layout, *first_violation)
    return has_positions is not False


def _conform_to_schema(
    part: FileScan, layout: DatasetSpec, na_strings: Collection[str]
) -> list[Column]:
    matched_names = part.columns.keys() & {
        n for name in layout.schema.names for n in layout.names_for(name)
    }
    source_schema = part.scan.select(
        [part.columns[name].alias(name) for name in matched_names]
    ).schema

    def cast_column(name: str, target_type: DataType) -> Column:
        value = part.columns[name]
        source_type = source_schema[name].dataType
        if na_strings and source_type == TEXT:
            value = when(~value.isin(*na_strings), value)
        return value if source_type == target_type else _cast_value(value, target_type)

    def conform_column(column: StructField) -> Column:
        values = [
            cast_column(n, column.dataType)
            for n in layout.names_for(column.name)
            if n in matched_names
        ]
        return coalesce(*values) if values else lit(None).cast(column.dataType)

    return [conform_column(column).alias(column.name) for column in layout.schema]


def _cast_value(value: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        # Spreadsheets and pandas write integers as "5.0" when a column has missing values.
        number = value.try_cast("decimal(38,18)")
        return when(number == floor(number), number).try_cast(kind)
    return value.try_cast(kind)


def _with_source_metadata(part: FileScan, columns: list[Column]) -> DataFrame:
    """Select ``columns`` along with each record's source position and validation metadata."""
    default_origin = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    is_malformed = lit(False) if part.is_malformed is None else part.is_malformed
    df = part.scan.select(
        *columns,
        *[
            expr(value).alias(name)
            for value, name in zip(
                part.origin or default_origin, _SOURCE_POSITION_COLUMNS
            )
        ],
        is_malformed.alias("_is_malformed"),
        when(is_malformed, part.record).cast("string").alias("_record"),
        lit(part.keys).cast("array<string>").alias("_keys"),
    )
    # Staging avoids reparsing text and pins the row order, which can differ between scans.
    # Small tables are restaged even if already staged, so joins know their size and broadcast them.
    return df if part.origin and scanned_bytes(df) > 4 * BROADCAST_BYTES else stage(df)


def _with_row_number(records: DataFrame, name: str) -> DataFrame:
    """Number staged records consecutively from 1, across files in path order."""
    split_key = ["_file", "_offset"]
    min_position = F.min("_place")
    aggregates = (F.max("_place") - min_position + 1).alias("size"), min_position.alias(
        "first"
    )
    splits = with_offsets(
        stage(records.groupBy(split_key).agg(*aggregates)), split_key, "size", "earlier"
    )
    offsets = splits.select(
        *split_key, (col("earlier") - col("first") + 1).alias("_by")
    )
    return lookup_join(records, offsets, split_key).withColumn(
        name, col("_place") + col("_by")
    )
