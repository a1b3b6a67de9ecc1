"""File readers and writers: CSV, JSON lines, Parquet (or any Spark format) and
ZIP archives of CSV members.

Writers take one of Spark's four save modes. ``append`` adds files, ``overwrite``
replaces the target, ``ignore`` leaves an existing target alone and
``errorifexists`` raises without touching it.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quotes inside a value are doubled, and a quoted value may hold line breaks.
STANDARD_CSV = {"header": True, "escape": '"', "multiLine": True}
# A file whose values may hold line breaks is read by one task, so large tables are written as several files.
CSV_FILE_RECORDS = 1_000_000
SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header row, column types inferred by an extra pass over the data."""
    return spark.read.options(**{**STANDARD_CSV, "inferSchema": True, **options}).csv(path)


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """CSV with a header row read against a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**{**STANDARD_CSV, **options}).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """JSON lines, one object per line."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A columnar dataset by path; ``fmt`` is passed to Spark (``parquet``, ``delta`` where installed)."""
    return spark.read.format(fmt).load(path)


def write_files(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str,
    partition_by: list[str] | None = None,
    **options,
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` with one of the four save modes."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, got {mode!r}")
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, mode: str) -> None:
    """CSV with a header row; outer spaces stay, and quotes are doubled."""
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    write_files(df, path, "csv", mode, header=True, escape='"', maxRecordsPerFile=CSV_FILE_RECORDS, **kept)


def write_json(df: DataFrame, path: str, mode: str) -> None:
    write_files(df, path, "json", mode)


def write_parquet(df: DataFrame, path: str, mode: str) -> None:
    write_files(df, path, "parquet", mode)


def _arrow_type(field: T.StructField) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.DoubleType: pa.float64(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.BooleanType: pa.bool_(),
    }
    for spark_type, arrow_type in mapping.items():
        if isinstance(field.dataType, spark_type):
            return arrow_type
    raise TypeError(f"unsupported column type for zipped CSV: {field.dataType}")


def _zip_members_to_batches(batches: Iterator[pa.RecordBatch], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    types = {f.name: _arrow_type(f) for f in schema.fields}
    parsing = pa_csv.ParseOptions(newlines_in_values=True)
    converting = pa_csv.ConvertOptions(
        column_types=types, include_columns=list(types), include_missing_columns=True, null_values=[""], strings_can_be_null=True
    )
    for batch in batches:
        for content in batch.column("content"):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in archive.infolist():
                    if member.file_size and member.filename.lower().endswith(".csv"):
                        with archive.open(member) as raw:
                            yield from pa_csv.open_csv(raw, parse_options=parsing, convert_options=converting)


def read_zipped_csv(
    spark: SparkSession,
    path_glob: str,
    schema: T.StructType,
) -> DataFrame:
    """Rows of every CSV member of every ZIP archive matching ``path_glob``.

    Each archive is one ``binaryFile`` row; ``mapInArrow`` streams its members
    in Arrow batches, so archives are read in parallel and no member is held
    whole in memory. Members that are not ``.csv`` are skipped; the header
    line of each member names its columns, blank lines are no rows and empty
    fields are null.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(path_glob)
        .select("content")
    )
    # An archive cannot be split; Spark packs small archives into one task and
    # gives large ones their own, so the work spreads across archives.
    return archives.mapInArrow(
        lambda batches: _zip_members_to_batches(batches, schema), schema
    )
