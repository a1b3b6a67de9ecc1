"""Standard CSV files read by several tasks each, whatever their values hold.

A quoted value may contain line breaks, so a task that begins in the middle of a
file cannot tell from the text alone whether it stands inside a value. It can be
counted, though: a line with an odd number of quotes opens or closes a value that
runs over lines. Every task numbers such lines in its part of the file, the counts
of earlier parts are added, and a line lies inside a value if the number is odd.
Lines that are records of their own, nearly all, are parsed where they are; only
the pieces of records that run over lines are brought together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.session import store

# No delivered value contains this text: it marks fields that are empty without quotes.
_NULL = "\x00null"
PARSING = {"escape": '"', "multiLine": True, "nullValue": _NULL, "emptyValue": "", "maxCharsPerColumn": -1, "maxColumns": 100_000}


def _number_odd_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its place and the number of odd lines before it, within the task."""
    place = odd_before = 0
    for batch in batches:
        odd = batch.column("odd").to_numpy(zero_copy_only=False).astype(np.int64)
        before = odd_before + np.cumsum(odd) - odd
        places = np.arange(place, place + len(odd))
        place, odd_before = place + len(odd), odd_before + int(odd.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places), pa.array(before)], [*batch.schema.names, "place", "before"])


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the part of the file it was read in, its place there and ``odd`` if its quotes are."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    read = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value", (quotes % 2).cast("int").alias("odd")
    )
    # Stored, since a second reading could cut the files elsewhere.
    return store(read.mapInArrow(_number_odd_lines, "file string, part long, value string, odd int, place long, before long"), "csv-lines")


def _filled(line: str) -> Column:
    """Whether a line holds more than spaces."""
    return F.btrim(F.col(line), F.lit(" \t\r")) != ""


def _records(lines: DataFrame) -> DataFrame:
    """``record`` (its text, as delivered) and ``header`` (that of its file) of every record but blank ones and headers."""
    filled = F.when(_filled("value"), F.struct("place", "value"))
    parts = lines.groupBy("file", "part").agg(F.min("before").alias("first"), F.sum("odd").alias("odd_lines"), F.min(filled).alias("filled"))
    in_order = Window.partitionBy("file").orderBy("part")
    top = F.first("filled", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    parts = parts.select(
        "file", "part", "first", F.regexp_replace(top["value"], "^\ufeff|\r$", "").alias("header"),
        F.coalesce(F.sum("odd_lines").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        # The header is the first line of a file that is not blank.
        F.when(F.count("filled").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) == 0, F.col("filled.place")).alias("header_place"),
    )
    number = F.col("earlier") + F.col("before") - F.col("first")
    placed = lines.join(parts, ["file", "part"]).where("header_place IS NULL OR place != header_place").withColumn("number", number)
    alone = (F.col("number") % 2 == 0) & (F.col("odd") == 0)
    pieces = placed.where(~alone).groupBy("file", "header", F.floor(F.col("number") / 2).alias("record")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "place", "value"))), lambda p: p["value"]), "\n").alias("value")
    )
    rows = placed.where(alone).select("header", "value").unionByName(pieces.select("header", "value"))
    return rows.where(_filled("value")).select("header", F.regexp_replace("value", "\r$", "").alias("record"))


def _parsed(records: DataFrame, header: str, schema: T.StructType) -> DataFrame:
    """The schema's columns, found by their names in the header, of the records under it."""
    names = next(csv.reader([header]))
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"the header lacks columns: {sorted(missing)}")
    # Columns that are not asked for may share a name; they are numbered instead.
    fields = [schema[name] if name in schema.names else T.StructField(f"__{i}", T.StringType()) for i, name in enumerate(names)]
    row = F.from_csv("record", T.StructType(fields).toDDL(), PARSING)
    return records.where(F.col("header") == header).select(row.alias("row")).select([F.col(f"row.{name}") for name in schema.names])


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path``, each with a header line that names ``schema``'s columns in any order.

    Quotes inside a quoted value are doubled. An empty field is null and a quoted empty one is empty text; a value
    that its column's type does not allow is null. All other text comes back as delivered, outer spaces and line
    breaks included. Blank lines are no rows. Files without a quote open at their end are expected.
    """
    records = _records(_numbered_lines(spark, path))
    headers = [r[0] for r in records.select("header").distinct().collect()]  # as many as there are ways to order the columns
    if not headers:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [_parsed(records, header, schema) for header in headers])
