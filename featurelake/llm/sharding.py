"""Documents dealt to shards by jump consistent hashing of their ids.

A document's shard follows from its id and the number of shards alone, without a table of
hash ranges. From shard ``b`` a document jumps on to ``(b + 1) / r``, rounded down, where ``r``
between 0 and 1 is drawn from the hash of its id and ``b``; the last jump below the number of
shards is its place. One more shard therefore only adds a place to jump to: it takes one
document in ``shards + 1``, and all others stay. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.session import store

SHARDS = 24
SIZE_OF_HEADER = 8
_USUAL_JUMPS = 48  # about ln(shards) + 1 jumps are made; more than these happen to next to no id


def jump_hash(shards: int, *key: Column) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key. Equal keys share a shard; nulls are values like any other."""

    def next_jump(shard: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(*key, shard), 11) + 1) / F.lit(float(1 << 53))
        return F.least((shard + 1) / drawn, F.lit(float(shards))).cast("long")

    def jump(shard: Column, _: Column) -> Column:
        return F.when(next_jump(shard) < shards, next_jump(shard)).otherwise(shard)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    first = F.lit(0).cast("long")
    if shards <= _USUAL_JUMPS:
        return jumps(first, shards).cast("int")
    rest = lambda shard: F.when(next_jump(shard) < shards, jumps(shard, shards)).otherwise(shard)
    return F.element_at(F.transform(F.array(jumps(first, _USUAL_JUMPS)), rest), 1).cast("int")


def _shard(shards: int, id_column: str, text_column: str) -> Column:
    """Documents without an id are told apart by their texts, so that they do not fill one shard."""
    return jump_hash(shards, F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column)))


def assign_shards(documents: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes (null: none) and a header of 8; ``slot`` numbers a shard's documents
    from 0 without gaps; ``grown_shard`` is the shard if there were one more. Repeated ids share a shard and
    have slots of their own. The table's other columns are not read.

    Slots are counted within each part of the input first and then moved on by the counts of earlier parts,
    so that no task holds a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Stored, since a second reading could cut the input into other parts.
    rows = store(
        documents.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + SIZE_OF_HEADER).cast("long").alias("size"), F.crc32(text).alias("crc"),
            _shard(shards, id_column, text_column).alias("shard"), _shard(shards + 1, id_column, text_column).alias("grown"),
            F.spark_partition_id().alias("part"),
        ),
        "shards",
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    begins = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "crc")) - 1
    return rows.withColumn("within", within).join(begins, ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("begin") + F.col("within")).alias("slot"),
        F.col("grown").alias("grown_shard"),
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> str:
    """Write the documents, with all their columns, to a new folder ``path``, one subfolder for each shard.

    Returns the column that the subfolders stand for: ``shard``, with underscores added while the documents
    have a column of that name.
    """
    name, taken = "shard", {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    placed = documents.withColumn(name, _shard(shards, id_column, text_column))
    placed.hint("rebalance", name).write.partitionBy(name).parquet(path)
    return name


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies among 24 shards, and where it would lie among 25."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
