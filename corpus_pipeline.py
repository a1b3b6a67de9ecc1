"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet to the folder that the cluster shares and reads it again.

Document ids may repeat or be null. The first stage numbers the rows, and all stages tell
documents apart by that ``row_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.benchmark_search import find_benchmark_passages
from featurelake.llm.near_duplicates import group_near_duplicates
from featurelake.llm.quality_rules import judge_documents
from featurelake.llm.repeated_passages import remove_repeated_passages
from featurelake.llm.sequence_packing import TOKENIZER_FILE, pack_documents
from featurelake.session import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with their ``row_id``."""
    # Stored, since a second reading could number the rows differently.
    docs = store(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")
    kept = judge_documents(docs, "row_id").where("kept").select("row_id")
    return docs.join(kept, "row_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id in each group of near-duplicates; one without an id only if no other has one."""
    groups = group_near_duplicates(docs, "row_id").select("row_id", "component_id").join(docs.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))["row_id"]
    kept = groups.groupBy("component_id").agg(first.alias("row_id")).select("row_id")
    return docs.join(kept, "row_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur elsewhere; a document of nothing else stays, empty."""
    cleaned = remove_repeated_passages(docs, "row_id", as_text=True).select("row_id", F.col("kept").alias("text"))
    rest = docs.drop("text", "n_chars").join(cleaned, "row_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row_id")
    copies = found.where(F.size("hit_words") > 0).select("row_id")
    return docs.join(copies, "row_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of power-of-two lengths."""
    named = docs.select(F.struct("doc_id", "row_id").alias("document"), "text")
    packed = pack_documents(named, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "document")
    return packed.select("document.doc_id", *packed.columns[1:], "document.row_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
