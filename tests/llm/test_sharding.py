"""Jump hashing against the plain loop, on small rows that the tests build."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelake.llm.sharding import assign_shards, jump_hash, write_shards
from featurelake.session import run_dir


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"text {i % 50} é") for i in range(3000)] + [(7, "again"), (7, "again"), (8, None), (9, "")]
    rows += [(None, f"unnamed {i}") for i in range(300)] + [(None, None)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, size string").repartition(5)


def test_every_document_has_a_place(documents):
    rows = assign_shards(documents, 24).collect()
    assert len(rows) == documents.count()
    for shard in range(24):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 70
    expected = Counter((r["doc_id"], len((r["text"] or "").encode()) + 8, zlib.crc32((r["text"] or "").encode())) for r in documents.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected
    assert len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1


@pytest.mark.parametrize("shards", [1, 5, 48, 49, 700])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    ids = spark.range(20_000).select("id", jump_hash(shards, F.col("id")).alias("now"), jump_hash(shards + 1, F.col("id")).alias("then"))
    rows = ids.collect()
    moved = [r for r in rows if r["now"] != r["then"]]
    assert all(r["then"] == shards for r in moved)
    assert abs(len(moved) - 20_000 / (shards + 1)) < 6 * (20_000 / (shards + 1)) ** 0.5
    assert all(0 <= r["now"] < shards for r in rows)


def test_shards_equal_the_plain_loop(spark):
    rows = spark.range(300).select("id", jump_hash(60, F.col("id")).alias("shard")).collect()
    steps = spark.range(300).crossJoin(spark.range(60).select(F.col("id").alias("at")))
    drawn = {(r["id"], r["at"]): r["h"] for r in steps.select("id", "at", F.xxhash64("id", "at").alias("h")).collect()}
    for row in rows:
        shard, following = 0, 0
        while following < 60:
            shard = following
            following = int((shard + 1) / ((((drawn[row["id"], shard] % (1 << 64)) >> 11) + 1) / (1 << 53)))
        assert row["shard"] == shard


def test_written_shards_hold_every_row(spark, documents):
    for table, name in ((documents, "shard"), (documents.withColumnRenamed("size", "Shard"), "shard_")):
        path = run_dir(spark, "shards-test")
        assert write_shards(table, path, 6) == name
        back = spark.read.parquet(path)
        assert Counter(back.drop(name).collect()) == Counter(table.collect())
        assert {r[0] for r in back.select(name).distinct().collect()} == set(range(6))


def test_no_python_workers(documents):
    plan = assign_shards(documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(documents):
    assert assign_shards(documents.limit(0)).count() == 0
