"""CSV files cut into many parts: every value survives."""

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from featurelake.sources import files
from featurelake.sources.csv_records import read_csv_records
from featurelake.plans.schemas import parse_columns

SCHEMA = parse_columns("id bigint, name string, amount double, good boolean")


@pytest.fixture
def small_parts(spark):
    """Parts of 2 kB, so that they begin anywhere, also inside values."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def field(value):
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or any(c in text for c in '",\r\n') else text


def test_values_survive_whatever_part_they_lie_in(spark, small_parts, tmp_path):
    rng = random.Random(3)
    pieces = ['"', ",", "\n", "\r\n", "\r", "\\", " ", "é", "007", "2020-01-01", "x" * 300, "\n" * 40, 'a"\n"b', "null", "#"]
    rows = [(i, rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randint(1, 6)))]), rng.choice([None, 0.1, -1e-7]), i % 2 == 0) for i in range(900)]
    rows += [(5000, "y\n" * 3000, None, None)]
    rng.shuffle(rows)
    for number, end in enumerate(["\n", "\r\n"]):
        part = rows[number::2]
        lines = [",".join(map(field, r)) for r in part]
        text = end.join(["id,name,amount,good", *lines[:100], "", *lines[100:], ""] + [""] * number)
        (tmp_path / f"part{number}.csv").write_bytes(text.encode())
    (tmp_path / "other.csv").write_text('\n"good","id",more,name,more,amount\ntrue,-1,1,b,"2\n2",')
    found = read_csv_records(spark, str(tmp_path), SCHEMA)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert sorted(map(tuple, found.collect())) == sorted([*rows, (-1, "b", None, True)])


def test_files_that_spark_writes_come_back(spark, tmp_path):
    rows = [(1, " Tartu ", 1.5, True), (2, 'say "hi", ok\\', None, None), (3, "two\nlines\r\n", float("nan"), False), (4, "", 1e300, True), (5, None, 0.0, True)]
    files.write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "t"), "overwrite")
    found = {r["id"]: tuple(r) for r in read_csv_records(spark, str(tmp_path / "t"), SCHEMA).collect()}
    assert found.pop(3)[1] == rows[2][1]
    assert found == {r[0]: r for r in rows if r[0] != 3}


def test_files_without_rows_or_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,amount,good\n\n")
    assert read_csv_records(spark, str(tmp_path), SCHEMA).count() == 0
    (tmp_path / "b.csv").write_text("id,name\n1,x\n")
    with pytest.raises(ValueError, match="amount"):
        read_csv_records(spark, str(tmp_path), SCHEMA)


def test_large_file_is_read_by_several_tasks(spark, small_parts, tmp_path):
    spark.range(5000).select("id", F.lit("a\nb").alias("name"), F.lit(1.0).alias("amount"), F.lit(True).alias("good")).coalesce(1).write.csv(
        str(tmp_path / "one"), header=True
    )
    found = read_csv_records(spark, str(tmp_path / "one"), SCHEMA)
    assert found.where("name = 'a\nb'").select("id").distinct().count() == 5000


def test_zipped_members_without_blank_lines(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("x/1.csv", 'name,id,amount,good,other\n\n"a\nb",1,0.5,true,x\n\n,2,,,\n')
        archive.writestr("2.CSV", "id\r\n3\r\n\r\n")
        archive.writestr("3.csv", "")
        archive.writestr("notes.txt", "id\n9\n")
    found = sorted(map(tuple, files.read_zipped_csv(spark, str(tmp_path), SCHEMA).collect()))
    assert found == [(1, "a\nb", 0.5, True), (2, None, None, None), (3, None, None, None)]


def test_lines_are_stored_compressed(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("name\nfirst\nsecond\n")
    rows = read_csv_records(spark, str(path), parse_columns("name string"))
    assert rows.inputFiles() and all(f.endswith(".zstd.parquet") for f in rows.inputFiles())
