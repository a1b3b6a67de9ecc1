"""Writers, layered tables, the feature store and the repayment stream, on
small rows built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.plans import features as FT
from featurelake.plans.etl import read_typed_repayments
from featurelake.sources import files
from featurelake.sources.feature_store import Entity, FeatureStore, describe
from featurelake.sources.tables import ContractViolation, Lake, TableContract, check_rows

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
CONTRACT = TableContract(SCHEMA, primary_key=("id",))


def fresh():
    return tempfile.mkdtemp(prefix="featurelake-test-")


def rows(lake, name):
    return sorted(tuple(r) for r in lake.read(name).collect())


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_save_modes(spark, fmt):
    old = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    new = spark.createDataFrame([(3, "c"), (4, "d"), (5, "e")], SCHEMA)
    expected = {"append": (5, False), "overwrite": (3, False), "ignore": (2, False), "errorifexists": (2, True)}
    options = {"header": True} if fmt == "csv" else {}
    for mode, (count, fails) in expected.items():
        target = os.path.join(fresh(), "t")
        files.write_files(old, target, fmt, "overwrite", **options)
        failed = False
        try:
            files.write_files(new, target, fmt, mode, **options)
        except Exception:
            failed = True
        assert (spark.read.format(fmt).options(**options).load(target).count(), failed) == (count, fails)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver.t", CONTRACT)
    batch = spark.createDataFrame([(2, None), (3, "c")], SCHEMA)
    lake.upsert(batch, "silver.t", CONTRACT)
    assert rows(lake, "silver.t") == [(1, "a"), (2, None), (3, "c")]
    lake.upsert(batch, "silver.t", CONTRACT)
    assert rows(lake, "silver.t") == [(1, "a"), (2, None), (3, "c")]
    assert [c for c in lake.read("silver.t").columns] == ["id", "v"]


def test_checked_write_rejects_bad_batches_and_keeps_table(spark):
    lake = Lake(spark, fresh())
    lake.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), "silver.t", CONTRACT)
    bad = {
        "missing_column": spark.createDataFrame([(1,)], "id long"),
        "extra_column": spark.createDataFrame([(1, "a", 1)], "id long, v string, w int"),
        "wrong_type": spark.createDataFrame([(1, "a")], "id int, v string"),
        "null_key": spark.createDataFrame([(None, "a")], SCHEMA),
        "duplicate_key": spark.createDataFrame([(1, "a"), (1, "b")], SCHEMA),
    }
    for rule, batch in bad.items():
        with pytest.raises(ContractViolation) as caught:
            lake.overwrite(batch, "silver.t", CONTRACT)
        assert caught.value.rule == rule
        assert rows(lake, "silver.t") == [(1, "a")]
    # Names match ignoring case and come back in the contract's spelling.
    lake.overwrite(spark.createDataFrame([(2, "b")], "ID long, V string"), "silver.t", CONTRACT)
    assert lake.read("silver.t").columns == ["id", "v"]


def test_partitioned_upsert_moves_keys_out_of_old_partitions(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("month", T.IntegerType())])
    contract = TableContract(schema, primary_key=("id",), partition_by=("month",), properties={"Test": "test"})
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, 1), (2, 2)], schema), "silver.d", contract)
    lake.upsert(spark.createDataFrame([(1, 2)], schema), "silver.d", contract)
    got = lake.read("silver.d").groupBy("month").count().collect()
    assert {r["month"]: r["count"] for r in got} == {2: 2}
    assert lake.properties("silver.d") == {"Test": "test"}
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {lake.qualified('silver.d')}").collect()}
    assert props.get("Test") == "test"


def test_recovery_finishes_a_stopped_replace(spark):
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, "a")], SCHEMA), "silver.t", CONTRACT)
    staged = lake.path("silver.t") + "__staged"
    # A replace that stopped after staging: the staged copy is complete, the table is not.
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(staged)
    os.remove(os.path.join(lake.path("silver.t"), "_SUCCESS"))
    assert rows(lake, "silver.t") == [(1, "a"), (2, "b")]


PARTITIONED = TableContract(
    T.StructType([*SCHEMA.fields, T.StructField("p", T.IntegerType())]), primary_key=("id", "p"), partition_by=("p",), partitions_follow_key=True
)


def test_stopped_partition_upsert_loses_no_stored_row(spark, monkeypatch):
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], PARTITIONED.schema), "silver.t", PARTITIONED)

    def stop(name, contract, record):
        # The old partition is gone and the new one is not there yet.
        folder = os.path.join(lake.path("silver.t"), "p=1")
        for file in os.listdir(folder):
            os.remove(os.path.join(folder, file))
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(lake, "_publish", stop)
        with pytest.raises(InterruptedError):
            lake.upsert(spark.createDataFrame([(1, "new", 1)], PARTITIONED.schema), "silver.t", PARTITIONED)
    assert rows(lake, "silver.t") == [(1, "new", 1), (2, "b", 1), (3, "c", 2)]


@pytest.mark.parametrize("contract", [None, TableContract(SCHEMA)])
def test_failed_overwrite_keeps_the_stored_rows(spark, contract):
    lake = Lake(spark, fresh())
    lake.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver.t", contract)
    failing = spark.range(5).select("id", F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise("x").alias("v"))
    for write in (lake.overwrite, lake.recreate) if contract else (lake.overwrite,):
        with pytest.raises(Exception, match="made to fail"):
            write(failing, "silver.t", contract)
        assert rows(lake, "silver.t") == [(1, "a"), (2, "b")]
    lake.upsert(spark.createDataFrame([(2, "c")], SCHEMA), "silver.t", CONTRACT)
    assert rows(lake, "silver.t") == [(1, "a"), (2, "c")]


def test_partition_whose_keys_all_go_becomes_empty(spark):
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, "a", 1), (3, "c", 2)], PARTITIONED.schema), "silver.t", PARTITIONED)
    keys = spark.createDataFrame([(1, 1)], "id long, p int")
    lake.replace_keys(spark.createDataFrame([], PARTITIONED.schema), keys, "silver.t", PARTITIONED)
    assert rows(lake, "silver.t") == [(3, "c", 2)]


def test_append_without_a_contract_keeps_the_stored_one(spark):
    lake = Lake(spark, fresh())
    lake.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), "silver.t", CONTRACT)
    record = os.path.join(lake.path("silver.t"), "_contract.json")
    before = open(record).read()
    lake.append(spark.createDataFrame([(2, "b")], SCHEMA), "silver.t")
    assert open(record).read() == before


def test_csv_keeps_every_value(spark):
    values = [(1, " Tartu "), (2, 'say "hi", ok'), (3, "two\nlines"), (4, "Põlva, Võru")]
    path = os.path.join(fresh(), "csv")
    files.write_csv(spark.createDataFrame(values, SCHEMA), path, "overwrite")
    assert sorted(map(tuple, files.read_csv_schema(spark, path, SCHEMA).collect())) == values


def test_table_names_resolve_per_environment(spark):
    root = fresh()
    Lake(spark, root, env="test").overwrite(spark.createDataFrame([(1, "t")], SCHEMA), "silver.t", CONTRACT)
    Lake(spark, root, env="dev").overwrite(spark.createDataFrame([(2, "d")], SCHEMA), "silver.t", CONTRACT)
    assert rows(Lake(spark, root, env="test"), "silver.t") == [(1, "t")]
    with pytest.raises(KeyError):
        Lake(spark, root, env="prod").read("silver.t")


def test_feature_store_latest_history_backfill_and_widening(spark):
    entity = Entity("e", "id", "run_date")
    store = FeatureStore(Lake(spark, fresh()))

    def group(day, values, name="f"):
        df = spark.createDataFrame([(i, day, v) for i, v in values], f"id long, run_date date, {name} double")
        return df.select("id", "run_date", describe(name, name, "test", "a feature"))

    day1, day2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    store.write(entity, group(day2, [(1, 2.0), (2, 2.0)]))
    store.write(entity, group(day1, [(1, 1.0), (3, 1.0)]))
    latest = {r["id"]: (r["run_date"], r["f"]) for r in store.latest(entity).collect()}
    assert latest == {1: (day2, 2.0), 2: (day2, 2.0), 3: (day1, 1.0)}
    assert store.history(entity).count() == 4
    assert {r["id"] for r in store.history(entity, on=day1).collect()} == {1, 3}
    # A new group widens the table; an incoming null replaces a stored value.
    store.write(entity, group(day2, [(1, None)], name="g"))
    store.write(entity, group(day2, [(2, None)]))
    latest = {r["id"]: (r["f"], r["g"]) for r in store.latest(entity).collect()}
    assert latest == {1: (2.0, None), 2: (None, None), 3: (1.0, None)}
    meta = store.latest(entity).schema["f"].metadata
    assert meta["category"] == "test"
    assert set(store.history(entity).columns) == {"id", "run_date", "f", "g"}


def test_upsert_rewrites_only_touched_partitions(spark):
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("v", T.StringType()), T.StructField("month", T.IntegerType())]
    )
    contract = TableContract(schema, primary_key=("id",), partition_by=("month",), partitions_follow_key=True)
    lake = Lake(spark, fresh())
    lake.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 2)], schema), "silver.p", contract)
    month_one = os.path.join(lake.path("silver.p"), "month=1")
    before = sorted(os.listdir(month_one))
    lake.upsert(spark.createDataFrame([(2, "B", 2), (4, "d", 3)], schema), "silver.p", contract)
    assert sorted(os.listdir(month_one)) == before
    got = sorted((r["id"], r["v"], r["month"]) for r in lake.read("silver.p").collect())
    assert got == [(1, "a", 1), (2, "B", 2), (3, "c", 2), (4, "d", 3)]


def test_large_csv_tables_are_several_files(spark, tmp_path):
    path = str(tmp_path / "numbers")
    files.write_csv(spark.range(0, 2_500_000, 1, 1), path, "overwrite")
    assert len(list((tmp_path / "numbers").glob("*.csv"))) == 3
    assert files.read_csv_schema(spark, path, T.StructType([T.StructField("id", T.LongType())])).count() == 2_500_000


def test_tables_are_stored_with_zstd(spark):
    lake = Lake(spark, fresh())
    lake.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), "silver.t", CONTRACT)
    assert all(".zstd." in name for name in lake.read("silver.t").inputFiles())


def test_null_key_is_found_without_counting_rows_per_key(spark):
    batch = spark.range(1000).selectExpr("nullif(id, 7) AS id", "'a' AS value")
    contract = TableContract(batch.schema, primary_key=("id",))
    spark.sparkContext.setJobGroup("null-key", "null key")
    try:
        with pytest.raises(ContractViolation, match="null_key"):
            check_rows(batch, contract)
        # One job for the partial counts and one for their sum; counting per key takes a third.
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("null-key")) <= 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_unshuffled_overwrite_checks_rows_before_they_become_the_table(spark):
    lake = Lake(spark, fresh())
    schema = T.StructType([*SCHEMA.fields, T.StructField("p", T.IntegerType())])
    contract = TableContract(schema, primary_key=("id",), partition_by=("p",), partitions_follow_key=True)
    batch = lambda *values: spark.createDataFrame(values, schema)
    for bad in [batch((1, "a", 1), (1, "b", 2)), batch((None, "a", 1))]:
        with pytest.raises(ContractViolation):
            lake.overwrite_unshuffled(bad, "silver.t", contract)
        assert not lake.exists("silver.t")
    lake.overwrite_unshuffled(batch((1, "a", 1), (2, "b", 2)), "silver.t", contract)
    with pytest.raises(ContractViolation):
        lake.overwrite_unshuffled(batch((3, "c", 1), (3, "d", 1)), "silver.t", contract)
    assert rows(lake, "silver.t") == [(1, "a", 1), (2, "b", 2)]
    lake.overwrite_unshuffled(batch((2, "x", 2), (4, "y", 3)), "silver.t", contract)
    assert rows(lake, "silver.t") == [(2, "x", 2), (4, "y", 3)]
    lake.upsert(batch((4, "z", 3)), "silver.t", contract)
    assert rows(lake, "silver.t") == [(2, "x", 2), (4, "z", 3)]
