"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import tempfile

from featurelake.operators.windows import trailing
from featurelake.plans import feature_jobs, jobs
from featurelake.plans import features as FT
from featurelake.sources.feature_store import FeatureStore
from featurelake.sources.tables import Lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (jobs.top_borrowers, jobs.default_labels, feature_jobs.interest_sums, jobs.gaps_between_repayments):
        text = plan(job(spark, sf0001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_trailing_windows_need_one_shuffle(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.createDataFrame([("a", dt.date(2021, 12, 1), 1.0)], "key string, time date, value double").write.parquet(path)
    df = trailing(spark.read.parquet(path), "key", "time", dt.date(2021, 12, 31), ["30d", "60d", "90d"], "value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in text


def test_typing_repayments_moves_rows_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.typed_repayments(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange") == 1


def test_orphans_are_found_before_rows_are_summed(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.orphans(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # The plan prints the last step first.
    assert "REPARTITION_BY_COL" not in text.split("SortMergeJoin")[1]


def test_gap_label_reuses_the_join(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.default_labels(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert text.count("FileScan") == 2
    # The plan prints the last step first: window and label come before the join, without an exchange.
    assert "Window" in text.split("SortMergeJoin")[0]
    assert "Exchange" not in text.split("SortMergeJoin")[0]


def test_snapshot_reads_one_run_date(spark):
    store = FeatureStore(Lake(spark, tempfile.mkdtemp(prefix="featurelake-plan-")))
    for day in (dt.date(2021, 1, 1), dt.date(2021, 1, 2)):
        group = spark.createDataFrame([(1, day, 1.0)], "LoanId long, run_date date, f double")
        store.write(FT.LOANS, group)
    snapshot = store.history(FT.LOANS, on=dt.date(2021, 1, 1))
    text = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in text
    assert snapshot.count() == 1
