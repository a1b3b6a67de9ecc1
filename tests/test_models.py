"""Training, comparison and promotion of stored models, and retraining on drift."""

import pytest
from pyspark.sql import functions as F

from featurelake.operators import drift
from featurelake.plans import feature_jobs
from featurelake.plans import features as FT
from featurelake.plans import model_jobs as mj
from featurelake.sources import fs


@pytest.fixture(scope="module")
def store(spark, data_root):
    store = feature_jobs.new_store(spark, "model-tests")
    feature_jobs.run_features(store, spark, f"{data_root}/sf0.001", feature_jobs.RUN_DATE)
    return store


def drifted(before, after):
    return drift.verdict(drift.ks_test(before, after, mj.NUMERIC_FEATURES)).first()["Is_Drift"]


def test_retraining_only_on_drift(spark, store):
    latest = store.latest(FT.LOANS)
    outputs = lambda: [
        fs.exists(spark, mj.model_path(store, mj.CANDIDATE)),
        store.lake.exists(mj.CANDIDATE_METRICS),
        store.lake.exists(mj.MODEL_COMPARISON),
    ]
    calm = mj.retrain_on_drift(store, latest, drifted(latest, latest)).first()
    assert tuple(calm) == (False, False, None)
    assert outputs() == [False] * 3

    dearer = latest.withColumn("Interest", F.col("Interest") + 50)
    found = mj.retrain_on_drift(store, latest, drifted(latest, dearer)).first()
    assert found["Is_Drift"] and found["retrained"] and found["winner"] in ("challenger", "champion")
    assert outputs() == [True] * 3
    assert {r["metric"] for r in store.lake.read(mj.CANDIDATE_METRICS).collect()} == {"accuracy", "precision", "recall", "f1", "roc_auc"}


def made_up_loans(spark, turned):
    """Invented loans whose label follows their interest, or the opposite of it."""
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("LoanID"),
        ((F.col("id") % 2) if not turned else 1 - F.col("id") % 2).cast("int").alias("label"),
        *[((F.col("id") % 2) * 10.0 if f == "Interest" else F.lit(1.0)).alias(f) for f in mj.NUMERIC_FEATURES],
    )
    return rows


@pytest.mark.parametrize("production_is_right", [True, False])
def test_better_model_is_promoted(spark, production_is_right):
    store = feature_jobs.new_store(spark, "promotion-tests")
    mj.store_staged_model(store, made_up_loans(spark, turned=not production_is_right), "Production")
    mj.store_staged_model(store, made_up_loans(spark, turned=production_is_right), "Staging")
    got = {r["stage_before"]: (r["stage_after"], r["evaluated_loans"], r["accuracy"]) for r in mj.promote_better(store, made_up_loans(spark, False)).collect()}
    if production_is_right:
        assert got == {"Production": ("Production", 400, 1.0), "Staging": ("Staging", 400, 0.0)}
    else:
        assert got == {"Production": ("Archived", 400, 0.0), "Staging": ("Production", 400, 1.0)}
    stages = [r["stage"] for r in store.lake.read(mj.MODEL_STAGES).collect()]
    assert stages.count("Production") == 1


def test_candidate_without_rival_is_promoted(spark):
    store = feature_jobs.new_store(spark, "promotion-tests")
    mj.store_staged_model(store, made_up_loans(spark, False).limit(0), "Production")
    mj.store_staged_model(store, made_up_loans(spark, False), "Staging")
    assert [tuple(r) for r in mj.promote_better(store, made_up_loans(spark, False)).collect()] == [("Staging", "Production", 400, 1.0)]


def test_scoring_uses_the_promoted_model(spark):
    store = feature_jobs.new_store(spark, "promotion-tests")
    latest = made_up_loans(spark, False).withColumnRenamed("LoanID", "LoanId")
    right = lambda: mj.score_with_production(store, latest).join(latest, "LoanId").where(F.col("prediction") == (F.col("label") == 1)).count()
    with pytest.raises(LookupError):
        mj.score_with_production(store, latest)
    mj.store_staged_model(store, made_up_loans(spark, True), "Production")
    mj.store_staged_model(store, made_up_loans(spark, False), "Staging")
    assert right() == 0
    mj.promote_better(store, made_up_loans(spark, False))
    assert right() == 400
    # The next candidate leaves the model in production alone.
    mj.store_staged_model(store, made_up_loans(spark, True), "Staging")
    assert right() == 400
