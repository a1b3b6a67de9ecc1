"""Feature analysis, model training and scoring, and drift monitoring jobs.

All read the loan feature tables written by the feature job (run on the given
exports) and return DataFrames. Only small summaries reach the driver: the
correlation matrix for feature selection, drift summary numbers and metric
scalars.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import drift, models, stats
from featurelake.plans import feature_jobs as FJ
from featurelake.plans import features as FT
from featurelake.plans import jobs
from featurelake.plans.schemas import MONITORING_CONTRACT
from featurelake.session import cut_lineage
from featurelake.sources import fs
from featurelake.sources.feature_store import FeatureStore
from featurelake.sources.tables import TableContract

NUMERIC_FEATURES = FJ.TRAINING_FEATURES
CATEGORICAL_FEATURES = ["AgeGroup", "Country", "Education", "Gender", "HomeOwnershipType", "MaritalStatus"]
DRIFT_FEATURES = NUMERIC_FEATURES + [f"interest_repayment_sum_{w}" for w in FT.WINDOWS]
MONITORING_LOG = "gold.tbl_data_monitoring"
PREDICTIONS = "gold.tbl_defaults_predictions"
CANDIDATE_METRICS = "gold.tbl_candidate_metrics"
MODEL_COMPARISON = "gold.tbl_model_comparison"
MODEL_STAGES = "gold.tbl_model_stages"
CANDIDATE, PRODUCTION = "candidate", "production"
PRODUCTION_STAGE = "Production"
SEED = 42
PRODUCTION_SEED = 7


def _latest(spark: SparkSession, data_dir: str, job: str) -> tuple[FeatureStore, DataFrame]:
    store = FJ.new_store(spark, job)
    FJ.run_features(store, spark, data_dir, FJ.RUN_DATE)
    return store, store.latest(FT.LOANS)


# -- analysis -----------------------------------------------------------------
def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and defaulters per value of six categorical features."""
    _, latest = _latest(spark, data_dir, "histogram")
    return stats.target_histogram(latest, "label", CATEGORICAL_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson r| of every pair of the 14 numeric loan features."""
    _, latest = _latest(spark, data_dir, "correlation")
    return stats.correlation_table(latest, NUMERIC_FEATURES)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson r| of each numeric loan feature with the label."""
    _, latest = _latest(spark, data_dir, "target-correlation")
    return stats.target_correlation_table(latest, NUMERIC_FEATURES, "label")


def select_features(latest: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, max_features: int = 3) -> list[tuple[int, str, float]]:
    corr = stats.correlation_pairs(latest, features, "label")
    target = {f: corr[(f, "label")] for f in features}
    pairs = {k: v for k, v in corr.items() if k[1] != "label"}
    return stats.forward_selection(features, target, pairs, max_features=max_features, max_iter=30)


def selection_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three features chosen by forward search on correlation merit."""
    _, latest = _latest(spark, data_dir, "selection")
    steps = select_features(latest)
    return spark.createDataFrame(steps, "step int, feature string, merit double")


# -- training -----------------------------------------------------------------
def labelled_features(latest: DataFrame, features: Sequence[str]) -> DataFrame:
    """Labelled loans (LoanID, label) with chosen latest features, nulls as 0.

    The latest table carries the gap label of every labelled loan (rows from
    other groups only have a null label), so the label is not recomputed.
    """
    return latest.where(F.col("label").isNotNull()).select(
        F.col("LoanId").alias("LoanID"),
        F.col("label").cast("int").alias("label"),
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features],
    )


def fit_candidate(latest: DataFrame, seed: int = SEED, chosen: Sequence[str] | None = None):
    """Split labelled loans by id hash and fit a forest on the chosen features
    (selected by correlation merit unless given); returns (model, holdout rows)."""
    chosen = list(chosen) if chosen else [f for _, f, _ in select_features(latest)]
    # The forest makes several passes over its input: cut the lineage once.
    rows = cut_lineage(labelled_features(latest, chosen))
    holdout = models.holdout_flag("LoanID")
    model = models.train_forest(rows.where(~holdout), chosen, "label", seed=seed, max_evals=1)
    return model, rows.where(holdout)


def model_path(store: FeatureStore, name: str) -> str:
    return f"{store.lake.root}/models/{name}"


def train_candidate(store: FeatureStore, latest: DataFrame) -> DataFrame:
    """Fit and store a candidate model and its holdout metrics; returns the scored holdout."""
    spark = latest.sparkSession
    model, holdout = fit_candidate(latest)
    models.save_model(spark, model, model_path(store, CANDIDATE))
    scored = cut_lineage(models.score(model, holdout, keep=["LoanID", "label"]))
    record_metrics(store, scored)
    return scored


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about 80% of labelled loans (by id hash) and predict the rest."""
    store, latest = _latest(spark, data_dir, "train")
    return train_candidate(store, latest)


def record_metrics(store: FeatureStore, scored: DataFrame) -> DataFrame:
    """Store the holdout metrics of a scored candidate (class-1 probability as score)."""
    table = models.metrics(scored.withColumnRenamed("probability", "score"))
    store.lake.overwrite(table, CANDIDATE_METRICS, TableContract(table.schema, primary_key=("metric",)))
    return store.lake.read(CANDIDATE_METRICS)


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, fit and store a candidate model; returns its holdout metrics."""
    store, latest = _latest(spark, data_dir, "training-run")
    train_candidate(store, latest)
    return store.lake.read(CANDIDATE_METRICS)


def predictions(model: models.TrainedModel, latest: DataFrame) -> DataFrame:
    """A boolean default prediction for every id of the latest table."""
    scored = models.score(model, latest, keep=["LoanId"])
    return scored.select("LoanId", (F.col("prediction") == 1).alias("prediction"))


def batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's prediction for every current loan."""
    store, latest = _latest(spark, data_dir, "score")
    model, _ = fit_candidate(latest)
    path = f"{store.lake.root}/models/candidate"
    models.save_model(spark, model, path)
    return predictions(models.load_model(spark, path), latest)


def prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current loan with the production model and store the predictions. A store without
    a production model gets a trained candidate as its first one."""
    store, latest = _latest(spark, data_dir, "prediction-run")
    if production_model(store) is None:
        stage_model(store, fit_candidate(latest)[0], PRODUCTION_STAGE)
    return score_with_production(store, latest)


def production_model(store: FeatureStore) -> models.TrainedModel | None:
    """The model that the last promotion left in production, if there is one."""
    if not store.lake.exists(MODEL_STAGES):
        return None
    stage = store.lake.read(MODEL_STAGES).where(F.col("stage") == PRODUCTION_STAGE).first()
    return models.load_model(store.spark, model_path(store, stage["name"])) if stage else None


def score_with_production(store: FeatureStore, latest: DataFrame) -> DataFrame:
    """Replace the stored predictions by those of the production model for every loan of the latest features."""
    production = production_model(store)
    if production is None:
        raise LookupError("no model is in production")
    rows = predictions(production, latest)
    contract = TableContract(
        T.StructType([T.StructField("LoanId", T.StringType()), T.StructField("prediction", T.BooleanType())]),
        primary_key=("LoanId",),
    )
    store.lake.overwrite(rows, PREDICTIONS, contract)
    return store.lake.read(PREDICTIONS)


def train_production(store: FeatureStore, latest: DataFrame) -> None:
    """Fit and store a first production model, for feature stores that have none yet."""
    model, _ = fit_candidate(latest, seed=PRODUCTION_SEED)
    models.save_model(latest.sparkSession, model, model_path(store, PRODUCTION))


def compare_stored(store: FeatureStore, latest: DataFrame) -> DataFrame:
    """Load the stored candidate and production models, compare them on the holdout, paired by
    LoanID, and store the outcome. Without a production model the candidate wins."""
    spark = latest.sparkSession
    holdout = labelled_features(latest, NUMERIC_FEATURES).where(models.holdout_flag("LoanID"))
    candidate = models.load_model(spark, model_path(store, CANDIDATE))
    scored = models.score(candidate, holdout, keep=["LoanID", "label"]).withColumnRenamed("prediction", "challenger")
    has_champion = fs.exists(spark, model_path(store, PRODUCTION))
    if has_champion:
        production = models.load_model(spark, model_path(store, PRODUCTION))
        champion = models.score(production, holdout, keep=["LoanID"])
        scored = scored.join(champion.select("LoanID", F.col("prediction").alias("champion")), on="LoanID")
    comparison = models.compare(scored, "label", "champion" if has_champion else None, "challenger")
    store.lake.overwrite(comparison, MODEL_COMPARISON, TableContract(comparison.schema))
    return store.lake.read(MODEL_COMPARISON)


def evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new candidate with the production model on the holdout."""
    store, latest = _latest(spark, data_dir, "evaluation-run")
    train_production(store, latest)
    train_candidate(store, latest)
    return compare_stored(store, latest)


# -- promotion ----------------------------------------------------------------
def store_staged_model(store: FeatureStore, rows: DataFrame, stage: str) -> None:
    """Fit a classifier on labelled ``rows`` and store it under its stage; without rows there is none."""
    if not rows.isEmpty():
        stage_model(store, models.train_forest(rows, NUMERIC_FEATURES, "label", seed=SEED), stage)


def stage_model(store: FeatureStore, model: models.TrainedModel, stage: str) -> None:
    """Store a model under a new name and stage; the one that had this stage is archived."""
    name = f"loans-{uuid.uuid4().hex[:12]}"
    models.save_model(store.spark, model, model_path(store, name))
    replaced = store.lake.read(MODEL_STAGES).where(F.col("stage") == stage).collect() if store.lake.exists(MODEL_STAGES) else []
    rows = store.spark.createDataFrame([(name, stage), *((r["name"], "Archived") for r in replaced)], "name string, stage string")
    store.lake.upsert(rows, MODEL_STAGES, TableContract(rows.schema, primary_key=("name",)))


def promote_better(store: FeatureStore, unseen: DataFrame) -> DataFrame:
    """Load the stored models, score ``unseen`` labelled rows with each, and record their new stages.

    The staged model replaces the production model if it is at least as accurate, or if there is none.
    """
    spark = unseen.sparkSession
    stages = {r["stage"]: r["name"] for r in store.lake.read(MODEL_STAGES).where(F.col("stage").isin("Production", "Staging")).collect()}
    found = {}
    for stage, name in stages.items():
        scored = models.score(models.load_model(spark, model_path(store, name)), unseen, keep=["LoanID", "label"])
        found[stage] = models.accuracy(scored).first()
    after = {stage: stage for stage in stages}
    if "Staging" in found:
        ours, theirs = found["Staging"]["accuracy"], found["Production"]["accuracy"] if "Production" in found else None
        if "Production" not in found or (ours is not None and ours >= theirs):
            after = {"Staging": "Production", "Production": "Archived"}
    rows = [(name, stage, after[stage], found[stage]["rows"], found[stage]["accuracy"]) for stage, name in stages.items()]
    result = spark.createDataFrame(rows, "name string, stage_before string, stage_after string, evaluated_loans long, accuracy double")
    changed = result.select("name", F.col("stage_after").alias("stage"))
    store.lake.upsert(changed, MODEL_STAGES, TableContract(changed.schema, primary_key=("name",)))
    return result.drop("name")


def compare_staged_models(
    store: FeatureStore, spark: SparkSession, data_dir: str, inputs: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Store a production model of loans issued before 2018 and a staged one of loans issued before
    2019, compare both on loans issued in 2020 and make the winner the production model."""
    FJ.run_features(store, spark, data_dir, FJ.RUN_DATE, inputs)
    issued = jobs.typed_loans(spark, data_dir, ["LoanId", "LoanDate"]).withColumnRenamed("LoanId", "LoanID")
    rows = labelled_features(store.latest(FT.LOANS), NUMERIC_FEATURES).join(issued, "LoanID")
    # A forest draws its samples by partition and place, so both are fixed for equal models in every run.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(rows.repartition(parts, "LoanID").sortWithinPartitions("LoanID"))
    store_staged_model(store, rows.where(F.col("LoanDate") < F.lit(dt.date(2018, 1, 1))), "Production")
    store_staged_model(store, rows.where(F.col("LoanDate") < F.lit(dt.date(2019, 1, 1))), "Staging")
    return promote_better(store, rows.where(F.year("LoanDate") == 2020))


def promotion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a stored candidate with the stored production model and promote the better one."""
    return compare_staged_models(FJ.new_store(spark, "promotion-run"), spark, data_dir)


# -- drift --------------------------------------------------------------------
def snapshots(spark: SparkSession, data_dir: str):
    store = FJ.two_runs_store(spark, data_dir)
    return store, store.history(FT.LOANS, on=FJ.PREVIOUS_RUN_DATE), store.history(FT.LOANS, on=FJ.RUN_DATE)


def drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test per model feature between the 2021-12-30 and 2021-12-31 snapshots."""
    _, previous, current = snapshots(spark, data_dir)
    return drift.ks_test(previous, current, DRIFT_FEATURES)


def drift_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonferroni threshold and drift flag over the per-feature tests."""
    return drift.verdict(drift_tests(spark, data_dir))


def log_verdict(store: FeatureStore, log: DataFrame, verdict: DataFrame, day: dt.date, entity: str) -> DataFrame:
    """Upsert one verdict per (Date, Entity_name) into the stored monitoring log."""
    lake = store.lake
    if not lake.exists(MONITORING_LOG):
        lake.overwrite(log, MONITORING_LOG, MONITORING_CONTRACT)
    row = verdict.select(
        F.lit(day).cast("date").alias("Date"), F.lit(entity).alias("Entity_name"), "Threshold", "Is_Drift"
    )
    lake.upsert(row, MONITORING_LOG, MONITORING_CONTRACT)
    return lake.read(MONITORING_LOG)


def _monitoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/monitoring_log.parquet")


def drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring log after upserting today's verdict for entity 'loans'."""
    store, previous, current = snapshots(spark, data_dir)
    verdict = drift.verdict(drift.ks_test(previous, current, DRIFT_FEATURES))
    return log_verdict(store, _monitoring_log(spark, data_dir), verdict, FJ.RUN_DATE, "loans")


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of Interest in both snapshots on one 50-point grid."""
    _, previous, current = snapshots(spark, data_dir)
    return drift.density(previous, current, "Interest", 50)


def monitor(spark: SparkSession, data_dir: str):
    """Test today's snapshot against yesterday's, log the verdict, and say what next."""
    store, previous, current = snapshots(spark, data_dir)
    verdict = drift.verdict(drift.ks_test(previous, current, DRIFT_FEATURES))
    log = log_verdict(store, _monitoring_log(spark, data_dir), verdict, FJ.RUN_DATE, "loans")
    today = log.where((F.col("Date") == F.lit(FJ.RUN_DATE)) & (F.col("Entity_name") == "loans"))
    result = today.withColumn("next_step", F.when(F.col("Is_Drift"), F.lit("retrain")).otherwise(F.lit("stop")))
    return store, result


def monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift check: the logged verdict and the next step."""
    return monitor(spark, data_dir)[1]


def retrain_on_drift(store: FeatureStore, latest: DataFrame, is_drift: bool) -> DataFrame:
    """On drift, train and store a candidate and compare it with the production model; otherwise do nothing."""
    winner = None
    if is_drift:
        if not fs.exists(latest.sparkSession, model_path(store, PRODUCTION)):
            train_production(store, latest)
        train_candidate(store, latest)
        winner = compare_stored(store, latest).first()["winner"]
    return latest.sparkSession.createDataFrame([(is_drift, is_drift, winner)], "Is_Drift boolean, retrained boolean, winner string")


def retraining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for drift, log the verdict, and retrain only if there is any."""
    store, result = monitor(spark, data_dir)
    return retrain_on_drift(store, store.latest(FT.LOANS), bool(result.first()["Is_Drift"]))
