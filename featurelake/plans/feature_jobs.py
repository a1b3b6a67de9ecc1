"""Feature jobs over a folder of delivered exports.

Each takes a SparkSession and the exports folder and returns a DataFrame;
jobs that store features use a fresh feature store under the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.plans import features as FT
from featurelake.plans import jobs
from featurelake.session import store as keep
from featurelake.sources.feature_store import FeatureStore

RUN_DATE = dt.date(2021, 12, 31)
PREVIOUS_RUN_DATE = dt.date(2021, 12, 30)
BACKFILL_DATE = dt.date(2021, 11, 30)
LATER_RUN_DATE = dt.date(2022, 1, 31)
ANCHOR_AS_OF = dt.date(2019, 6, 30)

JOIN_COLUMNS = ["LoanId", "LoanDate", "MaturityDate_Original"]


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.joined_rows(spark, data_dir, JOIN_COLUMNS)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = jobs.typed_loans(spark, data_dir, FT.STATIC_LOAN_COLUMNS)
    return FT.labelled_loans(loans, FT.labels(_joined(spark, data_dir)))


def new_store(spark: SparkSession, job: str) -> FeatureStore:
    return FeatureStore(jobs.new_lake(spark, job))


# -- groups -----------------------------------------------------------------
def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year age group of every typed loan."""
    loans = jobs.typed_loans(spark, data_dir, ["LoanId", "Age"])
    return loans.select("LoanId", "Age", FT.age_group().alias("AgeGroup"))


def personal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.static_groups(_labelled(spark, data_dir), RUN_DATE, ["personal"])


def finance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.static_groups(_labelled(spark, data_dir), RUN_DATE, ["finance"])


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.static_groups(_labelled(spark, data_dir), RUN_DATE, ["loans"])


def interest_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest repaid per loan in the 30, 60 and 90 days up to 2021-12-31."""
    return FT.interest_windows(_joined(spark, data_dir), RUN_DATE)


def repayment_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayments per loan in the 30, 60 and 90 days up to 2021-12-31."""
    return FT.repayment_counts(_joined(spark, data_dir), RUN_DATE)


def anchored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment counts in windows ending at each loan's own anchor date."""
    return FT.anchored_repayment_counts(_joined(spark, data_dir), ANCHOR_AS_OF)


def merged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loan feature groups of 2021-12-31 combined into one row per id."""
    return FT.merged_features(_labelled(spark, data_dir), _joined(spark, data_dir), RUN_DATE)


# -- store ------------------------------------------------------------------
def prepared_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The joined repayments (only the columns the groups use) and the labelled
    loans, stored once in the shared folder. They do not depend
    on the run date, so several runs over the same exports can share them."""
    joined = keep(
        _joined(spark, data_dir).select("LoanID", "Date", "InterestRepayment", "LoanDate", "MaturityDate_Original"), "feature-repayments"
    )
    loans = jobs.typed_loans(spark, data_dir, FT.STATIC_LOAN_COLUMNS)
    return joined, keep(FT.labelled_loans(loans, FT.labels(joined)), "labelled-loans")


def run_features(
    store: FeatureStore,
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date,
    inputs: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Compute every loan feature group for ``run_date`` and write latest and history."""
    joined, labelled = inputs or prepared_inputs(spark, data_dir)
    store.write(FT.LOANS, FT.merged_features(labelled, joined, run_date))


def feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature run on empty stores; returns the latest table."""
    store = new_store(spark, "feature-run")
    run_features(store, spark, data_dir, RUN_DATE)
    return _ordered(store.latest(FT.LOANS))


def _ordered(df: DataFrame) -> DataFrame:
    keys = ["LoanId", "run_date"]
    return df.select(*keys, *[c for c in df.columns if c not in keys])


def two_runs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature runs for 2021-12-30 then 2021-12-31; returns the history table."""
    store = two_runs_store(spark, data_dir)
    return store.history(FT.LOANS)


def two_runs_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = new_store(spark, "two-runs")
    two_runs(store, spark, data_dir)
    return store


def two_runs(store: FeatureStore, spark: SparkSession, data_dir: str) -> None:
    """Feature runs for 2021-12-30 and 2021-12-31."""
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, PREVIOUS_RUN_DATE, inputs)
    run_features(store, spark, data_dir, RUN_DATE, inputs)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2021-12-31, then backfill 2021-11-30; returns the latest table."""
    store = new_store(spark, "backfill")
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, RUN_DATE, inputs)
    run_features(store, spark, data_dir, BACKFILL_DATE, inputs)
    return _ordered(store.latest(FT.LOANS))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of exactly 2021-12-30 after two runs."""
    return two_runs_store(spark, data_dir).history(FT.LOANS, on=PREVIOUS_RUN_DATE)


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four latest features attached to every typed loan id."""
    store = new_store(spark, "lookup")
    run_features(store, spark, data_dir, RUN_DATE)
    spine = jobs.typed_loans(spark, data_dir, ["LoanId"]).select("LoanId")
    names = ["Interest", "IncomeTotal", "AgeGroup", "interest_repayment_sum_90d"]
    return store.lookup(spine, FT.LOANS, names)


def anchored_run(store: FeatureStore, spark: SparkSession, data_dir: str, joined: DataFrame | None = None) -> None:
    """Store the anchored counts, from the ``joined`` repayments if they are at hand."""
    counts = anchored_counts(spark, data_dir) if joined is None else FT.anchored_repayment_counts(joined, ANCHOR_AS_OF)
    store.write(FT.LOANS_DYNAMIC, counts)


def dynamic_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored repayment counts written to the unpartitioned history of 'loans_dynamic'."""
    store = new_store(spark, "dynamic")
    anchored_run(store, spark, data_dir)
    return store.history(FT.LOANS_DYNAMIC)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored loan feature with its category, type and description."""
    store = new_store(spark, "catalog")
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, RUN_DATE, inputs)
    anchored_run(store, spark, data_dir, inputs[0])
    return store.catalog([FT.LOANS, FT.LOANS_DYNAMIC])


TRAINING_FEATURES = [
    "VerificationType", "LanguageCode", "Gender", "Amount", "Interest", "LoanDuration",
    "MonthlyPayment", "IncomeTotal", "LiabilitiesTotal", "RefinanceLiabilities", "DebtToIncome",
    "FreeCash", "NoOfPreviousLoansBeforeLoan", "AmountNotGranted",
]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans with 14 latest features as doubles, nulls as 0, id dropped."""
    store = new_store(spark, "training-set")
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, RUN_DATE, inputs)
    spine = FT.labels(inputs[0])
    return FT.training_set(spine, store.latest(FT.LOANS), TRAINING_FEATURES)


def widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest table widened by the repayment-count group of the same run date."""
    store = new_store(spark, "widen")
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, RUN_DATE, inputs)
    store.write(FT.LOANS, FT.repayment_counts(inputs[0], RUN_DATE))
    return _ordered(store.latest(FT.LOANS))


def null_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest sums of 2022-01-31 written over the 2021-12-31 latest table."""
    store = new_store(spark, "null-overwrite")
    inputs = prepared_inputs(spark, data_dir)
    run_features(store, spark, data_dir, RUN_DATE, inputs)
    store.write(FT.LOANS, FT.interest_windows(inputs[0], LATER_RUN_DATE))
    return store.latest(FT.LOANS).select(
        "LoanId", "run_date", *[f"interest_repayment_sum_{w}" for w in FT.WINDOWS]
    )
