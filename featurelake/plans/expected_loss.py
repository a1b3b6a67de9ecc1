"""The loss to expect on open loans, from the default model in production.

The model's probabilities are first moved to the level of past defaults: one shift of
the log odds, the same for all loans, so that their order stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import models
from featurelake.plans import feature_jobs, jobs, model_jobs
from featurelake.plans import features as FT
from featurelake.session import cut_lineage

PAST_YEAR = 2020
CERTAIN = 1e-9  # probabilities of 0 and 1 have no log odds, so they are taken this far inside
WIDEST_SHIFT = 60.0
STEPS = 32


def loan_rows(spark: SparkSession, data_dir: str, past_year: int = PAST_YEAR, joined: DataFrame | None = None) -> DataFrame:
    """Every typed loan with its rating, its balance if it is open, its label if it was issued in ``past_year``, and the model's features.

    Labels come from the ``joined`` repayments if they are at hand.
    """
    loans = jobs.typed_loans(spark, data_dir, [*FT.STATIC_LOAN_COLUMNS, "LoanDate", "Rating", "Status", "DefaultDate", "PrincipalBalance"])
    joined = jobs.joined_rows(spark, data_dir, jobs.LABEL_LOAN_COLUMNS) if joined is None else joined
    labels = FT.labels(joined).withColumnRenamed("LoanID", "LoanId")
    is_open = ~F.col("Status").eqNullSafe("Repaid") & F.col("DefaultDate").isNull() & (F.col("PrincipalBalance") > 0)
    labelled = loans.join(labels, "LoanId", "left").withColumns({
        "open_balance": F.when(is_open, F.col("PrincipalBalance")),
        "past_label": F.when(F.year("LoanDate") == past_year, F.col("label").cast("int")),
    })
    features = FT.static_groups(labelled, feature_jobs.RUN_DATE).select("LoanId", *model_jobs.NUMERIC_FEATURES)
    return labelled.select("LoanId", "Rating", "open_balance", "past_label").join(features, "LoanId")


def shifted(probability: Column, shift: Column) -> Column:
    """The probability after its log odds rose by ``shift``."""
    inside = F.greatest(F.lit(CERTAIN), F.least(F.lit(1 - CERTAIN), probability))
    return 1 / (1 + F.exp(-F.ln(inside / (1 - inside)) - shift))


def level_shift(past: DataFrame) -> float | None:
    """The shift at which the probabilities of ``past`` add up to its labels; None without rows.

    Each pass sums up the probabilities under evenly spaced shifts and goes on between the two around the goal.
    """
    low, high = -WIDEST_SHIFT, WIDEST_SHIFT
    for _ in range(4):
        shifts = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        sums = [F.sum(shifted(F.col("probability"), F.lit(s))) for s in shifts]
        goal, *found = past.agg(F.sum("past_label"), *sums).first()
        if goal is None:
            return None
        below = max((i for i, total in enumerate(found) if total <= goal), default=0)
        low, high = shifts[below], shifts[min(below + 1, STEPS)]
    return (low + high) / 2


def loss_by_rating(scored: DataFrame) -> DataFrame:
    """Open and past loans per rating with what the model expects of them.

    ``scored`` holds one row per loan: ``Rating``, ``open_balance`` (null unless open), ``past_label``
    (null unless past) and ``probability``. Without past loans the probabilities stay as they are.
    """
    shift = level_shift(scored.where("past_label IS NOT NULL"))
    chance = F.col("probability") if shift is None else shifted(F.col("probability"), F.lit(shift))
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return (
        scored.where("open_balance IS NOT NULL OR past_label IS NOT NULL")
        .groupBy("Rating")
        .agg(
            F.count("open_balance").alias("OpenLoans"),
            total(F.col("open_balance"), "double").alias("PrincipalOutstanding"),
            total(chance * F.col("open_balance"), "double").alias("ExpectedLoss"),
            F.count("past_label").alias("PastLoans"),
            total(F.col("past_label"), "bigint").alias("PastDefaults"),
            total(F.when(F.col("past_label").isNotNull(), chance), "double").alias("PastExpected"),
        )
    )


def expected_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss to expect per rating, by the model that the last comparison of stored models left in production."""
    store = feature_jobs.new_store(spark, "expected-loss")
    inputs = feature_jobs.prepared_inputs(spark, data_dir)
    model_jobs.compare_staged_models(store, spark, data_dir, inputs)
    production = model_jobs.production_model(store)
    if production is None:
        raise LookupError("no model is in production")
    scored = models.score(production, loan_rows(spark, data_dir, joined=inputs[0]), keep=["Rating", "open_balance", "past_label"])
    return loss_by_rating(cut_lineage(scored.drop("prediction")))
