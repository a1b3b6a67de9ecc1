"""How well default models would have done: fitted on earlier loans, scored on later ones.

For every issue year a model is fitted on loans whose one-year labels were complete
when the year began. The training window grows from year to year, and no later loan is
ever used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import models
from featurelake.plans import feature_jobs, jobs
from featurelake.plans import features as FT
from featurelake.session import cut_lineage

LAST_YEAR = 2020
RESULT = "IssueYear int, TrainingLoans long, Loans long, Defaulted long, MarketplaceRocArea double, ModelRocArea double"


def backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans with the features of the training set, their issue date and the marketplace's own estimate."""
    columns = ["LoanDate", "ProbabilityOfDefault"]
    loans = jobs.typed_loans(spark, data_dir, [*FT.STATIC_LOAN_COLUMNS, "ProbabilityOfDefault"])
    labelled = FT.labelled_loans(loans, FT.labels(jobs.joined_rows(spark, data_dir, jobs.LABEL_LOAN_COLUMNS)))
    features = FT.static_groups(labelled, dt.date(LAST_YEAR, 12, 31)).join(labelled.select("LoanId", *columns), "LoanId")
    return features.select(
        "LoanId", "label", *columns, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feature_jobs.TRAINING_FEATURES]
    )


def walk_forward_results(rows: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Per issue year up to ``last_year``: loans trained on and scored, defaults, and the ROC areas of the marketplace and the model.

    A year needs scored loans, and both labels among the loans issued before the year that precedes it.
    """
    spark = rows.sparkSession
    # A forest draws its samples by partition and place, so both are fixed for equal results in every run.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(rows.withColumn("IssueYear", F.year("LoanDate")).repartition(parts, "LoanId").sortWithinPartitions("LoanId"))
    estimated = rows.where(F.col("ProbabilityOfDefault").isNotNull() & ~F.isnan("ProbabilityOfDefault"))
    labels = rows.groupBy("IssueYear").agg(F.count("*").alias("loans"), F.sum("label").alias("defaulted")).collect()
    scored = None
    trained = []
    for (year,) in estimated.where(F.col("IssueYear") <= last_year).select("IssueYear").distinct().orderBy("IssueYear").collect():
        earlier = [r for r in labels if r["IssueYear"] is not None and r["IssueYear"] < year - 1]
        loans, defaulted = sum(r["loans"] for r in earlier), sum(r["defaulted"] for r in earlier)
        if not 0 < defaulted < loans:
            continue
        model = models.train_forest(rows.where(F.col("IssueYear") < year - 1), feature_jobs.TRAINING_FEATURES)
        found = models.score(model, estimated.where(F.col("IssueYear") == year), keep=["IssueYear", "label", "ProbabilityOfDefault"])
        scored = found if scored is None else scored.unionByName(found)
        trained.append((year, loans))
    if scored is None:
        return spark.createDataFrame([], RESULT)
    scored = cut_lineage(scored)
    counts = scored.groupBy("IssueYear").agg(F.count("*").alias("Loans"), F.sum("label").alias("Defaulted"))
    area = lambda score, name: models.roc_auc(scored, "label", score, ["IssueYear"]).withColumnRenamed("roc_auc", name)
    result = spark.createDataFrame(trained, "IssueYear int, TrainingLoans long").join(counts, "IssueYear")
    return (
        result.join(area("ProbabilityOfDefault", "MarketplaceRocArea"), "IssueYear").join(area("probability", "ModelRocArea"), "IssueYear")
        .select("IssueYear", "TrainingLoans", "Loans", "Defaulted", "MarketplaceRocArea", "ModelRocArea")
    )


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest over all issue years up to 2020."""
    return walk_forward_results(backtest_rows(spark, data_dir))
