"""Training rows without leaks: what was known about each loan on its own cut-off day.

A loan is observed 90 days after issue. Only repayment records exported by then
count, so that later corrections and late arrivals change nothing, and the
borrower's other loans count as they stood on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.dates import strict_date
from featurelake.plans import features as FT
from featurelake.plans import jobs
from featurelake.plans import loans as L

OBSERVATION_DAYS = 90


def known_payments(repayments: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per loan, its payments up to its cut-off day as they were known on that day.

    ``repayments`` are raw exported rows and ``cutoffs`` holds ``LoanID`` and ``ObservationDay``. The rules of the
    typed repayments apply to the rows known by then: the newest of those exports counts for each day.
    """
    by_then = cutoffs.withColumnRenamed("LoanID", "__id")
    known = repayments.join(
        by_then,
        (F.col("LoanID") == F.col("__id")) & (strict_date("ReportAsOfEOD") <= F.col("ObservationDay")) & (strict_date("Date") <= F.col("ObservationDay")),
    )
    sums = {"PrincipalRepaid": "PrincipalRepayment", "InterestRepaid": "InterestRepayment", "LateFeesRepaid": "LateFeesRepayment"}
    return L.typed_repayments(known).groupBy("LoanID").agg(
        F.count("*").alias("Payments"), *[F.sum(column).alias(name) for name, column in sums.items()], F.max("Date").alias("LastPayment")
    )


def borrower_days(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Per borrower and day: loans issued before that day, and loans defaulted by its end.

    ``days`` holds the ``PartyId`` and ``Day`` asked for. Events are counted per day first, so that a borrower's
    window is bounded by the calendar, however many loans it holds.
    """
    event = lambda day, issued, defaulted: loans.select("PartyId", F.col(day).alias("Day"), F.lit(issued).alias("issued"), F.lit(defaulted).alias("defaulted"))
    asked = days.select("PartyId", "Day", F.lit(0).alias("issued"), F.lit(0).alias("defaulted"))
    events = event("LoanDate", 1, 0).unionByName(event("DefaultDate", 0, 1)).unionByName(asked).where("PartyId IS NOT NULL AND Day IS NOT NULL")
    daily = events.groupBy("PartyId", "Day").agg(F.sum("issued").alias("issued"), F.sum("defaulted").alias("defaulted"))
    so_far = Window.partitionBy("PartyId").orderBy("Day")
    return daily.select(
        "PartyId", "Day", (F.sum("issued").over(so_far) - F.col("issued")).alias("IssuedBefore"), F.sum("defaulted").over(so_far).alias("DefaultedBy")
    )


def training_set_as_known(spark: SparkSession, data_dir: str, after: int = OBSERVATION_DAYS) -> DataFrame:
    """Each labelled loan with its payments and its borrower's other loans as known ``after`` days after issue.

    The label looks ahead; everything else is what a lender could have seen on ``ObservationDay``.
    """
    loans = jobs.typed_loans(spark, data_dir, ["LoanId", "LoanDate", "PartyId", "DefaultDate"])
    labels = FT.labels(jobs.joined_rows(spark, data_dir, jobs.LABEL_LOAN_COLUMNS))
    labelled = labels.join(loans.withColumnRenamed("LoanId", "LoanID"), "LoanID").withColumn("ObservationDay", F.date_add("LoanDate", after))
    days = labelled.select("PartyId", F.explode(F.array("LoanDate", "ObservationDay")).alias("Day"))
    borrowers = borrower_days(loans, days)
    at_issue = borrowers.select("PartyId", F.col("Day").alias("LoanDate"), "IssuedBefore")
    at_observation = borrowers.select("PartyId", F.col("Day").alias("ObservationDay"), "DefaultedBy")
    payments = known_payments(jobs.repayment_export(spark, data_dir), labelled.select("LoanID", "ObservationDay"))
    rows = (
        labelled.join(payments, "LoanID", "left").join(at_issue, ["PartyId", "LoanDate"], "left").join(at_observation, ["PartyId", "ObservationDay"], "left")
    )
    none = lambda column, kind: F.coalesce(F.col(column), F.lit(0).cast(kind)).alias(column)
    itself = F.coalesce((F.col("DefaultDate") <= F.col("ObservationDay")).cast("int"), F.lit(0))
    return rows.select(
        "LoanID", "ObservationDay", none("Payments", "long"),
        none("PrincipalRepaid", "double"), none("InterestRepaid", "double"), none("LateFeesRepaid", "double"),
        F.datediff("ObservationDay", "LastPayment").alias("DaysSincePayment"),
        F.coalesce("IssuedBefore", F.lit(0)).alias("EarlierLoans"), F.coalesce(F.col("DefaultedBy") - itself, F.lit(0)).alias("OtherLoansDefaulted"), "label",
    )
