"""Reports on money received and money to come: recoveries, restated months and the cash-flow forecast.

Each report reduces loans or repayments to sums per month first. Whatever is repeated per
month afterwards is bounded by the calendar, not by the number of loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions.dates import strict_date
from featurelake.plans import jobs
from featurelake.plans import loans as L
from featurelake.plans.portfolio import RUN_DATE, months_between
from featurelake.session import cut_lineage

FIRST_DUE_MONTH = dt.date(2022, 2, 1)


def recovery_after_default(spark: SparkSession, data_dir: str, last_day: dt.date = RUN_DATE) -> DataFrame:
    """Per country, default year and months since default: the debt of defaulted loans and the part paid back by then.

    A loan owes its amount less the principal repaid up to its default. A year's curve ends where its youngest
    defaults do, so that every loan of the group has reached each age shown.
    """
    loans = jobs.typed_loans(spark, data_dir, ["LoanId", "Country", "DefaultDate", "Amount"]).where(F.col("DefaultDate") <= F.lit(last_day))
    money = [F.coalesce(c, F.lit(0.0)).alias(c) for c in L.REPAYMENT_AMOUNTS]
    paid = jobs.typed_repayments(spark, data_dir).select(F.col("LoanID").alias("LoanId"), "Date", *money)
    # Null stands for the time up to the default, and for loans without repayments.
    age = F.when(F.col("Date") > F.col("DefaultDate"), months_between(F.col("Date"), F.col("DefaultDate")))
    by_age = loans.join(paid, "LoanId", "left").groupBy(
        "LoanId", "Country", F.year("DefaultDate").alias("DefaultYear"), F.coalesce("Amount", F.lit(0.0)).alias("lent"), age.alias("Age")
    ).agg(F.sum("PrincipalRepayment").alias("principal"), F.sum(sum((F.col(c) for c in L.REPAYMENT_AMOUNTS), F.lit(0.0))).alias("recovered"))
    by_age = cut_lineage(by_age)

    repaid = F.coalesce(F.sum(F.when(F.col("Age").isNull(), F.col("principal"))), F.lit(0.0))
    debts = by_age.groupBy("LoanId", "Country", "DefaultYear", "lent").agg(F.greatest(F.col("lent") - repaid, F.lit(0.0)).alias("debt"))
    groups = debts.groupBy("Country", "DefaultYear").agg(F.count("*").alias("Loans"), F.sum("debt").alias("Debt"))
    last_age = (F.lit(last_day.year) - F.col("DefaultYear")) * 12 + last_day.month - 12
    ages = groups.withColumn("Age", F.explode(F.sequence(F.lit(0), F.greatest(last_age, F.lit(0)))))
    received = by_age.where("Age IS NOT NULL").groupBy(F.col("Country").alias("country_"), F.col("DefaultYear").alias("year_"), F.col("Age").alias("age_")).agg(
        F.sum("recovered").alias("recovered")
    )
    same = F.col("Country").eqNullSafe(F.col("country_")) & (F.col("DefaultYear") == F.col("year_")) & (F.col("Age") == F.col("age_"))
    so_far = Window.partitionBy("Country", "DefaultYear").orderBy("Age")
    curve = ages.join(received, same, "left").withColumn("Recovered", F.sum(F.coalesce("recovered", F.lit(0.0))).over(so_far))
    # The last digits of a sum depend on the order of its rows; without them the share is equal in every run.
    share = F.try_divide(F.round("Recovered", 6), F.round("Debt", 6))
    return curve.select("Country", "DefaultYear", "Age", "Loans", "Debt", "Recovered", share.alias("RecoveredShare"))


def repayment_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amounts per payment month, as the exports up to each month end had them.

    A payment's amounts count from the month of their export until the month before a later export replaces them.
    Payments are summed by those two months first. Sums are never taken back, which leaves no rounding residue.
    """
    month = lambda day: F.trunc(day, "month")
    raw = jobs.repayment_export(spark, data_dir).where(strict_date("ReportAsOfEOD").isNotNull())
    last_month = raw.agg(month(F.max(strict_date("ReportAsOfEOD")))).first()[0]
    amounts = F.struct(*L.REPAYMENT_AMOUNTS)
    monthly = L.repayments_by_export(raw).groupBy("LoanID", "Date", month("ReportAsOfEOD").alias("since")).agg(
        F.max_by(amounts, "ReportAsOfEOD").alias("paid")
    )
    replaced = F.lead("since").over(Window.partitionBy("LoanID", "Date").orderBy("since"))
    until = F.coalesce(F.add_months(replaced, -1), F.lit(last_month).cast("date"))
    totals = lambda counted, prefix="": [counted.alias("Payments"), *(F.coalesce(F.sum(prefix + c), F.lit(0.0)).alias(c) for c in L.REPAYMENT_AMOUNTS)]
    spans = monthly.withColumn("until", until).groupBy("since", "until", month("Date").alias("PaymentMonth")).agg(*totals(F.count("*"), "paid."))
    known = spans.withColumn("KnownOn", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    report = known.groupBy(F.last_day("KnownOn").alias("KnownOn"), "PaymentMonth").agg(*totals(F.sum("Payments")))
    return report.select(
        "KnownOn", "PaymentMonth", "Payments", F.col("PrincipalRepayment").alias("PrincipalRepaid"),
        F.col("InterestRepayment").alias("InterestRepaid"), F.col("LateFeesRepayment").alias("LateFeesRepaid"),
    )


def annuity_parts(principal: Column, rate: Column, payments: Column, number: Column) -> tuple[Column, Column]:
    """Principal and interest in payment ``number`` (from 1) of a loan repaid in equal ``payments`` at a monthly ``rate``.

    With m payments to come a loan still owes principal * (1 - (1 + rate)^-m) / (1 - (1 + rate)^-payments).
    """
    left = payments - number + 1
    growth = F.log1p(rate)
    weight = lambda m: -F.expm1(-growth * m)
    owed = principal * weight(left) / weight(payments)
    repaid = principal * rate * F.exp(-growth * left) / weight(payments)
    return F.when(rate == 0, principal / payments).otherwise(repaid), F.when(rate == 0, 0.0).otherwise(owed * rate)


def cash_flow_forecast(spark: SparkSession, data_dir: str, first_month: dt.date = FIRST_DUE_MONTH) -> DataFrame:
    """Principal and interest due per coming month and rating on open loans, each repaid in equal monthly payments.

    Loans past their maturity are due in the first month. Payments are in proportion to the balance, so loans of
    equal rating, rate and term are added up before their months are laid out.
    """
    loans = jobs.typed_loans(
        spark, data_dir, ["LoanId", "Rating", "Status", "DefaultDate", "PrincipalBalance", "Interest", "MaturityDate_Last", "MaturityDate_Original"]
    ).where("Status != 'Repaid' AND DefaultDate IS NULL AND PrincipalBalance > 0")
    maturity = F.coalesce("MaturityDate_Last", "MaturityDate_Original")
    payments = F.greatest(months_between(maturity, F.lit(first_month)) + 1, F.lit(1))
    alike = loans.where(maturity.isNotNull()).groupBy("Rating", (F.col("Interest") / 1200).alias("rate"), payments.alias("payments")).agg(
        F.count("*").alias("loans"), F.sum("PrincipalBalance").alias("principal")
    )
    due = alike.withColumn("number", F.explode(F.sequence(F.lit(1), "payments")))
    principal, interest = annuity_parts(*(F.col(c) for c in ("principal", "rate", "payments", "number")))
    return due.groupBy(F.add_months(F.lit(first_month), F.col("number") - 1).alias("DueMonth"), "Rating").agg(
        F.sum("loans").alias("Loans"), F.sum(principal).alias("PrincipalDue"), F.sum(interest).alias("InterestDue")
    )
