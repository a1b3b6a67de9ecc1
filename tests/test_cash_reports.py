"""Recoveries, restated months and the cash-flow forecast against SQL, and their rules on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurelake.plans import cash_reports, jobs
from featurelake.plans.reference_sql import reference_sql
from tests.compare import assert_same

REPORTS = [cash_reports.recovery_after_default, cash_reports.repayment_restatements, cash_reports.cash_flow_forecast]
REPAYMENT = "ReportAsOfEOD string, LoanID string, Date string, PrincipalRepayment double, InterestRepayment double, LateFeesRepayment double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_matches_sql(spark, data_root, report, folder):
    data = f"{data_root}/{folder}"
    assert_same(report(spark, data), data, reference_sql(report.__name__), digits=4)


def restatements(spark, folder, rows):
    spark.createDataFrame(rows, REPAYMENT).write.parquet(f"{folder}/repayment_export.parquet")
    return {tuple(r) for r in cash_reports.repayment_restatements(spark, str(folder)).collect()}


def test_restatements_keep_what_was_known(spark, tmp_path):
    rows = [
        ("2021-01-10", "a", "2021-01-05", 10.0, 1.0, None),
        ("2021-01-10", "a", "2021-01-05", 10.0, 1.0, None),
        ("2021-01-20", "a", "2021-01-05", 11.0, None, None),
        ("2021-03-02", "a", "2021-01-05", 5.0, 2.0, 0.5),
        ("2021-03-02", "b", "2021-01-31", 7.0, 0.0, 0.0),
        ("2021-04-01", None, "2021-01-31", 9.0, 0.0, 0.0),
        ("2021-02-30", "c", "2021-01-31", 9.0, 0.0, 0.0),
    ]
    january = dt.date(2021, 1, 1)
    assert restatements(spark, tmp_path, rows) == {
        (dt.date(2021, 1, 31), january, 1, 11.0, 0.0, 0.0),
        (dt.date(2021, 2, 28), january, 1, 11.0, 0.0, 0.0),
        (dt.date(2021, 3, 31), january, 2, 12.0, 2.0, 0.5),
        (dt.date(2021, 4, 30), january, 2, 12.0, 2.0, 0.5),
    }


def test_restatements_of_no_exports(spark, tmp_path):
    assert restatements(spark, tmp_path, []) == set()


def test_last_restatement_is_the_typed_table(spark, sf001):
    report = cash_reports.repayment_restatements(spark, sf001)
    last = report.groupBy("KnownOn").agg(F.sum("Payments"), F.sum("PrincipalRepaid")).orderBy(F.desc("KnownOn")).first()
    typed = jobs.typed_repayments(spark, sf001).agg(F.count("*"), F.sum("PrincipalRepayment")).first()
    assert tuple(last)[1:] == (typed[0], pytest.approx(typed[1]))


@pytest.mark.parametrize("rate,payments", [(0.0, 3), (0.01, 1), (0.02, 60), (1e-9, 12), (2.5, 600)])
def test_annuity_repays_step_by_step(spark, rate, payments):
    numbers = spark.range(1, payments + 1).select(F.col("id").alias("number"))
    principal, interest = cash_reports.annuity_parts(F.lit(1000.0), F.lit(rate), F.lit(payments), F.col("number"))
    rows = numbers.select(principal.alias("p"), interest.alias("i")).orderBy("number").collect()
    owed = 1000.0
    for row in rows:
        assert row["i"] == pytest.approx(owed * rate, abs=1e-6)
        assert row["p"] + row["i"] == pytest.approx(rows[0]["p"] + rows[0]["i"])
        owed -= row["p"]
    assert owed == pytest.approx(0, abs=1e-6)
