"""Versions of loan records and features as known on a day, against SQL and on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from featurelake.plans import jobs, loan_history, point_in_time
from featurelake.plans.reference_sql import reference_sql
from featurelake.plans.schemas import RAW_LOAN_SCHEMA, RAW_REPAYMENT_SCHEMA
from featurelake.sources.tables import Lake
from tests.compare import assert_same

CASES = [(loan_history.loan_record_history, "loan_record_history"), (point_in_time.training_set_as_known, "training_set_as_known")]
day = lambda n, month=1: dt.date(2022, month, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql_name, folder):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), data, reference_sql(sql_name), digits=4)


def exports(spark, rows):
    """Raw loan records made up of an id, an export day and a status; the rest is null."""
    given = spark.createDataFrame(rows, "LoanId string, ReportAsOfEOD string, Status string")
    return given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_LOAN_SCHEMA.fields])


def test_exports_one_by_one_or_at_once(spark, tmp_path):
    rows = [("a", "2022-01-01", "Current"), ("b", "2022-01-01", None), ("a", "2022-01-02", "Current"), ("a", "2022-01-02", "Current"),
            ("a", "2022-02-03", "Late"), ("b", "2022-02-03", None), ("a", "2022-02-04", "Current"), ("c", "2022-02-30", "Late"), ("c", None, "Late")]
    once, daily = Lake(spark, str(tmp_path / "once")), Lake(spark, str(tmp_path / "daily"))
    loan_history.apply_exports(once, exports(spark, rows))
    for export_day in ("2022-01-01", "2022-01-02", "2022-02-03", "2022-02-03", "2022-02-04"):
        loan_history.apply_exports(daily, exports(spark, [r for r in rows if r[1] == export_day]))
    expected = {("a", day(1), day(3, 2), "Current"), ("a", day(3, 2), day(4, 2), "Late"), ("a", day(4, 2), None, "Current"), ("b", day(1), None, None)}
    for lake in (once, daily):
        found = lake.read(loan_history.LOAN_HISTORY).select("LoanId", "ValidFrom", "ValidTo", "Status").collect()
        assert len(found) == 4 and {tuple(r) for r in found} == expected
    assert {(r["LoanId"], r["Status"]) for r in loan_history.book_as_of(daily, day(3, 2)).collect()} == {("a", "Late"), ("b", None)}


def test_an_export_leaves_other_months_alone(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    loan_history.apply_exports(lake, exports(spark, [("a", "2021-11-01", "Current"), ("b", "2021-12-01", "Current")]))
    untouched = os.path.join(lake.path(loan_history.LOAN_HISTORY), "BegunInMonth=202111")
    before = sorted(os.listdir(untouched))
    loan_history.apply_exports(lake, exports(spark, [("b", "2022-01-05", "Repaid")]))
    assert sorted(os.listdir(untouched)) == before
    assert lake.read(loan_history.LOAN_HISTORY).count() == 3


def test_later_exports_never_change_what_was_known(spark):
    cutoffs = spark.createDataFrame([("a", day(31)), ("b", day(31))], "LoanID string, ObservationDay date")
    known = [("2022-01-10", "a", "2022-01-09", 5.0, None, 0.0), ("2022-01-20", "a", "2022-01-09", 7.0, 1.0, 0.0), ("2022-01-20", "a", "2022-01-15", 1.0, 1.0, 0.0)]
    later = [("2022-02-01", "a", "2022-01-09", 99.0, 9.0, 9.0), ("2022-02-01", "b", "2022-01-09", 9.0, 9.0, 9.0), ("2022-01-20", "a", "2022-02-01", 9.0, 9.0, 9.0)]
    payments = lambda rows: [tuple(r) for r in point_in_time.known_payments(spark.createDataFrame(rows, RAW_REPAYMENT_SCHEMA), cutoffs).collect()]
    assert payments(known) == payments(known + later) == [("a", 2, 8.0, 2.0, 0.0, day(15))]


def test_borrowers_other_loans(spark):
    loans = spark.createDataFrame([("p", day(1), None), ("p", day(1), day(5)), ("p", day(3), day(4)), (None, day(1), day(1))], "PartyId string, LoanDate date, DefaultDate date")
    asked = spark.createDataFrame([("p", day(n)) for n in (1, 3, 4, 9)], "PartyId string, Day date")
    found = {r["Day"]: (r["IssuedBefore"], r["DefaultedBy"]) for r in point_in_time.borrower_days(loans, asked).collect()}
    assert [found[day(n)] for n in (1, 3, 4, 9)] == [(0, 0), (2, 0), (3, 1), (3, 2)]
