"""The backtest's windows, areas and repeatability."""

import datetime as dt
import random

from pyspark.sql import functions as F

from featurelake.plans import backtest, feature_jobs
from featurelake.plans.reference_sql import reference_sql
from tests.compare import duck


def made_up_loans(spark, flip_after=None):
    """Loans whose interest tells of their default; from ``flip_after`` on it tells the opposite."""
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        issued = dt.date(2015 + i % 6, 1 + rng.randrange(12), 5)
        risky = rng.random() < 0.3
        interest = rng.gauss(30 if risky else 10, 3)
        known = None if i % 50 == 0 else float("nan") if i % 50 == 1 else rng.random()
        rows.append((f"L{i}", int(risky != (flip_after is not None and issued.year >= flip_after)), issued, known, interest))
    table = spark.createDataFrame(rows, "LoanId string, label int, LoanDate date, ProbabilityOfDefault double, Interest double")
    return table.select("*", *[F.lit(0.0).alias(f) for f in feature_jobs.TRAINING_FEATURES if f != "Interest"])


def test_only_earlier_loans_are_used(spark):
    found = {r["IssueYear"]: r for r in backtest.walk_forward_results(made_up_loans(spark)).collect()}
    assert sorted(found) == [2017, 2018, 2019, 2020]
    assert [found[y]["TrainingLoans"] for y in sorted(found)] == [250, 500, 750, 1000]
    assert all(r["ModelRocArea"] > 0.95 and 0.3 < r["MarketplaceRocArea"] < 0.7 and 230 < r["Loans"] < 250 for r in found.values())
    # Had later loans been used, the model would follow the turn.
    turned = {r["IssueYear"]: r["ModelRocArea"] for r in backtest.walk_forward_results(made_up_loans(spark, 2019)).collect()}
    assert turned[2018] == found[2018]["ModelRocArea"] and turned[2019] < 0.05 and turned[2020] < 0.05


def test_counts_and_repeatability(spark, sf001):
    rows = [tuple(r) for r in backtest.walk_forward(spark, sf001).orderBy("IssueYear").collect()]
    _, expected = duck(sf001, reference_sql("walk_forward_counts"))
    assert [r[:4] for r in rows] == sorted(expected)
    assert rows == [tuple(r) for r in backtest.walk_forward(spark, sf001).orderBy("IssueYear").collect()]


def test_without_earlier_loans(spark):
    assert backtest.walk_forward_results(made_up_loans(spark).where(F.year("LoanDate") == 2017)).count() == 0
