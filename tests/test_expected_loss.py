"""The expected loss per rating: counts against SQL, the level of probabilities, and cases without loans."""

import math

import pytest

from featurelake.plans.expected_loss import expected_loss_report, level_shift, loss_by_rating
from featurelake.plans.reference_sql import reference_sql
from tests.compare import duck, normalise

SCORED = "Rating string, open_balance double, past_label int, probability double"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_report(spark, data_root, size):
    rows = {r["Rating"]: r for r in expected_loss_report(spark, f"{data_root}/{size}").collect()}
    _, expected = duck(f"{data_root}/{size}", reference_sql("expected_loss_counts"))
    counts = ("Rating", "OpenLoans", "PrincipalOutstanding", "PastLoans", "PastDefaults")
    assert normalise([tuple(r[c] for c in counts) for r in rows.values()], 2) == normalise(expected, 2)
    past = sum(r["PastLoans"] for r in rows.values())
    assert abs(sum(r["PastExpected"] - r["PastDefaults"] for r in rows.values())) <= 0.001 * past
    assert all(0 <= r["ExpectedLoss"] <= r["PrincipalOutstanding"] for r in rows.values())
    if size == "odd":
        again = {r["Rating"]: r["ExpectedLoss"] for r in expected_loss_report(spark, f"{data_root}/{size}").collect()}
        assert all(math.isclose(again[k], r["ExpectedLoss"], rel_tol=1e-9) for k, r in rows.items())


@pytest.mark.parametrize("labels", [[0, 0, 0, 0], [1, 1, 1, 1], [1, 0, 0, 0], [1, 1, 1, 0]])
def test_probabilities_meet_past_defaults(spark, labels):
    rows = [("A", 100.0, label, p) for label, p in zip(labels, [0.0, 0.2, 0.7, 1.0])]
    found = loss_by_rating(spark.createDataFrame(rows, SCORED)).first()
    assert found["PastDefaults"] == sum(labels) and abs(found["PastExpected"] - sum(labels)) < 0.004
    assert math.isclose(found["ExpectedLoss"], 100 * found["PastExpected"])


def test_without_past_or_open_loans(spark):
    rows = spark.createDataFrame([(None, 50.0, None, 0.25), (None, 10.0, None, 1.0), ("B", None, None, 0.5)], SCORED)
    assert level_shift(rows.where("past_label IS NOT NULL")) is None
    assert [tuple(r) for r in loss_by_rating(rows).collect()] == [(None, 2, 60.0, 22.5, 0, 0, 0.0)]
    past = spark.createDataFrame([("C", None, 1, 0.5), ("C", None, 0, 0.5)], SCORED)
    assert tuple(loss_by_rating(past).first())[:5] == ("C", 0, 0.0, 0.0, 2)
    assert loss_by_rating(rows.limit(0)).count() == 0
