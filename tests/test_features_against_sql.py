"""Feature groups against independent DuckDB statements."""

import pytest

from featurelake.plans import feature_jobs as fj
from featurelake.plans.reference_sql import reference_sql
from tests.compare import assert_same

CASES = [
    (fj.age_groups, "age_groups"),
    (fj.personal_features, "personal_features"),
    (fj.finance_features, "finance_features"),
    (fj.loan_features, "loan_features"),
    (fj.interest_sums, "interest_window_sums"),
    (fj.repayment_window_counts, "repayment_window_counts"),
    (fj.anchored_counts, "anchored_repayment_counts"),
    (fj.training_rows, "training_set"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_feature_job_matches_sql(spark, sf001, job, sql_name):
    assert_same(job(spark, sf001), sf001, reference_sql(sql_name))
