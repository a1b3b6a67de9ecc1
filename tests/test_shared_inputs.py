"""Feature jobs join the exports once and keep what they share as compressed tables."""

import pytest

from featurelake.plans import expected_loss, feature_jobs, jobs
from featurelake.session import shared_dir


@pytest.mark.parametrize(
    "job",
    [feature_jobs.widen, feature_jobs.null_overwrite, feature_jobs.training_rows, feature_jobs.catalog, expected_loss.expected_loss_report],
    ids=lambda job: job.__name__,
)
def test_exports_are_joined_once(spark, sf0001, monkeypatch, job):
    joined, calls = jobs.joined_rows, []
    monkeypatch.setattr(jobs, "joined_rows", lambda *args: calls.append(args) or joined(*args))
    job(spark, sf0001)
    assert len(calls) == 1


def test_inputs_are_stored_compressed(spark, sf0001):
    rows, loans = feature_jobs.prepared_inputs(spark, sf0001)
    files = [*rows.inputFiles(), *loans.inputFiles()]
    assert files and all(shared_dir(spark) in f and f.endswith(".zstd.parquet") for f in files)
