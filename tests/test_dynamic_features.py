"""Anchored repayment counts stored as historized features."""

import datetime as dt

import pytest

from featurelake.plans import feature_jobs as fj
from featurelake.plans import features as FT


def test_dynamic_feature_run_is_idempotent(spark, sf0001):
    store = fj.new_store(spark, "dynamic-test")
    fj.anchored_run(store, spark, sf0001)
    once = sorted(map(tuple, store.history(FT.LOANS_DYNAMIC).collect()))
    fj.anchored_run(store, spark, sf0001)
    assert sorted(map(tuple, store.history(FT.LOANS_DYNAMIC).collect())) == once
    assert store.latest(FT.LOANS_DYNAMIC).count() == len({r[0] for r in once})
    # History is one unpartitioned table keyed by loan and its own anchor date.
    assert not store.lake.contract_of(store.history_name(FT.LOANS_DYNAMIC))["partition_by"]


def test_unknown_anchor_column_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        FT.anchored_repayment_counts(fj._joined(spark, sf0001), dt.date(2019, 6, 30), anchor_column="NoSuchDate")
