"""Property tests on generated small inputs (few examples: each runs Spark jobs)."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from featurelake.operators import drift
from featurelake.operators.gaps import gap_default_label
from featurelake.operators.windows import trailing
from featurelake.sources.tables import Lake, TableContract

START = dt.date(2020, 1, 1)
FEW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

histories = st.dictionaries(
    st.sampled_from(["a", "b", "c", "d"]),
    st.lists(st.integers(min_value=-30, max_value=500), min_size=1, max_size=8, unique=True),
    min_size=1,
)


def label_by_steps(ages, gap=90, horizon=365, observation=90):
    """The seven label steps written out directly for one key."""
    ages = sorted(ages)
    gaps = [0] + [b - a for a, b in zip(ages, ages[1:])]
    kept = [(a, g) for a, g in zip(ages, gaps) if a <= horizon]
    if any(g >= gap and a < observation for a, g in kept):
        return None
    if not any(a <= observation for a, _ in kept):
        return None
    return 1 if any(g >= gap for _, g in kept) else 0


@FEW
@given(histories)
def test_gap_label_equals_the_seven_steps(spark, history):
    rows = [(k, START + dt.timedelta(days=a), START) for k, ages in history.items() for a in ages]
    df = spark.createDataFrame(rows, "key string, time date, start date")
    got = {r["key"]: r["label"] for r in gap_default_label(df, "key", "time", "start").collect()}
    expected = {k: label_by_steps(v) for k, v in history.items()}
    assert got == {k: v for k, v in expected.items() if v is not None}


@FEW
@given(histories)
def test_window_counts_never_shrink_as_the_window_widens(spark, history):
    anchor = START + dt.timedelta(days=400)
    rows = [(k, START + dt.timedelta(days=a)) for k, ages in history.items() for a in ages]
    df = spark.createDataFrame(rows, "key string, time date")
    for r in trailing(df, "key", "time", anchor, ["30d", "60d", "90d", "365d"], agg="count").collect():
        counts = [r["count_30d"], r["count_60d"], r["count_90d"], r["count_365d"]]
        assert counts == sorted(counts)


samples = st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=20)


@FEW
@given(samples, samples)
def test_ks_statistic_is_symmetric_and_zero_on_equal_samples(spark, xs, ys):
    a = spark.createDataFrame([(float(v),) for v in xs], "v double")
    b = spark.createDataFrame([(float(v),) for v in ys], "v double")
    ab = drift.ks_test(a, b, ["v"]).first()["statistic"]
    ba = drift.ks_test(b, a, ["v"]).first()["statistic"]
    assert abs(ab - ba) < 1e-12
    assert drift.ks_test(a, a, ["v"]).first()["statistic"] == 0.0


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])


@FEW
@given(
    st.dictionaries(st.integers(0, 20), st.integers(0, 9), min_size=1, max_size=10),
    st.dictionaries(st.integers(0, 20), st.integers(0, 9), min_size=1, max_size=10),
)
def test_upsert_is_idempotent_and_replaces_by_key(spark, stored, incoming):
    lake = Lake(spark, tempfile.mkdtemp(prefix="featurelake-prop-"))
    contract = TableContract(SCHEMA, primary_key=("id",))
    lake.upsert(spark.createDataFrame(list(stored.items()), SCHEMA), "silver.t", contract)
    batch = spark.createDataFrame(list(incoming.items()), SCHEMA)
    lake.upsert(batch, "silver.t", contract)
    once = sorted(tuple(r) for r in lake.read("silver.t").collect())
    lake.upsert(batch, "silver.t", contract)
    assert sorted(tuple(r) for r in lake.read("silver.t").collect()) == once == sorted({**stored, **incoming}.items())
