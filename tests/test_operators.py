"""Boundary cases and brute-force checks of the generic operators, on small
rows built here."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelake.functions.buckets import bucket_index, bucket_label
from featurelake.functions.dates import strict_date, strict_timestamp
from featurelake.operators import drift, models, stats
from featurelake.operators.gaps import early_defaulters, event_gap, gap_default_label
from featurelake.operators.prefix import running_sums
from featurelake.operators.windows import trailing

START = dt.date(2020, 1, 1)


def _events(spark, ages_by_key):
    rows = [(k, START + dt.timedelta(days=a), START) for k, ages in ages_by_key.items() for a in ages]
    return spark.createDataFrame(rows, "key string, time date, start date")


def test_gap_label_boundaries(spark):
    cases = {
        "a": ([30, 60, 90], 0),
        "b": ([30, 119], 0),
        "c": ([30, 120], 1),
        "d": ([90], 0),
        "e": ([91, 120], None),
        "f": ([30, 366], 0),
        "g": ([30, 365], 1),
        "h": ([-1, 89], None),
        "i": ([0, 90], 1),
    }
    df = _events(spark, {k: v[0] for k, v in cases.items()})
    got = {r["key"]: r["label"] for r in gap_default_label(df, "key", "time", "start").collect()}
    assert got == {k: v[1] for k, v in cases.items() if v[1] is not None}
    early = {r["key"] for r in early_defaulters(df, "key", "time", "start").collect()}
    assert early == {"h"}


def test_gap_label_with_short_gap_removes_early_defaulters(spark):
    df = _events(spark, {"x": [0, 40], "y": [0, 29, 58, 87, 130], "z": [0, 29]})
    got = {r["key"]: r["label"] for r in gap_default_label(df, "key", "time", "start", gap=30).collect()}
    assert got == {"y": 1, "z": 0}


def test_event_gap_matches_sorted_random_histories(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(30):
        # One hot key with a long history, the rest short; days are unique per key.
        n = 400 if k == 0 else rnd.randint(1, 12)
        days = sorted(rnd.sample(range(-200, 3000), n))
        rows += [(f"k{k}", START + dt.timedelta(days=d)) for d in days]
    df = spark.createDataFrame(rows, "key string, time date")
    got = {(r["key"], r["time"]): r["gap_days"] for r in event_gap(df, "key", "time").collect()}
    expected = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        for i, t in enumerate(times):
            expected[(k, t)] = 0 if i == 0 else (t - times[i - 1]).days
    assert got == expected


def test_trailing_windows(spark):
    anchor = dt.date(2021, 12, 31)
    values = [(-1, 1.0), (0, 2.0), (29, 4.0), (30, 8.0), (59, 16.0), (60, 32.0), (89, 64.0), (90, 128.0)]
    rows = [("a", anchor - dt.timedelta(days=d), v) for d, v in values]
    rows.append(("b", anchor - dt.timedelta(days=200), 1.0))
    df = spark.createDataFrame(rows, "key string, time date, value double")
    sums = {r["key"]: r for r in trailing(df, "key", "time", anchor, ["30d", "60d", "90d"], "value", "sum").collect()}
    counts = {r["key"]: r for r in trailing(df, "key", "time", anchor, ["30d", "60d", "90d"], agg="count").collect()}
    assert [sums["a"][f"sum_{w}"] for w in ("30d", "60d", "90d")] == [6.0, 30.0, 126.0]
    assert [counts["a"][f"count_{w}"] for w in ("30d", "60d", "90d")] == [2, 4, 6]
    assert [sums["b"][f"sum_{w}"] for w in ("30d", "60d", "90d")] == [None, None, None]
    assert [counts["b"][f"count_{w}"] for w in ("30d", "60d", "90d")] == [0, 0, 0]


def test_age_buckets(spark):
    df = spark.createDataFrame([(0,), (24,), (25,), (80,), (None,)], "age int")
    got = [r[0] for r in df.select(bucket_label(bucket_index("age", 0, 80, 5), 5)).collect()]
    assert got == ["0-5", "20-25", "25-30", "75-80", None]
    bad = spark.createDataFrame([(81,)], "age int")
    with pytest.raises(Exception):
        bad.select(bucket_index("age", 0, 80, 5)).collect()


def test_strict_dates_and_timestamps(spark):
    df = spark.createDataFrame(
        [("2020-02-29",), ("2021-02-29",), ("",), ("0000-00-00",), ("2020-13-01",), ("2020-1-05",)], "t string"
    )
    assert [r[0] for r in df.select(strict_date("t")).collect()] == [dt.date(2020, 2, 29), None, None, None, None, None]
    ts = spark.createDataFrame([("2020-01-02 03:04:05",), ("2020-01-02",), ("2020-02-30 00:00:00",)], "t string")
    assert [r[0] for r in ts.select(strict_timestamp("t")).collect()] == [dt.datetime(2020, 1, 2, 3, 4, 5), None, None]


def test_correlation_drops_nulls_pairwise_and_constants_give_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (None, 9.0, 5.0), (3.0, 4.0, 5.0)], "x double, y double, c double")
    pairs = stats.correlation_pairs(df, ["x", "y", "c"])
    assert round(pairs[("x", "y")], 6) == 0.981981
    assert pairs[("c", "x")] is None


def test_forward_selection_stops_when_merit_falls():
    target = {"a": 0.5, "b": 0.4, "c": 0.1}
    pairs = {("a", "b"): 0.9, ("a", "c"): 0.0, ("b", "c"): 0.0}
    steps = stats.forward_selection(["a", "b", "c"], target, pairs, max_features=3)
    assert [s[1] for s in steps] == ["a"]


def test_ks_statistic(spark):
    def d(prev, cur):
        p = spark.createDataFrame([(float(v),) for v in prev], "v double")
        c = spark.createDataFrame([(float(v),) for v in cur], "v double")
        return drift.ks_test(p, c, ["v"]).first()
    assert d([1, 2, 3, 4], [3, 4, 5, 6])["statistic"] == pytest.approx(0.5)
    assert d([1, 1, 2, 2], [1, 2, 2, 2])["statistic"] == pytest.approx(0.25)
    same = d([1, 2, 3], [1, 2, 3])
    assert same["statistic"] == 0.0 and same["p_value"] == 1.0


def test_running_sums_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("a", "b") for v in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["v"]): (r["cum_w"], r["total_w"]) for r in running_sums(df, ["g"], "v", ["w"], ranges=8).collect()}
    # Without the broadcast (size check fails) the sums are the same.
    unbroadcast = running_sums(df, ["g"], "v", ["w"], ranges=8, max_broadcast_rows=1)
    assert {(r["g"], r["v"]): (r["cum_w"], r["total_w"]) for r in unbroadcast.collect()} == got
    for g in ("a", "b"):
        ordered = sorted((v, w) for gg, v, w in rows if gg == g)
        total, running = sum(w for _, w in ordered), 0
        for v, w in ordered:
            running += w
            assert got[(g, v)] == (running, total)


def test_roc_auc_matches_pair_count(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = models.roc_auc(df).first()["roc_auc"]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(won / (len(pos) * len(neg)))


def test_champion_challenger_tie_goes_to_challenger(spark):
    df = spark.createDataFrame([(1, 1, 1), (0, 1, 0), (1, 0, 0), (0, 0, 1)], "label int, champion int, challenger int")
    row = models.compare(df, "label", "champion", "challenger").first()
    assert row["champion_accuracy"] == row["challenger_accuracy"] and row["winner"] == "challenger"
    alone = models.compare(df, "label", None, "challenger").first()
    assert alone["champion_accuracy"] is None and alone["winner"] == "challenger"


def test_metrics_nulls_without_positives(spark):
    df = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0)], "label int, prediction int, score double")
    table = {r["metric"]: r["value"] for r in models.metrics(df).collect()}
    assert table["accuracy"] == 1.0 and table["precision"] is None and table["recall"] is None
    assert table["roc_auc"] is None


def test_empty_snapshot_and_no_tests_are_errors(spark):
    some = spark.createDataFrame([(1.0,)], "v double")
    none = spark.createDataFrame([], "v double")
    with pytest.raises(ValueError):
        drift.ks_test(some, none, ["v"])
    with pytest.raises(ValueError):
        drift.verdict(spark.createDataFrame([], "feature string, p_value double"))


def test_verdict_uses_bonferroni_threshold(spark):
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.5)], "feature string, p_value double")
    row = drift.verdict(tests, 0.05).first()
    assert row["Threshold"] == pytest.approx(0.025) and row["Is_Drift"] and row["features_tested"] == 2


def test_forest_learns_separable_rows_and_round_trips(spark, tmp_path):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        x = rnd.uniform(0, 10)
        rows.append((f"id{i}", x, rnd.uniform(0, 1), 1 if x > 6 else 0))
    df = spark.createDataFrame(rows, "LoanID string, x double, noise double, label int")
    holdout = models.holdout_flag("LoanID")
    model = models.train_forest(df.where(~holdout), ["x", "noise"], "label", seed=3)
    scored = models.score(model, df.where(holdout), keep=["LoanID", "label"])
    assert models.accuracy(scored).first()["accuracy"] > 0.95
    share = df.where(holdout).count() / df.count()
    assert 0.1 < share < 0.3
    path = str(tmp_path / "model")
    models.save_model(spark, model, path)
    again = models.score(models.load_model(spark, path), df.where(holdout), keep=["LoanID", "label"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_forest_ranks_a_rare_class(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        label = int(rnd.random() < 0.05)
        rows.append((f"r{i}", label, rnd.gauss(1.5 * label, 1.0), rnd.random()))
    df = spark.createDataFrame(rows, "id string, label int, x double, noise double")
    holdout = models.holdout_flag("id")

    def scored():
        model = models.train_forest(df.where(~holdout), ["x", "noise"], "label", seed=3)
        return models.score(model, df.where(holdout), keep=["id", "label"])

    first = scored().cache()
    assert models.roc_auc(first, score_column="probability").first()["roc_auc"] > 0.7
    assert first.select("probability").distinct().count() > 20
    assert 0.02 < first.agg(F.avg("probability")).first()[0] < 0.1
    assert sorted(first.collect()) == sorted(scored().collect())


def test_correlations_of_pairs_with_gaps(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1, 3000)
    columns = {"x": x, "y": 3 - x + rng.normal(0, 1, 3000), "z": rng.normal(0, 1, 3000), "same": np.full(3000, 0.1)}
    columns["y"][::3] = np.nan
    columns["z"][1::2] = np.nan
    table = pd.DataFrame(columns)
    rows = spark.createDataFrame(table).withColumn("none", F.lit(None).cast("int")).repartition(7)
    found = {(r["feature_a"], r["feature_b"]): r["abs_corr"] for r in stats.correlation_table(rows, [*columns, "none"]).collect()}
    assert len(found) == 10
    for (a, b), value in found.items():
        expected = None if {"same", "none"} & {a, b} else abs(table[a].corr(table[b]))
        assert value == (None if expected is None else pytest.approx(expected, abs=1e-9))
    assert {r["abs_corr"] for r in stats.correlation_table(rows.limit(0), ["x", "y"]).collect()} <= {None}
