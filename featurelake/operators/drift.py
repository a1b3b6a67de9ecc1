"""Distribution drift between two periods of the same features.

``ks_test`` runs a two-sample Kolmogorov-Smirnov test per feature (after
Rabanser et al., 2019, "Failing Loudly"): values are counted per distinct value
and period, the two empirical distribution functions come from exact running
sums (``prefix.running_sums``), and D is their largest gap. ``verdict`` applies
a Bonferroni correction; ``density`` gives Gaussian kernel densities of one
feature in both periods on a shared grid, for plots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.prefix import running_sums


def _long(df: DataFrame, features: Sequence[str], period: str) -> DataFrame:
    """(feature, value, period) rows, nulls and NaN left out."""
    exploded = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                    for f in features
                ]
            )
        ).alias("__fv")
    ).select("__fv.*")
    return exploded.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("period", F.lit(period))


def ks_p_value(statistic: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided p-value: 2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 x^2),
    x = D * sqrt(n m / (n + m)), clipped to [0, 1]; 1 when x < 0.2."""
    x = statistic * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * x * x),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(x < F.lit(0.2), F.lit(1.0)).otherwise(p)


def ks_test(previous: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: sample sizes, the KS statistic D and its p-value.

    D = max over distinct values v of |F_prev(v) - F_cur(v)|, with F the share
    of a period's non-null, non-NaN values <= v. Equal values of both periods
    move together. An empty snapshot is an error.
    """
    sizes = (
        previous.select(F.lit("previous").alias("period"))
        .unionByName(current.select(F.lit("current").alias("period")))
        .groupBy("period")
        .count()
        .collect()
    )
    present = {r["period"] for r in sizes if r["count"]}
    for name in ("previous", "current"):
        if name not in present:
            raise ValueError(f"the {name} snapshot is empty")
    long = _long(previous, features, "previous").unionByName(_long(current, features, "current"))
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == "previous").alias("n_prev"),
        F.count_if(F.col("period") == "current").alias("n_cur"),
    )
    cum = running_sums(counts, ["feature"], "value", ["n_prev", "n_cur"], max_groups=len(features))
    gap = F.abs(
        F.try_divide(F.col("cum_n_prev"), F.col("total_n_prev"))
        - F.try_divide(F.col("cum_n_cur"), F.col("total_n_cur"))
    )
    per_feature = cum.groupBy("feature").agg(
        F.max("total_n_prev").cast("bigint").alias("n_previous"),
        F.max("total_n_cur").cast("bigint").alias("n_current"),
        F.max(gap).alias("statistic"),
    )
    names = F.array(*[F.lit(f) for f in features])
    every = previous.sparkSession.range(1).select(F.explode(names).alias("feature"))
    tests = every.join(per_feature, on="feature", how="left").withColumns(
        {
            "n_previous": F.coalesce("n_previous", F.lit(0).cast("bigint")),
            "n_current": F.coalesce("n_current", F.lit(0).cast("bigint")),
        }
    )
    n = F.col("n_previous").cast("double")
    m = F.col("n_current").cast("double")
    p = F.when((n > 0) & (m > 0), ks_p_value(F.col("statistic"), n, m))
    return tests.select("feature", "n_previous", "n_current", "statistic", p.alias("p_value"))


def verdict(tests: DataFrame, p_val: float = 0.05) -> DataFrame:
    """One row: Bonferroni threshold p_val / tests, whether some p-value is below it,
    and the number of tests. No tests is an error."""
    row = tests.agg(F.count("*").alias("n"), F.min("p_value").alias("p_min")).first()
    if not row["n"]:
        raise ValueError("no drift tests to reduce")
    threshold = p_val / row["n"]
    return tests.sparkSession.createDataFrame(
        [(threshold, bool(row["p_min"] is not None and row["p_min"] < threshold), row["n"])],
        "Threshold double, Is_Drift boolean, features_tested bigint",
    )


def density(
    previous: DataFrame, current: DataFrame, feature: str, points: int = 50
) -> DataFrame:
    """Gaussian kernel density of ``feature`` per period on one shared grid.

    The grid spans the minimum to the maximum over both periods. Each period
    uses Scott's bandwidth h = s * n^(-1/5) with its own sample deviation s and
    size n; a period with under two values or s = 0 has null densities. Values
    are first counted per distinct value, so work is per distinct value x grid
    point, and only a handful of summary numbers reach the driver.
    """
    long = _long(previous, [feature], "previous").unionByName(_long(current, [feature], "current"))
    stats = {
        r["period"]: r
        for r in long.groupBy("period")
        .agg(F.count("*").alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        .collect()
    }
    los = [r["lo"] for r in stats.values() if r["lo"] is not None]
    his = [r["hi"] for r in stats.values() if r["hi"] is not None]
    lo, hi = (min(los), max(his)) if los else (0.0, 0.0)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = [lo + i * step for i in range(points)]
    bandwidth = {}
    for period in ("previous", "current"):
        r = stats.get(period)
        ok = r is not None and r["n"] >= 2 and r["s"] is not None and r["s"] > 0
        bandwidth[period] = (r["s"] * r["n"] ** (-0.2), r["n"]) if ok else (None, r["n"] if r else 0)

    spark = previous.sparkSession
    weights = long.groupBy("period", "value").agg(F.count("*").alias("w"))
    h = F.when(F.col("period") == "previous", F.lit(bandwidth["previous"][0])).otherwise(
        F.lit(bandwidth["current"][0])
    )
    n = F.when(F.col("period") == "previous", F.lit(bandwidth["previous"][1])).otherwise(
        F.lit(bandwidth["current"][1])
    )
    grid_col = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(x).alias("x")) for i, x in enumerate(grid)])
    pts = weights.withColumn("__g", F.explode(grid_col)).withColumn("__h", h.cast("double")).withColumn("__n", n.cast("double"))
    z = (F.col("__g.x") - F.col("value")) / F.col("__h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = pts.groupBy("period", F.col("__g.idx").alias("idx")).agg(
        F.sum(F.col("w") * kernel).alias("__k"), F.first("__h").alias("__h"), F.first("__n").alias("__n")
    )
    frame = spark.createDataFrame(
        [(p, i, x) for p in ("previous", "current") for i, x in enumerate(grid)],
        "period string, idx int, x double",
    )
    out = frame.join(sums, on=["period", "idx"], how="left")
    dens = F.when(F.col("__h").isNotNull(), F.col("__k") / (F.col("__n") * F.col("__h")))
    return out.select("period", "idx", "x", dens.alias("density"))
