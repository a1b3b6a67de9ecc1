"""Statistics for feature analysis: label histograms, Pearson correlations and
correlation-based feature selection.

Correlations are one pass over the table: every task reduces its rows to one
matrix of co-moments. Only a matrix of feature pairs ever reaches the driver;
selection then works on that matrix.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def target_histogram(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Per (feature, value as text): rows and rows with ``target`` = 1.
    Rows with a null target are ignored; a null value is its own row."""
    labelled = df.where(F.col(target).isNotNull())
    long = labelled.select(
        F.col(target).alias("__target"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                    for f in features
                ]
            )
        ).alias("__fv"),
    )
    return long.groupBy(F.col("__fv.feature").alias("feature"), F.col("__fv.value").alias("value")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("__target") == 1).alias("positives"),
    )


def _clean(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


_MOMENTS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")


def co_moments(columns: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Per pair of columns, over the rows where both are present: rows, means, and centred sums of squares and products.

    ``columns`` holds one column per row, missing values as NaN. Columns are shifted by their means first, which keeps
    the sums exact enough for values far from 0.
    """
    present = ~np.isnan(columns)
    shift = np.where(present, columns, 0).sum(1) / np.maximum(present.sum(1), 1)
    values, present = np.where(present, columns - shift[:, None], 0), present.astype(float)
    a, b = pairs.T
    n = (present @ present.T)[a, b]
    sums, squares = values @ present.T, values**2 @ present.T
    some = np.maximum(n, 1)
    mean_x, mean_y = sums[a, b] / some, sums[b, a] / some
    products = (values @ values.T)[a, b]
    centred = squares[a, b] - n * mean_x**2, squares[b, a] - n * mean_y**2, products - n * mean_x * mean_y
    return np.stack([n, mean_x + shift[a], mean_y + shift[b], *centred])


def merged_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The co-moments of two sets of rows together."""
    n = one[0] + other[0]
    share = other[0] / np.maximum(n, 1)
    x, y = other[1] - one[1], other[2] - one[2]
    weight = one[0] * share
    return np.stack([n, one[1] + share * x, one[2] + share * y, *(one[3:] + other[3:] + weight * np.stack([x * x, y * y, x * y]))])


def _pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(a, b, abs_corr) per pair: |Pearson r| over rows where both are non-null; null with fewer than two rows or a
    constant side.

    Each task keeps one small matrix of co-moments, which its batches of rows are merged into, and sends a row per
    pair; those are merged in turn.
    """
    names = sorted({c for pair in pairs for c in pair})
    places = np.array([[names.index(a), names.index(b)] for a, b in pairs])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(_MOMENTS), len(places)))
        for batch in batches:
            if batch.num_rows:
                columns = np.stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns])
                total = merged_moments(total, co_moments(columns, places))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(places))), *map(pa.array, total)], ["pair", *_MOMENTS])

    def merge(parts: pa.Table) -> pa.Table:
        total = np.zeros((len(_MOMENTS), 1))
        for row in np.stack([parts[m].to_numpy() for m in _MOMENTS], 1):
            total = merged_moments(total, row[:, None])
        return pa.table({"pair": parts["pair"][:1], **{m: pa.array(v) for m, v in zip(_MOMENTS, total)}})

    kind = "pair long, " + ", ".join(f"{m} double" for m in _MOMENTS)
    parts = df.select(*[_clean(c).alias(c) for c in names]).mapInArrow(measure, kind)
    whole = parts.groupBy("pair").applyInArrow(merge, kind)
    labels = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    # A constant column's sum of squares may be off 0 by rounding.
    varies = (F.col("xx") > 1e-26 * F.col("n") * F.col("mean_x") ** 2) & (F.col("yy") > 1e-26 * F.col("n") * F.col("mean_y") ** 2)
    value = F.when(varies & (F.col("n") > 1), F.abs(F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy")))))
    return whole.select(F.get(labels, F.col("pair").cast("int")).alias("p"), value.alias("abs_corr")).select("p.a", "p.b", "abs_corr")


def correlation_pairs(df: DataFrame, features: Sequence[str], target: str | None = None) -> dict:
    """Absolute correlations of every feature pair (and of each feature with
    ``target``). Returns ``{(a, b): value}`` with a < b, and ``{(f, target): value}``;
    only these pairs x values reach the driver."""
    pairs = [tuple(sorted(p)) for p in itertools.combinations(features, 2)]
    if target:
        pairs += [(f, target) for f in features]
    return {(r["a"], r["b"]): r["abs_corr"] for r in _pair_correlations(df, pairs).collect()}


def correlation_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long table (feature_a, feature_b, abs_corr) of every pair, a < b by name."""
    pairs = [tuple(sorted(p)) for p in itertools.combinations(features, 2)]
    return _pair_correlations(df, pairs).select(
        F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "abs_corr"
    )


def target_correlation_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Long table (feature, abs_corr) of each feature with ``target``."""
    return _pair_correlations(df, [(f, target) for f in features]).select(
        F.col("a").alias("feature"), "abs_corr"
    )


def merit(chosen: Sequence[str], target_corr: Mapping[str, float], pair_corr: Mapping[tuple, float]) -> float:
    """Correlation-based merit of a feature set (Hall, 1999):
    k * mean|r_cf| / sqrt(k + k(k-1) * mean|r_ff|); nulls count as 0."""
    k = len(chosen)
    if k == 0:
        return 0.0
    rcf = sum(target_corr.get(f) or 0.0 for f in chosen) / k
    pairs = [tuple(sorted(p)) for p in itertools.combinations(chosen, 2)]
    rff = sum(pair_corr.get(p) or 0.0 for p in pairs) / len(pairs) if pairs else 0.0
    return k * rcf / math.sqrt(k + k * (k - 1) * rff)


def forward_selection(
    features: Sequence[str],
    target_corr: Mapping[str, float],
    pair_corr: Mapping[tuple, float],
    max_features: int = 3,
    max_iter: int = 30,
) -> list[tuple[int, str, float]]:
    """Add the feature that gives the highest merit, ties by name, until merit
    stops rising or ``max_features`` are chosen. Returns (step, feature, merit)."""
    chosen: list[str] = []
    steps: list[tuple[int, str, float]] = []
    best_so_far = 0.0
    for step in range(1, min(max_iter, max_features) + 1):
        candidates = [f for f in sorted(features) if f not in chosen]
        if not candidates:
            break
        scored = [(merit(chosen + [f], target_corr, pair_corr), f) for f in candidates]
        best = max(s for s, _ in scored)
        name = min(f for s, f in scored if s == best)
        if best <= best_so_far:
            break
        chosen.append(name)
        best_so_far = best
        steps.append((step, name, best))
    return steps
