"""Exact running sums in value order, without putting a whole group on one task.

A running sum over ``Window.partitionBy(group).orderBy(value)`` sends every
row of a group to a single task. Here each group's values are first cut into
ranges at approximate quantiles; the running sum runs inside each
``(group, range)`` and is offset by the totals of the group's earlier ranges,
which form a small table (groups x ranges rows). The ranges only divide the
work, so the sums stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    ranges: int = 64,
    accuracy: int = 10_000,
    max_broadcast_rows: int = 1_000_000,
    max_groups: int | None = None,
) -> DataFrame:
    """Add ``cum_{v}`` = sum of ``v`` over rows of the same group with ``order`` <= this
    row's ``order`` (rows should be unique per group and order value), and
    ``total_{v}`` = the group's total. ``ranges`` sets how many pieces a group is
    cut into; the per-group boundaries and offsets are ``groups x ranges`` rows
    and are broadcast when that is at most ``max_broadcast_rows``. ``max_groups``
    is the caller's bound on the number of groups; without it they are counted."""
    group = list(group)
    if not group:
        df = df.withColumn("__all", F.lit(0))
        group = ["__all"]
        max_groups = 1
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*group).agg(
        F.percentile_approx(F.col(order).cast("double"), fractions, accuracy).alias("__bounds")
    )
    # The boundary and offset tables hold groups x ranges rows. They are
    # broadcast only when that count is checked to be small; otherwise Spark
    # joins them like any other table.
    groups = max_groups if max_groups is not None else bounds.count()
    bounded = groups * ranges <= max_broadcast_rows
    small = F.broadcast if bounded else (lambda frame: frame)
    ranged = df.join(small(bounds), on=group, how="left").withColumn(
        "__range",
        F.size(F.filter(F.col("__bounds"), lambda b: b < F.col(order).cast("double"))),
    ).drop("__bounds")

    inside = (
        Window.partitionBy(*group, "__range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumns({f"__local_{v}": F.sum(v).over(inside) for v in values})

    totals = ranged.groupBy(*group, "__range").agg(*[F.sum(v).alias(f"__range_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *group,
        "__range",
        *[F.coalesce(F.sum(f"__range_{v}").over(earlier), F.lit(0)).alias(f"__offset_{v}") for v in values],
        *[F.sum(f"__range_{v}").over(whole).alias(f"total_{v}") for v in values],
    )
    out = local.join(small(offsets), on=[*group, "__range"], how="left")
    out = out.withColumns({f"cum_{v}": F.col(f"__offset_{v}") + F.col(f"__local_{v}") for v in values})
    dropped = ["__range", *[f"__local_{v}" for v in values], *[f"__offset_{v}" for v in values]]
    return out.drop(*dropped, *(["__all"] if "__all" in out.columns else []))
