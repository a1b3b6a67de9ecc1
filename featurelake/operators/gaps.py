"""Payment gaps and the gap-based default label.

``event_gap`` gives, per event, the days since the previous event of the same
key: a ``lag`` over the key's events. It suits events with at most one row per
key and day, such as typed repayments, so that the longest history is bounded by
the calendar and not by the number of raw rows. Spark reuses the partitioning of a
preceding join on the key, so the window and the label need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_gap(df: DataFrame, key: str, time: str, out: str = "gap_days") -> DataFrame:
    """Add ``out`` = days since the previous event of the same key by ``time``; 0 for
    the first. Rows with a null time get 0 and do not count as a previous event."""
    by_time = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first())
    gap = F.datediff(F.col(time), F.lag(time).over(by_time))
    return df.withColumn(out, F.coalesce(gap, F.lit(0)))


def gap_default_label(
    df: DataFrame,
    key: str,
    time: str,
    start: str,
    gap: int = 90,
    horizon: int = 365,
    observation: int = 90,
) -> DataFrame:
    """Label each key 1 if a gap of at least ``gap`` days occurred within ``horizon``
    days of ``start``; drop keys that defaulted early and keys with no event in
    the observation period.

    Steps, in order: gaps over all events; keep events with age (days from
    ``start``) at most ``horizon`` (null age drops, negative stays); an event is
    bad when its gap is at least ``gap``; drop the key if a bad event has age
    below ``observation`` (strict); label = any bad event; keep the key only if
    some event has age at most ``observation`` (inclusive).
    """
    gaps = event_gap(df.select(key, time, start), key, time, out="__gap")
    age = F.datediff(F.col(time), F.col(start))
    kept = gaps.withColumn("__age", age).where(F.col("__age") <= F.lit(horizon))
    bad = F.col("__gap") >= F.lit(gap)
    per_key = kept.groupBy(key).agg(
        F.bool_or(bad & (F.col("__age") < F.lit(observation))).alias("__early"),
        F.max(F.when(bad, 1).otherwise(0)).alias("label"),
        F.bool_or(F.col("__age") <= F.lit(observation)).alias("__observed"),
    )
    return per_key.where(~F.col("__early") & F.col("__observed")).select(key, F.col("label").cast("int"))


def early_defaulters(
    df: DataFrame,
    key: str,
    time: str,
    start: str,
    gap: int = 90,
    horizon: int = 365,
    observation: int = 90,
) -> DataFrame:
    """Keys with a gap of at least ``gap`` days at an age below ``observation``
    (among events within ``horizon``): the keys ``gap_default_label`` removes."""
    gaps = event_gap(df.select(key, time, start), key, time, out="__gap")
    age = F.datediff(F.col(time), F.col(start))
    return (
        gaps.where(
            (age <= F.lit(horizon)) & (age < F.lit(observation)) & (F.col("__gap") >= F.lit(gap))
        )
        .select(key)
        .distinct()
    )
