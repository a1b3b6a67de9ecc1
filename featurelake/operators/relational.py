"""Joins, distinct values, deduplication and top-k.

Aggregations here are all partial-aggregated by Spark (map-side combine), so a
key that holds a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_events(entities: DataFrame, events: DataFrame, key: str, entity_key: str | None = None) -> DataFrame:
    """One row per event whose ``key`` equals an entity's key exactly; one key column.

    Column order: the event columns, then every entity column except its key.
    Neither side is forced to broadcast: at scale both sides grow, and adaptive
    execution picks broadcast only from measured sizes and splits a skewed key's
    partition on the event side.
    """
    entity_key = entity_key or key
    rest = [c for c in entities.columns if c != entity_key]
    joined = events.join(
        entities.withColumnRenamed(entity_key, "__entity_key"),
        F.col(key) == F.col("__entity_key"),
        "inner",
    )
    return joined.select(*[events[c] for c in events.columns], *rest)


def exclude(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``keys`` (left anti join)."""
    return df.join(keys, on=on, how="left_anti").select(*df.columns)


def value_range(df: DataFrame, column: str) -> DataFrame:
    """One row: global minimum and maximum of ``column``."""
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"))


def domain(df: DataFrame, column: str, drop_null: bool = True, sort: bool = False) -> DataFrame:
    """Distinct values of a dimension."""
    out = df.select(column).distinct()
    if drop_null:
        out = out.where(F.col(column).isNotNull())
    return out.orderBy(column) if sort else out


def keys_where(df: DataFrame, key: str | Sequence[str], condition: Column) -> DataFrame:
    """Distinct keys having at least one row that meets ``condition``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.where(condition).select(*keys).distinct()


def collapse(df: DataFrame, drop: Iterable[str]) -> DataFrame:
    """Drop event-level columns, then identical rows."""
    return df.drop(*list(drop)).dropDuplicates()


def first_per(df: DataFrame, key: str, column: str, out: str | None = None) -> DataFrame:
    """Carry a per-key constant through an aggregate, deterministically (its minimum)."""
    return df.groupBy(key).agg(F.min(column).alias(out or column))


def spread_max(df: DataFrame, key: str, column: str, out: str | None = None) -> DataFrame:
    """Copy each key's largest ``column`` onto all its rows, via an aggregate and a
    join (a whole-key window would put a hot key's rows on one task)."""
    top = df.groupBy(key).agg(F.max(column).alias("__max"))
    return df.join(top, on=key, how="left").withColumn(out or column, F.col("__max")).drop("__max")


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties by ``tie_break``
    ascending. Spark runs this as a per-partition top-k merged on one task, so
    only ``k`` rows per partition move."""
    order = [F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Any ``n`` rows, then sorted by ``order``; not a top-k."""
    return df.limit(n).orderBy(*order)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Expressed as ``max_by`` over a struct of the other columns, so repeated and
    re-sent rows are collapsed map-side before the shuffle; no key's rows are
    ever gathered in one window partition. Rows that tie on ``order`` must be
    interchangeable (any one is kept).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), order_col).alias("__row")
    )
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)
