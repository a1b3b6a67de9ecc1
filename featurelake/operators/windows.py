"""Trailing time windows as conditional aggregates.

An event is inside window ``w`` when ``anchor - w < time <= anchor``: a ``30d``
window spans exactly 30 dates and never looks ahead. All windows are computed
in one ``groupBy`` pass with partial aggregation, so no key's events are ever
gathered on one task. An empty window sums to null and counts as 0; keys whose
events all fall outside every window keep their row.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_TEXT = re.compile(r"^(\d+)d$")


def window_days(window: str | int) -> int:
    """``'30d'`` (or 30) to a number of days."""
    if isinstance(window, int):
        return window
    match = WINDOW_TEXT.match(window)
    if not match:
        raise ValueError(f"time windows are written like '30d', got {window!r}")
    return int(match.group(1))


def window_name(window: str | int) -> str:
    return f"{window_days(window)}d"


def _anchor(anchor: Column | str | dt.date) -> Column:
    if isinstance(anchor, Column):
        return anchor
    if isinstance(anchor, dt.date):
        return F.lit(anchor)
    return F.col(anchor)


def inside_window(time: str, anchor: Column | str | dt.date, window: str | int) -> Column:
    a = _anchor(anchor)
    return (F.col(time) > F.date_sub(a, window_days(window))) & (F.col(time) <= a)


def time_window_flags(
    df: DataFrame, time: str, anchor: Column | str | dt.date, windows: Sequence[str | int]
) -> DataFrame:
    """Add one boolean ``is_time_window_{w}`` per window."""
    return df.withColumns(
        {f"is_time_window_{window_name(w)}": inside_window(time, anchor, w) for w in windows}
    )


def trailing(
    df: DataFrame,
    key: str | Sequence[str],
    time: str,
    anchor: Column | str | dt.date,
    windows: Sequence[str | int],
    value: str | None = None,
    agg: str = "sum",
    name: str = "{agg_fun}_{time_window}",
) -> DataFrame:
    """Per key, one column per window: ``sum`` of ``value`` or ``count`` of events.

    ``anchor`` is a date (the run date) or a per-row column (each key's own
    anchor). ``name`` may hold ``{agg_fun}`` and ``{time_window}``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    for col_name in [*keys, time] + ([value] if value else []):
        if col_name not in df.columns:
            raise ValueError(f"unknown column {col_name!r}")
    if isinstance(anchor, str) and anchor not in df.columns:
        raise ValueError(f"unknown anchor column {anchor!r}")
    outputs = []
    for w in windows:
        inside = inside_window(time, anchor, w)
        label = name.format(agg_fun=agg, time_window=window_name(w))
        if agg == "sum":
            outputs.append(F.sum(F.when(inside, F.col(value))).alias(label))
        elif agg == "count":
            outputs.append(F.count_if(inside).alias(label))
        else:
            raise ValueError("agg is 'sum' or 'count'")
    return df.groupBy(*keys).agg(*outputs)
