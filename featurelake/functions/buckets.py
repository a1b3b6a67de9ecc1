"""Fixed-width bins and their text labels (ages 0, 5, ..., 80 make ``25-30``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(c: Column | str, low: int, high: int, width: int, on_invalid: str = "error") -> Column:
    """Index of the ``[lo, lo + width)`` bin of ``c``; the top edge ``high`` joins the last bin.

    Null stays null. A value outside ``[low, high]`` fails the job
    (``on_invalid="error"``) or gives null (``on_invalid="null"``).
    """
    value = F.col(c) if isinstance(c, str) else c
    bins = (high - low) // width
    index = F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    in_range = (value >= F.lit(low)) & (value <= F.lit(high))
    if on_invalid == "error":
        bad = F.raise_error(
            F.concat(F.lit("value outside bucket range: "), value.cast("string"))
        ).cast("int")
    elif on_invalid == "null":
        bad = F.lit(None).cast("int")
    else:
        raise ValueError("on_invalid is 'error' or 'null'")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(in_range, index).otherwise(bad)


def bucket_label(index: Column | str, width: int, low: int = 0) -> Column:
    """Bin index to ``'lo-hi'`` text; a null index gives null (``concat`` keeps nulls)."""
    i = F.col(index) if isinstance(index, str) else index
    lo = i * F.lit(width) + F.lit(low)
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width)).cast("string"))
