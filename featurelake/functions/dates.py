"""Lenient, strict-format date and timestamp parsing.

Malformed text never fails a job: it becomes null. A date is accepted only as
``YYYY-MM-DD`` naming a real calendar day, so ``2019-02-29``, ``2020-13-01``,
``0000-00-00`` and the empty string are null. Timestamps are accepted only as
``YYYY-MM-DD HH:MM:SS`` and read as wall-clock time in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD`` to a date, null unless it names a real calendar day."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to a timestamp, null when malformed."""
    text = _col(c)
    return F.when(
        text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    )
