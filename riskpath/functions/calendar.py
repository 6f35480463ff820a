"""Course time: days from the presentation start, grouped into 30-day months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_MONTH = 30

# Monthly features cover the first seven months of a presentation.
FEATURE_MONTHS = 7


def course_month(day: Column | str) -> Column:
    """Month ``floor(max(day, 0) / 30) + 1``; days before the start fall in month 1.

    ``greatest`` skips NULLs, so a NULL day is guarded to stay NULL.
    """
    d = F.col(day) if isinstance(day, str) else day
    return F.when(
        d.isNotNull(),
        (F.greatest(d, F.lit(0)) / F.lit(DAYS_PER_MONTH)).cast("int") + F.lit(1),
    ).cast("int")
