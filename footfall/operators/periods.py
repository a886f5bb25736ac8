"""Grouping by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_of, month_of, week_of

_PERIOD_START_BY_GRAIN = {"day": day_of, "week": week_of, "month": month_of}


def explode_by_grain(
    df: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Emit each row once per ``grain``, with ``period`` set to the start of the period containing its ``event_date``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            _PERIOD_START_BY_GRAIN[grain]("event_date").alias("period"),
        )
        for grain in grains
    ]
    return df.select("*", F.inline(F.array(*periods)))


def day_mask() -> Column:
    """Aggregate one month's rows into a bitmask with one bit per active day.

    Unlike a distinct count, this needs no extra shuffle; ``bit_count`` gives the number of days.
    """
    return F.bit_or(F.expr("shiftleft(1, dayofmonth(event_date) - 1)"))
