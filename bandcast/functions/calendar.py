"""Calendar fields and their cyclic encodings."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandcast.schema import CALENDAR_PERIODS

_NULL_DATE_SORT_KEY = 2**31 - 1


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract the day of week (Monday is 0), day of month and month from a date."""
    return {
        "dow": F.weekday(date),
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
    }


def cyclic_encode(
    fields: Mapping[str, Column], periods: Mapping[str, int] = CALENDAR_PERIODS
) -> dict[str, Column]:
    """Encode each field as ``*_sin`` and ``*_cos`` so it wraps around, e.g. Sunday to Monday."""
    features = {}
    for name, value in fields.items():
        angle = value * math.tau / periods[name]
        features |= {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    return features


def date_sort_key(date: Column) -> Column:
    """Return a non-null sort key that orders null dates last."""
    return F.coalesce(F.unix_date(date), F.lit(_NULL_DATE_SORT_KEY))
