"""Expressions over `slots`, the array column that holds a row's 96 values in service-day order.

Wide expressions are written as SQL strings: building a hundred columns one Python call at a time
takes longer than evaluating them on a small table.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, size

from stationload import domain

_SLOT_EXPRS = [f"get(slots, {index})" for index in range(domain.SLOTS_PER_DAY)]


def slot_sum() -> Column:
    """Sum a row's station entries over the whole day, treating null slots as 0."""
    return expr("aggregate(slots, 0D, (total, value) -> total + coalesce(value, 0D))")


def has_traffic() -> Column:
    """Check whether any slot is above 0. Equivalent to a positive sum, as none is negative."""
    return expr("coalesce(array_max(slots), 0D) > 0")


def has_null_slot() -> Column:
    """Check whether any slot is null.

    No slot can be -1, so `array_contains` returns null if there is a null element and false if not.
    """
    return expr("array_contains(slots, -1D) IS NULL")


def daytime_slots() -> Column:
    """Select the slots from 05:00 to midnight. Unlike a slice, this allows column pruning."""
    return _array(_SLOT_EXPRS[: domain.DAYTIME_SLOTS])


def night_slots() -> Column:
    """Select the slots from midnight to 05:00."""
    return _array(_SLOT_EXPRS[domain.DAYTIME_SLOTS :])


def zero_count(values: Column) -> Column:
    """Count the elements that are exactly 0. Nulls are not counted."""
    return size(values) - size(array_remove(values, 0.0))


def _array(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")


def _hourly_sum_exprs(template: str) -> Iterator[str]:
    """Yield a SQL aggregate per clock hour that applies `template` to its slots and sums them."""
    for hour in range(24):
        start = (hour - domain.FIRST_HOUR) % 24 * domain.SLOTS_PER_HOUR
        slot_exprs = _SLOT_EXPRS[start : start + domain.SLOTS_PER_HOUR]
        yield f"sum({' + '.join(map(template.format, slot_exprs))})"


def hourly_sums() -> Column:
    """Aggregate rows into 24 sums indexed by clock hour, treating null slots as 0."""
    return _array(_hourly_sum_exprs("coalesce({}, 0D)"))


def hourly_means() -> Column:
    """Aggregate rows into 24 mean slot values indexed by clock hour; null for all-null hours."""
    sums = _hourly_sum_exprs("coalesce({}, 0D)")
    counts = _hourly_sum_exprs("double({} IS NOT NULL)")
    return _array(map("try_divide({}, {})".format, sums, counts))


def slot_means() -> Column:
    """Aggregate rows into 96 means in service-day order; null for all-null slots."""
    return _array(f"avg({slot_expr})" for slot_expr in _SLOT_EXPRS)
