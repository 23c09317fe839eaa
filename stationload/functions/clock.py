"""Column expressions for time slots, hours, day types and the peak and night flags."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    get,
    lit,
    lower,
    make_timestamp_ntz,
    month,
    pmod,
    try_element_at,
    upper,
    weekday,
    when,
    year,
)

from stationload import domain
from stationload.functions.literals import constant
from stationload.functions.text import strip

_DAY_SPELLINGS = {**{code: code for code in domain.DAY_TYPES}, **domain.DAY_NAMES}


def slot_label(index: Column) -> Column:
    """Return the label, such as '0500-0515', for a service-day slot index."""
    return get(constant(domain.SLOT_LABELS, "array<string>"), index)


def slot_hour(index: Column) -> Column:
    """Return the starting clock hour for a service-day slot index."""
    return ((index / domain.SLOTS_PER_HOUR).cast("int") + domain.FIRST_HOUR) % 24


def slot_minute(index: Column) -> Column:
    """Return the starting minute for a service-day slot index."""
    return index % domain.SLOTS_PER_HOUR * domain.SLOT_MINUTES


def slot_index(hour: Column, minute: Column) -> Column:
    """Return the service-day index (0 to 95) of the slot that contains a clock time."""
    minutes = pmod((hour - domain.FIRST_HOUR) * 60 + minute, lit(24 * 60))
    return (minutes / domain.SLOT_MINUTES).cast("int")


def parse_slot(label: Column) -> tuple[Column, Column]:
    """Parse the start hour and minute from an 'HHMM-HHMM' slot label."""
    return label.substr(1, 2).cast("int"), label.substr(3, 2).cast("int")


def is_working_day(day_type: Column) -> Column:
    """Check whether a day type falls between Monday and Friday."""
    return day_type.isin(*domain.WORKING_DAY_TYPES)


def is_weekend(day_type: Column, hour: Column) -> Column:
    """Check whether an hour falls on a calendar Saturday or Sunday.

    A service day runs past midnight, so Friday's night hours count as weekend and Sunday's do not.
    """
    return when(is_night(hour), day_type.isin("FRI", "SAT")).otherwise(
        ~is_working_day(day_type)
    )


def is_peak(day_type: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Check whether a time is in a working-day peak window. `minute` may be any integer."""
    minutes = hour.cast("bigint") * 60 + minute
    in_windows = (minutes.between(start, end - 1) for start, end in domain.PEAK_WINDOWS)
    return is_working_day(day_type) & reduce(or_, in_windows)


def is_night(hour: Column) -> Column:
    """Check whether an hour falls between midnight and the start of the service day."""
    return hour < domain.FIRST_HOUR


def day_code(day_type: Column) -> Column:
    """Encode a day type in calendar order, from 0 (MON) to 4 (SUN); null if unrecognized."""
    codes = {name: code for code, name in enumerate(domain.DAY_TYPES)}
    return try_element_at(constant(codes, "map<string,int>"), day_type)


def day_type_of(timestamp: Column) -> Column:
    """Return the day type of a timestamp's calendar weekday, even for times before 05:00."""
    return get(
        constant(list(domain.DAY_NAMES.values()), "array<string>"), weekday(timestamp)
    )


def parse_day_strict(text: Column) -> Column:
    """Parse a code or weekday name into a day type; null unless it matches exactly."""
    return try_element_at(constant(_DAY_SPELLINGS, "map<string,string>"), text)


def normalize_day(text: Column) -> Column:
    """Parse a day type, ignoring case and padding; fall back to the upper-cased text."""
    return coalesce(parse_day_lenient(text), upper(text))


def parse_day_lenient(text: Column) -> Column:
    """Parse like `parse_day_strict`, ignoring case and surrounding whitespace but not accents."""
    spellings = {spelling.lower(): code for spelling, code in _DAY_SPELLINGS.items()}
    return try_element_at(constant(spellings, "map<string,string>"), lower(strip(text)))


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour. `date_trunc` would apply the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        dayofmonth(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )
