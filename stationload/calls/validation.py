"""Request validation and default values.

The first failing check sets `error_code`, and the rejected value is recorded in `received`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from stationload import domain
from stationload.calls.bodies import parse_items
from stationload.functions import clock
from stationload.functions.text import is_blank, is_integer, strip, to_integer
from stationload.operators.lineage import materialize

MISSING_STATION = "missing_station"
STATION_NOT_FOUND = "station_not_found"
HOUR_NOT_INTEGER = "hour_not_integer"
HOUR_OUT_OF_RANGE = "hour_out_of_range"
INVALID_DAY = "invalid_day"

# Crowding routes. 'query' and 'now' use strict station matching; 'bundle' uses loose matching.
STRICT_ROUTES = ("query", "now")
CROWDING_ROUTES = (*STRICT_ROUTES, "bundle")
ROUTES = (*CROWDING_ROUTES, "detail")


def _day_text() -> Column:
    return coalesce("day_text", lit(domain.DEFAULT_DAY))


def _hour_text() -> Column:
    return strip(coalesce("hour_text", lit(domain.DEFAULT_HOUR)))


def _validation_errors() -> tuple[Column, Column, Column]:
    """Return the station, hour and day error codes. Requires parsed `hour` and `day_type`."""
    hour_error = (
        when(col("hour").between(0, 23), lit(None))
        .when(is_integer(_hour_text()), HOUR_OUT_OF_RANGE)
        .otherwise(HOUR_NOT_INTEGER)
    )
    station_error = when(is_blank(col("station_text")), MISSING_STATION)
    return station_error, hour_error, when(isnull("day_type"), INVALID_DAY)


def _rejected_value() -> Column:
    error = col("error_code")
    return (
        when(error == MISSING_STATION, coalesce("station_text", lit("")))
        .when(error.isin(HOUR_NOT_INTEGER, HOUR_OUT_OF_RANGE), col("hour_text"))
        .when(error == INVALID_DAY, col("day_text"))
        .alias("received")
    )


def null_if_invalid(*columns: str) -> list[Column]:
    """Return the given columns, set to null on rows that have an `error_code`."""
    return [expr(f"if(error_code IS NULL, {name}, NULL) AS {name}") for name in columns]


def check_calls(requests: DataFrame, *routes: str) -> DataFrame:
    """Validate requests to crowding `routes`, adding `error_code`, `day_type`, `hour` and `minute`.

    'query' accepts an exact day code or weekday name and validates the hour before the day.
    'bundle' accepts only day codes, validates the day first and takes an unvalidated minute. 'now'
    derives the day and hour from the request timestamp. Requests are not deduplicated.
    """
    is_now = col("route") == "now"
    is_bundle = col("route") == "bundle"
    day_type = (
        when(is_now, clock.day_type_of(col("requested_at")))
        .when(is_bundle, when(_day_text().isin(*domain.DAY_TYPES), _day_text()))
        .otherwise(clock.parse_day_strict(_day_text()))
    )
    hour = when(is_now, F.hour("requested_at")).otherwise(to_integer(_hour_text()))
    minute = coalesce(when(is_bundle, col("minute_no")), lit(0))
    station_error, hour_error, day_error = _validation_errors()
    error = coalesce(station_error, when(is_bundle, day_error), hour_error, day_error)
    parsed_cols = {"day_type": day_type, "hour": hour.try_cast("int"), "minute": minute}
    passthrough_cols = ("request_id", "requested_at", "route", "station_text")
    return (
        requests.filter(col("route").isin(*routes))
        .withColumns(parsed_cols)
        .withColumn("error_code", error)
        .select(
            *passthrough_cols,
            "error_code",
            _rejected_value(),
            *null_if_invalid(*parsed_cols),
        )
    )


def validate_batch_items(bodies: DataFrame) -> DataFrame:
    """Parse and validate the items of deduplicated batch requests.

    Items are validated like 'query' requests, except that the day's case and surrounding
    whitespace are ignored. The result is materialized because parsing dominates the cost.
    """
    items = parse_items(bodies)
    passthrough_cols = [
        name for name in items.columns if name not in ("day_text", "hour_text")
    ]
    parsed_cols = {
        "day_type": clock.parse_day_lenient(col("day_text")),
        "hour": to_integer(_hour_text()).try_cast("int"),
        "minute": lit(0),
    }
    return materialize(
        items.withColumns(parsed_cols)
        .withColumn("error_code", coalesce("error_code", *_validation_errors()))
        .select(*passthrough_cols, _rejected_value(), *null_if_invalid(*parsed_cols))
    )
