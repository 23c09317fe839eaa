"""Travel recommendations from measured demand: the least crowded option and the best wait time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    get,
    hour,
    lit,
    min_by,
    minute,
    struct,
    when,
)

from stationload import domain
from stationload.crowding.thresholds import STATION_DAY_KEYS
from stationload.demand.sheets import filter_by_year
from stationload.functions import clock
from stationload.functions.estimates import estimate
from stationload.functions.levels import crowding_level, level_rank
from stationload.functions.slots import slot_means
from stationload.operators.joins import lookup_join


def select_least_crowded(options: DataFrame, day_profiles: DataFrame) -> DataFrame:
    """Select the best option per request body: lowest crowding level, then demand, then position.

    `options` has `body_id`, `pos`, `nlc`, `day_type` and `hour`. `day_profiles` is the output of
    `typical_day_profiles`. Options without measured demand are excluded.
    """
    typical = col("typical")
    measured_options = (
        lookup_join(options, day_profiles, STATION_DAY_KEYS, "inner")
        .withColumn("typical", get("hourly", "hour"))
        .filter(typical.isNotNull())
        .withColumn("crowding_level", crowding_level(typical))
    )
    option = struct("pos", "nlc", "day_type", "hour", "typical", "crowding_level")
    sort_key = struct(level_rank(col("crowding_level")), estimate(typical), "pos")
    best_options = measured_options.groupBy("body_id").agg(
        count("*").alias("n_options"), min_by(option, sort_key).alias("best")
    )
    return best_options.select("body_id", "n_options", "best.*")


def find_best_wait(
    requests: DataFrame,
    lines: DataFrame,
    max_wait_minutes: int = 60,
    year: int = domain.TEST_YEAR,
) -> DataFrame:
    """Find each request's lowest-demand open slot, from its current slot to `max_wait_minutes` on.

    `requests` has `request_id`, `nlc` and `requested_at`. A slot without demand counts as closed.
    """
    requested_at = col("requested_at")
    index = clock.slot_index(hour(requested_at), minute(requested_at))
    request_slots = requests.select(
        "request_id",
        "nlc",
        clock.day_type_of(requested_at).alias("day_type"),
        index.alias("slot_index"),
    )
    demand = (
        filter_by_year(lines, year)
        .groupBy(*STATION_DAY_KEYS)
        .agg(slot_means().alias("demand"))
    )
    wait_times = range(0, max_wait_minutes + 1, domain.SLOT_MINUTES)
    return (
        lookup_join(request_slots, demand, STATION_DAY_KEYS)
        .withColumn("best", array_min(array(*map(_demand_after_wait, wait_times))))
        .select(
            "request_id",
            *STATION_DAY_KEYS,
            clock.slot_label(col("slot_index")).alias("slot"),
            get("demand", "slot_index").alias("now_passengers"),
            "best.wait_minutes",
            "best.best_passengers",
        )
    )


def _demand_after_wait(minutes: int) -> Column:
    """Return a sortable (demand, wait) struct for the slot `minutes` later, or null if closed."""
    index = (col("slot_index") + minutes // domain.SLOT_MINUTES) % domain.SLOTS_PER_DAY
    passengers = get("demand", index)
    option = struct(
        passengers.alias("best_passengers"), lit(minutes).alias("wait_minutes")
    )
    return when(passengers > 0, option)
