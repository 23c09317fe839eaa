"""Exploratory queries that profile the demand fact table before model training."""

from pyspark.sql import DataFrame, SparkSession

from stationload.demand import stations, statistics
from stationload.demand.fact import preview
from stationload.demand.inputs import Inputs
from stationload.demand.statistics import NUMERIC_ATTRIBUTES
from stationload.plans.common_sql import DAY_LIST, histogram, with_view_definitions
from stationload.plans.preparation import materialize_fact
from stationload.sources import schemas


def profile_demand_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload the fact table, then profile each column's nulls, cardinality and range."""
    return statistics.profile(materialize_fact(Inputs(spark, data_dir)).rows())


PROFILE_DEMAND_FACT_SQL = with_view_definitions(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
                   count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
                   avg(x) AS mean_value, stddev(x) AS stddev, min(x) min_value, max(x) max_value
            FROM (SELECT *, {"NULL" if data_type in ("string", "boolean") else name}::DOUBLE AS x
                  FROM v_fact)"""
        for name, data_type in schemas.FACT_SCHEMA.items()
        if name not in ("row_id", "network_id")
    )
)


def fact_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows, stations and networks overall, per year and per day type."""
    return statistics.shape(Inputs(spark, data_dir).lines)


FACT_SHAPE_SQL = with_view_definitions("""
    SELECT CASE WHEN day_type IS NOT NULL THEN 'day_type'
                WHEN survey_year IS NOT NULL THEN 'survey_year' ELSE 'all' END AS slice,
           coalesce(day_type, survey_year::TEXT, 'all') AS label, count(*) AS n_rows,
           count(DISTINCT nlc) AS n_stations, count(DISTINCT network_id) AS n_networks
    FROM v_demand GROUP BY GROUPING SETS ((), (survey_year), (day_type)) HAVING n_rows > 0
""")


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's first five fact rows by year, day type and slot, for spot checks."""
    inputs = Inputs(spark, data_dir)
    return preview(inputs.lines, inputs.dimension)


FACT_PREVIEW_SQL = with_view_definitions(f"""
    SELECT {", ".join(schemas.FACT_SCHEMA)}, row_number() OVER (
               PARTITION BY network_id
               ORDER BY survey_year, list_position({DAY_LIST}, day_type), slot_index, row_id
           )::INT AS rank
    FROM v_fact QUALIFY rank <= 5
""")


def block_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the fact table has the same row count for every year and day type."""
    return statistics.block_balance(Inputs(spark, data_dir).lines)


BLOCK_BALANCE_SQL = with_view_definitions("""
    SELECT *, mon + twt + fri + sat + sun AS n_rows,
           list_unique(flatten(list([mon, twt, fri, sat, sun]) OVER ())) = 1 AS is_balanced
    FROM (PIVOT v_demand ON lower(day_type) IN ('mon', 'twt', 'fri', 'sat', 'sun')
          USING count(*) GROUP BY survey_year)
""")


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with missing or duplicate (year, day type) combinations in the fact table."""
    return statistics.coverage_gaps(Inputs(spark, data_dir).lines)


STATION_COVERAGE_GAPS_SQL = with_view_definitions(f"""
    SELECT nlc, list_unique(blocks)::INT AS n_blocks,
           coalesce(array_to_string([b FOR b IN flatten([[y || d FOR d IN {DAY_LIST}]
                                                         FOR y IN ['2023 ', '2024 ']])
                                     IF b NOT IN blocks], ', '), '') AS missing_blocks,
           len(blocks) - n_blocks AS extra_rows, first_year > 2023 AS unseen_in_training
    FROM (SELECT nlc, list(survey_year || ' ' || day_type) AS blocks, min(survey_year) AS first_year
          FROM v_demand WHERE slot_index = 0 GROUP BY nlc)
    WHERE n_blocks < 10 OR extra_rows > 0
""")


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of fact rows with zero passengers, with night and day counts."""
    return statistics.zero_share(Inputs(spark, data_dir).lines)


ZERO_SHARE_SQL = with_view_definitions("""
    SELECT count(*) AS n_rows, count(*) FILTER (passengers = 0) AS zero_rows,
           count(*) FILTER (passengers = 0 AND is_night) AS night_zero_rows,
           count(*) FILTER (passengers = 0 AND NOT is_night) AS day_zero_rows,
           100 * zero_rows / nullif(n_rows, 0) AS zero_percent
    FROM v_demand
""")


def station_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured stations by number of lines and by number of modes."""
    return statistics.line_and_mode_counts(Inputs(spark, data_dir).stations)


STATION_VALUE_COUNTS_SQL = with_view_definitions("""
    SELECT attribute, attribute_value, count(*) AS n_stations
    FROM (UNPIVOT v_station ON num_lines, num_modes INTO NAME attribute VALUE attribute_value)
    GROUP BY ALL
""")


def stations_without_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measured stations not served by any of the four tracked transport modes."""
    return stations.without_mode(Inputs(spark, data_dir).stations)


STATIONS_WITHOUT_MODE_SQL = with_view_definitions("""
    SELECT nlc, unique_name, inner_zone, num_lines,
           row_number() OVER (ORDER BY first_row_id) AS list_pos, count(*) OVER () AS n_stations
    FROM v_station WHERE num_modes = 0
""")


def demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of passengers per slot, including upper-tail quantiles."""
    return statistics.distribution(Inputs(spark, data_dir).lines)


DEMAND_DISTRIBUTION_SQL = with_view_definitions("""
    SELECT count(x) AS n, avg(x) AS mean_value, stddev(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
           quantile_cont(x, 0.99) AS p99, quantile_cont(x, 0.999) AS p999, max(x) AS max_value
    FROM (SELECT passengers AS x FROM v_demand)
""")


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate passenger quantiles per network and overall from mergeable sketches."""
    return statistics.approximate_quantiles(Inputs(spark, data_dir).lines)


def fact_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of passengers, log passengers and eight numeric features."""
    inputs = Inputs(spark, data_dir)
    return statistics.fact_histograms(inputs.lines, inputs.dimension)


FACT_HISTOGRAMS_SQL = with_view_definitions(histogram("""
        SELECT variable, if(variable LIKE '%passengers', 80, 30) AS bins, x
        FROM (UNPIVOT (SELECT *, ln(1 + passengers) AS log_passengers FROM v_fact)
              ON passengers, log_passengers, hour, minute, inner_zone, outer_zone, num_lines,
                 num_modes, latitude, longitude INTO NAME variable VALUE x)"""))


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log passengers for each day type."""
    return statistics.log_box_stats(Inputs(spark, data_dir).lines)


DEMAND_BOX_STATS_SQL = with_view_definitions("""
    WITH logs AS (SELECT day_type, ln(1 + passengers) AS x FROM v_demand WHERE x IS NOT NULL)
    SELECT day_type, count(*) AS n, q1, median, q3,
           min(x) FILTER (x >= q1 - reach) AS whisker_low,
           max(x) FILTER (x <= q3 + reach) AS whisker_high,
           count(*) FILTER (x < q1 - reach) AS outliers_low,
           count(*) FILTER (x > q3 + reach) AS outliers_high
    FROM logs JOIN (SELECT day_type, quantile_cont(x, 0.25) AS q1, median(x) AS median,
                           quantile_cont(x, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
                    FROM logs GROUP BY day_type) USING (day_type)
    GROUP BY day_type, q1, median, q3
""")


def demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each numeric fact column with passengers."""
    inputs = Inputs(spark, data_dir)
    return statistics.correlations(inputs.lines, inputs.dimension)


DEMAND_CORRELATIONS_SQL = with_view_definitions(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) AS n,
                   if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS r
            FROM (SELECT {name}::DOUBLE AS x, passengers AS y FROM v_fact)
            WHERE x + y IS NOT NULL"""
        for name in (
            "passengers",
            "survey_year",
            *schemas.SLOT_TIME_SCHEMA,
            *NUMERIC_ATTRIBUTES,
        )
    )
)


def hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean 2024 passengers per slot for each hour, pivoted by day type."""
    return statistics.hourly_by_day_type(Inputs(spark, data_dir).lines)


HOURLY_BY_DAY_TYPE_SQL = with_view_definitions("""
    PIVOT (FROM v_demand WHERE survey_year = 2024)
    ON lower(day_type) IN ('mon', 'twt', 'fri', 'sat', 'sun') USING avg(passengers) GROUP BY hour
""")


def hourly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean midweek passengers per slot by hour between 2023 and 2024 to detect drift."""
    return statistics.hourly_by_year(Inputs(spark, data_dir).lines)


HOURLY_BY_YEAR_SQL = with_view_definitions("""
    SELECT hour, avg(passengers) FILTER (survey_year = 2023) AS mean_2023,
           avg(passengers) FILTER (survey_year = 2024) AS mean_2024
    FROM v_demand WHERE day_type = 'TWT' GROUP BY hour
""")


def busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest 15-minute slots in the fact table for outlier analysis."""
    inputs = Inputs(spark, data_dir)
    return statistics.busiest_slots(inputs.lines, inputs.catalogue)


BUSIEST_SLOTS_SQL = with_view_definitions("""
    SELECT row_number() OVER (ORDER BY passengers DESC, row_id, slot_index)::INT AS rank,
           row_id, nlc, unique_name, survey_year, day_type, slot, passengers
    FROM v_fact WHERE passengers IS NOT NULL QUALIFY rank <= 20
""")


def volume_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 and bottom 15 station names by passenger volume."""
    inputs = Inputs(spark, data_dir)
    return statistics.volume_extremes(inputs.lines, inputs.catalogue)


VOLUME_EXTREMES_SQL = with_view_definitions("""
    SELECT side, row_number() OVER (PARTITION BY side
                                    ORDER BY if(side = 'top', -volume, volume), unique_name)::INT
           AS rank, unique_name, volume
    FROM (SELECT unique_name, coalesce(sum(passengers), 0) AS volume, unnest(['top', 'bottom']) side
          FROM v_fact WHERE unique_name IS NOT NULL GROUP BY unique_name)
    QUALIFY rank <= 15
""")
