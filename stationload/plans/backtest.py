"""Backtest queries for the baseline, which forecasts 2024 from each station's 2023 hourly mean."""

from pyspark.sql import DataFrame, SparkSession

from stationload.demand.inputs import Inputs
from stationload.demand.sheets import observed_slots, filter_by_year
from stationload.demand.stations import filter_hub_rows
from stationload.domain import TEST_YEAR
from stationload.model import evaluation
from stationload.model.forecasts import RESIDUAL_COLUMNS, last_year_residuals
from stationload.plans.common_sql import DAY_LIST, histogram, with_view_definitions


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_year_residuals(Inputs(spark, data_dir).lines)


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast and its residuals for every observed slot of 2024."""
    residuals = _load_residuals(spark, data_dir)
    return residuals.select(
        "row_id", "slot", "nlc", "day_type", "hour", *RESIDUAL_COLUMNS
    )


BASELINE_RESIDUALS_SQL = with_view_definitions("""
    SELECT row_id, slot, nlc, day_type, hour, actual, predicted, residual, abs_residual,
           if(actual > 1, residual / actual, NULL) AS rel_residual
    FROM v_residual
""")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's overall, daytime and night-time accuracy metrics."""
    return evaluation.accuracy(_load_residuals(spark, data_dir))


BASELINE_METRICS_SQL = with_view_definitions(
    " UNION ALL ".join(
        f"""SELECT '{stratum}' AS stratum, count(*) AS n, avg(abs_residual) AS mae,
                   sqrt(avg(residual ** 2)) AS rmse,
                   CASE WHEN n < 2 THEN NULL WHEN count(DISTINCT actual) = 1 THEN (mae = 0)::DOUBLE
                        ELSE 1 - sum(residual ** 2) / (n * var_pop(actual)) END AS r2,
                   avg(abs_residual / actual) FILTER (actual > 1) AS mape,
                   count(*) FILTER (actual > 1) AS mape_n,
                   avg(abs_residual / actual) FILTER (actual > 5) AS mape5,
                   count(*) FILTER (actual > 5) AS mape5_n
            FROM v_residual WHERE {predicate}"""
        for stratum, predicate in (
            ("global", "true"),
            ("diurno", "hour >= 5"),
            ("nocturno", "hour < 5"),
        )
    )
)


def baseline_bias_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error and bias by hour and by day type."""
    return evaluation.bias_by_time(_load_residuals(spark, data_dir))


_ERRORS_SQL = "count(actual) n, avg(abs_residual) mae, avg(residual) bias, avg(actual) mean_actual"
BASELINE_BIAS_BY_TIME_SQL = with_view_definitions(f"""
    SELECT 'hour' AS slice, hour::TEXT AS label, {_ERRORS_SQL} FROM v_residual GROUP BY hour
    UNION ALL
    SELECT 'day_type', day_type, {_ERRORS_SQL}
    FROM (SELECT unnest({DAY_LIST}) AS day_type) LEFT JOIN v_residual USING (day_type)
    GROUP BY day_type
""")


def baseline_hub_peak_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the baseline underpredicts at the monitored hubs during peak hours."""
    inputs = Inputs(spark, data_dir)
    hub_rows = filter_hub_rows(inputs.lines, inputs.catalogue, inputs.read("hub_names"))
    return evaluation.hub_peak_bias(last_year_residuals(hub_rows))


BASELINE_HUB_PEAK_BIAS_SQL = with_view_definitions("""
    SELECT unique_name AS hub_name,
           row_number() OVER (ORDER BY avg(actual) DESC, unique_name)::INT AS rank, count(*) AS n,
           avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, avg(residual) AS bias,
           avg(abs_residual) AS mae, sum(sum(residual)) OVER () / sum(n) OVER () AS overall_bias
    FROM v_residual WHERE is_peak AND unique_name IN (FROM hub_names) GROUP BY unique_name
""")


def baseline_worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station names by baseline error, returning the worst 20 by MAE and 15 by MAPE."""
    inputs = Inputs(spark, data_dir)
    return evaluation.worst_stations(
        last_year_residuals(inputs.lines), inputs.catalogue
    )


def worst_stations_sql(residuals: str) -> str:
    """Build the SQL for the MAE and MAPE station rankings over the `residuals` relation."""
    return with_view_definitions(f"""
        SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY
                   if(ranking = 'mae', mae, mape_percent) DESC, unique_name)::INT AS rank,
               * EXCLUDE (ranking)
        FROM (SELECT unnest(['mae', 'mape']) AS ranking, unique_name, {_ERRORS_SQL},
                     100 * avg(abs_residual / actual) FILTER (actual > 5) AS mape_percent
              FROM {residuals} WHERE unique_name IS NOT NULL GROUP BY unique_name)
        WHERE ranking = 'mae' OR mape_percent IS NOT NULL
        QUALIFY rank <= if(ranking = 'mae', 20, 15)
    """)


BASELINE_WORST_STATIONS_SQL = worst_stations_sql("v_residual")


def baseline_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 120-bin histogram of the baseline's residuals, with exact summary statistics."""
    return evaluation.residual_histogram(_load_residuals(spark, data_dir))


def residual_histogram_sql(residuals: str) -> str:
    """Build the SQL for the histogram of the `residuals` relation."""
    values_sql = (
        f"SELECT 'residual' AS variable, 120 AS bins, residual AS x FROM {residuals}"
    )
    return with_view_definitions(f"""
        SELECT * EXCLUDE (variable, summary), summary.*
        FROM (SELECT *, (SELECT struct_pack(mean_value := avg(residual), stddev := stddev(residual),
                                            p25 := quantile_cont(residual, 0.25),
                                            p50 := median(residual),
                                            p75 := quantile_cont(residual, 0.75))
                         FROM {residuals}) AS summary
              FROM ({histogram(values_sql)}))
    """)


BASELINE_RESIDUAL_HISTOGRAM_SQL = residual_histogram_sql("v_residual")


def baseline_residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20,000 (actual, predicted) pairs for a scatter plot."""
    entries = Inputs(spark, data_dir).lines
    slots = observed_slots(filter_by_year(entries, TEST_YEAR))
    return evaluation.scatter_sample(last_year_residuals(entries), slots=slots)
