"""Queries for feature preparation, training and evaluation of the demand model.

Queries that only consume a model load it from the directory set in `spark.stationload.models`,
where the `train` job writes it. If that setting is absent, they reuse the bundles this application
saved for the same input files and parameters, and train them if none exist yet. Set
`spark.stationload.maxTrees` to lower the default limit of 800 trees for trial runs.
"""

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationload.demand.inputs import DEFINITION_TABLES, Inputs
from stationload.demand.sheets import observed_slots
from stationload.domain import DAY_TYPES
from stationload.functions.literals import constant_table
from stationload.jobs import train
from stationload.model import (
    clusters,
    encoding,
    evaluation,
    features,
    intervals,
    sequence,
    training,
)
from stationload.model.bundle import (
    PRODUCTION,
    VALIDATION,
    ModelBundle,
    SavedModelBundle,
    load_bundle,
)
from stationload.model.forecasts import (
    RESIDUAL_COLUMNS,
    expand_station_times,
    model_residuals,
    with_historical_quartiles,
)
from stationload.model.training import ProgressListener
from stationload.plans.common_sql import (
    DAY_LIST,
    LEVEL_LIST,
    crowding_level_sql,
    with_view_definitions,
)
from stationload.plans.preparation import materialize_fact
from stationload.sources import store
from stationload.sources.scratch import get_app_scratch_dir

MODELS_DIR_CONF_KEY = "spark.stationload.models"
MAX_TREES_CONF_KEY = "spark.stationload.maxTrees"

# Each stored output supports only one writer at a time.
_SAVE_LOCKS = {PRODUCTION: threading.Lock(), VALIDATION: threading.Lock()}


def get_training_parameters(spark: SparkSession) -> training.Parameters:
    """Return the default training parameters, applying the session's tree limit if set."""
    max_trees = spark.conf.get(MAX_TREES_CONF_KEY, None)
    return (
        training.Parameters(max_trees=int(max_trees))
        if max_trees
        else training.Parameters()
    )


def _get_app_models_dir(inputs: Inputs) -> str:
    """Return this application's model directory, keyed by input fingerprint and parameters."""
    spark = inputs.spark
    fingerprint = inputs.fingerprint("station_entries", *DEFINITION_TABLES)
    cache_key = repr((fingerprint, get_training_parameters(spark)))
    return f"{get_app_scratch_dir(spark)}/models-{hashlib.sha1(cache_key.encode()).hexdigest()}"


def train_bundle(
    inputs: Inputs, version: str, listener: ProgressListener | None = None
) -> ModelBundle:
    """Train a validation bundle, or a production bundle using validation's best iteration."""
    lines_df = inputs.spread_lines
    stations_df = inputs.stations
    parameters = get_training_parameters(inputs.spark)

    def get_best_iteration(production_listener: ProgressListener) -> int:
        return _load_or_train_bundle(
            inputs, VALIDATION, production_listener
        ).properties["best_iteration"]

    if version == PRODUCTION:
        return training.fit_production(
            lines_df, stations_df, parameters, get_best_iteration
        )
    validation_set = training.build_validation_set(lines_df, stations_df, parameters)
    return training.validate_for_bundle(validation_set, parameters, listener).bundle()


def ensure_saved_bundle(
    inputs: Inputs, version: str, listener: ProgressListener | None = None
) -> str:
    """Return the session's bundle path for `version`, training and saving the bundle if needed."""
    if models_dir := inputs.spark.conf.get(MODELS_DIR_CONF_KEY, None):
        return f"{models_dir}/{version}"
    path = f"{_get_app_models_dir(inputs)}/{version}"
    with _SAVE_LOCKS[version]:
        if not store.latest(inputs.spark, path).is_complete():
            train_bundle(inputs, version, listener).save(path)
    return path


def _load_or_train_bundle(
    inputs: Inputs, version: str, listener: ProgressListener | None = None
) -> SavedModelBundle:
    return load_bundle(
        inputs.spark, ensure_saved_bundle(inputs, version, listener), version
    )


def _compute_validation_residuals(inputs: Inputs) -> DataFrame:
    return model_residuals(
        inputs.spread_lines, inputs.stations, _load_or_train_bundle(inputs, VALIDATION)
    )


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed slot with its twelve features, category codes, log target and split."""
    inputs = Inputs(spark, data_dir)
    return features.build_feature_table(inputs.spread_lines, inputs.stations)


MODEL_FEATURE_TABLE_SQL = with_view_definitions(f"""
    SELECT row_id, slot, if(survey_year = 2023, 'train', 'test') AS split, nlc,
           dense_rank() OVER (ORDER BY nlc)::INT - 1 AS nlc_code, day_type,
           list_position({DAY_LIST}, day_type) - 1 AS day_code, hour,
           coalesce(COLUMNS('^num_'), 0), ((v_fact.num_modes > 0) IS TRUE)::INT AS has_mode,
           coalesce(COLUMNS('er_zone$|itude$'), 0), is_peak::INT AS is_peak,
           is_night::INT AS is_night, passengers, ln(1 + passengers) AS target
    FROM v_fact QUALIFY passengers IS NOT NULL
""")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training year's slots, randomly holding out exactly 15% for early stopping."""
    return features.holdout_split(Inputs(spark, data_dir).lines)


def station_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's station target encodings as offsets from mean log demand."""
    slots_df = observed_slots(Inputs(spark, data_dir).spread_lines)
    effects_df = encoding.compute_station_effects(
        encoding.aggregate_demand_cells(slots_df, encoding.usual_demand(slots_df))
    )
    return expand_station_times(effects_df, list(DAY_TYPES), list(range(24))).select(
        *("nlc", "day_type", "hour"),
        encoding.daytime_effect().alias("daytime_effect"),
        encoding.hourly_effect(col("hour")).alias("hourly_effect"),
        encoding.day_type_effect().alias("day_type_effect"),
    )


def _round_to_step_sql(expr: str, step: float) -> str:
    return f"round_even(({expr}) / {step}::DOUBLE, 0) * {step}::DOUBLE"


_PERIOD_SQL = "hour + 24 * (day_type IN ('SAT', if(hour < 5, 'FRI', 'SUN')))::INT"
_FINE = encoding.TARGET_STEP
_COARSE = encoding.EFFECT_STEP
STATION_EFFECTS_SQL = with_view_definitions(f"""
    WITH slots AS (
        SELECT nlc, day_type, hour, {_PERIOD_SQL} AS period,
               y - {_round_to_step_sql("avg(y) OVER (PARTITION BY day_type, slot)", _FINE)} AS above
        FROM (SELECT *, {_round_to_step_sql("ln(1 + passengers)", _FINE)} AS y FROM v_demand)
        WHERE y IS NOT NULL),
    hours AS (
        SELECT *, sum(n) OVER alike AS n_alike, sum(above) OVER alike AS above_alike
        FROM (SELECT * EXCLUDE (above), count(*) AS n, sum(above) AS above FROM slots GROUP BY ALL)
        WINDOW alike AS (PARTITION BY nlc, period)),
    daytime AS (
        SELECT nlc, sum(if(hour < 5, 0, above)) / (sum(if(hour < 5, 0, n)) + 0.25) AS shrunk,
               {_round_to_step_sql("shrunk", _COARSE)} AS daytime_effect
        FROM hours GROUP BY nlc),
    leads AS (
        SELECT nlc, day_type,
               sum({_round_to_step_sql("above - n * above_alike / n_alike", _FINE)}) AS excess,
               {_round_to_step_sql("excess / (sum(n) + 4)", _COARSE)} AS lead
        FROM hours WHERE hour >= 5 AND n < n_alike GROUP BY nlc, day_type),
    periods AS (
        SELECT nlc, period,
               (sum(above - if(hour < 5, 0, n * coalesce(lead, 0))) + 0.25 * daytime_effect)
                   / (sum(n) + 0.25) AS effect
        FROM hours JOIN daytime USING (nlc) LEFT JOIN leads USING (nlc, day_type)
        GROUP BY nlc, period, daytime_effect)
    SELECT nlc, day_type, hour::INT AS hour, daytime_effect,
           {_round_to_step_sql("coalesce(effect, borrowed, daytime_effect)", _COARSE)} AS hourly_effect,
           coalesce(lead, 0) AS day_type_effect
    FROM (SELECT *, {_PERIOD_SQL} AS period
          FROM (SELECT *, unnest(range(24)) AS hour
                FROM (SELECT *, unnest({DAY_LIST}) AS day_type FROM daytime)))
    LEFT JOIN leads USING (nlc, day_type) LEFT JOIN periods USING (nlc, period)
    LEFT JOIN (SELECT nlc, (period + 24) % 48 AS period, effect AS borrowed FROM periods)
        USING (nlc, period)
""")


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, train and save both models with a report, and return 2024 metrics."""
    inputs = Inputs(spark, data_dir)
    fact_path = materialize_fact(inputs).snapshot.root
    models_dir = _get_app_models_dir(inputs)
    with _SAVE_LOCKS[PRODUCTION], _SAVE_LOCKS[VALIDATION]:
        report = train.train_models(
            spark, fact_path, models_dir, get_training_parameters(spark)
        )
    return train.metrics_table(spark, report)


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout error per boosting iteration, with the early stopping point."""
    return training.learning_curve(
        _load_or_train_bundle(Inputs(spark, data_dir), VALIDATION)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve features by their share of the validation model's error reduction."""
    importances = _load_or_train_bundle(
        Inputs(spark, data_dir), VALIDATION
    ).importances()
    rows = (
        (name, features.FEATURES.index(name) + 1, importance, rank)
        for rank, (name, importance) in enumerate(importances.items(), 1)
    )
    schema = "feature string, feature_pos int, importance double, rank int"
    return constant_table(spark, rows, schema)


def input_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the importance of each tree model input to its source features."""
    bundle = _load_or_train_bundle(Inputs(spark, data_dir), VALIDATION)
    rows = (
        (
            input_name,
            feature,
            bundle.properties["input_shares"][input_name][feature],
            importance,
        )
        for input_name, attributions in bundle.credits().items()
        for feature, importance in attributions.items()
    )
    schema = "input string, feature string, share double, importance double"
    return constant_table(spark, rows, schema)


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate on the holdout set, without using the test year."""
    inputs = Inputs(spark, data_dir)
    parameters = get_training_parameters(spark)
    validation_set = training.build_validation_set(
        inputs.spread_lines, inputs.stations, parameters
    )
    return training.tune(validation_set, parameters)


def score_test_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved validation model's prediction and residuals for each observed 2024 slot."""
    residuals_df = _compute_validation_residuals(Inputs(spark, data_dir))
    return residuals_df.select(
        "row_id", "slot", "nlc", "day_type", "hour", "is_peak", *RESIDUAL_COLUMNS
    )


def crowding_level_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation model's crowding level confusion matrix and hit rates for 2024."""
    inputs = Inputs(spark, data_dir)
    stations_df = with_historical_quartiles(inputs.stations, inputs.lines)
    residuals_df = model_residuals(
        inputs.spread_lines, stations_df, _load_or_train_bundle(inputs, VALIDATION)
    )
    return evaluation.level_confusion(residuals_df)


# Requires a `scored` table containing the output of `score_test_year`.
LEVEL_CONFUSION_SQL = with_view_definitions(f"""
    SELECT stratum, actual_level, count(given) AS n,
           count(*) FILTER (given = 'Bajo') AS n_bajo, count(*) FILTER (given = 'Medio') AS n_medio,
           count(*) FILTER (given = 'Alto') AS n_alto,
           count(*) FILTER (given = 'Saturado') AS n_saturado,
           avg((given = actual_level)::INT) AS hit_rate
    FROM (SELECT *, unnest({LEVEL_LIST}) AS actual_level
          FROM unnest(['global', 'diurno', 'nocturno']) AS strata(stratum))
    LEFT JOIN (
        SELECT unnest(['global', if(hour < 5, 'nocturno', 'diurno')]) AS stratum,
               {crowding_level_sql("actual")} AS actual_level, {crowding_level_sql("predicted")} AS given
        FROM scored LEFT JOIN (
            SELECT nlc, quantile_cont(passengers, 0.25) AS p25, median(passengers) AS p50,
                   quantile_cont(passengers, 0.75) AS p75
            FROM v_demand WHERE survey_year = 2023 AND hour >= 5 GROUP BY nlc) USING (nlc))
        USING (stratum, actual_level)
    GROUP BY ALL
""")


def diagnose_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation model residuals by hour, day type and station, and for hubs at peak."""
    inputs = Inputs(spark, data_dir)
    return evaluation.diagnose(
        _compute_validation_residuals(inputs), inputs.read("hub_names")
    )


def model_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 120-bin histogram and exact statistics of the validation model's 2024 residuals."""
    return evaluation.residual_histogram(
        _compute_validation_residuals(Inputs(spark, data_dir))
    )


def model_worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station names by validation model error: top 20 by absolute, top 15 by relative."""
    inputs = Inputs(spark, data_dir)
    return evaluation.worst_stations(
        _compute_validation_residuals(inputs), inputs.catalogue
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 10th, 50th and 90th percentiles of passengers per station, day type and hour."""
    inputs = Inputs(spark, data_dir)
    return intervals.prediction_intervals(
        inputs.spread_lines, _load_or_train_bundle(inputs, PRODUCTION)
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into up to six clusters by the shape of their 2024 midweek demand profile."""
    return clusters.cluster_station_profiles(Inputs(spark, data_dir).lines)


def sequence_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2024 accuracy of an RNN, a slot lookup, the tree model and prior-year means."""
    inputs = Inputs(spark, data_dir)
    return sequence.compare_models(
        inputs.spread_lines, _load_or_train_bundle(inputs, VALIDATION)
    )
