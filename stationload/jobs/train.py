"""Train, evaluate and save the demand models."""

import json
import time
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stationload import domain
from stationload.demand.stored import StoredFact, open_fact
from stationload.functions.literals import constant_table
from stationload.model import evaluation, training
from stationload.model.bundle import PRODUCTION, VALIDATION
from stationload.model.features import FEATURES
from stationload.model.forecasts import model_residuals
from stationload.model.training import ProgressListener, Parameters
from stationload.operators.concurrency import run_concurrently
from stationload.operators.lineage import materialize
from stationload.sources import files, store
from stationload.sources.schemas import to_ddl

REPORT = "report"
PROGRESS = "progress"
_METRICS = {
    "n": "bigint",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
    "mape": "double",
    "mape_n": "bigint",
}
_TOP_FEATURES = 10


def _validate(
    fact: StoredFact,
    stations: DataFrame,
    parameters: Parameters,
    listener: ProgressListener,
    models_folder: str,
    **properties,
) -> dict:
    """Fit, save and evaluate the validation model, and return its report fields."""
    dataset = training.build_validation_set(fact.slots(), stations, parameters)
    start_time = time.monotonic()
    progress_folder = f"{models_folder}/{PROGRESS}"
    validation = training.validate_for_bundle(
        dataset, parameters, listener, progress_folder
    )
    elapsed_seconds = time.monotonic() - start_time
    bundle = validation.bundle()
    _, strata = run_concurrently(
        stations.sparkSession,
        lambda: bundle.save(f"{models_folder}/{VALIDATION}", **properties),
        lambda: evaluation.accuracy(
            model_residuals(fact.slots(), stations, bundle)
        ).collect(),
    )
    metrics = {
        f"{row.stratum}_{name}": row[name]
        for row in sorted(strata)
        for name in _METRICS
    }
    return metrics | {
        "best_iteration": validation.best_iteration,
        "production_trees": parameters.production_trees(validation.best_iteration),
        "training_seconds": round(elapsed_seconds, 1),
        "n_features": len(FEATURES),
        "n_train": dataset.n_fit + dataset.n_holdout,
        "n_holdout": dataset.n_holdout,
        "n_test": metrics["global_n"],
        "train_year": domain.TRAIN_YEAR,
        "test_year": domain.TEST_YEAR,
        "parameters": asdict(parameters),
        "top_features": dict(list(bundle.importances().items())[:_TOP_FEATURES]),
    }


def train_models(
    spark: SparkSession,
    fact_path: str,
    models_folder: str,
    parameters: Parameters = Parameters(),
    **properties,
) -> dict:
    """Train both models, save their bundles and a JSON report, and return the report.

    The validation model is fitted on the training year and evaluated on the held-out test year.
    The production model is refitted on both. The report is written last and marks a completed run.
    If interrupted, a rerun with the same fact table and parameters resumes from checkpointed trees.
    """
    fact = open_fact(spark, fact_path)
    stations = materialize(fact.stations())
    report = {}

    def validate(listener: ProgressListener) -> int:
        report.update(
            _validate(fact, stations, parameters, listener, models_folder, **properties)
        )
        return report["best_iteration"]

    progress_folder = f"{models_folder}/{PROGRESS}"
    production_bundle = training.fit_production(
        fact.slots(), stations, parameters, validate, progress_folder
    )
    production_bundle.save(f"{models_folder}/{PRODUCTION}", **properties)
    report_json = json.dumps(report, indent=2)
    draft = store.begin_overwrite(spark, f"{models_folder}/{REPORT}")
    draft.save(
        "json",
        lambda folder: files.create_text_file(
            spark, f"{folder}/metrics.json", report_json
        ),
    )
    draft.commit(**properties)
    training.mark_progress_superseded(spark, progress_folder)
    return report


def metrics_table(spark: SparkSession, report: dict) -> DataFrame:
    """Convert a report to one row of metrics per stratum, with both model sizes on every row."""
    size_schema = {"best_iteration": "int", "production_trees": "int"}
    rows = (
        (
            stratum,
            *(report[f"{stratum}_{name}"] for name in _METRICS),
            *map(report.get, size_schema),
        )
        for stratum in evaluation.STRATA
    )
    return constant_table(
        spark, rows, to_ddl({"stratum": "string"} | _METRICS | size_schema)
    )


def read_report(spark: SparkSession, models_folder: str) -> dict:
    """Read the report of the latest completed training run."""
    (folder,) = store.require_snapshot(
        spark, f"{models_folder}/{REPORT}", "training report"
    ).folders("json")
    return json.loads(files.read_text(spark, f"{folder}/metrics.json"))
