"""Run the pipeline from raw sheets to scored requests, resuming where a previous run stopped."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from stationload.demand.inputs import DEFINITION_TABLES, Inputs
from stationload.demand.stored import open_fact
from stationload.functions.literals import constant_table
from stationload.jobs import prepare, publish, score, train
from stationload.model.bundle import PRODUCTION, VALIDATION
from stationload.model.training import Parameters
from stationload.sources import store

STAGES = ("prepare", "publish", "train", "score")


@dataclass(frozen=True)
class _Stage:
    outputs: Sequence[str]
    # Returns a fingerprint of the current inputs, saved with the outputs to detect changes.
    sources: Callable[[], list]
    run: Callable[..., object]
    count: Callable[[], int]


def _build_stages(
    inputs: Inputs, folder: str, parameters: Parameters
) -> dict[str, _Stage]:
    spark = inputs.spark
    fact_path, stations_path, models_folder, responses_path = (
        f"{folder}/{name}" for name in ("fact", "stations", "models", "answers")
    )
    bundle_path = f"{models_folder}/{PRODUCTION}"

    def get_fact_fingerprint() -> list[str]:
        return store.require_snapshot(spark, fact_path, "demand fact").contents()

    return {
        "prepare": _Stage(
            [fact_path],
            lambda: [inputs.fingerprint("station_entries", *DEFINITION_TABLES)],
            lambda **properties: prepare.prepare_fact(inputs, fact_path, **properties),
            lambda: open_fact(spark, fact_path).rows().count(),
        ),
        "publish": _Stage(
            [stations_path],
            get_fact_fingerprint,
            lambda **properties: publish.publish_from_fact(
                spark, fact_path, stations_path, **properties
            ),
            lambda: store.require_snapshot(spark, stations_path).read().count(),
        ),
        "train": _Stage(
            [
                f"{models_folder}/{VALIDATION}",
                bundle_path,
                f"{models_folder}/{train.REPORT}",
            ],
            lambda: [*get_fact_fingerprint(), asdict(parameters)],
            lambda **properties: train.train_models(
                spark, fact_path, models_folder, parameters, **properties
            ),
            lambda: store.require_snapshot(spark, bundle_path).read("stations").count(),
        ),
        "score": _Stage(
            [responses_path],
            lambda: [
                *store.require_snapshot(spark, bundle_path, "model bundle").contents(),
                inputs.fingerprint("request_bodies"),
            ],
            lambda **properties: score.score_bodies(
                inputs.read_spread("request_bodies"),
                bundle_path,
                responses_path,
                **properties,
            ),
            lambda: spark.read.text(
                store.require_snapshot(spark, responses_path).folders(score.RESPONSES)
            ).count(),
        ),
    }


def refresh(
    inputs: Inputs,
    folder: str,
    parameters: Parameters = Parameters(),
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run the selected stages in order and return each one's `reused` flag and output row count.

    A stage is skipped if its outputs are complete and were built from the current inputs. A stage
    fails if its input has not been written yet.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
    report = []
    for stage_no, (name, stage) in enumerate(
        _build_stages(inputs, folder, parameters).items(), 1
    ):
        if name not in stages:
            continue
        fingerprint = stage.sources()
        snapshots = (store.latest(inputs.spark, path) for path in stage.outputs)
        reused = all(
            s.properties.get("made_from") == fingerprint and s.is_complete()
            for s in snapshots
        )
        if not reused:
            stage.run(made_from=fingerprint)
        report.append((name, stage_no, reused, stage.count()))
    schema = "stage string, stage_no int, reused boolean, n_rows bigint"
    return constant_table(inputs.spark, report, schema)
