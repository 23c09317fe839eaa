"""Consistency tests for the predefined model queries on edge-case data."""

import numpy as np
import pytest

from stationload.demand.inputs import Inputs
from stationload.model.bundle import VALIDATION
from stationload.plans import modelling
from stationload.session import clone_session
from stationload.sources import store
from tests.builders import append_input_file, sheet_row, write_tables
from tests.compare import run_sql

MAX_TREES_CONF = {modelling.MAX_TREES_CONF_KEY: "2"}
METRIC_COLUMNS = ("stratum", "n", "mae", "rmse", "r2", "mape", "mape_n")


def test_saved_model_is_reused_until_input_changes(spark, tmp_path):
    folder = write_tables(tmp_path, station_entries=[sheet_row(1, 7, survey_year=2023)])
    session = clone_session(spark, MAX_TREES_CONF)
    first_path, second_path = (
        modelling.ensure_saved_bundle(Inputs(session, folder), VALIDATION)
        for _ in range(2)
    )
    assert first_path == second_path and store.latest(spark, first_path).version == 1
    append_input_file(folder, "station_entries", [sheet_row(2, 8, survey_year=2023)])
    retrained_path = modelling.ensure_saved_bundle(Inputs(session, folder), VALIDATION)
    assert store.latest(spark, retrained_path).read("stations").count() == 2
