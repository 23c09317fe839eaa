"""The model's target transform, its inverse, and values derived from predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, log1p, rint, when

from stationload.domain import SCORE_SCALE


def log_target(passengers: Column) -> Column:
    """Return ln(1 + passengers), which reduces the right skew caused by busy stations."""
    return log1p(passengers)


def inverse_target(log_prediction: Column) -> Column:
    """Convert a log-scale prediction to passengers, clipped at 0. Nulls are preserved."""
    return when(log_prediction < 0, 0.0).otherwise(expm1(log_prediction))


def round_even(value: Column, digits: int) -> Column:
    """Round half to even in floating point, avoiding the decimal conversion in `bround`."""
    return rint(value * 10**digits) / 10**digits


def estimate(predicted: Column) -> Column:
    """Round a prediction to the one decimal place shown to callers."""
    return round_even(predicted, 1)


def score(predicted: Column) -> Column:
    """Normalize a prediction by `SCORE_SCALE`, a very busy slot's load. The result can exceed 1."""
    return round_even(predicted / SCORE_SCALE, 2)


def residual_columns(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return signed, absolute and relative residuals. A positive sign means underprediction."""
    residual = actual - predicted
    return {
        "residual": residual,
        "abs_residual": F.abs(residual),
        "rel_residual": when(actual > 1, residual / actual),
    }
