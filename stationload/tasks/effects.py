"""Compute per-partition station effects from each station's aggregates by day type and hour.

Aggregates are indexed by station, day type and period, so excluding a fold only requires a mask.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STATIONS_PER_BATCH = 500


class EffectConfig(NamedTuple):
    """Daytime period mask and the shrinkage and quantization settings for effects."""

    is_daytime: np.ndarray
    n_day_types: int
    prior_slots: float
    day_type_prior_slots: float
    target_step: float
    effect_step: float


def _round_to_step(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step


def _compute_effects(
    sums_by_day: np.ndarray,
    counts_by_day: np.ndarray,
    is_observed: np.ndarray,
    rules: EffectConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the daytime, hourly and day-type effects, with one row per station."""

    def quantize_effect(values: np.ndarray) -> np.ndarray:
        return _round_to_step(values, rules.effect_step).astype(np.float32)

    def compute_shrunk_mean(
        total: np.ndarray, count: np.ndarray, mask: np.ndarray, prior_slots: float
    ):
        total, count = (
            np.where(mask, array, 0).sum(axis=2) for array in (total, count)
        )
        return quantize_effect(total / (count + prior_slots))

    sums, n_slots = (
        array.sum(axis=1, keepdims=True) for array in (sums_by_day, counts_by_day)
    )
    daytime_effects = compute_shrunk_mean(
        sums, n_slots, rules.is_daytime, rules.prior_slots
    )
    deviations = _round_to_step(
        sums_by_day - counts_by_day * sums / np.maximum(n_slots, 1), rules.target_step
    )
    is_comparable = rules.is_daytime & (counts_by_day < n_slots)
    day_type_effects = compute_shrunk_mean(
        deviations, counts_by_day, is_comparable, rules.day_type_prior_slots
    )

    residuals = sums[:, 0] - np.where(
        rules.is_daytime, (counts_by_day * day_type_effects[..., None]).sum(axis=1), 0
    )
    hourly_effects = (residuals + rules.prior_slots * daytime_effects) / (
        n_slots[:, 0] + rules.prior_slots
    )
    # Impute an unobserved hour from the same hour on other days, falling back to the daytime effect.
    imputed = np.roll(
        np.where(is_observed, hourly_effects, daytime_effects), 24, axis=1
    )
    return (
        daytime_effects,
        quantize_effect(np.where(is_observed, hourly_effects, imputed)),
        day_type_effects,
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_out_of_fold_effects(
    stations: pa.RecordBatch, fold: int, rules: EffectConfig
) -> pa.RecordBatch:
    hours = stations["hours"].flatten()
    station_indices = np.repeat(
        np.arange(len(stations)), stations["hours"].value_lengths()
    )
    is_out_of_fold = hours.field("fold").to_numpy() != fold
    station_rows, station_indices = np.unique(
        station_indices[is_out_of_fold], return_inverse=True
    )
    hours = hours.filter(is_out_of_fold)
    day, period = (hours.field(name).to_numpy() for name in ("day", "period"))

    sums, n_slots, observed = np.zeros(
        (3, len(station_rows), rules.n_day_types, len(rules.is_daytime))
    )
    sums[station_indices, day, period] = hours.field("above").fill_null(0)
    n_slots[station_indices, day, period] = hours.field("n_slots")
    observed[station_indices, day, period] = hours.field("above").is_valid()
    daytime_effects, hourly_effects, day_type_effects = _compute_effects(
        sums, n_slots, observed.any(axis=1), rules
    )
    return pa.record_batch(
        {
            "nlc": stations["nlc"].take(station_rows),
            "fold": np.full(len(station_rows), fold, np.int32),
            "daytime_effect": daytime_effects.ravel(),
            "hourly_effects": _to_list_array(hourly_effects),
            "day_type_effects": _to_list_array(day_type_effects),
        }
    )


def by_fold(
    batches: Iterable[pa.RecordBatch], folds: Sequence[int], rules: EffectConfig
) -> Iterator[pa.RecordBatch]:
    """Yield out-of-fold effects for each fold, for stations that have `hours` in another fold."""
    for batch in batches:
        for offset in range(0, len(batch), _STATIONS_PER_BATCH):
            for fold in folds:
                yield _compute_out_of_fold_effects(
                    batch.slice(offset, _STATIONS_PER_BATCH), fold, rules
                )
