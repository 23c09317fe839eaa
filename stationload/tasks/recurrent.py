"""Per-partition training and inference for a small recurrent neural network.

The weights are a single matrix. Its rows correspond to the inputs followed by the hidden units;
its last column produces the output and the others produce the next hidden state.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

N_INPUTS = 7
_DAYS_AT_ONCE = 512


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _build_inputs(days: pa.RecordBatch, usual: np.ndarray) -> np.ndarray:
    """Build inputs shaped (slot, sequence, feature). The first two features sum to a baseline forecast.

    Differences from the effect half an hour earlier and later capture the station's intra-hour trend.
    """
    hourly, daytime = (_to_matrix(days[name]).T for name in ("hourly", "daytime"))
    deltas = (np.roll(hourly, shift, axis=0) - hourly for shift in (2, -2))
    inputs = usual[days["day_code"].to_numpy()].T, hourly, *deltas, daytime
    inputs = np.broadcast_arrays(*inputs, days["is_working_day"].to_numpy(), 1.0)
    return np.array(inputs).transpose(1, 2, 0)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _DAYS_AT_ONCE)
            for offset in range(0, len(batch), _DAYS_AT_ONCE)
        )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's days into pickled batches."""
    for days in _split_batches(batches):
        # Copy the rows first, as pickling a slice would serialize its entire parent batch.
        yield pa.record_batch({"days": [pickle.dumps(days.take(np.arange(len(days))))]})


def forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs and the activations (each slot's inputs and incoming hidden state).

    Activations are shaped (slot, feature, sequence) so that each step works on contiguous memory.
    """
    activations = np.empty((len(inputs), len(weights), inputs.shape[1]))
    activations[:, :N_INPUTS], activations[0, N_INPUTS:] = inputs.transpose(0, 2, 1), 0
    for slot in range(1, len(activations)):
        np.tanh(
            weights[:, :-1].T @ activations[slot - 1], out=activations[slot, N_INPUTS:]
        )
    return weights[:, -1] @ activations, activations


def compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Backpropagate the absolute error in passengers through time, ignoring NaN targets."""
    return _backward(weights, *forward(weights, inputs), targets)


def _backward(
    weights: np.ndarray,
    outputs: np.ndarray,
    activations: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    output_gradients = np.where(
        np.isnan(targets), 0, np.sign(outputs - targets)
    ) * np.exp(outputs)
    delta = np.zeros((weights.shape[1], outputs.shape[1]))
    gradient = np.zeros_like(weights)
    for slot in reversed(range(len(activations))):
        delta[-1] = output_gradients[slot]
        gradient += activations[slot] @ delta.T
        delta[:-1] = (
            weights[N_INPUTS:] @ delta * (1 - activations[slot, N_INPUTS:] ** 2)
        )
    return gradient


def assess(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, usual: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's flattened gradient and then its holdout error in `share`, indexed by `place`."""
    gradient = np.zeros_like(weights)
    holdout_error = 0.0
    for days in _split_batches(batches):
        inputs = _build_inputs(days, usual)
        targets = np.log1p(_to_matrix(days["slots"])).T
        holdout_slots = days["held_out"]
        holdout_indices = (
            holdout_slots.flatten().to_numpy(),
            holdout_slots.value_parent_indices().to_numpy(),
        )
        outputs, activations = forward(weights, inputs)
        holdout_error += np.abs(
            np.exp(outputs[holdout_indices]) - np.exp(targets[holdout_indices])
        ).sum()
        targets[holdout_indices] = np.nan
        gradient += _backward(weights, outputs, activations, targets)
    yield pa.record_batch(
        {
            "place": np.arange(gradient.size + 1),
            "share": np.append(gradient, holdout_error),
        }
    )


def predict(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, usual: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each day's `day_type` and `slots` with the network's predictions as `outputs`."""
    for days in _split_batches(batches):
        outputs, _ = forward(weights, _build_inputs(days, usual))
        yield days.select(["day_type", "slots"]).append_column(
            "outputs", pa.array(list(outputs.T))
        )
