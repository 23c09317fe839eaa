"""Seeded sampling for tree training: cells for bin thresholds and per-node feature subsets.

A seed gives the same samples here as in MLlib, so both implementations train the same model.
"""

import math
import struct
from collections.abc import Iterator
from itertools import accumulate

_INT, _LONG = (1 << 32) - 1, (1 << 64) - 1


def _to_int32(bits: int) -> int:
    return ((bits & _INT) ^ (1 << 31)) - (1 << 31)


def _rotate_left(bits: int, shift: int) -> int:
    return (bits << shift | (bits & _INT) >> 32 - shift) & _INT


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", (value & _LONG).to_bytes(8)):
        state = (
            _rotate_left(state ^ _rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = (state ^ 8) & _INT
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _INT
    return state


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= state << 21 & _LONG
        state ^= state >> 35
        state ^= state << 4 & _LONG
        yield state


def _iter_uniform(seed: int) -> Iterator[float]:
    states = _xorshift(seed)
    return (
        (high % 2**26 * 2**27 + low % 2**27) / 2**53
        for high, low in zip(states, states)
    )


def generate_seeds(seed: int) -> Iterator[int]:
    """Yield the same sequence as `java.util.Random.nextLong`."""
    state, halves = seed ^ 0x5DEECE66D, [0, 0]
    while True:
        for half in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            halves[half] = _to_int32(state >> 16)
        yield (halves[0] << 32) + halves[1]


def partition_seeds(seed: int) -> Iterator[int]:
    """Generate one `sample_indices` seed per partition, in partition order."""
    return generate_seeds(_to_int32(next(_xorshift(seed))))


def sample_indices(share: float, seed: int) -> Iterator[int]:
    """Generate increasing indices indefinitely by Bernoulli sampling with probability `share`."""
    if share > 0.4:
        return (
            index
            for index, uniform in enumerate(_iter_uniform(seed))
            if uniform <= share
        )
    gaps = (
        int(math.log(max(uniform, 5e-11)) / math.log1p(-share))
        for uniform in _iter_uniform(seed)
    )
    return accumulate(gaps, lambda index, gap: index + gap + 1)


def subset(population_size: int, sample_size: int, seed: int) -> list[int]:
    """Select `sample_size` indices from `range(population_size)` by reservoir sampling."""
    reservoir = list(range(sample_size))
    for candidate, uniform in zip(
        range(sample_size, population_size), _iter_uniform(seed)
    ):
        if (index := int(uniform * (candidate + 1))) < sample_size:
            reservoir[index] = candidate
    return reservoir
