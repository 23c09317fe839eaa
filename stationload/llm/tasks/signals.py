"""Text quality signals and aggregation of quality rule votes."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationload.llm.tasks.texts import iter_bytes

SIGNAL_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
    "n_letter_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)
_REPEAT_WINDOW_SIZE = 8
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_WORD_MASK_TABLE = bytes(
    b" "[0] if bytes([byte]).isspace() else b"x"[0] for byte in range(256)
)
_BYTES_PER_CHUNK = 1 << 20


def signals(texts: pa.Array) -> pa.Array:
    """Return a struct of the counts listed in `SIGNAL_NAMES` for each text."""
    counts = np.array([_count(text) for text in iter_bytes(texts)], np.int64).reshape(
        -1, len(SIGNAL_NAMES)
    )
    return pa.StructArray.from_arrays(list(counts.T), SIGNAL_NAMES)


def _count(text: bytes) -> list[int]:
    byte_values = np.frombuffer(text, np.uint8)
    chunks = (
        byte_values[i : i + _BYTES_PER_CHUNK]
        for i in range(0, len(byte_values) + 1, _BYTES_PER_CHUNK)
    )
    histogram = sum(np.bincount(chunk, minlength=256) for chunk in chunks).tolist()
    n_letter_words = (
        b" " + text.translate(_WORD_MASK_TABLE, _DIGITS_AND_PUNCTUATION)
    ).count(b" x")
    n_lines, n_distinct_lines = _count_lines(text)
    word_ids = _word_ids(text)

    def count_chars(characters: str) -> int:
        return sum(map(histogram.__getitem__, characters.encode()))

    # Each non-ASCII code point has exactly one UTF-8 byte >= 0xC0. All are counted as letters.
    n_non_ascii = sum(histogram[0xC0:])
    counts = {
        "n_words": len(word_ids),
        "word_chars": sum(histogram[:0x80])
        + n_non_ascii
        - count_chars(string.whitespace),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(word_ids),
        "n_lines": n_lines,
        "n_distinct_words": word_ids.max(initial=0),
        "n_stutters": np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        "n_letter_words": n_letter_words,
        "n_letters": count_chars(string.ascii_letters) + n_non_ascii,
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_stops": count_chars(".?"),
        "n_exclamations": count_chars("!"),
    }
    return [counts[name] for name in SIGNAL_NAMES]


def _as_array(text: bytes) -> pa.Array:
    """Wrap the text in a zero-copy, single-element array. Empty text gives an empty array."""
    offsets = pa.py_buffer(np.array([0, len(text)], np.int32))
    return pa.Array.from_buffers(
        pa.string(), bool(text), [None, offsets, pa.py_buffer(text)]
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    lines = pc.split_pattern(
        _as_array(text), "\n", memory_pool=pa.system_memory_pool()
    ).values
    is_blank = pc.ascii_is_space(lines).to_numpy(False) | (
        pc.binary_length(lines).to_numpy() == 0
    )
    line_ids = _dense_ranks(lines)[~is_blank]
    return len(line_ids), len(np.unique(line_ids))


def _word_ids(text: bytes) -> np.ndarray:
    """Encode words as integer ids. Unlike a list of words, these use less memory than the text."""
    pool = pa.system_memory_pool()
    return _dense_ranks(
        pc.ascii_split_whitespace(_as_array(text.strip()), memory_pool=pool).values
    )


def _dense_ranks(values: pa.Array) -> np.ndarray:
    """Return the 1-based dense rank of each value."""
    ranks = pc.rank(values, tiebreaker="dense", memory_pool=pa.system_memory_pool())
    return ranks.to_numpy().astype(np.uint32)


def _dense_ranks_numeric(values: np.ndarray) -> np.ndarray:
    """Compute dense ranks with less memory than `_dense_ranks`. Sorts the input in place."""
    order = values.argsort()
    ranks = np.ones(len(values), np.uint32)
    values.sort()
    ranks[order[1:]] = 1 + np.cumsum(values[1:] != values[:-1], dtype=np.uint32)
    return ranks


def _count_repeated_words(ids: np.ndarray) -> int:
    """Count the words covered by a window that occurs more than once in the text.

    Uses prefix doubling instead of hashing: two adjacent n-gram ranks give the rank of a 2n-gram.
    """
    width = 1
    while width < _REPEAT_WINDOW_SIZE and ids.max(initial=0) < len(ids):
        pairs = np.column_stack([ids[:-width], ids[width:]]).view(np.uint64).ravel()
        ids = _dense_ranks_numeric(pairs)
        width = 2 * width
    starts = np.flatnonzero((np.bincount(ids) > 1)[ids])
    return int(
        np.minimum(
            np.diff(starts, append=len(ids) + _REPEAT_WINDOW_SIZE), _REPEAT_WINDOW_SIZE
        ).sum()
    )


def expected_votes(
    batches: Iterable[pa.RecordBatch],
    n_rules: int,
    log_odds: tuple[float, np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    """Compute expected bad and good document counts per rule and vote from `votes` and `count`.

    If `log_odds` is None, a document is assumed to be probably bad if any rule votes against it.
    """
    expected_counts = np.zeros((2, n_rules, 3))
    for batch in batches:
        one_hot = batch["votes"].flatten().to_numpy().reshape(-1, n_rules, 1) == [
            -1,
            0,
            1,
        ]
        p_good = np.where(one_hot[:, :, 0].any(axis=1), 0.1, 0.99)
        if log_odds:
            p_good = 1 / (
                1 + np.exp(-log_odds[0] - np.einsum("prv,rv->p", one_hot, log_odds[1]))
            )
        expected_counts += np.einsum(
            "kp,prv->krv", [1 - p_good, p_good] * batch["count"].to_numpy(), one_hot
        )
    yield pa.record_batch(
        {"place": np.arange(expected_counts.size), "n": expected_counts.ravel()}
    )
