"""Reduce Python garbage collection overhead in short tasks."""

import gc
from collections.abc import Callable, Iterable

_OBJECT_COUNT_THRESHOLD = 20_000


def after_freezing(scan: Callable[[Iterable], Iterable], blocks: Iterable) -> Iterable:
    """Exclude the worker's imported objects from future garbage collections, then run `scan`.

    A reused worker runs GC after every task. With pandas and PyArrow loaded, traversing their
    objects takes longer than a short scan. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()
    return scan(blocks)
