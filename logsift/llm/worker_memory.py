"""What Python workers keep from one task to the next.

Spark gives a worker tasks of one job after another. So what an operator remembers for
its own tasks would stay in memory while the next operator fills it with its own.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_kept: list[Callable] = []


def kept_by_worker(build: Callable) -> Callable:
    """Builds once for all tasks of a Python worker, until `release_kept`."""
    built = lru_cache(maxsize=2)(build)
    _kept.append(built)
    return built


def release_kept() -> None:
    """Gives back what other operators have left in this worker."""
    if left := [built for built in _kept if built.cache_info().currsize]:
        for built in left:
            built.cache_clear()
        gc.collect()  # some of them refer to themselves
    pa.default_memory_pool().release_unused()
