"""Reduce Python worker memory usage between tasks.

An executor keeps every worker it starts, often two per core, and reuses them in turn. Without an
explicit release, each worker's allocators would retain the peak memory of its largest task.
"""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_free_memory[Result](result: Result) -> Result:
    """Release unused allocator memory to the OS and return ``result`` unchanged."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    return result
