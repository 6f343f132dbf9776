"""Give memory back to the system when a task in a Python worker ends.

Spark keeps Python workers alive between tasks. What a task has freed stays with the
process, next to a JVM heap that later stages need.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_free_memory() -> None:
    """Return freed Arrow and C heap pages; does nothing for the latter where the C library cannot."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task`` for ``mapInArrow``, with its free memory returned at its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            release_free_memory()

    return run
