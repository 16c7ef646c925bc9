"""Limit the memory footprint of Python workers, which Spark reuses across jobs."""

import ctypes
import gc
import sys

import pyarrow as pa


def release_unused() -> None:
    """Release unused memory from this worker's earlier tasks to the operating system.

    The Python, Arrow and C allocators each retain freed memory, so a worker would otherwise grow
    to the sum of their peak usage.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
