"""Reduce the memory footprint of Python workers, which share executor memory with the JVM."""

import ctypes
import platform

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused memory held by the allocators to the operating system.

    Spark reuses workers across tasks, and Arrow and NumPy each retain their own peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
