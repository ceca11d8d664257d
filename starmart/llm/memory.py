"""Memory of the Python workers, which live on from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, so that an idle worker leaves it to the executor.

    Allocators keep it for later use otherwise. Call at the end of a task. Where
    the C library has no such call, only Arrow's share is returned.
    """
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)
