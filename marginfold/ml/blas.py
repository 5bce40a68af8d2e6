"""Limit the number of BLAS threads NumPy uses during model fitting.

OpenBLAS threads synchronize by busy-waiting. When Spark tasks or other trials occupy the cores, a solve that takes
a millisecond single-threaded takes half a second on all threads. Spark already limits its own Python workers.
"""

from __future__ import annotations

import ctypes
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np

# Symbol names of the thread count getter and setter in different OpenBLAS builds.
_SYMBOL_TEMPLATES = (
    "scipy_openblas_{}_num_threads64_",
    "openblas_{}_num_threads64_",
    "openblas_{}_num_threads",
)

# All operations on landmark-by-landmark matrices run in this pool. This caps how many threads hold such matrices,
# regardless of concurrent trials and folds, and lets the allocator reuse memory instead of retaining it per thread.
MATRIX_THREADS = 2
matrix_pool = ThreadPoolExecutor(MATRIX_THREADS, "matrix")

_lock = threading.Lock()
_saved_thread_counts: list[int] = []


def _get_blas_function(operation: str) -> Callable[..., int]:
    library = ctypes.CDLL(np.linalg._umath_linalg.__file__)
    candidates = (
        getattr(library, template.format(operation), None)
        for template in _SYMBOL_TEMPLATES
    )
    return next(filter(None, candidates), lambda *_: 1)


@contextmanager
def single_threaded() -> Iterator[None]:
    """Limit OpenBLAS to one thread within the context. This is a no-op for other BLAS libraries.

    Contexts may nest or overlap; the last one to exit restores the original thread count.
    """
    with _lock:
        _saved_thread_counts.append(_get_blas_function("get")())
        _get_blas_function("set")(1)
    try:
        yield
    finally:
        with _lock:
            _get_blas_function("set")(_saved_thread_counts.pop())
