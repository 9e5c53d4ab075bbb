"""Concurrent model fits.

Tuning, out-of-fold stacking and per-target training run many small,
independent MLlib fits. Each fit is a chain of short Spark jobs whose tasks
do not fill the cluster, so running fits one after another leaves most
executors idle. Submitting them from a few driver threads lets the scheduler
interleave their jobs, the same way ``CrossValidator(parallelism=...)``
does. Results come back in submission order, so every choice made from them
(best setting, first sampled wins ties) is the same as in a sequential run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")
R = TypeVar("R")

# Spark setting that bounds how many fits run at once; every fit caches its
# training instances, so this also bounds the executor memory they take.
PARALLELISM_KEY = "climhaz.fit.parallelism"
DEFAULT_PARALLELISM = 4


_context = threading.local()


def current_session() -> SparkSession | None:
    """The session of the calling thread: the one ``run_all`` handed down to
    this worker thread, else Spark's active session."""
    return getattr(_context, "session", None) or SparkSession.getActiveSession()


def fit_parallelism(spark: SparkSession | None = None) -> int:
    spark = spark or current_session()
    value = spark.conf.get(PARALLELISM_KEY, None) if spark is not None else None
    return max(1, int(value)) if value else DEFAULT_PARALLELISM


def run_all(fn: Callable[[T], R], items: Iterable[T], parallelism: int | None = None) -> list[R]:
    """``[fn(x) for x in items]`` with up to ``parallelism`` calls at once;
    the first exception raised by any call is re-raised."""
    items = list(items)
    spark = current_session()
    n = min(len(items), parallelism or fit_parallelism(spark))
    if n <= 1 or spark is None:
        return [fn(x) for x in items]

    def in_worker(x: T) -> R:
        _context.session = spark
        return fn(x)

    # job groups, local properties and tags of the calling thread carry over
    target = inheritable_thread_target(spark)(in_worker)
    with ThreadPoolExecutor(max_workers=n) as pool:
        futures = [pool.submit(target, x) for x in items]
        return [f.result() for f in futures]
