"""Helpers for text-processing Python workers: Arrow batch size limits and state cached across tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches in bytes, unless the session already sets a limit.

    Tokenized text takes several times more memory, so Spark's default would use about a gigabyte per worker.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def broadcast_worker_state(spark: SparkSession, state: T) -> Callable[[], T]:
    """Broadcast ``state`` and return a getter for tasks to call. The state's size must not depend on the data.

    Each Python worker deserializes the state once and reuses it, along with anything it caches, in later tasks.
    """
    state_broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(state)})

    def get_state() -> T:
        cache = state_broadcast.value
        if "state" not in cache:
            cache["state"] = pickle.loads(cache.pop("packed"))
        return cache["state"]

    return get_state
