"""Micro-batch execution and deduplication for streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marginfold.runtime import cached, scratch_scope
from marginfold.sources import files
from marginfold.sources.outputs import Outputs

FILES_PER_BATCH = 1000

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_batches(
    stream: DataFrame, outputs: Outputs, process_batch: BatchHandler
) -> None:
    """Pass each available micro-batch to ``process_batch``, which must be idempotent if the last one is replayed.

    If no batch has ever been committed, it is called with an empty batch so that the job's tables are created.
    Scratch tables are dropped at the end of each micro-batch.
    """
    spark = outputs.spark
    checkpoint_dir = outputs.path("checkpoint")

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    query = (
        writer.foreachBatch(process_in_scratch_scope).trigger(availableNow=True).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.glob(spark, checkpoint_dir, "commits/[0-9]*"):
        process_batch(spark.createDataFrame([], stream.schema).limit(0), -1)


def run_stateful_batches(
    stream: DataFrame, outputs: Outputs, process_batch: BatchHandler
) -> None:
    """Run a stateful stream with `run_batches`, using the RocksDB state store unless the session sets another.

    Each batch is eagerly cached, since every action on it would otherwise update the state again.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, eager=True):
            process_batch(batch_df, batch_id)

    with _use_default_settings(outputs.spark, _ROCKSDB_STATE_CONFIG):
        run_batches(stream, outputs, process_cached_batch)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per id, no matter how late duplicates arrive. The state store retains every id seen.

    Streaming ``dropDuplicates`` shuffles all rows without partial aggregation. Each Arrow batch is therefore
    deduplicated first, so that an id sent millions of times does not skew a single task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [id_column]
    )
