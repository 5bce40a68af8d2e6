"""Spark runtime utilities: shared scratch storage, caching, small DataFrames and concurrent actions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginfold.errors import DataError
from marginfold.sources import files

T = TypeVar("T")

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ANSI_SETTING = "spark.sql.ansi.enabled"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then uses the folder in the environment variable
    ``MARGINFOLD_SCRATCH_DIR``, or else its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (
        os.environ.get("MARGINFOLD_SCRATCH_DIR")
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/marginfold/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing it to a scratch Parquet table in the shared directory.

    ``compression`` defaults to the session's codec. The table survives executor loss, and is deleted when the
    enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "stage")
    rows.write.parquet(path, compression=compression)
    if (scoped_paths := _scoped_tables.get()) is None:
        files.remove_at_exit(spark, path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run `materialize` and count the rows, or only those matching ``condition``, during the write."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if condition is None else condition).alias(
        "rows"
    )
    return materialize(rows.observe(observation, count_expr)), observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables `materialize` creates in this block on exit, so they do not accumulate in long jobs."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            files.remove_scratch_dir(spark, path)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and immediately delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn())


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already sets this option.

    Without cleanup, shuffle files remain until garbage collection and accumulate on disk across steps.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


@contextmanager
def unchecked_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI overflow checks for arithmetic added to a DataFrame in this block. Do not run actions here."""
    previous_ansi_mode = spark.conf.get(ANSI_SETTING)
    spark.conf.set(ANSI_SETTING, False)
    try:
        yield
    finally:
        spark.conf.set(ANSI_SETTING, previous_ansi_mode)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk for the duration of the block. Lost partitions are recomputed.

    ``eager`` populates the cache up front, so concurrent actions do not each compute the same partitions.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame, reused: bool = False) -> DataFrame:
    """Repartition a small scan evenly across all cores.

    A few large row groups would otherwise concentrate expensive per-row work in a few tasks. Set ``reused`` to
    materialize the result once for use by several actions. A scan with more partitions than cores is returned
    unchanged, so a large table is never shuffled or copied.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return (
        materialize(df.repartition(parallelism))
        if reused
        else df.repartition(parallelism)
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows``, raising `DataError` above ``limit`` rows instead of exhausting driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise DataError(f"There are more than {limit:,} {description}.")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
