"""Versioned job outputs that are safe to rerun or interrupt.

An output is a directory of numbered versions, ``v000001``, ``v000002`` and so on, each an ordinary Spark write.
A version is committed once it contains a marker file, and the latest committed snapshot supersedes all earlier
versions. Unlike ``mode("overwrite")`` this never deletes data, so an interrupted job leaves the last result readable.

Logs and streams suffix the version name with their batch or trial number. Writing the same number again is a
no-op, which makes replays idempotent. An output supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession

from marginfold.operators.reshape import union_all
from marginfold.runtime import run_in_parallel, new_shared_path
from marginfold.sources import files

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
COMPACTION_THRESHOLD = 32
PARTITION_COLUMN = "part"
MAX_LISTED_PARTITIONS = 2000

# Version kinds: a full snapshot, appended rows, or changes to merge by key.
WHOLE = "whole"
APPENDED = "append"
UPSERTED = "upsert"

_VERSION_PATTERN = re.compile(rf"v(\d+)(?:-({WHOLE}|{APPENDED}|{UPSERTED})-(-?\d+))?")

MergeFunction = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    number: int
    path: str
    kind: str
    sequence: int | None


class VersionedOutput:
    """A versioned table, CSV directory or saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _list(self, suffix: str = "") -> list[Version]:
        paths = files.glob(self.spark, self.path, f"v*{suffix}")
        matches = (
            _VERSION_PATTERN.fullmatch(path.removesuffix(suffix).rsplit("/", 1)[-1])
            for path in paths
        )
        return sorted(
            Version(
                int(match[1]),
                f"{self.path}/{match[0]}",
                match[2] or WHOLE,
                match[3] and int(match[3]),
            )
            for match in matches
            if match
        )

    def versions(self) -> list[Version]:
        """Return the active committed versions: the latest full snapshot, if any, and all versions after it."""
        committed = self._list(f"/{COMMIT_MARKER}")
        start = max(
            (index for index, version in enumerate(committed) if version.kind == WHOLE),
            default=0,
        )
        return committed[start:]

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        return self._required_versions()[-1].path

    def read(self) -> DataFrame:
        versions = self._required_versions()
        if versions[-1].kind == UPSERTED:
            raise ValueError(
                f"{self.path} holds unmerged upserts; read it through its KeyedOutput."
            )
        return self._scan(versions)

    def _required_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no complete version.")
        return versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        paths = [files.escape_glob(version.path) for version in versions]
        return self.spark.read.option("recursiveFileLookup", True).parquet(*paths)

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = WHOLE,
        sequence: int | None = None,
    ) -> str:
        """Write a new version with ``write_fn``, mark it as committed and return its path."""
        version_number = 1 + max(
            (version.number for version in self._list()), default=0
        )
        path = f"{self.path}/v{version_number:06d}" + (
            "" if sequence is None else f"-{kind}-{sequence}"
        )
        write_fn(path)
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        logger.info("Wrote %s", path)
        return path

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written data. ``df`` may read from this table."""
        path = self.commit(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(files.escape_glob(path))

    def save(self, model: MLWritable) -> str:
        """Save a fitted stage or pipeline as a new version and return the path to load it from."""
        return self.commit(model.write().session(self.spark).save)

    def holds(self, sequence: int) -> bool:
        """Return whether the output already includes the batch or trial with this sequence number."""
        return any(
            (
                sequence <= version.sequence
                if version.kind == WHOLE
                else sequence == version.sequence
            )
            for version in self.versions()
            if version.sequence is not None
        )

    def append(self, df: DataFrame, sequence: int) -> None:
        """Idempotently append the rows of a batch or trial."""
        if not self.holds(sequence):
            self.commit(df.write.parquet, APPENDED, sequence)

    def merge_in(self, df: DataFrame, batch_id: int, merge: MergeFunction) -> None:
        """Idempotently rewrite a small table by applying ``merge`` to its rows and ``df``. Batch ids must increase."""
        if not self.holds(batch_id):
            merged = merge(union_all([self.read(), df]) if self.exists() else df)
            self.commit(merged.write.parquet, WHOLE, batch_id)


class KeyedOutput(VersionedOutput):
    """A large merge-on-read table with one row per key, updated by a stream or a recurring job.

    ``merge`` reduces rows to one per key, for example by keeping the latest or summing. An upsert writes only
    the batch, so its cost does not grow with the table; readers merge the changes written since the last
    compaction. Compaction runs after ``compact_after`` batches or, for a long history, only once the history has
    grown by a quarter, which limits write amplification to a few rewrites per row on average.

    If ``keys`` is given, only rows whose key has changes go through ``merge``. ``partition`` is an integer expression
    that must be the same for all rows of a key; it partitions the stored rows so that a batch can prune its reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction,
        compact_after: int = COMPACTION_THRESHOLD,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.compact_after = compact_after
        self.keys = list(keys)
        self.partition = partition

    def read(self) -> DataFrame:
        base_version, *delta_versions = self._required_versions()
        if not delta_versions:
            return self._scan([base_version])
        if not self.keys:
            return self.merge(self._scan([base_version, *delta_versions]))
        base_df = self._scan([base_version])
        delta_df = self._scan(delta_versions)
        matched_df, unmatched_df = (
            base_df.join(delta_df.select(self.keys), self.keys, how)
            for how in ("semi", "anti")
        )
        return union_all([self.merge(union_all([delta_df, matched_df])), unmatched_df])

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition is None:
            df.write.parquet(path)
            return
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.partition).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.parquet(path, partitionBy=PARTITION_COLUMN)
        if not files.glob(self.spark, path, f"{PARTITION_COLUMN}=*"):
            df.limit(0).write.parquet(f"{path}/schema")

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, merged: bool = False
    ) -> None:
        """Idempotently upsert a batch. Batch ids must increase; if omitted, the next id is used.

        If ``merged`` is true, ``df`` is assumed to be merged already and is written as is.
        """
        versions = self.versions()
        if batch_id is None:
            batch_id = versions[-1].sequence + 1 if versions else 0
        if versions and versions[-1].sequence >= batch_id:
            return
        if len(versions) >= max(self.compact_after, batch_id // 5):
            self.commit(partial(self._write, self.read()), WHOLE, versions[-1].sequence)
        self.commit(
            partial(self._write, df if merged else self.merge(df)), UPSERTED, batch_id
        )

    def rows_before(
        self, batch_id: int, partitions: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the unmerged rows of earlier batches, so callers can filter before merging; None if there are none.

        If ``partitions``, a single column of partition ids, is given, other partitions may be pruned. A replayed
        batch sees the same rows as on its first attempt.
        """
        prior_versions = [
            version for version in self.versions() if version.sequence < batch_id
        ]
        if prior_versions and partitions is not None:
            partition_ids = [
                str(value)
                for (value,) in partitions.distinct().take(MAX_LISTED_PARTITIONS + 1)
            ]
            if len(partition_ids) <= MAX_LISTED_PARTITIONS:
                list_partition_dirs = partial(
                    files.glob,
                    self.spark,
                    pattern=f"{PARTITION_COLUMN}={{{','.join(partition_ids)}}}",
                )
                prior_versions = [
                    version._replace(path=path)
                    for version in prior_versions
                    for path in list_partition_dirs(version.path)
                ]
        return self._scan(prior_versions) if prior_versions else None


class Outputs:
    """The output directory of a job. Without ``output_dir``, a new directory in the shared scratch space is used."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.root = str(output_dir) if output_dir else new_shared_path(spark, "job")

    def __getitem__(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def below(self, name: str) -> Outputs:
        """Return the outputs of one step of this job, stored in the subdirectory ``name``."""
        return Outputs(self.spark, self.path(name))

    def keyed(self, name: str, merge: MergeFunction, **options: Any) -> KeyedOutput:
        return KeyedOutput(self.spark, self.path(name), merge, **options)

    def replace(self, **results: DataFrame | MLWritable) -> dict[str, DataFrame]:
        """Write several tables and models in parallel and return the written tables."""
        write_tasks = [
            partial(
                (
                    self[name].replace
                    if isinstance(result, DataFrame)
                    else self[name].save
                ),
                result,
            )
            for name, result in results.items()
        ]
        written = zip(results, run_in_parallel(self.spark, write_tasks))
        return {name: table for name, table in written if isinstance(table, DataFrame)}
