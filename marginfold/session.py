"""Recommended Spark session configuration for these jobs. Job results do not depend on it."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A workflow reuses a few hundred small plans; the default cache size of 100 would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which generated code for wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Both features slow down plan construction and compilation, and only benefit shared, interactive sessions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "marginfold") -> SparkSession.Builder:
    """Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the caller or the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
