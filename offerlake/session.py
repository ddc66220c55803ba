"""Spark session setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Split skewed join partitions even if that adds a shuffle to the next stage.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    _FORCE_SKEW_JOIN_KEY: "true",
    # A run has more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings and optional overrides."""
    builder = SparkSession.builder.appName("offerlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that do not affect other jobs."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def enable_skew_join_optimisation(spark: SparkSession) -> None:
    """Force skew join optimisation, which the jobs rely on, unless it is already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")
