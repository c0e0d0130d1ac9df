"""Spark session setup and configuration helpers."""

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, which codegen for a wide table easily
# exceeds. With this limit Spark splits such a stage into small methods instead.
CODEGEN_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULTS = {
    **CODEGEN_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default limit of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams run in cloned sessions. With isolation, each clone gets its own class loader and
    # Python workers on every executor, so each stream would recompile code and start new workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after each stage, which is slow in formatted mode.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Master and resources are left to ``spark-submit``.

    The library gives the same results on any other session, regardless of its time zone.
    """
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_configured_bytes(spark: SparkSession, key: str) -> int | None:
    """Parse a size setting such as ``16m`` into bytes, or return None if it is unset."""
    size = spark.conf.get(key, None)
    if size is None:
        return None
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
