"""Helpers for configuring a Spark session and running independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings affect planning time and performance on skewed data, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per (session, config key): the original value, followed by the value of each active override.
_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("gradeflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_SETTINGS, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Blocks in different threads may overlap. A setting is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in changed.items():
            stack.enter_context(_override_conf(spark, key, str(value)))
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use capacity large ones leave idle.

    Returns results in submission order. If a job fails, its error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _values.setdefault((spark, key), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _conf_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _values[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)
