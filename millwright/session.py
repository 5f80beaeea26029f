"""Spark session utilities.

The library requires a classic session, not Spark Connect, because it accesses files through the JVM's Hadoop client.
It does not modify the session's configuration.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(app_name: str = "millwright") -> SparkSession:
    """Get or create a UTC session. Master, memory and shuffle partitions come from ``spark-submit`` and the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small jobs can use the task slots a large job leaves idle.

    Returns results in input order. If a step fails, its exception is raised after all other steps finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
