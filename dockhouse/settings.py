"""Temporary Spark session configuration."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming jobs share one session across multiple threads.
_CONF_LOCK = threading.RLock()


@contextmanager
def session_default(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set config ``name`` to ``value`` for the duration of the block, unless it is already set."""
    with _CONF_LOCK:
        is_unset = spark.conf.get(name, None) is None
        if is_unset:
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)
