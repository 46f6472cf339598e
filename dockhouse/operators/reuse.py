"""Cache results for reuse by repeated queries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class ResultCache:
    """Keeps query results in Spark's cache until they are released.

    Spark matches semantically equivalent queries, recomputes cached partitions after executor loss, and
    invalidates a result when one of its source catalog tables changes.
    """

    def __init__(self, enabled: bool = True):
        self._enabled = enabled
        self._kept: list[DataFrame] = []

    def __enter__(self) -> ResultCache:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def answer(self, query: DataFrame) -> DataFrame:
        """Return ``query``, eagerly caching its result on a cache miss if caching is enabled."""
        if self._enabled and not any(
            query.sameSemantics(cached_query) for cached_query in self._kept
        ):
            self._kept.append(query.unpersist().persist(StorageLevel.MEMORY_AND_DISK))
            query.count()
        return query

    def set_enabled(self, enabled: bool) -> None:
        """Enable or disable caching. Disabling unpersists the results, which Spark would otherwise keep using."""
        self._enabled = enabled
        if not enabled:
            self.release()

    def release(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()
