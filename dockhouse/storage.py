"""Hadoop file system utilities and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dockhouse.settings import session_default

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing tasks. Spark's default of one task per path takes longer than reading small files."""
    return session_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


class Folder:
    """A directory on any Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        path_class = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = path_class(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(path_class(path)).toString()
        self._path = path_class(self.path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to a Spark reader."""
        return escape_glob(self.path)

    @property
    def uri(self) -> str:
        """The percent-encoded URI, matching how scans report the files under this directory."""
        return self._path.toUri().toString()

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def resolved(self) -> str:
        """Return the path with Hadoop mount points resolved, for libraries that do not support them."""
        return self._files.resolvePath(self._path).toString()

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the path already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        return self._below(self._files.listStatus(self._path)) if self.exists() else []

    def numbers(self, prefix: str) -> list[int]:
        """Return the numbers of the entries named ``<prefix>-<number>``, in ascending order."""
        matches = (re.fullmatch(rf"{prefix}-(\d+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def latest(self, prefix: str) -> Folder:
        """Return the highest-numbered ``<prefix>-<number>`` directory, creating the first if none exists."""
        return (self / f"{prefix}-{max(self.numbers(prefix), default=1)}").create()

    def next(self, prefix: str) -> Folder:
        """Return the next ``<prefix>-<number>`` path in the sequence, without creating it."""
        return self / f"{prefix}-{max(self.numbers(prefix), default=0) + 1}"

    def find(self, glob_pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return self._below(self._matching(glob_pattern))

    def sizes(self, glob_pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [status.getLen() for status in self._matching(glob_pattern) or []]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: Folder) -> Folder:
        """Move the directory with a single rename. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")
        return target

    def fresh(self, prefix: str) -> Folder:
        """Return a unique, unused path in this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique path in this directory and delete it recursively on exit."""
        temp_folder = self.fresh(prefix)
        try:
            yield temp_folder
        finally:
            self._files.delete(temp_folder._path, True)

    def _matching(self, glob_pattern: str):
        path_class = _get_java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return self._files.globStatus(path_class(f"{self.pattern}/{glob_pattern}"))

    def _below(self, statuses) -> list[str]:
        if not statuses:
            return []
        # Fetch all paths as one "{first,second}" string to avoid a JVM call per path.
        paths = _get_java_class(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        joined_paths = _get_java_class(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        unmatched, *relative_paths = f",{joined_paths[1:-1]}".split(
            f",{self.path.rstrip('/')}/"
        )
        if unmatched:
            raise OSError(f"the file system lists {self.path} under another name")
        return sorted(relative_paths)


@cache
def _get_java_class(jvm: object, class_name: str):
    return getattr(jvm, class_name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory, which all executors share for intermediate results.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockhouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage, gives the optimizer an accurate size, and survives executor loss. The
    shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    folder = get_shared_folder(df.sparkSession).fresh("rows")
    with session_default(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern)
