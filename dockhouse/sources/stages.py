"""Stages: named storage locations for files to be loaded or queried."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.functions.fields import is_full_match
from dockhouse.functions.quoting import identifier, literal
from dockhouse.sources.upload import (
    BOM_MARKER_DIR,
    bom_marker_name,
    encode_file_name,
    write_files,
)
from dockhouse.storage import Folder, limit_listing_parallelism, escape_glob
from dockhouse.tables.database import Database

# Maximum number of explicit file paths passed to a single scan.
MAX_NAMED_FILES = 50_000

BYTE_ORDER_MARK = "\ufeff"

# Used to estimate the uncompressed input size per task.
_GZIP_RATIO = 6
_SPLIT_BYTES = 128 << 20
_MIN_TASK_BYTES = 4 << 20

_UPLOAD_SCHEMA = "file_path string, staged_at timestamp_ntz"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Two projections that restore the byte-order mark on a file's first line. Each window partition is one file split.
_LINE_POSITION_EXPRS = [
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS place",
]
_RESTORE_BOM_EXPRS = [
    "file_path",
    f"""IF(block = 0 AND row_number() OVER (PARTITION BY file_path, block ORDER BY place) = 1,
        {literal(BYTE_ORDER_MARK)} || line, line) AS line""",
]


class Stage:
    """A directory tree of line-delimited files, optionally compressed.

    Files are immutable and identified by their ``file_path`` relative to the stage. As elsewhere
    in Spark, empty files and names that start with ``_`` or ``.`` are ignored.
    External stages are populated by other programs. A ``managed`` stage is populated by ``put``, which
    supports any file name and records when each file was staged. It also preserves a leading byte-order
    mark (BOM), which Spark strips from files in an external stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        managed: bool = False,
        name: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self.managed = managed
        if managed:
            self.folder.create()

    @classmethod
    def create(
        cls, database: Database, name: str, location: str | None = None
    ) -> Stage:
        """Register an external stage, or a managed stage inside the database if no location is given."""
        managed_dir = database.home(name) / "files"
        stage = cls(
            database.spark, location or managed_dir.path, location is None, name.lower()
        )
        database.define("stage", name, stage.definition())
        return stage

    @classmethod
    def named(cls, database: Database, name: str) -> Stage:
        return cls(database.spark, **database.definition("stage", name))

    def definition(self) -> dict:
        return {
            "location": self.folder.path,
            "managed": self.managed,
            "name": self.name,
        }

    def put(
        self, lines_df: DataFrame, folder: str = "", compress: bool = False
    ) -> None:
        """Upload files given as rows of ``file_path``, ``line_no`` and ``line``.

        Lines may be text or bytes and are not validated. A file's staging time is the earliest
        ``staged_at`` of its lines, if that column is present. With ``compress``, ``.gz`` is appended to
        every name that lacks it, and files whose names then collide are concatenated.
        """
        if not self.managed:
            raise ValueError("files can only be put into a managed stage")
        if "staged_at" not in lines_df.columns:
            lines_df = lines_df.withColumn("staged_at", F.localtimestamp())
        path = F.concat(F.lit(f"{folder.strip('/')}/" if folder else ""), "file_path")
        gzip_path = F.when(path.endswith(".gz"), path).otherwise(
            F.concat(path, F.lit(".gz"))
        )
        lines_df = lines_df.select(
            (gzip_path if compress else path).alias("file_path"),
            path.endswith(".gz").alias("came_compressed"),
            "line_no",
            "line",
            "staged_at",
        )
        uploads_df = write_files(
            lines_df, ["came_compressed", "line_no"], self.folder.resolved()
        )
        uploads_df.write.mode("append").parquet(self._uploads().path)

    def put_files(self, source: Stage, folder: str = "", pattern: str = ".*") -> None:
        """Copy and compress the files from another stage whose entire path matches ``pattern``."""
        raw_df = source._scan("text", source._paths_below(""))
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        with_path_df = raw_df.withColumn("file_path", F.expr(source._file_path()))
        matched_df = with_path_df.filter(is_full_match("file_path", pattern))
        lines_df = matched_df.select(
            "file_path", position.alias("line_no"), F.col("value").alias("line")
        )
        self.put(lines_df, folder, compress=True)

    def list(self, subpath: str = "") -> DataFrame:
        """List each file's ``file_path``, ``stored_bytes`` and ``modified_at`` without opening it."""
        return self._described(self._scan("binaryFile", self._paths_below(subpath)))

    def list_with_staging_times(self, subpath: str = "") -> DataFrame:
        """List files with ``staged_at``: the time recorded by ``put``, falling back to the modification time."""
        files_df = self.list(subpath)
        if not self._uploads().exists():
            return files_df.withColumnRenamed("modified_at", "staged_at")
        uploads_df = self.spark.read.schema(_UPLOAD_SCHEMA).parquet(
            self._uploads().pattern
        )
        uploads_df = uploads_df.groupBy("file_path").agg(
            F.min("staged_at").alias("staged_at")
        )
        return files_df.join(uploads_df, "file_path", "left").select(
            "file_path",
            "stored_bytes",
            F.coalesce("staged_at", "modified_at").alias("staged_at"),
        )

    def sizes(self, file_paths: Collection[str]) -> dict[str, int]:
        """Return the stored size in bytes of each given file that exists, without listing other files."""
        try:
            files_df = self._scan("binaryFile", self._reader_paths(file_paths))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            existing_paths = [
                path
                for path in file_paths
                if (self.folder / self._stored(path)).exists()
            ]
            files_df = self._scan("binaryFile", self._reader_paths(existing_paths))
        file_sizes = collect_file_sizes(self._described(files_df))
        return {path: file_sizes[path] for path in file_paths if path in file_sizes}

    def arrivals(self, files_per_batch: int = MAX_NAMED_FILES) -> DataFrame:
        """Return the file listing as a stream, with one row per new file.

        Spark lists the whole stage on each trigger and tracks every path it has seen. For a stage that keeps
        growing, use ``upload_notices`` or ``pipes.read_notifications`` as the pipe's source instead.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # By default, the file source ignores files more than a week older than the newest one.
        reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
        return self._described(
            reader.load(self.folder.pattern, recursiveFileLookup=True)
        )

    def upload_notices(self) -> DataFrame:
        """Return a stream with one row per file uploaded by ``put``, without listing the stage itself."""
        if not self.managed:
            raise ValueError("only a managed stage announces its files")
        return self.spark.readStream.schema(_UPLOAD_SCHEMA).parquet(
            self._uploads().create().pattern
        )

    def read(self, subpath: str = "") -> DataFrame:
        """Read the whole stage, one folder or one file as rows of ``file_path`` and ``line``."""
        return self.read_listed(self.list(subpath))

    def read_listed(
        self, files_df: DataFrame, max_named: int = MAX_NAMED_FILES
    ) -> DataFrame:
        """Read lines from only the files in the given listing."""
        return self.read_named(collect_file_sizes(files_df), max_named)

    def read_named(
        self, file_sizes: Mapping[str, int], max_named: int = MAX_NAMED_FILES
    ) -> DataFrame:
        """Read lines from the files in ``file_sizes`` without listing the rest of the stage.

        Each file is opened once by its explicit path, with at most ``max_named`` files per scan.
        """
        batches = [
            dict(batch) for batch in batched(sorted(file_sizes.items()), max_named)
        ]
        return reduce(DataFrame.union, map(self._read_page, batches or [{}]))

    def scan_named(
        self, source_format: str, file_paths: Collection[str], **options
    ) -> DataFrame:
        """Read the given files with a built-in Spark data source and add ``file_path``."""
        return self._scan(
            source_format, self._reader_paths(file_paths), **options
        ).selectExpr("*", self._file_path())

    def lines_query(self, file_paths: Collection[str], max_named: int = 1000) -> str:
        """Build SQL that selects ``file_path`` and ``line`` from only the given files, for use in a view."""

        def build_queries(paths: Sequence[str], *extra_columns: str) -> Iterable[str]:
            select_list = ", ".join(
                [self._file_path(), "value AS line", *extra_columns]
            )
            for batch in batched(paths, max_named):
                # Hadoop expands brace globs of paths without a directory listing. Expansion strips one level
                # of escaping, so escape twice.
                escaped_names = (
                    escape_glob(escape_glob(self._stored(path))) for path in batch
                )
                alternatives = ",".join(
                    "/" + name.replace(",", "\\,") for name in escaped_names
                )
                yield f"SELECT {select_list} FROM text.{identifier(f'{self.folder.pattern}{{{alternatives}}}')}"

        non_bom_paths, bom_paths = self._by_mark(sorted(file_paths))
        bom_queries = (
            f"SELECT {', '.join(_RESTORE_BOM_EXPRS)} FROM ({query})"
            for query in build_queries(bom_paths, *_LINE_POSITION_EXPRS)
        )
        return (
            " UNION ALL ".join([*build_queries(non_bom_paths), *bom_queries])
            or "SELECT '' AS file_path, '' AS line WHERE false"
        )

    def _read_page(self, file_sizes: Mapping[str, int]) -> DataFrame:
        """Read a batch of files. Spark reads each gzip file or uncompressed split in a single task, so
        inputs far larger than the per-core average are repartitioned before parsing to avoid skew.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        estimated_sizes = {
            path: size * (_GZIP_RATIO if path.endswith(".gz") else 1)
            for path, size in file_sizes.items()
        }
        bytes_per_core = max(
            sum(estimated_sizes.values()) / parallelism, _MIN_TASK_BYTES
        )
        large_files = {
            path: size
            for path, size in estimated_sizes.items()
            if (size if path.endswith(".gz") else min(size, _SPLIT_BYTES))
            > 2 * bytes_per_core
        }
        lines_df = self._lines([path for path in file_sizes if path not in large_files])
        if not large_files:
            return lines_df
        num_partitions = max(parallelism, sum(large_files.values()) // _SPLIT_BYTES)
        # Row IDs are deterministic for a scan, so a retried task sends each line to the same partition.
        repartitioned_df = self._lines(list(large_files)).repartition(
            num_partitions, F.monotonically_increasing_id()
        )
        return lines_df.union(repartitioned_df)

    def _uploads(self) -> Folder:
        return self.folder / "_uploads/times"

    def _reader_paths(self, file_paths: Iterable[str]) -> Sequence[str]:
        return [
            f"{self.folder.pattern}/{escape_glob(self._stored(path))}"
            for path in file_paths
        ]

    def _stored(self, file_path: str) -> str:
        name = encode_file_name(file_path) if self.managed else file_path
        if ".." in name.split("/"):
            raise ValueError(f"{file_path} leads out of the stage")
        return name

    def _paths_below(self, subpath: str) -> Sequence[str]:
        """Return the paths to scan, or an empty list if ``subpath`` is missing. Raise if the stage is missing."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no stage at {self.folder.path}")
        scan_root = self.folder / self._stored(subpath.strip("/"))
        return [scan_root.pattern] if scan_root.exists() else []

    def _scan(self, source_format: str, paths: Sequence[str], **options) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                [*paths], source_format, recursiveFileLookup=True, **options
            )

    def _lines(self, file_paths: Sequence[str]) -> DataFrame:
        def scan(paths: Sequence[str], *extra_columns: str) -> DataFrame:
            raw_df = self._scan("text", self._reader_paths(paths))
            return raw_df.selectExpr(self._file_path(), "value AS line", *extra_columns)

        non_bom_paths, bom_paths = self._by_mark(file_paths)
        return (
            scan(non_bom_paths).union(
                scan(bom_paths, *_LINE_POSITION_EXPRS).selectExpr(*_RESTORE_BOM_EXPRS)
            )
            if bom_paths
            else scan(non_bom_paths)
        )

    def _by_mark(
        self, file_paths: Sequence[str]
    ) -> tuple[Sequence[str], Sequence[str]]:
        """Split the paths into files without a leading BOM and files with one."""
        bom_markers = (
            set((self.folder / BOM_MARKER_DIR).names()) if self.managed else set()
        )
        bom_paths = {
            path
            for path in file_paths
            if bom_markers and bom_marker_name(path) in bom_markers
        }
        return [path for path in file_paths if path not in bom_paths], sorted(bom_paths)

    def _described(self, files_df: DataFrame) -> DataFrame:
        # Only metadata is read, so the task count does not need to scale with file size.
        metadata_df = files_df.select(
            F.expr(self._file_path()),
            F.col("length").alias("stored_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
        return metadata_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def _file_path(self) -> str:
        """Build SQL for a file's path relative to the stage. Scans report absolute, percent-encoded URIs."""
        encoded = f"substr(_metadata.file_path, {len(self.folder.uri.rstrip('/')) + 2})"
        decoded = _percent_decode_expr(encoded)
        if self.managed:
            decoded = _percent_decode_expr(decoded)
        return f"IF(contains({encoded}, '%'), {decoded}, {encoded}) AS file_path"


def collect_file_sizes(files_df: DataFrame) -> dict[str, int]:
    """Collect a listing's paths and sizes to the driver, where they are needed to plan a scan."""
    arrow_table = files_df.select("file_path", "stored_bytes").toArrow()
    return dict(zip(*arrow_table.to_pydict().values(), strict=True))


def create_paths_df(spark: SparkSession, file_paths: Collection[str]) -> DataFrame:
    """Create a DataFrame with a ``file_path`` column from a small collection of paths."""
    return spark.createDataFrame(
        pa.table({"file_path": pa.array(list(file_paths), pa.string())})
    )


def _percent_decode_expr(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"
