"""Bulk loading from a stage into a table, with each file loaded exactly once."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from enum import StrEnum
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.functions.fields import is_full_match
from dockhouse.functions.quoting import identifier
from dockhouse.schemas import LOAD_AUDIT_SCHEMAS
from dockhouse.sources.formats import (
    ACCEPTED_FILTER,
    CsvFormat,
    ExportFormat,
    FileFormat,
    JsonFormat,
    get_named_format,
    get_rejected_records,
)
from dockhouse.sources.stages import (
    MAX_NAMED_FILES,
    Stage,
    collect_file_sizes,
    create_paths_df,
)
from dockhouse.storage import Folder
from dockhouse.tables.table import PARTITION_COLUMN, Table, write_rows
from dockhouse.tables.tracked import TrackedTable

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("file_path", "load_id", "record_text")
_RESERVED_COLUMNS = {"line", "fields", "reject_reason", "reject_column", "accepted"}
_LOADS_PER_COMPACTION = 32

# Serialize loads per target: running pipes load on their own threads, and a refresh may run on another.
_TARGET_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


class OnError(StrEnum):
    """How a load handles rejected records."""

    CONTINUE = "continue"
    SKIP_FILE = "skip_file"
    ABORT = "abort"


class LoadError(Exception):
    """Raised when a load with ``OnError.ABORT`` encounters a rejected record."""


class Loader:
    """Appends staged files to ``target``, quarantines bad records and tracks load history.

    Fields map to the target's columns by position. Alternatively, ``select`` maps column names to SQL
    expressions over ``fields`` (CSV) or ``document`` (JSON), leaving other columns null. Columns named
    ``file_path`` and ``load_id`` record a row's lineage, and ``record_text`` the raw line of a replayed
    row. If the target tracks history, each load is recorded as one statement. The ``then`` callback
    runs after every load to refresh derived tables.

    Rejected records go to ``<target>_rejects`` and load attempts to ``<target>_loads``. Files are read
    once for all three tables. A single rename commits the three outputs atomically, and the next load
    finishes publishing an interrupted commit, so no file is lost or loaded twice.
    """

    def __init__(
        self,
        target: Table | TrackedTable,
        stage: Stage,
        file_format: FileFormat | str = CsvFormat(),
        select: Mapping[str, str] | None = None,
        on_error: OnError = OnError.CONTINUE,
        files_per_commit: int = MAX_NAMED_FILES,
        then: Callable[[], object] = lambda: None,
    ):
        self._types = {
            name: dtype
            for name, dtype in target.types.items()
            if name not in _LINEAGE_COLUMNS
        }
        if reserved_columns := _RESERVED_COLUMNS & {
            name.lower() for name in self._types
        }:
            raise ValueError(
                f"a load cannot fill columns named {sorted(reserved_columns)}"
            )
        if unknown_columns := set(select or ()) - set(self._types):
            raise ValueError(
                f"{target.name} has no columns named {sorted(unknown_columns)}"
            )
        if isinstance(file_format, str):
            file_format = get_named_format(target.database, file_format)
        if select and isinstance(file_format, ExportFormat):
            raise ValueError("an export is loaded by position")
        self.spark = target.database.spark
        self.target = target
        self.stage = stage
        self.file_format = file_format
        self.select = select
        self.on_error = OnError(on_error)
        self.files_per_commit = files_per_commit
        self.then = then
        self.rejects = target.companion("rejects", LOAD_AUDIT_SCHEMAS["rejects"])
        self.history = target.companion("loads", LOAD_AUDIT_SCHEMAS["loads"])
        self._loading = _TARGET_LOCKS[self.history.qualified]

    def load(
        self,
        subpath: str = "",
        *,
        pattern: str | None = None,
        force: bool = False,
        loaded_by: str = "copy",
    ) -> int:
        """Load the whole stage, one folder or one file, and return the number of files read.

        ``pattern`` is a regular expression that must match the entire ``file_path``. Files already loaded
        into the target from this stage are skipped without being opened, unless ``force`` is set.
        """
        files_df = self.stage.list(subpath)
        if pattern is not None:
            files_df = files_df.filter(is_full_match("file_path", pattern))
        return self.load_files(files_df, force=force, loaded_by=loaded_by)

    def load_files(
        self, files_df: DataFrame, *, force: bool = False, loaded_by: str = "copy"
    ) -> int:
        """Load the files in the ``file_path`` column, skipping any that are not in the stage.

        Each batch of ``files_per_commit`` files is committed separately, so an interruption loses little
        work. With ``OnError.ABORT``, all files go into a single commit regardless of their number.
        """
        with self._loading:
            self._publish()
            batches = self._pending(files_df, force)
            if self.on_error is OnError.ABORT:
                batches = [
                    {path: size for batch in batches for path, size in batch.items()}
                ]
            file_count = 0
            for file_sizes in filter(None, batches):
                self._load(file_sizes, loaded_by)
                file_count += len(file_sizes)
            self.then()
            return file_count

    def replay(self, file_format: CsvFormat | JsonFormat) -> None:
        """Reparse quarantined records with a more lenient format and move the accepted ones to the target.

        No staged files are opened. Records with invalid UTF-8 stay quarantined because their original bytes
        are not stored. Records from failed files also stay, because a later load retries those files.
        """
        with self._loading, self.target.database.work.temporary("replay") as temp_dir:
            self._publish()
            load_id = self.target.last_batch() + 1
            parsed_dir = temp_dir / "parsed"
            results_dir = temp_dir / "results"
            failed_files_df = (
                self.history.read()
                .filter("status = 'failed'")
                .selectExpr("file_path", "load_id", "true AS failed")
            )
            quarantined_df = (
                self.rejects.read()
                .join(failed_files_df, ["file_path", "load_id"], "left")
                .selectExpr(
                    "file_path",
                    "record_text AS line",
                    f"struct({', '.join(self.rejects.schema.names)}) AS quarantined",
                    "failed IS NULL AND reject_reason <> 'bad_utf8' AS is_eligible",
                )
            )
            records_df = self._parse(
                quarantined_df, file_format, "quarantined", "is_eligible"
            ).withColumns(
                {
                    "record_text": F.col("line"),
                    "accepted": F.expr(f"is_eligible AND {ACCEPTED_FILTER}"),
                }
            )
            written_df = self._write(records_df, load_id, parsed_dir, "quarantined")
            if (parsed_dir / "accepted=true").exists():
                recovered_df = written_df.filter("accepted").select(
                    "file_path", "accepted"
                )
                self._attempts(
                    recovered_df, load_id, "replay", "replayed"
                ).write.parquet(results_dir.path)
                remaining_df = written_df.filter("NOT accepted").select("quarantined.*")
                write_rows(
                    remaining_df,
                    results_dir / f"_remaining/batch-{self.rejects.last_batch()}",
                )
                self._commit(results_dir, parsed_dir / "accepted=true", load_id)
            self.then()

    def loaded_files(self) -> DataFrame:
        """Return the history rows for files successfully loaded from this stage."""
        matches_stage = F.col("stage").isNull() | (
            F.col("stage") == self.stage.folder.path
        )
        return self.history.read().filter("status = 'loaded'").filter(matches_stage)

    def validate(self, subpath: str = "") -> DataFrame:
        """Return the records a load would reject, with their reasons, without loading anything."""
        return get_rejected_records(
            self._records(collect_file_sizes(self.stage.list(subpath)))
        )

    def _pending(self, files_df: DataFrame, force: bool) -> Iterator[dict[str, int]]:
        """Yield the paths and sizes of the files to load, in batches of at most ``files_per_commit``.

        The files are listed once. Each batch then queries the history for only its own range of paths.
        """
        has_sizes = "stored_bytes" in files_df.columns
        size_col = (F.max("stored_bytes") if has_sizes else F.lit(0)).alias(
            "stored_bytes"
        )
        file_sizes = collect_file_sizes(
            files_df.filter("file_path <> ''").groupBy("file_path").agg(size_col)
        )
        loaded_df = (
            self.loaded_files() if self.history.last_batch() and not force else None
        )
        for batch in map(
            dict, batched(sorted(file_sizes.items()), self.files_per_commit)
        ):
            if loaded_df is not None:
                in_range_df = loaded_df.filter(
                    F.col("file_path").between(min(batch), max(batch))
                ).select("file_path")
                for row in in_range_df.join(
                    F.broadcast(create_paths_df(self.spark, batch)), "file_path"
                ).collect():
                    batch.pop(row.file_path, None)
            yield batch if has_sizes or not batch else self.stage.sizes(batch)

    def _records(self, file_sizes: dict[str, int]) -> DataFrame:
        if isinstance(self.file_format, ExportFormat):
            return self.file_format.read(self.stage, file_sizes, self._types)
        return self._parse(self.stage.read_named(file_sizes), self.file_format)

    def _parse(
        self,
        lines_df: DataFrame,
        file_format: CsvFormat | JsonFormat,
        *extra_columns: str,
    ) -> DataFrame:
        if self.select is None:
            return file_format.parse(lines_df, self._types)
        value_exprs = [
            f"CAST({self.select.get(name, 'NULL')} AS {data_type}) AS {identifier(name)}"
            for name, data_type in self._types.items()
        ]
        parsed_df = file_format.examine(lines_df)
        return parsed_df.selectExpr(
            "file_path",
            "line",
            "reject_reason",
            "reject_column",
            *extra_columns,
            *value_exprs,
        )

    def _load(self, file_sizes: dict[str, int], loaded_by: str) -> None:
        load_id = self.target.last_batch() + 1
        records_df = self._records(file_sizes).selectExpr(
            "*",
            f"IF({ACCEPTED_FILTER}, NULL, make_valid_utf8(line)) AS record_text",
            f"{ACCEPTED_FILTER} AS accepted",
        )
        with self.target.database.work.temporary("load") as temp_dir:
            parsed_dir = temp_dir / "parsed"
            results_dir = temp_dir / "results"
            written_df = self._write(
                records_df, load_id, parsed_dir, "reject_reason", "reject_column"
            )
            paths_df = create_paths_df(self.spark, file_sizes).coalesce(1)
            outcomes_df = written_df.select("file_path", "accepted").unionByName(
                paths_df, allowMissingColumns=True
            )
            self._attempts(outcomes_df, load_id, loaded_by, "loaded").write.parquet(
                results_dir.path
            )
            accepted_dir = self._rows_to_keep(written_df, parsed_dir)
            rejects_partition = (
                f"accepted=false/{PARTITION_COLUMN}=0"
                if self.target.split_by
                else "accepted=false"
            )
            (parsed_dir / rejects_partition).create().move_to(results_dir / "_rejects")
            self._commit(results_dir, accepted_dir, load_id)
        log.info(
            "load %d of %s read %d files", load_id, self.target.name, len(file_sizes)
        )

    def _write(
        self,
        records_df: DataFrame,
        load_id: int,
        output_dir: Folder,
        *extra_columns: str,
    ) -> DataFrame:
        """Write the records in one pass, partitioning accepted rows like the target, and read them back."""
        output_df = records_df.selectExpr(
            *map(identifier, self._types),
            "file_path",
            f"{load_id}L AS load_id",
            "record_text",
            *extra_columns,
            "accepted",
        )
        if isinstance(self.target, TrackedTable):
            output_df = output_df.withColumns(self.target.row_ids(load_id))
        partition_columns = (
            {PARTITION_COLUMN: F.expr(f"IF(accepted, {self.target.split_by}, 0)")}
            if self.target.split_by
            else {}
        )
        output_df.withColumns(partition_columns).write.partitionBy(
            "accepted", *partition_columns
        ).parquet(output_dir.path)
        return self.spark.read.schema(output_df.schema).parquet(output_dir.pattern)

    def _rows_to_keep(self, written_df: DataFrame, parsed_dir: Folder) -> Folder:
        """Apply the ``on_error`` policy and return the folder of accepted rows to load into the target."""
        if (
            self.on_error is OnError.CONTINUE
            or not (parsed_dir / "accepted=false").exists()
        ):
            return parsed_dir / "accepted=true"
        rejected_df = written_df.filter("NOT accepted")
        if self.on_error is OnError.ABORT:
            first_reject = rejected_df.select(
                "file_path", "reject_reason", "record_text"
            ).first()
            raise LoadError(
                f"{first_reject.reject_reason} in {first_reject.file_path}: {first_reject.record_text!r}"
            )
        # Safe to broadcast: there are at most ``files_per_commit`` paths.
        failed_files_df = F.broadcast(rejected_df.select("file_path").distinct())
        valid_df = written_df.filter("accepted").join(
            failed_files_df, "file_path", "left_anti"
        )
        return write_rows(
            valid_df, parsed_dir.parent / "faultless", self.target.split_by
        )

    def _attempts(
        self, outcomes_df: DataFrame, load_id: int, loaded_by: str, status: str
    ) -> DataFrame:
        counts_df = outcomes_df.groupBy("file_path").agg(
            F.count("accepted").alias("records"),
            F.expr("count_if(NOT accepted) AS rejected"),
        )
        failed_expr = "rejected > 0" if self.on_error is OnError.SKIP_FILE else "false"
        return counts_df.select(
            "file_path",
            F.lit(load_id).cast("bigint").alias("load_id"),
            F.lit(loaded_by).alias("loaded_by"),
            F.expr(f"IF({failed_expr}, 'failed', '{status}') AS status"),
            F.expr("records AS record_count"),
            F.expr("rejected AS rejected_count"),
            F.expr(f"IF({failed_expr}, 0, records - rejected) AS row_count"),
            F.lit(self.stage.folder.path).alias("stage"),
        )

    def _commit(self, results_dir: Folder, accepted_dir: Folder, load_id: int) -> None:
        accepted_dir.create().move_to(results_dir / "_target/rows")
        (results_dir / f"_load-{load_id}").create()
        results_dir.move_to(self._committed())
        self._publish()

    def _committed(self) -> Folder:
        return self.history.location() / "_committed"

    def _publish(self) -> None:
        """Move a committed load into the target, rejects and history tables. Safe to retry if interrupted."""
        commit_dir = self._committed()
        if not commit_dir.exists():
            return
        accepted_dir, (load_id,) = commit_dir / "_target/rows", commit_dir.numbers(
            "_load"
        )
        if isinstance(self.target, TrackedTable):
            self.target.commit_load(accepted_dir, load_id)
        elif accepted_dir.exists():
            self.target.adopt(accepted_dir)
        if (commit_dir / "_rejects").exists():
            self.rejects.adopt(commit_dir / "_rejects")
        if (commit_dir / "_remaining").exists():
            self.rejects.relocate(commit_dir / "_remaining")
        self.history.adopt(commit_dir)
        # Every load reads the history, so compact its small files here. Other tables need an explicit ``compact``.
        if self.history.last_batch() % _LOADS_PER_COMPACTION == 0:
            self.history.compact()
