"""Write a DataFrame of lines to files with caller-specified names.

Spark's writers generate their own file names, so tasks write these files through Arrow. Lines are
range-partitioned regardless of file boundaries, and each task compresses its own part files. A second
step concatenates the parts of each file byte for byte, since concatenated gzip members are valid gzip.
"""

import codecs
import gzip
import hashlib
import itertools
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Holds an empty marker file for each stored file that starts with a byte-order mark (BOM).
BOM_MARKER_DIR = "_uploads/marked"

_GZIP_LEVEL = 4
_COPY_BUFFER_BYTES = 8 << 20

# Characters that would make Spark ignore a file, misparse its path or try to decompress an uncompressed file.
_UNSAFE_NAME_PATTERN = re.compile(
    r"""[%:]
    | (?<![^/])[_./] | /$
    | \.(?!gz$)(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$|_COPYING_$)""",
    re.VERBOSE,
)

_PART_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "piece_no": pa.int32(),
        "piece_name": pa.string(),
        "staged_at": pa.timestamp("us"),
    }
)


def encode_file_name(file_path: str) -> str:
    """Return a file's storage name: its path with unsafe characters percent-encoded."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", file_path)


def bom_marker_name(file_path: str) -> str:
    return hashlib.sha256(file_path.encode()).hexdigest()


def write_files(lines_df: DataFrame, sort_columns: list[str], root: str) -> DataFrame:
    """Write each ``file_path`` in ``lines_df`` under ``root``, gzipped if it ends in ``.gz``.

    Files are written atomically and existing files are skipped, so tasks are safe to retry. Writing is
    lazy: it happens when the returned DataFrame of ``file_path`` and ``staged_at`` is evaluated.
    """
    content = F.concat(F.col("line").cast("binary"), F.lit(b"\n")).alias("content")
    parts_df = (
        lines_df.repartitionByRange("file_path", *sort_columns)
        .sortWithinPartitions("file_path", *sort_columns)
        .select(
            "file_path", F.spark_partition_id().alias("piece_no"), content, "staged_at"
        )
        .mapInArrow(
            lambda batches: _write_parts(batches, root),
            "file_path string, piece_no int, piece_name string, staged_at timestamp_ntz",
        )
    )
    # These rows are tiny but trigger heavy I/O. A fixed partition count stops AQE from coalescing them into one task.
    repartitioned_df = parts_df.repartition(
        lines_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    # A file has at most one part per task.
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("piece_no", "piece_name"))
    ).piece_name
    files_df = repartitioned_df.groupBy("file_path").agg(
        sorted_parts.alias("pieces"), F.min("staged_at").alias("staged_at")
    )
    return files_df.mapInArrow(
        lambda batches: _merge_parts(batches, root),
        "file_path string, staged_at timestamp_ntz",
    )


def _get_file_system(root: str) -> fs.FileSystem:
    uri = re.sub(r"^s3[an]:", "s3:", quote(root, safe="/:@"))
    file_system, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, file_system)


def _new_part_path(file_system: fs.FileSystem) -> str:
    file_system.create_dir("_pieces")
    return f"_pieces/{uuid.uuid4().hex}"


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted record batches at file boundaries."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        bounds = itertools.pairwise([0, *path_runs.run_ends.to_pylist()])
        for path, (start, end) in zip(
            path_runs.values.to_pylist(), bounds, strict=True
        ):
            yield path, batch.slice(start, end - start)


def _write_parts(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system = _get_file_system(root)
    for path, file_batches in itertools.groupby(
        _split_batches_by_file(batches), key=itemgetter(0)
    ):
        part_path = _new_part_path(file_system)
        staging_times = []
        with ExitStack() as stack:
            sink = stack.enter_context(file_system.open_output_stream(part_path))
            if path.endswith(".gz"):
                sink = stack.enter_context(
                    gzip.GzipFile("", "wb", _GZIP_LEVEL, sink, mtime=0)
                )
            for _, batch in file_batches:
                sink.write(b"".join(batch["content"].to_numpy(zero_copy_only=False)))
                staging_times.append(pc.min(batch["staged_at"]))
                part_no = batch["piece_no"][0]
        yield pa.record_batch(
            [[path], [part_no], [part_path], [pc.min(pa.array(staging_times))]],
            schema=_PART_SCHEMA,
        )


def _merge_parts(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system = _get_file_system(root)
    for batch in batches:
        for file in batch.select(["file_path", "pieces"]).to_pylist():
            target_path = encode_file_name(file["file_path"])
            if file_system.get_file_info(target_path).is_file:
                continue
            if "/" in target_path:
                file_system.create_dir(target_path.rpartition("/")[0])
            merged_path = _concatenate_parts(file_system, file["pieces"])
            _write_bom_marker(file_system, merged_path, file["file_path"])
            file_system.move(merged_path, target_path)
            if len(file["pieces"]) > 1:
                # Safe to delete: the first step of this upload wrote these parts under unique generated names.
                for part_path in file["pieces"]:
                    file_system.delete_file(part_path)
        yield batch.select(["file_path", "staged_at"])


def _write_bom_marker(
    file_system: fs.FileSystem, merged_path: str, file_path: str
) -> None:
    """Write a marker if the file starts with a BOM, so the stage can restore it after Spark's text reader strips it."""
    with file_system.open_input_stream(
        merged_path, "gzip" if file_path.endswith(".gz") else None
    ) as stream:
        has_bom = stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
    if has_bom:
        file_system.create_dir(BOM_MARKER_DIR)
        file_system.open_output_stream(
            f"{BOM_MARKER_DIR}/{bom_marker_name(file_path)}"
        ).close()


def _concatenate_parts(file_system: fs.FileSystem, part_paths: list[str]) -> str:
    if len(part_paths) == 1:
        return part_paths[0]
    merged_path = _new_part_path(file_system)
    with file_system.open_output_stream(merged_path) as sink:
        for part_path in part_paths:
            with file_system.open_input_stream(part_path) as source:
                shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)
    return merged_path
