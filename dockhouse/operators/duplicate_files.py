"""Detect files with identical content under different names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.operators.joins import broadcast_if_small
from dockhouse.operators.ordered import with_running_aggregate
from dockhouse.storage import materialize

_LINE_NUMBERS_PER_SPAN = 1 << 17


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return ``file_path``, ``original_path`` and ``line_count`` for each duplicate of an earlier file.

    ``lines`` has ``file_path``, ``line_no``, ``line`` and ``staged_at``. Duplicates have the same lines
    in the same order, regardless of line numbers. The original is the earliest staged file, with ties
    broken by path.

    Fingerprints are sums of line hashes, so no file has to be collected in one task. A cheap
    order-independent checksum finds candidates, and only their lines are numbered to compute an
    order-sensitive SHA-256 fingerprint.
    """
    candidate_lines = lines.join(
        broadcast_if_small(_find_duplicate_candidates(lines)), "file_path", "left_semi"
    )
    numbered_lines = with_running_aggregate(
        candidate_lines.selectExpr(
            "* EXCEPT (line)", "sha2(line, 256) AS digest", "1L AS position"
        ),
        F.sum,
        "position",
        keys=["file_path"],
        order=["line_no"],
        span=F.expr(f"line_no DIV {_LINE_NUMBERS_PER_SPAN}"),
    )
    digest_sums = [
        f"sum(CAST(conv(substr(digest, {pos}, 16), 16, 10) AS DECIMAL(28, 0)))"
        for pos in (1, 17, 33, 49)
    ]
    fingerprints = materialize(
        numbered_lines.withColumn("digest", F.expr("sha2(position || digest, 256)"))
        .groupBy("file_path")
        .agg(
            F.expr(f"array({', '.join(digest_sums)}) AS fingerprint"),
            F.count("*").alias("line_count"),
            F.min("staged_at").alias("staged_at"),
        )
    )
    join_keys = ["fingerprint", "line_count"]
    original_path = F.min(F.struct("staged_at", "file_path")).file_path.alias(
        "original_path"
    )
    matches = fingerprints.join(
        broadcast_if_small(fingerprints.groupBy(*join_keys).agg(original_path)),
        join_keys,
    )
    return matches.filter("file_path <> original_path").select(
        "file_path", "original_path", "line_count"
    )


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return the paths of files whose order-independent checksum matches another file's."""
    checksums = lines.groupBy("file_path").agg(
        F.expr("(count(*), bit_xor(xxhash64(line))) AS checksum")
    )
    duplicate_checksums = checksums.groupBy("checksum").count().filter("count > 1")
    return checksums.join(duplicate_checksums, "checksum", "left_semi").select(
        "file_path"
    )
