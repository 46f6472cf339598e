"""A content-addressed store of WARC records.

``payloads`` holds deduplicated payloads, addressed by their SHA-256 hash. ``headers`` holds each
record's raw header bytes and payload address. Joining the two reconstructs the original records
byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.llm.corpus import join_skewed_aggregate
from dockhouse.llm.warc import RECORD_END
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import Folder


def store_records(records: DataFrame, path: str) -> None:
    """Write the output of ``read_warc`` to a new folder. Duplicate records are kept, and empty input is allowed.

    Unique payloads are written without a shuffle. Only duplicate payloads are shuffled, with each
    task sending one copy.
    """
    folder = Folder(records.sparkSession, path)
    has_payload = ~F.col("record_type").eqNullSafe("revisit") | (
        F.length("payload") > 0
    )
    with_address = records.withColumn(
        "address", F.when(has_payload, F.sha2("payload", 256))
    )
    with_checksum = with_address.withColumn("checksum", F.xxhash64(_record_bytes()))
    with_checksum.drop("payload").write.parquet(
        (folder / "headers").path, compression="zstd"
    )

    headers = records.sparkSession.read.parquet((folder / "headers").pattern)
    duplicate_addresses = broadcast_if_small(
        headers.groupBy("address").count().filter("count > 1").select("address")
    )
    payloads = with_address.filter(has_payload).select("address", "payload")
    deduplicated_payloads = payloads.join(
        duplicate_addresses, "address", "left_semi"
    ).dropDuplicates(["address"])
    unique_payloads = payloads.join(duplicate_addresses, "address", "left_anti")
    unique_payloads.union(deduplicated_payloads).write.parquet(
        (folder / "payloads").path, compression="zstd"
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored records, returning the ``read_warc`` columns plus three more.

    ``record`` holds the reconstructed bytes, and ``is_restored`` is true if they match the original checksum.
    ``full_payload`` is the record's payload or, for a revisit, that of a record with the same declared digest
    (null if the store has none). The read fails if a payload is missing or its hash does not match its address.
    """
    headers, payloads = (
        spark.read.parquet((Folder(spark, path) / name).pattern)
        for name in ("headers", "payloads")
    )
    with_payload = headers.filter("address IS NOT NULL").withColumn(
        "is_whole", F.lit(True)
    )
    originals = with_payload.groupBy("declared_digest").agg(
        F.min("address").alias("address")
    )
    revisits = join_skewed_aggregate(
        headers.filter("address IS NULL").drop("address"),
        originals,
        "declared_digest",
        "left",
    )
    references = with_payload.unionByName(revisits.withColumn("is_whole", F.lit(False)))

    is_intact = F.col("address").eqNullSafe(F.sha2("payload", 256))
    integrity_error = F.raise_error(
        F.concat(F.lit("damaged or missing payload "), "address")
    )
    joined = references.join(payloads, "address", "left")
    return (
        joined.withColumn(
            "full_payload",
            F.when(is_intact, F.col("payload")).otherwise(integrity_error),
        )
        .withColumn(
            "payload",
            F.when(F.col("is_whole"), F.col("full_payload")).otherwise(F.lit(b"")),
        )
        .withColumn("record", _record_bytes())
        .withColumn("is_restored", F.xxhash64("record") == F.col("checksum"))
        .drop("address", "is_whole", "checksum")
    )


def _record_bytes() -> Column:
    return F.concat("header", "payload", F.lit(RECORD_END))
