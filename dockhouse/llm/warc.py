"""Write web pages as WARC 1.1 records and read WARC files.

A record is stored as two binary columns: ``header``, all bytes before the payload (the WARC header and any
HTTP header), and ``payload``. In a file, the two are followed by ``RECORD_END``.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.llm.arrays import iter_text_bytes
from dockhouse.llm.corpus import use_small_batches
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import Folder

RECORD_END = b"\r\n\r\n"

_RECORD_START = "WARC/1."
_MEMBER_END = b"\0"
_PAGE_URN = "urn:dockhouse:page:"
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["record_type", "record_id", "refers_to", "declared_digest"], pa.string()
        ),
        **dict.fromkeys(["header", "payload"], pa.binary()),
        "file": pa.string(),
        "position": pa.int64(),
    }
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, with capture time ``date``.

    The payload is the UTF-8 encoded HTML, of any length, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response record, and the
    others become revisit records that refer to it and have no payload. Null IDs sort lowest, and duplicate
    rows produce duplicate records. A missing URL becomes 'about:blank'; spaces and control characters in a
    URL become '%20'. Other columns are ignored regardless of name. Empty input produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    large_pages = hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
    digest_counts = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    pages_with_original = hashed_pages.join(
        broadcast_if_small(digest_counts.filter("n > 1")), "digest", "left"
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> page_id")

    def build_record_id(id_column: str) -> Column:
        return F.format_string(
            f"<{_PAGE_URN}%s:%.16s>", F.col(id_column).cast("string"), "digest"
        )

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace(F.nullif("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    header = F.concat(_build_header("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    return pages_with_original.select(
        header.alias("header"), stored_payload.alias("payload")
    )


def page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a ``build_page_records`` record ID; return null for any other ID."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def write_warc(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per partition into a new folder.

    Each record is a separate gzip member, so that indexers and replay tools can seek to it. Spark's
    text writer commits the files, so a failed task leaves no partial file behind.
    """

    @F.arrow_udf("binary")
    def compress_records(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_without_last_byte, iter_text_bytes(contents)), pa.binary()
        )

    use_small_batches(records)
    gzip_members = records.select(
        compress_records(F.concat("header", "payload", F.lit(RECORD_END))).cast(
            "string"
        )
    )
    gzip_members.write.text(path, compression="none", lineSep=_MEMBER_END.decode())
    folder = Folder(records.sparkSession, path)
    for name in folder.find("*.txt"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` files in a folder, compressed either per file or per record.

    Returns ``header``, ``payload``, ``record_type``, ``record_id``, ``refers_to``, ``declared_digest``
    (algorithm:hex), ``file`` and ``position``, the record's index in that file. Files are streamed, never
    loaded into memory in full. An incomplete record or a payload digest mismatch fails the read.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file.as_py(), chunk.as_py())
            for batch in batches
            for file, chunk in zip(*batch.columns)
        )
        for file, file_rows in groupby(rows, key=lambda row: row[0]):
            records = enumerate(_parse(chunk for _, chunk in file_rows))
            for batch_rows in batched(
                ((*record, file, position) for position, record in records),
                _RECORDS_PER_BATCH,
            ):
                yield pa.record_batch(list(zip(*batch_rows)), schema=_RECORD_SCHEMA)

    chunks = spark.read.text(
        Folder(spark, path).pattern, lineSep=_RECORD_START, pathGlobFilter="*.warc.gz"
    )
    schema = (
        "record_type string, record_id string, refers_to string, declared_digest string"
    )
    schema += ", header binary, payload binary, file string, position long"
    return chunks.select(
        "_metadata.file_path", F.col("value").cast("binary")
    ).mapInArrow(parse_batches, schema)


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header from ``first_line`` and the non-null fields, terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the last byte, which the text writer adds back as its line separator.

    That byte is the most significant byte of the uncompressed size. If it is nonzero (records of 16 MiB
    or more), an empty gzip member is appended first.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    if not member.endswith(_MEMBER_END):
        member += gzip.compress(b"", mtime=0)
    return member.removesuffix(_MEMBER_END)


def _parse(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Parse a file split on ``_RECORD_START``, using Content-Length to reassemble records that contain it."""
    buffer, fields, block_end = bytearray(), None, 0
    for index, chunk in enumerate(chunks):
        buffer += _RECORD_START.encode() + chunk if index else chunk
        if fields is None and (
            block_start := buffer.find(RECORD_END) + len(RECORD_END)
        ) >= len(RECORD_END):
            lines = re.sub(
                r"\r\n[ \t]+", " ", buffer[:block_start].decode(errors="replace")
            ).split("\r\n")
            fields = {
                name.lower(): value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            block_end = block_start + int(fields["content-length"])
        if fields is not None and len(buffer) >= block_end + len(RECORD_END):
            if buffer[block_end:] != RECORD_END:
                raise ValueError(
                    f"WARC record {fields.get('warc-record-id')} has a wrong length"
                )
            yield _parse_record(fields, bytes(buffer[:block_end]), block_start)
            buffer, fields = bytearray(), None
    if buffer:
        raise ValueError("a WARC file ends inside a record")


def _parse_record(fields: dict[str, str], content: bytes, block_start: int) -> tuple:
    payload_start = block_start
    if fields.get("content-type", "").startswith("application/http"):
        http_end = content.find(RECORD_END, block_start)
        payload_start = http_end + len(RECORD_END) if http_end >= 0 else len(content)
    payload = content[payload_start:]
    record_type = fields.get("warc-type")
    declared_digest = None
    algorithm, _, digest = (
        fields.get("warc-payload-digest", "")
        .lower()
        .replace("sha-", "sha")
        .partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual_digest = hashlib.new(algorithm, payload).hexdigest()
        if not re.fullmatch(f"[0-9a-f]{{{len(actual_digest)}}}", digest):
            digest = base64.b32decode(
                digest + "=" * (-len(digest) % 8), casefold=True
            ).hex()
        if (
            digest != actual_digest
            and record_type != "revisit"
            and "warc-truncated" not in fields
        ):
            raise ValueError(
                f"WARC record {fields.get('warc-record-id')} contradicts its payload digest"
            )
        declared_digest = f"{algorithm}:{digest}"
    return (
        record_type,
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        declared_digest,
        content[:payload_start],
        payload,
    )
