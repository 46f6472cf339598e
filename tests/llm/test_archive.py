import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockhouse.llm import warc
from dockhouse.llm.archive import restore_records, store_records
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df
from tests.llm.made_up import random_text, add_clashing_columns


def restore_archive(spark, tmp_path):
    store_records(
        warc.read_warc(spark, str(tmp_path / "warc")), str(tmp_path / "store")
    )
    return restore_records(spark, str(tmp_path / "store"))


def round_trip_archive(spark, tmp_path, pages: list):
    pages_df = add_clashing_columns(
        create_df(spark, "page_id long, url string, html string", pages).repartition(2)
    )
    warc.write_warc(warc.build_page_records(pages_df), str(tmp_path / "warc"))
    return restore_archive(spark, tmp_path)


def make_external_warc_record(
    record_type: str, block: bytes, digest_input: bytes
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    headers = f"warc-type:\r\n\t{record_type}\r\nWARC-Payload-Digest:  sha1:{digest}\r\nContent-Length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + warc.RECORD_END


def write_gzip_members(tmp_path, records: list[bytes]) -> None:
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc/foreign.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    long = random_text(0, 300_000)
    warc_like = "﻿\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nWARC/WARC/1.\x00\r\n\r"
    pages = [
        (1, "http://a", large),
        (3, None, large),
        (3, None, large),
        (None, "", large),
        (4, "a\r\n\r\nb", small),
        (5, "http://é", small),
        (6, "http://c", None),
        (7, "http://c", ""),
        (-8, "http://d", warc_like),
        (9, "e", long),
    ]
    records_df = round_trip_archive(spark, tmp_path, pages)
    actual_df = records_df.select(
        warc.page_id("record_id"),
        "full_payload",
        "record_type",
        warc.page_id("refers_to"),
    )
    revisits = {1: ("revisit", 3), None: ("revisit", 3)}
    assert_same_rows(
        actual_df,
        [
            (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
            for page_id, _, html in pages
        ],
    )

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted((tmp_path / "warc").glob("*.warc.gz"))
    )
    assert (
        b"".join(
            record
            for (record,) in rows(
                records_df.orderBy("file", "position").select("record")
            )
        )
        == warc_bytes
    )
    assert spark.read.parquet(str(tmp_path / "store/payloads")).count() == 5


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    htmls = [None, "a" * (17 << 20), *(random_text(seed, 200) for seed in range(6))]
    records_df = round_trip_archive(
        spark,
        tmp_path,
        [(page_id, "http://a", html) for page_id, html in enumerate(htmls)],
    )
    members = []
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    digests = [(hashlib.sha1(member).hexdigest(),) for member in members if member]
    assert len(digests) == len(htmls)
    assert_same_rows(records_df.selectExpr("sha1(record)"), digests)


def test_restores_records_from_external_writers(spark, tmp_path):
    payload = bytes(range(256))
    originals = [
        make_external_warc_record("resource", payload, payload),
        make_external_warc_record("revisit", b"", payload),
    ]
    originals.append(make_external_warc_record("revisit", b"", b"archived elsewhere"))
    write_gzip_members(tmp_path, originals)
    records_df = restore_archive(spark, tmp_path).select("record", "full_payload")
    assert_same_rows(
        records_df, list(zip(originals, [payload, payload, None], strict=True))
    )


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (make_external_warc_record("resource", b"changed", b"original"), "contradicts"),
        (
            make_external_warc_record("resource", b"payload", b"payload")[:-6],
            "ends inside",
        ),
    ],
)
def test_rejects_corrupt_warc_files(spark, tmp_path, record, complaint):
    write_gzip_members(tmp_path, [record])
    with pytest.raises(Exception, match=complaint):
        warc.read_warc(spark, str(tmp_path / "warc")).collect()


def test_detects_corrupt_payload_store(spark, tmp_path):
    round_trip_archive(spark, tmp_path, [(1, "http://a", "original")])
    for name in ("headers", "payloads"):
        table = pq.read_table(tmp_path / "store" / name)
        (tmp_path / "damaged" / name).mkdir(parents=True)
        output_table = (
            table.set_column(1, "payload", pa.array([b"changed"]))
            if name == "payloads"
            else table
        )
        pq.write_table(output_table, tmp_path / "damaged" / name / "part.parquet")
    with pytest.raises(Exception, match="damaged or missing"):
        restore_records(spark, str(tmp_path / "damaged")).collect()


def test_empty_input(spark, tmp_path):
    assert round_trip_archive(spark, tmp_path, []).count() == 0
