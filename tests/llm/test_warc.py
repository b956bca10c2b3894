import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.warc import ByteRange, WarcArchive, coalesce_ranges
from featureloom.llm.warc_records import WarcRecord
from tests.builders import read_table, make_df_from_ddl
from tests.comparison import assert_has_values, index_by_key, values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"


def test_edge_case_pages_round_trip(spark, folder):
    # Synthetic payload and URL that mimic WARC record framing.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    header_injection_url = "http://a.example/é x\r\nWARC-Type: revisit"
    bodies = [
        "é" * 50,
        "x" * 99,
        warc_like_payload,
        generate_prose(random.Random(1), 5000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (page_id, [header_injection_url, None, ""][page_id % 3], html)
        for page_id, html in enumerate(bodies * 3)
    ]
    pages_df = make_df_from_ddl(
        spark,
        PAGES_SCHEMA,
        [*reversed(rows), rows[0], (0, None, None), (None, None, "lost")],
    )
    archive = WarcArchive.write(
        pages_df.withColumns({"payload": F.lit(1), "refers_to": F.lit(2)}), folder.path
    )

    actual = index_by_key(archive.read(max_gap=0, max_read=2000), "page_id")
    assert len(actual) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            bodies.index(html)
            if len(payload) >= 100 and page_id >= len(bodies)
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        digest = hashlib.sha256(payload).hexdigest()
        assert_has_values(
            actual[page_id],
            payload=payload,
            payload_digest=digest,
            refers_to=original_id,
            record_type=record_type,
        )
    assert actual[0]["url"] == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(folder.path).glob("records/*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)
        and warc_bytes.count(bodies[3].encode()) == 1
    )

    # Simulate a partial file left behind by a lost executor.
    Path(folder.path, "records", "abandoned.warc.gz").write_bytes(b"cut off")
    selected_df = archive.read(
        archive.index().filter(F.col("page_id").isin(1, len(bodies)))
    )
    assert values(selected_df, "page_id", "payload") == [
        (1, b"x" * 99),
        (len(bodies), bodies[0].encode()),
    ]


def test_empty_input_writes_empty_archive(spark, folder):
    assert (
        WarcArchive.write(make_df_from_ddl(spark, PAGES_SCHEMA, []), folder.path)
        .read()
        .isEmpty()
    )


def test_coalesces_nearby_byte_ranges():
    locations = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 4),
        ("a", 40, 99),
        ("b", 0, 20),
        *[("b", 0, 20)] * 2,
    ]
    assert coalesce_ranges(locations, max_gap=5, max_read=50) == [
        ByteRange("a", 0, 30, 3),
        ByteRange("a", 36, 40),
        ByteRange("a", 40, 139),
        ByteRange("b", 0, 20, 2),
        ByteRange("b", 0, 20),
    ]


@pytest.mark.parametrize("damaged", [b"hullo", b"hello there"])
def test_decode_rejects_corrupt_record(damaged):
    gzip_member = WarcRecord.of_page(1, None, b"hello", None).encode(
        "2026-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError):
        WarcRecord.decode(
            gzip.compress(gzip.decompress(gzip_member).replace(b"hello", damaged))
        )


def test_full_table_round_trips(spark, small_data):
    actual = index_by_key(queries.archived_pages(spark, small_data), "page_id")
    for page in read_table(small_data, "pages"):
        payload = (page["html"] or "").encode()
        assert_has_values(
            actual.pop(page["page_id"]),
            payload_bytes=len(payload),
            payload_digest=hashlib.sha256(payload).hexdigest(),
        )
    assert not actual
