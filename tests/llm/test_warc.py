"""Normalising WARC archives preserves records byte for byte and allows random access to each one."""

import base64
import gzip
import hashlib
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthlake.errors import DataError, SetupError
from hearthlake.llm import queries, warc
from hearthlake.llm.warc_format import new_file
from tests.llm.corpus import generate_text, write_table
from tests.support.spark import assert_same_rows

# Synthetic records in the style of a third-party crawler. One content block itself looks like a WARC record.
BLOCKS = [
    b"software: test",
    b"",
    b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n",
    bytes(range(256)) * 10_000,
]
RECORDS = [
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\nNote: a\r\n folded line\r\n"
    b"content-length: %d\r\n\r\n%b\r\n\r\n" % (i, len(block), block)
    for i, block in enumerate(BLOCKS)
]
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, "http://d.example/ü x\r\nWARC-Type: request", None),
    (-3, "", ""),
    (5, "http://e.example/", "é😀\x00\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://f.example/" + "x" * 2_000_000, generate_text(1, 400_000)),
]


def reference_records(pages):
    max_id_by_html = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0] or 0)
    ):
        max_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref, True


def make_pages_table(pages):
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "payload": pa.int64(),
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    )


def test_sample_matches_reference(spark, portal_tables):
    pages = list(
        zip(*pq.read_table(f"{portal_tables}/pages.parquet").to_pydict().values())
    )
    assert_same_rows(
        queries.archived_pages(spark, portal_tables).drop("url"),
        reference_records(pages),
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_cases_match_reference(spark, tmp_path, as_if_large, pages):
    result_df = queries.archived_pages(
        spark,
        write_table(tmp_path, "pages", make_pages_table(pages)),
        str(tmp_path / "ö 100%"),
    )
    assert_same_rows(result_df.drop("url"), reference_records(pages))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "larger"), (4, "d", "larger")]
    pages_df = spark.createDataFrame(make_pages_table(rows))
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert [
        archive_bytes.count(part)
        for part in (b"tiny", b"larger", b"WARC-Type: revisit")
    ] == [2, 1, 1]
    with pytest.raises(SetupError, match="not empty"):
        warc.write_archives(pages_df, str(tmp_path))


def test_each_gzip_member_is_one_record_at_its_indexed_offset(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    warc_bytes = b"".join(RECORDS)
    source.mkdir()
    (source / "one stream.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "cut anywhere.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:150]) + gzip.compress(warc_bytes[150:])
    )
    report_df = warc.normalise_archives(spark, str(source), str(target))
    assert_same_rows(report_df, [(file.name, 4, None) for file in source.iterdir()])
    for file in source.iterdir():
        data, entries = (target / file.name).read_bytes(), (
            target / f"{file.name}.idx"
        ).read_text().splitlines()
        members = [
            data[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, entries)
        ]
        assert (
            b"".join(members) == data and list(map(gzip.decompress, members)) == RECORDS
        )

    index_df = warc.read_index(spark, str(target)).filter("record_id = '<urn:test:2>'")
    assert_same_rows(
        warc.read_records(spark, str(target), index_df).select("payload"),
        [(BLOCKS[2],)] * 2,
    )


def test_reads_responses_with_bare_line_feeds_and_hex_digests(spark, tmp_path):
    # Synthetic responses; the last digest is intentionally wrong.
    body = b"\n<p>one</p>\r\n\r\n<p>two</p>\n\n"
    sha1 = hashlib.sha1(body).digest()
    headers = [
        b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n",
        b"HTTP/1.0 200 OK\nServer: a\n\n",
        b"HTTP/1.0 200 OK\n\r\n",
    ]
    digests = {
        b"sha1:" + base64.b32encode(sha1): True,
        b"sha1:" + sha1.hex().encode(): True,
        b"sha256:" + hashlib.sha256(body).hexdigest().encode(): None,
        b"sha1:" + b"0" * 40: False,
    }
    template = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: %b\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
    )
    records = [
        template % (digest, len(header + body), header + body)
        for header in headers
        for digest in digests
    ]
    (source := tmp_path / "source").mkdir()
    (source / "other.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    warc.normalise_archives(spark, str(source), str(tmp_path / "target"))
    result_df = warc.read_records(spark, str(tmp_path / "target")).select(
        "payload", "is_intact"
    )
    assert_same_rows(
        result_df, [(body, is_intact) for is_intact in digests.values()] * len(headers)
    )


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # These files are intentionally corrupted.
    (source := tmp_path / "source").mkdir()
    (source / "cut.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS))[:-500])
    (source / "junk.warc.gz").write_bytes(gzip.compress(RECORDS[0] + b"junk"))
    (source / "plain.warc.gz").write_bytes(RECORDS[0])
    with pytest.raises(DataError, match="3 archives are damaged"):
        warc.normalise_archives(spark, str(source), str(tmp_path / "strict"))
    report_df = warc.normalise_archives(
        spark, str(source), str(tmp_path / "lenient"), strict=False
    )
    expected = [("cut.warc.gz", 3), ("junk.warc.gz", 1), ("plain.warc.gz", 0)]
    assert_same_rows(report_df.filter("damage IS NOT NULL").drop("damage"), expected)
    assert warc.read_records(spark, str(tmp_path / "lenient")).count() == 4


def test_interrupted_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(KeyboardInterrupt), new_file(
        f"file:{tmp_path}/a.warc.gz"
    ) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert not (tmp_path / "a.warc.gz").exists()
    for _ in range(2):
        with new_file(f"file:{tmp_path}/a.warc.gz") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
