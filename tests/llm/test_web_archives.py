"""Test that WARC archives preserve all payloads and deduplicate large ones. Pages are synthetic."""

import gzip
import hashlib
import re

import pyarrow as pa
import pytest

from feedwarden.llm import queries
from feedwarden.llm.frames import materialize_with_cleanup
from feedwarden.llm.warc_records import CorruptArchiveError, read_records
from feedwarden.llm.web_archives import (
    deduplicate_archives,
    find_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from feedwarden.sources.folder import Folder
from tests.llm.corpora import add_conflicting_columns

AT_LIMIT, UNDER_LIMIT = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 100_000

# (page_id, url, html, page_id of the expected revisit target or None)
PAGES = [
    (1, "http://a.example/1", AT_LIMIT, 30),
    (30, "http://a.example/ü b\r\nWARC-Type: revisit", AT_LIMIT, None),
    (4, None, AT_LIMIT, 30),
    (None, "http://a.example/", AT_LIMIT, 30),
    (5, "", UNDER_LIMIT, None),
    (6, "http://a.example/1", UNDER_LIMIT, None),
    (0, "http://a.example/0", None, None),
    (8, "http://a.example/8", "", None),
    (-9, "http://a.example/9", WARC_LIKE_PAYLOAD, -9),
    (-9, "http://a.example/9", WARC_LIKE_PAYLOAD, None),
]


def create_pages_df(spark, rows=PAGES):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(
        spark.createDataFrame(table).coalesce(2), "text", "archive", "record_type"
    )


def test_records_round_trip(spark, tables):
    actual = queries.archived_pages(
        spark, tables(pages=create_pages_df(spark))
    ).collect()
    payloads = [(html or "").encode() for _, _, html, _ in PAGES]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if target_id else "response",
            target_id,
        )
        for (page_id, _, _, target_id), payload in zip(PAGES, payloads)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_repeated_deduplication_preserves_payloads(spark, tmp_path):
    write_archives(create_pages_df(spark), f"{tmp_path}/crawl", archive_bytes=1200)
    first_pass = deduplicate_archives(
        find_archives(spark, f"{tmp_path}/crawl"), f"{tmp_path}/once"
    )
    second_pass = deduplicate_archives(first_pass, f"{tmp_path}/twice")
    records = resolve_revisits(
        materialize_with_cleanup(read_archives(second_pass, payloads=True))
    ).collect()
    actual = [(row.page_id, bytes(row.payload).decode()) for row in records]
    assert sorted(actual, key=str) == sorted(
        ((page[0], page[2] or "") for page in PAGES), key=str
    )
    assert len({row.record_id for row in records}) == len(PAGES)

    archives = [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("twice/*")]
    content = b"".join(archives)
    assert len(archives) > 2 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for archive in archives
    )
    assert (
        content.count(AT_LIMIT.encode()) == 1
        and content.count(UNDER_LIMIT.encode()) == 2
    )
    referenced_ids = re.findall(rb"\r\nWARC-Refers-To: (\S+)", content)
    response_ids = {
        row.record_id.encode() for row in records if row.record_type == "response"
    }
    assert len(referenced_ids) == 4 and set(referenced_ids) <= response_ids
    with pytest.raises(ValueError, match="in place"):
        deduplicate_archives(second_pass, f"{tmp_path}/twice")


def test_empty_input_returns_no_records(spark, tables):
    assert (
        queries.archived_pages(
            spark, tables(pages=create_pages_df(spark, []))
        ).collect()
        == []
    )


def test_reads_third_party_records_and_raises_on_truncation(tmp_path):
    headers = b"warc-type: resource\r\nNote: two\r\n lines\r\ncontent-length: 4"
    raw_record = b"WARC/1.0\r\n" + headers + b"\r\n\r\nbody"
    (tmp_path / "whole.warc").write_bytes(raw_record + b"\r\n\r\n")
    (tmp_path / "cut.warc").write_bytes(raw_record[:-1])
    folder = Folder(tmp_path.as_uri())
    (record,) = read_records(folder, "whole.warc")
    assert (record.get("WARC-Type"), record.get("note")) == ("resource", "two lines")
    assert record.payload == b"body"
    with pytest.raises(CorruptArchiveError):
        list(read_records(folder, "cut.warc"))
