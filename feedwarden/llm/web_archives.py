"""Writing, deduplicating and reading web archives.

Deduplication shuffles only headers. They are grouped by payload digest to select the originals.
The duplicates are then partitioned by archive, and each archive is streamed to a new file.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from feedwarden.llm.batches import CHUNK_BYTES, arrow_schema, rechunk_batches
from feedwarden.llm.drafts import commit_temp_files, make_temp_name
from feedwarden.llm.frames import materialize_with_cleanup, text_or_empty
from feedwarden.llm.warc_records import (
    HTTP_RESPONSE,
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    WarcRecord,
    create_archive,
    compute_warc_digest,
    read_records,
)
from feedwarden.operators.groups import join_groups
from feedwarden.session import get_io_task_count
from feedwarden.sources.folder import Folder, resolve_folder
from feedwarden.sources.listing import list_files

# WARC extension field that links a record to its source row.
PAGE_ID_HEADER = "X-Page-ID"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_TEMP_FILES_SCHEMA = "draft string, name string"
_HEADERS_SCHEMA = (
    "archive string, record_no long, record_id string, record_type string, page_id long,"
    " url string, date string, refers_to_id string, payload_bytes long, payload_digest string"
)
# Estimated size of a header row, used when batching rows by size.
_HEADER_BYTES = 1024


@dataclass(frozen=True)
class Archives:
    """WARC files in `folder`. `names` has one row per file, with its name in `archive`."""

    folder: Folder
    names: DataFrame


def _commit_archives(temp_files: DataFrame, folder: Folder) -> Archives:
    return Archives(
        folder,
        commit_temp_files(materialize_with_cleanup(temp_files), folder).toDF("archive"),
    )


def _format_timestamp(timestamp: datetime | None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_response_record(page: dict, date: str) -> WarcRecord:
    payload = page["text"]
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": HTTP_RESPONSE,
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_HEADER] = str(page["page_id"])
    return WarcRecord(list(fields.items()), _HTTP_HEAD % len(payload), payload)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
) -> Archives:
    """Write one response record per row of `pages` (`page_id`, `url`, `html`), without a shuffle.

    Each task rolls over to a new file on reaching `archive_bytes`; pages are never split. Null
    `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, invalid URI
    characters are percent-encoded, and a null `page_id` is omitted. Duplicate rows are preserved,
    empty input produces no files, and other columns are ignored.
    """
    folder = resolve_folder(pages.sparkSession, location)
    date = _format_timestamp(captured_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_rows(rechunk_batches(batches))
        for file_no, first_page in zip(count(), page_iter):
            name = f"pages-{TaskContext.get().partitionId():06d}-{file_no:03d}.warc.gz"
            with create_archive(
                folder, temp_name := make_temp_name(), name, date
            ) as writer:
                for page in chain([first_page], page_iter):
                    writer.append(_build_response_record(page, date))
                    if writer.stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"draft": [temp_name], "name": [name]})

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        text_or_empty("html").cast("binary").alias("text"),
    )
    return _commit_archives(
        input_df.mapInArrow(write_partition, _TEMP_FILES_SCHEMA), folder
    )


def find_archives(spark: SparkSession, location: str) -> Archives:
    """List the `.warc` and `.warc.gz` files in the folder `location`, non-recursively."""
    folder = resolve_folder(spark, location)
    files = list_files(spark, folder).where(col("file_path").rlike(r"\.warc(\.gz)?\z"))
    return Archives(
        folder, materialize_with_cleanup(files.selectExpr("file_path AS archive"))
    )


def _parse_header(record: WarcRecord) -> dict:
    record_type = record.get("WARC-Type")
    page_id = record.get(PAGE_ID_HEADER)
    digest = hashlib.sha1(record.payload).hexdigest()
    return {
        "record_id": record.get("WARC-Record-ID"),
        "record_type": record_type,
        "page_id": page_id and int(page_id),
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
        "refers_to_id": (
            record.get("WARC-Refers-To") if record_type == REVISIT else None
        ),
        "payload_bytes": len(record.payload) if record_type == RESPONSE else None,
        "payload_digest": (
            digest if record_type == RESPONSE else record.claimed_digest()
        ),
    }


def read_archives(archives: Archives, payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record, including `payload` if `payloads` is true.

    The columns are `archive`, `record_no`, `record_id`, `record_type`, `page_id`, `url`, `date`,
    `refers_to_id`, `payload_bytes` and `payload_digest`. The digest is a hexadecimal SHA-1,
    computed from the payload for responses and taken from the header for revisits. A revisit's size
    and payload are null until `resolve_revisits` is applied. A corrupt archive fails the job.
    """
    ddl = _HEADERS_SCHEMA + ", payload binary" * payloads
    schema = arrow_schema(ddl)
    folder = archives.folder

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in _iter_rows(batches):
            for record_no, record in enumerate(read_records(folder, file["archive"])):
                row = file | _parse_header(record) | {"record_no": record_no}
                if payloads and row["record_type"] == RESPONSE:
                    row["payload"] = record.payload
                if row["record_type"] in (RESPONSE, REVISIT):
                    rows.append(row)
                    buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.names
    return names.repartition(get_io_task_count(names.sparkSession)).mapInArrow(
        read_partition, ddl
    )


def _select_originals(responses: DataFrame, *columns: str) -> DataFrame:
    """Select the response with the largest `page_id` per `payload_digest`, as `original`."""
    original = F.max(struct("page_id", "archive", "record_no", *columns))
    return responses.groupBy("payload_digest").agg(original.alias("original"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, and payload if present, from its original response.

    Expects materialized `records`. Adds `refers_to`, the original's `page_id`. The original is the
    response that the revisit references if their digests match, otherwise the response with that
    digest and the largest `page_id`. Unmatched revisits keep their nulls.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.where(col("record_type") == REVISIT)
    id_lookup = responses.groupBy(
        "payload_digest", col("record_id").alias("refers_to_id")
    ).agg(struct(F.max("page_id").alias("page_id")).alias("named"))
    joined = join_groups(
        revisits, id_lookup, ["payload_digest", "refers_to_id"], "left"
    )
    joined = join_groups(
        joined, _select_originals(responses, *payload_cols), ["payload_digest"], "left"
    )
    resolved = joined.withColumns(
        {name: col("original")[name] for name in payload_cols}
    ).selectExpr(
        *records.columns, "nvl2(named, named.page_id, original.page_id) AS refers_to"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_revisit_record(record: WarcRecord, original: dict) -> WarcRecord:
    fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    if record.get("WARC-Type") == RESPONSE:
        fields["WARC-Payload-Digest"] = compute_warc_digest(record.payload)
    return WarcRecord(record.replacing(fields), record.head)


def deduplicate_archives(
    archives: Archives, location: str, min_payload_bytes: int = 1000
) -> Archives:
    """Copy `archives` to the folder `location`, deduplicating large payloads.

    Among responses with the same payload of at least `min_payload_bytes`, the one with the largest
    `page_id` is kept and the others become revisits of it. Null ids rank lowest, and ties go to
    the last in file and record order. Existing revisits of that payload are updated to reference
    the same response. All other records are kept. Record ids are preserved, each file gets a new
    `warcinfo` record, and lengths and digests are recomputed. Empty input produces no files.
    """
    spark = archives.names.sparkSession
    source = archives.folder
    target = resolve_folder(spark, location)
    date = _format_timestamp(None)
    if target == source:
        raise ValueError("archives cannot be deduplicated in place")
    headers = materialize_with_cleanup(read_archives(archives))
    eligible = headers.where(col("payload_bytes") >= min_payload_bytes)
    duplicates = (
        join_groups(
            headers,
            _select_originals(eligible, "record_id", "url", "date"),
            ["payload_digest"],
        )
        .where("archive <> original.archive OR record_no <> original.record_no")
        .select("archive", "record_no", "original")
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(_iter_rows(batches), itemgetter("archive")):
            pending = (row for row in rows if row["original"])
            next_dup = next(pending, None)
            # Appending only ".gz" could collide with the name of an already compressed archive.
            output_name = name if name.endswith(".gz") else f"{name}.warc.gz"
            with create_archive(
                target, temp_name := make_temp_name(), output_name, date
            ) as writer:
                for record_no, record in enumerate(read_records(source, name)):
                    if next_dup and next_dup["record_no"] == record_no:
                        record, next_dup = _build_revisit_record(
                            record, next_dup["original"]
                        ), next(pending, None)
                    if record.get("WARC-Type") != "warcinfo":
                        writer.append(record)
            yield pa.record_batch({"draft": [temp_name], "name": [output_name]})

    rewrite_plan = (
        duplicates.unionByName(archives.names, allowMissingColumns=True)
        .repartition(4 * get_io_task_count(spark), "archive")
        .sortWithinPartitions("archive", "record_no")
    )
    return _commit_archives(
        rewrite_plan.mapInArrow(rewrite_partition, _TEMP_FILES_SCHEMA), target
    )
