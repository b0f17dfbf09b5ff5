"""Reading and writing WARC 1.1 (ISO 28500) records, each compressed as its own gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from io import BufferedReader
from typing import BinaryIO

from feedwarden.errors import FeedError
from feedwarden.sources.folder import Folder

RESPONSE, REVISIT = "response", "revisit"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


class CorruptArchiveError(FeedError):
    """Raised when an archive is truncated or is not valid WARC."""


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class WarcRecord:
    """WARC header fields and a content block, split for HTTP into headers (`head`) and `payload`."""

    fields: list[tuple[str, str]]
    head: bytes = b""
    payload: bytes = b""

    def get(self, name: str) -> str | None:
        """Return the first value of a field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == lower_name), None
        )

    def claimed_digest(self) -> str | None:
        """Return the SHA-1 declared in `WARC-Payload-Digest` as hex, or None if there is none."""
        digest = (self.get("WARC-Payload-Digest") or "").lower()
        if re.fullmatch("sha1:[a-z2-7]{32}", digest):
            return base64.b32decode(digest[5:], casefold=True).hex()
        return digest[5:] if re.fullmatch("sha1:[0-9a-f]{40}", digest) else None

    def replacing(self, overrides: dict[str, str | None]) -> list[tuple[str, str]]:
        """Return the fields with `overrides` applied. A value of None removes the field."""
        names = {name.lower() for name in overrides}
        unchanged = [field for field in self.fields if field[0].lower() not in names]
        return unchanged + [
            field for field in overrides.items() if field[1] is not None
        ]


class ArchiveWriter:
    """Writes records to an archive, starting with a generated `warcinfo` record."""

    def __init__(self, stream: BinaryIO, uri: str, date: str):
        self.stream = stream
        self.uri = uri
        self.records = 0
        self.info_id = None
        self.namespace = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri}#{date}")
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Date": date,
            "WARC-Filename": uri.rpartition("/")[2],
            "Content-Type": "application/warc-fields",
        }
        metadata = b"software: feedwarden\r\nformat: WARC File Format 1.1\r\n"
        self.info_id = self.append(WarcRecord(list(fields.items()), payload=metadata))

    def append(self, record: WarcRecord) -> str:
        """Write `record` with a recomputed length and block digest, and return its id.

        A missing id is derived from the record's position, so it is stable across task retries.
        """
        block = record.head + record.payload
        record_id = record.get("WARC-Record-ID")
        overrides = {
            "WARC-Record-ID": record_id
            or f"<{uuid.uuid5(self.namespace, str(self.records)).urn}>",
            "WARC-Warcinfo-ID": self.info_id,
            "WARC-Block-Digest": compute_warc_digest(block),
            "Content-Length": str(len(block)),
        }
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in record.replacing(overrides)),
        ]
        content = b"".join(
            ["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
        )
        self.stream.write(zlib.compress(content, _GZIP_LEVEL, wbits=31))
        self.records += 1
        return overrides["WARC-Record-ID"]


@contextmanager
def create_archive(
    folder: Folder, draft: str, name: str, date: str
) -> Iterator[ArchiveWriter]:
    """Yield a writer for the temp file `draft` in `folder`, to be committed later as `name`."""
    with folder.create(draft) as stream:
        yield ArchiveWriter(stream, f"{folder.uri}/{name}", date)


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip()))
    return fields


def read_records(folder: Folder, name: str) -> Iterator[WarcRecord]:
    """Stream the records of a `.warc` or `.warc.gz` file."""
    with folder.open(name) as raw:
        stream = BufferedReader(
            gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
        )
        while version := stream.readline():
            if not version.strip():
                continue
            header = WarcRecord(
                _read_fields(stream) if version.startswith(b"WARC/") else []
            )
            length = header.get("Content-Length") or ""
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise CorruptArchiveError(
                    f"{folder.uri}/{name} holds an incomplete record"
                )
            if (header.get("Content-Type") or "").startswith("application/http"):
                http_headers, separator, payload = block.partition(_BLANK_LINE)
                yield WarcRecord(header.fields, http_headers + separator, payload)
            else:
                yield WarcRecord(header.fields, payload=block)
