"""The bytes of WARC 1.1 records (ISO 28500), and the files that tasks keep them in."""

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from hearthlake.errors import DataError

RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
# What goes on for longer without a blank line is no header.
MAX_HEADER_BYTES = 64 << 20

# Archives hold responses as they were sent, and some servers end their lines without a carriage return.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")


@dataclass(frozen=True)
class Header:
    """A record's header as it was written, and its fields by their names in lower case."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        return int(self.fields["content-length"])


def payload_digest(payload: bytes) -> str:
    """The SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def matches_digest(stated: str, digest: str) -> bool | None:
    """Whether a record's ``sha1:`` value, in base32 or hexadecimal, is a ``payload_digest``. None for other values."""
    algorithm, _, value = stated.upper().partition(":")
    if algorithm != "SHA1":
        return None
    return value == digest or value == base64.b32decode(digest).hex().upper()


def http_payload(block: bytes) -> bytes:
    """What follows the first blank line of an HTTP message. A message without one is all header."""
    end = _HTTP_HEADER_END.search(block)
    return block[end.end() :] if end else b""


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """A whole record. Fields that are ``None`` are left out."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Skip the blank lines after the last record and read the next header, if there is one."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DataError(f"a record starts with {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, None
    while (line := stream.readline(MAX_HEADER_BYTES - len(raw))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line:
            raise DataError("a header does not end")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    if (
        not fields.get("content-length", "").isdecimal()
        or len(fields["content-length"]) > 18
    ):
        raise DataError("a record has no valid Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """The block after a header, in chunks of bounded size."""
    left = header.block_bytes
    while left:
        if not (chunk := stream.read(min(left, CHUNK_BYTES))):
            raise DataError("a record is cut short")
        left -= len(chunk)
        yield chunk


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its qualified Hadoop path, for reading at any offset."""
    system, name = _resolve_filesystem(path)
    return system.open_input_file(name)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name of its own, and give it its real name when it is whole.

    A task that dies leaves nothing that a reader lists, and one that is repeated puts an equivalent file in place.
    """
    system, name = _resolve_filesystem(path)
    draft = f"{os.path.dirname(name)}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        yield file
    system.move(draft, name)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
