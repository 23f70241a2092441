"""Single records of ARC (versions 1 and 2) and WARC 1.1 files, read and written as streams inside a task."""

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow.fs

COMPRESSION_LEVEL = 3
MAX_LINE_BYTES = 1 << 20

# The header line of a record in each ARC version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = r"(?P<url>.+?) (?P<ip>\S+) (?P<date>[0-9]{8}(?:[0-9]{2}){0,3}) (?P<content_type>.+?)"
_ARC_HEADERS = {
    b"1": re.compile(rf"{_ARC_HEADER_PREFIX} (?P<length>[0-9]+)"),
    b"2": re.compile(
        rf"{_ARC_HEADER_PREFIX} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>[0-9]+|-) (?P<file>\S+)"
        r" (?P<length>[0-9]+)"
    ),
}
_VERSION_BLOCK_PREFIX = "filedesc:"
_HTTP_HEAD = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"


class ArchiveError(ValueError):
    """A file breaks its format, so that the next record cannot be found."""


class WarcRecord(NamedTuple):
    """A WARC record. A header without a value is not written."""

    headers: Mapping[str, str | None]
    block: bytes

    @property
    def http_head(self) -> bytes:
        """The status line and headers that precede the payload; empty if the block is not HTTP."""
        is_http = (self.headers.get("Content-Type") or "").startswith(
            "application/http"
        )
        head = is_http and _HTTP_HEAD.match(self.block)
        return head[0] if head else b""

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    def compressed(self) -> bytes:
        """The record as a gzip member of its own, so that a reader can start at any record."""
        headers = {
            **self.headers,
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        return gzip.compress(
            f"WARC/1.1\r\n{lines}\r\n".encode() + self.block + b"\r\n\r\n",
            COMPRESSION_LEVEL,
            mtime=0,
        )


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def read_arc(path: str) -> Iterator[WarcRecord]:
    """The WARC record that is equivalent to each record of an ARC file. Files may be joined end to end."""
    version = None
    with _open_archive(path) as stream:
        for number, line in enumerate(_iter_record_start_lines(stream)):
            describes_file = line.startswith(_VERSION_BLOCK_PREFIX)
            # Both versions end the line with the length, so the shorter form can read any version block.
            pattern = _ARC_HEADERS.get(b"1" if describes_file else version)
            header = pattern and pattern.fullmatch(line)
            if not header:
                raise ArchiveError(
                    f"record {number} has no ARC header of a known version"
                )
            block = _read_block(stream, header["length"])
            if describes_file:
                version = block.partition(b" ")[0]
            yield _arc_to_warc_record(
                header, block, uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number} {line}")
            )


def read_warc_file(path: str) -> Iterator[WarcRecord]:
    """The records of a WARC file, with header names in the standard's spelling."""
    with _open_archive(path) as stream:
        for number, line in enumerate(_iter_record_start_lines(stream)):
            if not line.startswith("WARC/"):
                raise ArchiveError(f"record {number} has no WARC version line")
            headers, name = {}, ""
            while line := _decode_line(stream.readline(MAX_LINE_BYTES)):
                if line[0] in " \t" and name:
                    headers[name] += " " + line.strip()
                else:
                    name, _, value = line.partition(":")
                    name = re.sub(
                        r"\b(?:Warc|Id|Uri|Ip)\b",
                        lambda part: part[0].upper(),
                        name.title(),
                    )
                    headers[name] = value.strip()
            yield WarcRecord(
                headers, _read_block(stream, headers.get("Content-Length", ""))
            )


@contextmanager
def created(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file that gets its name only when it is complete, so a lost or repeated task leaves no broken one."""
    system, location = _resolve_filesystem(folder)
    unfinished = f"{location}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=MAX_LINE_BYTES
    ) as stream:
        yield stream
    system.move(unfinished, f"{location}/{name}")


def _arc_to_warc_record(
    header: re.Match, block: bytes, identifier: uuid.UUID
) -> WarcRecord:
    url = header["url"]
    common = {
        "WARC-Record-ID": f"<{identifier.urn}>",
        "WARC-Date": _to_iso_timestamp(header["date"]),
    }
    if url.startswith(_VERSION_BLOCK_PREFIX):
        return WarcRecord(
            {"WARC-Type": "warcinfo", **common, "Content-Type": "text/plain"}, block
        )
    head = (
        _HTTP_HEAD.match(block) if url.lower().startswith(("http:", "https:")) else None
    )
    own_type = (
        header["content_type"]
        if "/" in header["content_type"]
        else "application/octet-stream"
    )
    headers = {
        "WARC-Type": "response" if head or url.startswith("dns:") else "resource",
        **common,
        "WARC-Target-URI": re.sub(r"\s", lambda space: quote(space[0]), url),
        "WARC-IP-Address": (
            None if header["ip"] in ("-", "0", "0.0.0.0") else header["ip"]
        ),
        "WARC-Payload-Digest": digest(block[head.end() :] if head else block),
        "Content-Type": "application/http; msgtype=response" if head else own_type,
    }
    return WarcRecord(headers, block)


def _to_iso_timestamp(digits: str) -> str:
    """ARC times are GMT, and some stop at the day, hour or minute."""
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").isoformat() + "Z"
        )
    except ValueError as error:
        raise ArchiveError(f"{digits} is not a time") from error


def _iter_record_start_lines(stream: BinaryIO) -> Iterator[str]:
    while line := stream.readline(MAX_LINE_BYTES):
        if line.strip():
            yield _decode_line(line)


def _decode_line(line: bytes) -> str:
    return line.rstrip(b"\r\n").decode(errors="backslashreplace")


def _read_block(stream: BinaryIO, declared: str) -> bytes:
    """Reads in steps, so that a wrong length cannot claim more memory than the file holds."""
    if not declared.isdecimal():
        raise ArchiveError("a record declares no length")
    block, length = bytearray(), int(declared)
    while len(block) < length and (
        piece := stream.read(min(length - len(block), MAX_LINE_BYTES))
    ):
        block += piece
    if len(block) < length:
        raise ArchiveError(
            f"a record declares {length} bytes but the file ends after {len(block)}"
        )
    return bytes(block)


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    system, location = _resolve_filesystem(path)
    with system.open_input_stream(location, compression=None) as probe:
        compression = "gzip" if probe.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
    with io.BufferedReader(
        system.open_input_stream(location, compression=None), MAX_LINE_BYTES
    ) as stream:
        yield gzip.GzipFile(fileobj=stream, mode="rb") if compression else stream


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )
