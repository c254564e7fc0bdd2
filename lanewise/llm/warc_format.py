"""WARC 1.1 record serialization and Zstandard framing for WARC files, following the IIPC specifications."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Skippable frame magic numbers: the one for an archive's dictionary, and the first of the 16 valid values.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

_MAGIC_AND_SIZE = "<II"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def sha1_digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of `content`."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    return format_message("WARC/1.1", fields, block) + _BLANK_LINE


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a start line, headers and body in the message format shared by WARC and HTTP."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one complete WARC record into its headers (keyed by lowercase name) and content block."""
    headers, body = parse_message(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(headers.get("content-length", 0)) :] != _BLANK_LINE
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, body[: -len(_BLANK_LINE)]


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers (keyed by lowercase name) and body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap `content` in a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack(_MAGIC_AND_SIZE, magic, len(content)) + content


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed size, content) for each record frame. Raise if the archive is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_MAGIC_AND_SIZE, archive, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            end = offset + struct.calcsize(_MAGIC_AND_SIZE) + size
            if end > len(archive):
                raise ValueError("the archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(archive[end - size : end])
        else:
            decoder = decompressor.decompressobj()
            parts = []
            end = offset
            while not decoder.eof:
                if not (chunk := archive[end : end + _READ_BYTES]):
                    raise ValueError("the archive ends inside a record")
                parts.append(decoder.decompress(chunk))
                end += len(chunk)
            end -= len(decoder.unused_data)
            yield offset, end - offset, b"".join(parts)
        offset = end


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
