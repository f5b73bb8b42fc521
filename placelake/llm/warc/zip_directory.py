"""Locate the members of a ZIP file from its central directory, using only range reads."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

# (signature, struct format) for each record type in the ZIP specification. Unused fields are skipped as padding.
_EOCD_RECORD = b"PK\x05\x06", "<4xH4xHIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<16xI12xQQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_FILE_HEADER = b"PK\x03\x04", "<26xHH"
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_READ_CHUNK_BYTES = 1 << 18


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI (local, HDFS or object store)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry."""

    name: str
    method: int
    header_offset: int
    stored_bytes: int
    size: int

    def data_offset(self, package: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        This reads the local header, because its extra field may differ from the one in the central directory.
        """
        lengths = _read(package, _LOCAL_FILE_HEADER, self.header_offset)
        return self.header_offset + _record_size(_LOCAL_FILE_HEADER) + sum(lengths)

    def blocks(self, package: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in blocks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is compressed by the unsupported method {self.method}"
            )
        start = self.data_offset(package)
        stop = start + self.stored_bytes
        raw_blocks = (
            package.read_at(min(_READ_CHUNK_BYTES, stop - pos), pos)
            for pos in range(start, stop, _READ_CHUNK_BYTES)
        )
        return (
            raw_blocks
            if self.method == STORED
            else decompress_blocks(raw_blocks, -zlib.MAX_WBITS)
        )


def read_central_directory(package: pa.NativeFile) -> list[ZipMember]:
    """Return the members of a ZIP or ZIP64 file. A corrupt, encrypted or multi-disk archive raises an error."""
    n_members, directory_size, directory_offset = _locate_central_directory(package)
    directory = pa.BufferReader(package.read_at(directory_size, directory_offset))
    pos = 0
    members = []
    for _ in range(n_members):
        (
            flags,
            method,
            stored_bytes,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _read(directory, _CENTRAL_DIRECTORY_HEADER, pos)
        pos += _record_size(_CENTRAL_DIRECTORY_HEADER)
        name = directory.read_at(name_len, pos).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        size, stored_bytes, header_offset = _apply_zip64_extra(
            (size, stored_bytes, header_offset),
            directory.read_at(extra_len, pos + name_len),
        )
        if header_offset + stored_bytes > directory_offset:
            raise ValueError(f"{name} reaches into the central directory")
        members.append(ZipMember(name, method, header_offset, stored_bytes, size))
        pos += name_len + extra_len + comment_len
    return members


def decompress_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated deflate or gzip streams."""
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ValueError("a compressed stream is cut off")


def _locate_central_directory(package: pa.NativeFile) -> tuple[int, int, int]:
    """Return the member count, size and offset of the central directory."""
    tail_offset = max(0, package.size() - _record_size(_EOCD_RECORD) - _MAX_COMMENT)
    tail = package.read_at(package.size() - tail_offset, tail_offset)
    # The signature may also appear in the archive comment, but only the real EOCD record's comment ends at EOF.
    for match in re.finditer(
        _EOCD_RECORD[0],
        tail[: len(tail) - _record_size(_EOCD_RECORD) + len(_EOCD_RECORD[0])],
    ):
        disk_number, *directory_info, comment_len = struct.unpack_from(
            _EOCD_RECORD[1], tail, match.start()
        )
        if match.start() + _record_size(_EOCD_RECORD) + comment_len == len(tail):
            locator_offset = (
                tail_offset + match.start() - _record_size(_ZIP64_EOCD_LOCATOR)
            )
            if (
                locator_offset >= 0
                and package.read_at(len(_ZIP64_EOCD_LOCATOR[0]), locator_offset)
                == _ZIP64_EOCD_LOCATOR[0]
            ):
                disk_number, *directory_info = _read(
                    package,
                    _ZIP64_EOCD_RECORD,
                    *_read(package, _ZIP64_EOCD_LOCATOR, locator_offset),
                )
            if disk_number or sum(directory_info[1:]) > package.size():
                raise ValueError("the central directory lies outside this file")
            return tuple(directory_info)
    raise ValueError(
        "there is no end of a central directory: this is not a ZIP file, or it is cut off"
    )


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace overflowed 32-bit values, in order, with the 64-bit values from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return values
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA and min(size, len(extra) - 4) >= 8 * values.count(
            _SEE_ZIP64
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        extra = extra[4 + size :]
    raise ValueError("a member lacks its ZIP64 extra field")


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _read(source: pa.NativeFile, record_spec: tuple[bytes, str], offset: int) -> tuple:
    signature, struct_format = record_spec
    data = (
        source.read_at(_record_size(record_spec), offset)
        if offset + _record_size(record_spec) <= source.size()
        else b""
    )
    if not data.startswith(signature):
        raise ValueError(f"expected the ZIP record {signature!r} at byte {offset}")
    return struct.unpack(struct_format, data)
