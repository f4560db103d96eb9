"""List the members of a ZIP or ZIP64 file using range reads, following PKWARE's APPNOTE.TXT."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each structure is a signature and the layout of the fields that follow it, with unused fields skipped.
_EOCD = b"PK\x05\x06", struct.Struct(
    "<8x2IH"
)  # directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct(
    "<4xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<36x2Q")  # directory size and offset
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct(
    "<4x2H8x2I3H8xI"
)  # flags, method, two sizes, three lengths, header offset
_LOCAL_FILE_HEADER = b"PK\x03\x04", struct.Struct(
    "<22x2H"
)  # lengths of the name and the extra fields

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_Structure = tuple[bytes, struct.Struct]


class Member(NamedTuple):
    """A ZIP member with its compression ``method``, data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int


def _structure_size(structure: _Structure) -> int:
    return len(structure[0]) + structure[1].size


def _fields(structure: _Structure, data: bytes, offset: int = 0) -> tuple[int, ...]:
    signature, layout = structure
    if not data.startswith(signature, offset) or len(data) < offset + _structure_size(
        structure
    ):
        raise ValueError(f"damaged ZIP file: expected the signature {signature!r}")
    return layout.unpack_from(data, offset + len(signature))


def _read_central_directory(file: pa.NativeFile) -> bytes:
    """Read the central directory, using the EOCD record whose comment ends exactly at the end of the file."""
    tail_size = min(
        file.size(),
        _structure_size(_ZIP64_EOCD_LOCATOR)
        + _structure_size(_EOCD)
        + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = len(tail)
    while (eocd_offset := tail.rfind(_EOCD[0], 0, eocd_offset)) >= 0:
        trailing_bytes = len(tail) - eocd_offset - _structure_size(_EOCD)
        if (
            trailing_bytes >= 0
            and _fields(_EOCD, tail, eocd_offset)[2] == trailing_bytes
        ):
            break
    else:
        raise ValueError("not a ZIP file, or cut short: no end of central directory")
    size, offset, _ = _fields(_EOCD, tail, eocd_offset)
    locator_offset = eocd_offset - _structure_size(_ZIP64_EOCD_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_offset):
        size, offset = _fields(
            _ZIP64_EOCD,
            file.read_at(
                _structure_size(_ZIP64_EOCD),
                *_fields(_ZIP64_EOCD_LOCATOR, tail, locator_offset),
            ),
        )
    return file.read_at(size, offset)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits using the ZIP64 extra field, which stores only those values."""
    while _SEE_ZIP64 in values:
        if len(extra) < 4:
            raise ValueError("damaged ZIP file: a ZIP64 field is missing")
        header_id, length = struct.unpack_from("<2H", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return list(values)


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield every member, reading only the central directory and local headers.

    Raises ``ValueError`` if the file is corrupt or a member is encrypted.
    """
    directory = _read_central_directory(file)
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _fields(_CENTRAL_DIRECTORY_HEADER, directory, offset)
        extra_offset = offset + _structure_size(_CENTRAL_DIRECTORY_HEADER) + name_size
        name = directory[extra_offset - name_size : extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            (uncompressed_size, size, header_offset),
            directory[extra_offset : extra_offset + extra_size],
        )
        start = (
            header_offset
            + _structure_size(_LOCAL_FILE_HEADER)
            + sum(
                _fields(
                    _LOCAL_FILE_HEADER,
                    file.read_at(_structure_size(_LOCAL_FILE_HEADER), header_offset),
                )
            )
        )
        yield Member(name, method, start, size)
        offset = extra_offset + extra_size + comment_size
