"""Find the stored members of a ZIP archive by reading only its directory.

Handles archives over 4 GB or 65,535 members (ZIP64). Members are not
extracted: a stored member's bytes lie in the archive as they are, so a reader
can take any range of them.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
_MAX16, _MAX32 = 0xFFFF, 0xFFFFFFFF
STORED = 0


class Member(NamedTuple):
    """A member: its name, compression method, size in the archive and the offset of its local header."""

    name: str
    method: int
    size: int
    header: int


def read_range(archive: BinaryIO, start: int, size: int) -> bytes:
    archive.seek(start)
    data = archive.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within {size} bytes from {start}")
    return data


def _directory(archive: BinaryIO) -> tuple[int, int]:
    """Offset and size of the central directory."""
    archive.seek(0, 2)
    length = archive.tell()
    start = max(0, length - 22 - _MAX16)  # the end record has a comment of up to 65,535 bytes
    tail = read_range(archive, start, length - start)
    at = tail.rfind(_END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(_END, 0, at)  # the signature also occurs in the comment
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    count, size, offset = struct.unpack("<10xHII", tail[at : at + 20])
    if count != _MAX16 and size != _MAX32 and offset != _MAX32:
        return offset, size
    place = start + at - 20
    if place < 0 or (locator := read_range(archive, place, 20))[:4] != _LOCATOR64:
        return offset, size
    end = read_range(archive, struct.unpack("<8xQ4x", locator)[0], 56)
    if end[:4] != _END64:
        raise ValueError("the ZIP64 end record is not where its locator says")
    size, offset = struct.unpack("<40xQQ", end)
    return offset, size


def members(archive: BinaryIO) -> list[Member]:
    """Every member in the central directory, in its order."""
    offset, size = _directory(archive)
    data, at, found = read_range(archive, offset, size), 0, []
    while at < size:
        if data[at : at + 4] != _ENTRY:
            raise ValueError("the central directory is damaged")
        flags, method, packed, full, name_size, extra_size, comment_size, header = struct.unpack("<8xHH8xIIHHH8xI", data[at : at + 46])
        name_end = at + 46 + name_size
        extra_end = name_end + extra_size
        name = data[at + 46 : name_end].decode("utf-8" if flags & 0x800 else "cp437")
        # Values that don't fit 32 bits stand in the ZIP64 field, in this order.
        wide = _zip64(data[name_end:extra_end])
        full, packed, header = (wide.pop(0) if value == _MAX32 and wide else value for value in (full, packed, header))
        found.append(Member(name, method, packed, header))
        at = extra_end + comment_size
    return found


def _zip64(extra: bytes) -> list[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            return list(struct.unpack(f"<{size // 8}Q", extra[at + 4 : at + 4 + size // 8 * 8]))
        at += 4 + size
    return []


def data_start(archive: BinaryIO, member: Member) -> int:
    """Where a member's bytes begin in the archive."""
    header = read_range(archive, member.header, 30)
    if header[:4] != _LOCAL:
        raise ValueError(f"{member.name} has no local header")
    name_size, extra_size = struct.unpack("<26xHH", header)
    return member.header + 30 + name_size + extra_size
