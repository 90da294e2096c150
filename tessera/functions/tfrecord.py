"""TFRecord framing: checking and building frames for whole batches of files.

A frame is ``uint64 length L | uint32 masked_crc(length bytes) | L data bytes |
uint32 masked_crc(data)``, little-endian.  A file is read from offset 0, one
frame after another; reading stops at end of file, at a frame cut short, or at
the first frame whose length or data checksum fails.  Earlier records are kept.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np

from tessera.functions.crc32c import masked_crc32c_many

_HEADER = struct.Struct("<QI")
_U32 = struct.Struct("<I")

# File-level outcomes of reading frames.
OK = "ok"
EMPTY = "empty"
TRUNCATED = "truncated"
BAD_CHECKSUM = "bad_checksum"


@dataclass
class FrameScan:
    """Outcome of reading the frames of one file."""

    frames: list[tuple[int, int]] = field(default_factory=list)  # (data offset, data length)
    status: str = OK
    valid_bytes: int = 0
    stop_index: int | None = None  # index of the frame that stopped reading, if any


def scan_frames(contents: Sequence[bytes | None], max_frames: int | None = None) -> list[FrameScan]:
    """Read the frames of many files at once; checksums are verified in batch.

    ``max_frames`` stops after that many intact frames (used to take only the
    first record of a file); the status then describes only what was read.
    """
    # Walk every file structurally first, assuming checksums hold; collect the
    # header and data slices so all checksums are computed in two NumPy passes.
    plans = []
    header_bufs: list[bytes] = []
    data_bufs: list[bytes] = []
    for content in contents:
        buf = content or b""
        size = len(buf)
        steps = []  # (offset, length, header_ref, data_ref, cut_short)
        off = 0
        tail = None
        while off < size and (max_frames is None or len(steps) < max_frames):
            if size - off < 12:
                tail = ("cut", off, len(steps))
                break
            length, _ = _HEADER.unpack_from(buf, off)
            href = len(header_bufs)
            header_bufs.append(buf[off : off + 8])
            if size - off - 12 < length + 4:
                steps.append((off, length, href, None, True))
                break
            dref = len(data_bufs)
            data_bufs.append(buf[off + 12 : off + 12 + length])
            steps.append((off, length, href, dref, False))
            off += 16 + length
        plans.append((buf, size, steps, tail))

    header_crc = masked_crc32c_many(header_bufs) if header_bufs else np.zeros(0, np.uint32)
    data_crc = masked_crc32c_many(data_bufs) if data_bufs else np.zeros(0, np.uint32)

    results = []
    for buf, size, steps, tail in plans:
        scan = FrameScan()
        if size == 0:
            scan.status = EMPTY
            results.append(scan)
            continue
        stopped = False
        for idx, (off, length, href, dref, cut_short) in enumerate(steps):
            (stored_len_crc,) = _U32.unpack_from(buf, off + 8)
            if int(header_crc[href]) != stored_len_crc:
                scan.status, scan.stop_index, stopped = BAD_CHECKSUM, idx, True
                break
            if cut_short:
                scan.status, scan.stop_index, stopped = TRUNCATED, idx, True
                break
            (stored_data_crc,) = _U32.unpack_from(buf, off + 12 + length)
            if int(data_crc[dref]) != stored_data_crc:
                scan.status, scan.stop_index, stopped = BAD_CHECKSUM, idx, True
                break
            scan.frames.append((off + 12, length))
            scan.valid_bytes = off + 16 + length
        if not stopped and tail is not None:
            scan.status, scan.stop_index = TRUNCATED, tail[2]
        results.append(scan)
    return results


_HEADERS_AT_ONCE = 1024
_READ_AHEAD = 1 << 16


def frame_spans(file: BinaryIO, size: int, span_bytes: int) -> list[tuple[int, int, int]]:
    """Cut a file of frames into spans ``(first record, offset, end)`` of about ``span_bytes``, reading little but headers.

    Spans begin at frames, so each can be read on its own.  The last one ends
    behind the last header that can be trusted: reading it stops there for the
    same reason as reading the whole file would.  An empty file is one empty span.
    """
    spans, first, start, off, count = [], 0, 0, 0, 0
    ahead, ahead_at = b"", 0
    ended = False
    while off < size and not ended:
        headers, at = [], off
        while len(headers) < _HEADERS_AT_ONCE and size - at >= 12:
            if not ahead_at <= at <= ahead_at + len(ahead) - 12:
                file.seek(at)
                ahead, ahead_at = file.read(_READ_AHEAD), at
            header = ahead[at - ahead_at : at - ahead_at + 12]
            headers.append(header)
            at += 16 + _HEADER.unpack(header)[0]
        sums = masked_crc32c_many([h[:8] for h in headers]) if headers else []
        ended = not headers
        for header, computed in zip(headers, sums):
            length, stored = _HEADER.unpack(header)
            if int(computed) != stored or off + 16 + length > size:
                ended = True
                break
            off, count = off + 16 + length, count + 1
            if off - start >= span_bytes and off < size:
                spans.append((first, start, off))
                first, start = count, off
    return [*spans, (first, start, min(size, off + 12) if ended else off)]


@dataclass
class Salvage:
    """What can be read of a damaged file, also behind a damaged record."""

    frames: list[tuple[int, int]] = field(default_factory=list)  # intact: (frame offset, data length)
    lost: list[int] = field(default_factory=list)  # positions of records with damaged data
    before: int = 0  # intact frames ahead of the first fault
    tail_bytes: int = 0  # bytes behind the point where reading ended


def salvage_frames(buf: bytes) -> Salvage:
    """Every intact frame of a file, going on behind records whose data alone is damaged.

    A frame's length can only be trusted once its checksum holds, so headers are
    checked a block at a time before the walk goes further.
    """
    whole: list[tuple[int, int]] = []
    off, ended = 0, False
    while off < len(buf) and not ended:
        block, at = [], off
        while len(block) < _HEADERS_AT_ONCE and len(buf) - at >= 12:
            length = _HEADER.unpack_from(buf, at)[0]
            block.append((at, length))
            at += 16 + length
        sums = masked_crc32c_many([buf[o : o + 8] for o, _ in block]) if block else []
        ended = not block
        for (start, length), computed in zip(block, sums):
            if int(computed) != _U32.unpack_from(buf, start + 8)[0] or start + 16 + length > len(buf):
                ended = True
                break
            whole.append((start, length))
            off = start + 16 + length
    found = Salvage(tail_bytes=len(buf) - off)
    sums = masked_crc32c_many([buf[o + 12 : o + 12 + n] for o, n in whole]) if whole else []
    for position, ((start, length), computed) in enumerate(zip(whole, sums)):
        if int(computed) == _U32.unpack_from(buf, start + 12 + length)[0]:
            found.frames.append((start, length))
        else:
            found.lost.append(position)
    found.before = found.lost[0] if found.lost else len(found.frames)
    return found


def frame_each(records: Sequence[bytes]) -> list[bytes]:
    """Each record as one TFRecord frame; checksums for all records in two passes."""
    if not records:
        return []
    lengths = [struct.pack("<Q", len(r)) for r in records]
    len_crc = masked_crc32c_many(lengths)
    data_crc = masked_crc32c_many(records)
    return [
        b"".join((lb, _U32.pack(int(lc)), bytes(rec), _U32.pack(int(dc))))
        for rec, lb, lc, dc in zip(records, lengths, len_crc, data_crc)
    ]


def frame_records(records: Sequence[bytes]) -> bytes:
    """Serialise records as consecutive TFRecord frames."""
    return b"".join(frame_each(records))
