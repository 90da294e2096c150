"""Vectorised CRC-32C (Castagnoli) for batches of byte strings.

TFRecord frames are checksummed with CRC-32C, which Spark has no built-in for
(its ``crc32`` uses a different polynomial).  This helper runs inside Spark
tasks on whole Arrow batches: every buffer is cut into fixed-size chunks, all
chunks of the batch are advanced one byte per step in a single NumPy pass, and
chunk results are folded together with the linearity of the CRC
(``crc(A || B) = shift(crc(A), len(B)) ^ crc(B)`` for a zero initial value).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# Reflected CRC-32C polynomial and the TFRecord mask constant.
_POLY = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_CHUNK = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLY), table >> 1).astype(np.uint32)
    return table


_TABLE = _byte_table()


def _apply(tables: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Apply a linear map given as four byte tables to uint32 states."""
    return (
        tables[0][s & 0xFF]
        ^ tables[1][(s >> 8) & 0xFF]
        ^ tables[2][(s >> 16) & 0xFF]
        ^ tables[3][s >> 24]
    )


def _tables_from_columns(cols: np.ndarray) -> np.ndarray:
    """Byte tables of a GF(2) linear map, given its images of the 32 unit vectors."""
    v = np.arange(256, dtype=np.uint32)
    out = np.zeros((4, 256), dtype=np.uint32)
    for j in range(4):
        acc = np.zeros(256, dtype=np.uint32)
        for k in range(8):
            acc ^= np.where((v >> k) & 1, cols[8 * j + k], np.uint32(0)).astype(np.uint32)
        out[j] = acc
    return out


@lru_cache(maxsize=None)
def _zero_shift_tables(nbytes: int) -> np.ndarray:
    """Tables of the map 'feed nbytes zero bytes' on a raw CRC register."""
    if nbytes == 1:
        cols = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
        cols = _TABLE[cols & 0xFF] ^ (cols >> 8)
        return _tables_from_columns(cols)
    half = _zero_shift_tables(nbytes // 2)
    cols = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
    cols = _apply(half, _apply(half, cols))
    if nbytes % 2:
        cols = _apply(_zero_shift_tables(1), cols)
    return _tables_from_columns(cols)


def _shift(states: np.ndarray, nbytes: np.ndarray, unit: int) -> np.ndarray:
    """Feed ``nbytes * unit`` zero bytes into each state (vectorised over states)."""
    states = states.copy()
    nbytes = nbytes.astype(np.int64)
    bit = 0
    while nbytes.size and (nbytes >> bit).any():
        sel = ((nbytes >> bit) & 1).astype(bool)
        if sel.any():
            states[sel] = _apply(_zero_shift_tables(unit << bit), states[sel])
        bit += 1
    return states


def crc32c_many(buffers: Sequence[bytes]) -> np.ndarray:
    """Standard CRC-32C of every buffer, as a uint32 array."""
    n = len(buffers)
    if n == 0:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.fromiter((len(b) for b in buffers), dtype=np.int64, count=n)
    # Short buffers (such as 8-byte length fields) fit in a single chunk.
    chunk = int(max(1, min(_CHUNK, lengths.max())))
    nchunks = (lengths + chunk - 1) // chunk
    pads = nchunks * chunk - lengths
    flat = np.frombuffer(
        b"".join(b"\x00" * int(p) + bytes(b) for p, b in zip(pads, buffers)), dtype=np.uint8
    ).reshape(-1, chunk)
    raw = np.zeros(n, dtype=np.uint32)
    if flat.shape[0]:
        state = np.zeros(flat.shape[0], dtype=np.uint32)
        for j in range(chunk):
            state = _TABLE[(state ^ flat[:, j]) & 0xFF] ^ (state >> 8)
        owner = np.repeat(np.arange(n), nchunks)
        starts = np.concatenate(([0], np.cumsum(nchunks)[:-1]))
        # Chunks further from the end of their buffer are shifted further.
        rank_from_end = np.repeat(nchunks, nchunks) - 1 - (np.arange(flat.shape[0]) - starts[owner])
        contrib = _shift(state, rank_from_end, chunk)
        nonempty = nchunks > 0
        raw[nonempty] = np.bitwise_xor.reduceat(contrib, starts[nonempty])
    init = _shift(np.full(n, 0xFFFFFFFF, dtype=np.uint32), lengths, 1)
    return (raw ^ init ^ np.uint32(0xFFFFFFFF)).astype(np.uint32)


def crc32c(data: bytes) -> int:
    return int(crc32c_many([data])[0])


def mask(crc: np.ndarray | int) -> np.ndarray | int:
    """TFRecord checksum masking: rotate right by 15 bits, add a constant."""
    c = np.asarray(crc, dtype=np.uint64)
    out = ((((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)) + np.uint64(_MASK_DELTA)) & np.uint64(0xFFFFFFFF)
    if np.ndim(out) == 0:
        return int(out)
    return out.astype(np.uint32)


def masked_crc32c_many(buffers: Sequence[bytes]) -> np.ndarray:
    return mask(crc32c_many(buffers))
