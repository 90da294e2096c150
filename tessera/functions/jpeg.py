"""JPEG header probing and a compact baseline JPEG encoder.

Probing walks marker segments only; pixels are never decoded, so a JPEG whose
body is damaged but whose frame header is intact still probes as readable.
The encoder writes baseline (sequential DCT, Huffman) JPEGs from an RGB array
with the standard tables of ITU-T T.81 Annex K; it is used for converting HDR
captures, where no imaging library is available on the executors.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Start-of-frame markers: baseline, extended, progressive and lossless, in
# Huffman and arithmetic variants (C4, C8 and CC are not frame markers).
SOF_MARKERS = frozenset({0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF})
PROGRESSIVE_MARKERS = frozenset({0xC2, 0xC6, 0xCA, 0xCE})
# Frame types the packing job accepts (baseline, extended sequential, progressive).
PACKABLE_MARKERS = frozenset({0xC0, 0xC1, 0xC2})


@dataclass
class JpegHeader:
    marker: int
    precision: int
    height: int
    width: int
    components: int

    @property
    def progressive(self) -> bool:
        return self.marker in PROGRESSIVE_MARKERS

    @property
    def packable(self) -> bool:
        return self.marker in PACKABLE_MARKERS and self.precision == 8 and self.components in (1, 3, 4)


def probe(content: bytes | None) -> JpegHeader | None:
    """Frame header of a JPEG, or None when no frame header precedes the scan."""
    if not content or len(content) < 4 or content[0] != 0xFF or content[1] != 0xD8:
        return None
    buf = content
    size = len(buf)
    pos = 2
    while pos < size:
        if buf[pos] != 0xFF:
            return None
        while pos < size and buf[pos] == 0xFF:
            pos += 1
        if pos >= size:
            return None
        marker = buf[pos]
        pos += 1
        if marker == 0xD8 or 0xD0 <= marker <= 0xD7 or marker == 0x01:
            continue
        if marker in (0xD9, 0xDA):
            return None
        if pos + 2 > size:
            return None
        (seglen,) = struct.unpack_from(">H", buf, pos)
        if seglen < 2 or pos + seglen > size:
            return None
        if marker in SOF_MARKERS:
            if seglen < 8:
                return None
            precision = buf[pos + 2]
            height, width = struct.unpack_from(">HH", buf, pos + 3)
            components = buf[pos + 7]
            return JpegHeader(marker, precision, height, width, components)
        pos += seglen
    return None


# ---------------------------------------------------------------------------
# Baseline encoder

# Annex K.1 luminance and chrominance quantisation tables, in natural order.
_Q_LUMA = np.array([
    16, 11, 10, 16, 24, 40, 51, 61,
    12, 12, 14, 19, 26, 58, 60, 55,
    14, 13, 16, 24, 40, 57, 69, 56,
    14, 17, 22, 29, 51, 87, 80, 62,
    18, 22, 37, 56, 68, 109, 103, 77,
    24, 35, 55, 64, 81, 104, 113, 92,
    49, 64, 78, 87, 103, 121, 120, 101,
    72, 92, 95, 98, 112, 100, 103, 99,
], dtype=np.int32)
_Q_CHROMA = np.array([
    17, 18, 24, 47, 99, 99, 99, 99,
    18, 21, 26, 66, 99, 99, 99, 99,
    24, 26, 56, 99, 99, 99, 99, 99,
    47, 66, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
    99, 99, 99, 99, 99, 99, 99, 99,
], dtype=np.int32)

# Annex K.3 Huffman tables: code counts per length 1..16, then symbol values.
_DC_LUMA_BITS = [0, 1, 5, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]
_DC_LUMA_VALS = list(range(12))
_DC_CHROMA_BITS = [0, 3, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]
_DC_CHROMA_VALS = list(range(12))
_AC_LUMA_BITS = [0, 2, 1, 3, 3, 2, 4, 3, 5, 5, 4, 4, 0, 0, 1, 0x7D]
_AC_LUMA_VALS = [
    0x01, 0x02, 0x03, 0x00, 0x04, 0x11, 0x05, 0x12, 0x21, 0x31, 0x41, 0x06, 0x13, 0x51, 0x61, 0x07,
    0x22, 0x71, 0x14, 0x32, 0x81, 0x91, 0xA1, 0x08, 0x23, 0x42, 0xB1, 0xC1, 0x15, 0x52, 0xD1, 0xF0,
    0x24, 0x33, 0x62, 0x72, 0x82, 0x09, 0x0A, 0x16, 0x17, 0x18, 0x19, 0x1A, 0x25, 0x26, 0x27, 0x28,
    0x29, 0x2A, 0x34, 0x35, 0x36, 0x37, 0x38, 0x39, 0x3A, 0x43, 0x44, 0x45, 0x46, 0x47, 0x48, 0x49,
    0x4A, 0x53, 0x54, 0x55, 0x56, 0x57, 0x58, 0x59, 0x5A, 0x63, 0x64, 0x65, 0x66, 0x67, 0x68, 0x69,
    0x6A, 0x73, 0x74, 0x75, 0x76, 0x77, 0x78, 0x79, 0x7A, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89,
    0x8A, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0xA2, 0xA3, 0xA4, 0xA5, 0xA6, 0xA7,
    0xA8, 0xA9, 0xAA, 0xB2, 0xB3, 0xB4, 0xB5, 0xB6, 0xB7, 0xB8, 0xB9, 0xBA, 0xC2, 0xC3, 0xC4, 0xC5,
    0xC6, 0xC7, 0xC8, 0xC9, 0xCA, 0xD2, 0xD3, 0xD4, 0xD5, 0xD6, 0xD7, 0xD8, 0xD9, 0xDA, 0xE1, 0xE2,
    0xE3, 0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9, 0xEA, 0xF1, 0xF2, 0xF3, 0xF4, 0xF5, 0xF6, 0xF7, 0xF8,
    0xF9, 0xFA,
]
_AC_CHROMA_BITS = [0, 2, 1, 2, 4, 4, 3, 4, 7, 5, 4, 4, 0, 1, 2, 0x77]
_AC_CHROMA_VALS = [
    0x00, 0x01, 0x02, 0x03, 0x11, 0x04, 0x05, 0x21, 0x31, 0x06, 0x12, 0x41, 0x51, 0x07, 0x61, 0x71,
    0x13, 0x22, 0x32, 0x81, 0x08, 0x14, 0x42, 0x91, 0xA1, 0xB1, 0xC1, 0x09, 0x23, 0x33, 0x52, 0xF0,
    0x15, 0x62, 0x72, 0xD1, 0x0A, 0x16, 0x24, 0x34, 0xE1, 0x25, 0xF1, 0x17, 0x18, 0x19, 0x1A, 0x26,
    0x27, 0x28, 0x29, 0x2A, 0x35, 0x36, 0x37, 0x38, 0x39, 0x3A, 0x43, 0x44, 0x45, 0x46, 0x47, 0x48,
    0x49, 0x4A, 0x53, 0x54, 0x55, 0x56, 0x57, 0x58, 0x59, 0x5A, 0x63, 0x64, 0x65, 0x66, 0x67, 0x68,
    0x69, 0x6A, 0x73, 0x74, 0x75, 0x76, 0x77, 0x78, 0x79, 0x7A, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87,
    0x88, 0x89, 0x8A, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0xA2, 0xA3, 0xA4, 0xA5,
    0xA6, 0xA7, 0xA8, 0xA9, 0xAA, 0xB2, 0xB3, 0xB4, 0xB5, 0xB6, 0xB7, 0xB8, 0xB9, 0xBA, 0xC2, 0xC3,
    0xC4, 0xC5, 0xC6, 0xC7, 0xC8, 0xC9, 0xCA, 0xD2, 0xD3, 0xD4, 0xD5, 0xD6, 0xD7, 0xD8, 0xD9, 0xDA,
    0xE2, 0xE3, 0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9, 0xEA, 0xF2, 0xF3, 0xF4, 0xF5, 0xF6, 0xF7, 0xF8,
    0xF9, 0xFA,
]


def _zigzag_order() -> np.ndarray:
    """Natural-order index of each zig-zag position (derived, not tabulated)."""
    cells = sorted(
        ((r, c) for r in range(8) for c in range(8)),
        key=lambda rc: (rc[0] + rc[1], rc[1] if (rc[0] + rc[1]) % 2 == 0 else rc[0]),
    )
    return np.array([r * 8 + c for r, c in cells], dtype=np.int64)


_ZIGZAG = _zigzag_order()


def _huffman_codes(bits: list[int], vals: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Canonical codes: arrays indexed by symbol giving code value and length."""
    code_of = np.zeros(256, dtype=np.int64)
    len_of = np.zeros(256, dtype=np.int64)
    code = 0
    k = 0
    for length in range(1, 17):
        for _ in range(bits[length - 1]):
            code_of[vals[k]] = code
            len_of[vals[k]] = length
            code += 1
            k += 1
        code <<= 1
    return code_of, len_of


_DC_TABLES = (_huffman_codes(_DC_LUMA_BITS, _DC_LUMA_VALS), _huffman_codes(_DC_CHROMA_BITS, _DC_CHROMA_VALS))
_AC_TABLES = (_huffman_codes(_AC_LUMA_BITS, _AC_LUMA_VALS), _huffman_codes(_AC_CHROMA_BITS, _AC_CHROMA_VALS))


def _dct_matrix() -> np.ndarray:
    k = np.arange(8)
    m = np.cos((2 * k[None, :] + 1) * k[:, None] * np.pi / 16) * 0.5
    m[0, :] = np.sqrt(1 / 8)
    return m


_DCT = _dct_matrix()


def _scaled_quant(table: np.ndarray, quality: int) -> np.ndarray:
    quality = min(max(int(quality), 1), 100)
    scale = 5000 // quality if quality < 50 else 200 - 2 * quality
    return np.clip((table * scale + 50) // 100, 1, 255).astype(np.int32)


def _magnitude(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """JPEG size category and appended bits of signed values."""
    a = np.abs(v)
    size = np.zeros(v.shape, dtype=np.int64)
    nz = a > 0
    size[nz] = np.floor(np.log2(a[nz])).astype(np.int64) + 1
    bits = np.where(v >= 0, v, v + (1 << size) - 1)
    return size, bits


def _blocks(plane: np.ndarray) -> np.ndarray:
    h, w = plane.shape
    return plane.reshape(h // 8, 8, w // 8, 8).transpose(0, 2, 1, 3).reshape(-1, 8, 8)


def encode(rgb: np.ndarray, quality: int = 92) -> bytes:
    """Encode an H x W x 3 uint8 (or H x W grey) array as a baseline JPEG."""
    img = np.asarray(rgb)
    grey = img.ndim == 2
    h, w = img.shape[:2]
    if h < 1 or w < 1 or h > 65535 or w > 65535:
        raise ValueError("image size out of JPEG range")
    x = img.astype(np.float64)
    if grey:
        planes = [x]
    else:
        r, g, b = x[..., 0], x[..., 1], x[..., 2]
        planes = [
            0.299 * r + 0.587 * g + 0.114 * b,
            -0.168736 * r - 0.331264 * g + 0.5 * b + 128,
            0.5 * r - 0.418688 * g - 0.081312 * b + 128,
        ]
    ph, pw = -h % 8, -w % 8
    quants = [_scaled_quant(_Q_LUMA, quality), _scaled_quant(_Q_CHROMA, quality)]
    coeffs = []
    for i, p in enumerate(planes):
        p = np.pad(p, ((0, ph), (0, pw)), mode="edge") - 128.0
        blk = _blocks(p)
        d = np.einsum("ij,bjk,lk->bil", _DCT, blk, _DCT).reshape(-1, 64)
        q = quants[0 if i == 0 else 1]
        coeffs.append(np.round(d / q).astype(np.int64)[:, _ZIGZAG])
    nblocks = coeffs[0].shape[0]
    ncomp = len(coeffs)
    # Interleave blocks in MCU order: block b of component c at row b * ncomp + c.
    zz = np.stack(coeffs, axis=1).reshape(nblocks * ncomp, 64)
    comp = np.tile(np.arange(ncomp), nblocks)
    table_id = (comp > 0).astype(np.int64)

    # DC: differences against the previous block of the same component.
    dc = zz[:, 0].reshape(nblocks, ncomp)
    diff = np.diff(dc, axis=0, prepend=0).reshape(-1)
    dsize, dbits = _magnitude(diff)
    dc_code = np.where(table_id == 0, _DC_TABLES[0][0][dsize], _DC_TABLES[1][0][dsize])
    dc_len = np.where(table_id == 0, _DC_TABLES[0][1][dsize], _DC_TABLES[1][1][dsize])

    # AC: run-length symbols of nonzero coefficients, with ZRL and EOB.
    ac = zz[:, 1:]
    rows, cols = np.nonzero(ac)
    vals = ac[rows, cols]
    same = np.r_[False, rows[1:] == rows[:-1]]
    prev = np.r_[-1, cols[:-1]] if rows.size else np.zeros(0, dtype=np.int64)
    prev = np.where(same, prev, -1)
    run = cols - prev - 1
    zrl = run // 16
    run = run % 16
    asize, abits = _magnitude(vals)
    symbol = run * 16 + asize
    tid_ac = table_id[rows]

    def ac_code(sym, tid):
        return (np.where(tid == 0, _AC_TABLES[0][0][sym], _AC_TABLES[1][0][sym]),
                np.where(tid == 0, _AC_TABLES[0][1][sym], _AC_TABLES[1][1][sym]))

    # Assemble (block, order, code, length) items, then sort into stream order.
    items_block, items_ord, items_val, items_len = [], [], [], []
    nb = np.arange(nblocks * ncomp)
    items_block += [nb, nb]
    items_ord += [np.zeros_like(nb), np.ones_like(nb)]
    items_val += [dc_code, dbits]
    items_len += [dc_len, dsize]
    # ZRL codes (0xF0) repeated zrl times before a coefficient.
    if rows.size:
        zrl_idx = np.repeat(np.arange(rows.size), zrl)
        zcode, zlen = ac_code(np.full(zrl_idx.shape, 0xF0), tid_ac[zrl_idx])
        base_ord = 2 + cols * 4
        items_block += [rows[zrl_idx], rows, rows]
        items_ord += [base_ord[zrl_idx], base_ord + 2, base_ord + 3]
        c, l = ac_code(symbol, tid_ac)
        items_val += [zcode, c, abits]
        items_len += [zlen, l, asize]
    last = np.full(nblocks * ncomp, -1, dtype=np.int64)
    if rows.size:
        np.maximum.at(last, rows, cols)
    need_eob = last < 62
    eob_blocks = nb[need_eob]
    ecode, elen = ac_code(np.zeros(eob_blocks.shape, dtype=np.int64), table_id[eob_blocks])
    items_block.append(eob_blocks)
    items_ord.append(np.full(eob_blocks.shape, 10**6))
    items_val.append(ecode)
    items_len.append(elen)

    blk = np.concatenate(items_block)
    ordk = np.concatenate(items_ord)
    val = np.concatenate(items_val).astype(np.int64)
    length = np.concatenate(items_len).astype(np.int64)
    order = np.lexsort((ordk, blk))
    val, length = val[order], length[order]
    keep = length > 0
    val, length = val[keep], length[keep]
    total = int(length.sum())
    owner = np.repeat(np.arange(length.size), length)
    starts = np.cumsum(length) - length
    k = np.arange(total) - starts[owner]
    bits = ((val[owner] >> (length[owner] - 1 - k)) & 1).astype(np.uint8)
    pad = -total % 8
    bits = np.concatenate([bits, np.ones(pad, dtype=np.uint8)])
    scan = np.packbits(bits).tobytes().replace(b"\xff", b"\xff\x00")
    return _headers(h, w, ncomp, quants) + scan + b"\xff\xd9"


def _segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _headers(h: int, w: int, ncomp: int, quants: list[np.ndarray]) -> bytes:
    out = [b"\xff\xd8", _segment(0xE0, b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00")]
    for tid in range(1 if ncomp == 1 else 2):
        out.append(_segment(0xDB, bytes([tid]) + quants[tid][_ZIGZAG].astype(np.uint8).tobytes()))
    sof = struct.pack(">BHHB", 8, h, w, ncomp)
    for c in range(ncomp):
        sof += bytes([c + 1, 0x11, 0 if c == 0 else 1])
    out.append(_segment(0xC0, sof))
    tables = [(0x00, _DC_LUMA_BITS, _DC_LUMA_VALS), (0x10, _AC_LUMA_BITS, _AC_LUMA_VALS)]
    if ncomp > 1:
        tables += [(0x01, _DC_CHROMA_BITS, _DC_CHROMA_VALS), (0x11, _AC_CHROMA_BITS, _AC_CHROMA_VALS)]
    for tc, bits, vals in tables:
        out.append(_segment(0xC4, bytes([tc]) + bytes(bits) + bytes(vals)))
    sos = bytes([ncomp])
    for c in range(ncomp):
        sos += bytes([c + 1, 0x00 if c == 0 else 0x11])
    sos += b"\x00\x3f\x00"
    out.append(_segment(0xDA, sos))
    return b"".join(out)
