"""tf.Example wire format: decode to and encode from plain Python values.

An Example is ``Example{1: Features}``, ``Features{1: map<string, Feature>}``
and ``Feature{oneof 1: BytesList, 2: FloatList, 3: Int64List}``, each list
``{1: repeated value}``.  Decoding follows protobuf's rules: unknown fields
are skipped, a known field with an unexpected wire type is treated as
unknown, repeated scalars may be packed or not, the last map entry for a key
wins, the last oneof member wins, and a message field seen twice is merged.
Map keys are proto3 strings and must be valid UTF-8.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from collections.abc import Iterable

BYTES = "bytes"
FLOAT = "float"
INT64 = "int64"

_KIND_BY_FIELD = {1: BYTES, 2: FLOAT, 3: INT64}
_FIELD_BY_KIND = {BYTES: 1, FLOAT: 2, INT64: 3}


class DecodeError(ValueError):
    pass


def _varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= end or shift >= 70:
            raise DecodeError("bad varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            if shift == 63 and b > 1:
                raise DecodeError("varint overflow")
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7


def _fields(buf: bytes, pos: int, end: int) -> Iterable[tuple[int, int, object]]:
    """Yield (field number, wire type, value) where value is an int or a slice."""
    while pos < end:
        key, pos = _varint(buf, pos, end)
        num, wt = key >> 3, key & 7
        if num == 0:
            raise DecodeError("field number 0")
        if wt == 0:
            val, pos = _varint(buf, pos, end)
        elif wt == 1:
            if pos + 8 > end:
                raise DecodeError("cut fixed64")
            val = buf[pos : pos + 8]
            pos += 8
        elif wt == 2:
            n, pos = _varint(buf, pos, end)
            if n > end - pos:
                raise DecodeError("cut length-delimited")
            val = (pos, pos + n)
            pos += n
        elif wt == 5:
            if pos + 4 > end:
                raise DecodeError("cut fixed32")
            val = buf[pos : pos + 4]
            pos += 4
        elif wt == 3:
            pos = _skip_group(buf, pos, end, num)
            continue
        else:
            raise DecodeError("bad wire type")
        yield num, wt, val


def _skip_group(buf: bytes, pos: int, end: int, num: int) -> int:
    while True:
        if pos >= end:
            raise DecodeError("unterminated group")
        key, pos = _varint(buf, pos, end)
        fnum, wt = key >> 3, key & 7
        if wt == 4:
            if fnum != num:
                raise DecodeError("mismatched group end")
            return pos
        if fnum == 0:
            raise DecodeError("field number 0")
        if wt == 0:
            _, pos = _varint(buf, pos, end)
        elif wt == 1:
            pos += 8
        elif wt == 2:
            n, pos = _varint(buf, pos, end)
            pos += n
        elif wt == 5:
            pos += 4
        elif wt == 3:
            pos = _skip_group(buf, pos, end, fnum)
            continue
        else:
            raise DecodeError("bad wire type")
        if pos > end:
            raise DecodeError("cut field")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _list_values(buf: bytes, start: int, end: int, kind: str, values: list, keep: bool = True) -> None:
    for num, wt, val in _fields(buf, start, end):
        if num != 1:
            continue
        if kind == BYTES:
            if wt == 2:
                values.append(bytes(buf[val[0] : val[1]]) if keep else None)
        elif kind == INT64:
            if wt == 0:
                values.append(_signed(val))
            elif wt == 2:
                p, e = val
                while p < e:
                    v, p = _varint(buf, p, e)
                    values.append(_signed(v))
        else:
            if wt == 5:
                values.append(struct.unpack("<f", val)[0])
            elif wt == 2:
                p, e = val
                if (e - p) % 4:
                    raise DecodeError("packed float length")
                values.extend(struct.unpack(f"<{(e - p) // 4}f", buf[p:e]))


def _feature(buf: bytes, start: int, end: int, current: tuple[str | None, list] | None, keep: bool = True):
    kind, values = current if current is not None else (None, [])
    for num, wt, val in _fields(buf, start, end):
        if num in _KIND_BY_FIELD and wt == 2:
            new_kind = _KIND_BY_FIELD[num]
            if new_kind != kind:
                kind, values = new_kind, []
            _list_values(buf, val[0], val[1], kind, values, keep)
    return kind, values


def decode_example(buf: bytes, only: frozenset[str] | None = None) -> dict[str, tuple[str | None, list]]:
    """Feature map of a serialised Example: key -> (kind or None, values).

    With ``only``, features under other keys are still checked (a malformed
    one makes the whole record unparsable) but left out of the result.
    """
    buf = bytes(buf)
    end = len(buf)
    features: dict[str, tuple[str | None, list]] = {}
    for num, wt, val in _fields(buf, 0, end):
        if num != 1 or wt != 2:
            continue
        for fnum, fwt, fval in _fields(buf, val[0], val[1]):
            if fnum != 1 or fwt != 2:
                continue
            key = b""
            feat_slices = []
            for enum, ewt, evalue in _fields(buf, fval[0], fval[1]):
                if enum == 1 and ewt == 2:
                    key = buf[evalue[0] : evalue[1]]
                elif enum == 2 and ewt == 2:
                    feat_slices.append(evalue)
            try:
                text = key.decode("utf-8")
            except UnicodeDecodeError as exc:
                raise DecodeError("map key is not UTF-8") from exc
            wanted = only is None or text in only
            feat = None
            for s, e in feat_slices:
                feat = _feature(buf, s, e, feat, wanted)
            if wanted:
                features[text] = feat if feat is not None else (None, [])
    return features


def _put_varint(out: bytearray, v: int) -> None:
    v &= 0xFFFFFFFFFFFFFFFF
    while v >= 0x80:
        out.append((v & 0x7F) | 0x80)
        v >>= 7
    out.append(v)


def _put_len(out: bytearray, field_no: int, payload: bytes) -> None:
    _put_varint(out, (field_no << 3) | 2)
    _put_varint(out, len(payload))
    out += payload


def encode_feature(kind: str | None, values: list) -> bytes:
    """One feature; without a kind it holds no list at all."""
    if kind is None:
        return b""
    body = bytearray()
    if kind == BYTES:
        for v in values:
            _put_len(body, 1, bytes(v))
    elif kind == INT64:
        if values:
            packed = bytearray()
            for v in values:
                _put_varint(packed, int(v))
            _put_len(body, 1, bytes(packed))
    elif kind == FLOAT:
        if values:
            _put_len(body, 1, struct.pack(f"<{len(values)}f", *values))
    else:
        raise ValueError(f"unknown feature kind {kind!r}")
    out = bytearray()
    _put_len(out, _FIELD_BY_KIND[kind], bytes(body))
    return bytes(out)


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    """Serialise a feature map; keys are written in sorted order for stable bytes."""
    feats = bytearray()
    for key in sorted(features):
        kind, values = features[key]
        entry = bytearray()
        _put_len(entry, 1, key.encode("utf-8"))
        _put_len(entry, 2, encode_feature(kind, values))
        _put_len(feats, 1, bytes(entry))
    out = bytearray()
    _put_len(out, 1, bytes(feats))
    return bytes(out)


class _Lists:
    """One kind of value lists of all features of a batch, read from its Arrow buffers."""

    def __init__(self, lists: pa.ListArray):
        self.valid = lists.is_valid().to_pylist()
        self.offsets = lists.offsets.to_pylist()
        self.values = lists.values

    def of(self, entry: int) -> list:
        return self.values.slice(self.offsets[entry], self.offsets[entry + 1] - self.offsets[entry]).to_pylist()


class _Bytes(_Lists):
    """Byte values as views of the batch's data, never as copies."""

    def __init__(self, lists: pa.ListArray):
        super().__init__(lists)
        if self.values.null_count:
            raise ValueError("a bytes feature holds a null value")
        _, ends, data = self.values.buffers()
        self.ends = np.frombuffer(ends, "<i4")[self.values.offset :].tolist() if ends else [0]
        self.data = memoryview(data) if data else memoryview(b"")

    def of(self, entry: int) -> list:
        return [self.data[self.ends[v] : self.ends[v + 1]] for v in range(self.offsets[entry], self.offsets[entry + 1])]


def _head(field_no: int, size: int) -> bytes:
    out = bytearray()
    _put_varint(out, (field_no << 3) | 2)
    _put_varint(out, size)
    return bytes(out)


def _enclosed(field_no: int, parts: list, size: int) -> tuple[list, int]:
    head = _head(field_no, size)
    return [head, *parts], len(head) + size


def encode_maps(features: pa.MapArray) -> pa.BinaryArray:
    """Serialise a column of feature maps, byte for byte as ``encode_example`` does.

    Only sizes and small values are worked out per feature; image bytes go from
    the incoming batch to the outgoing one in a single copy.
    """
    offsets, present = features.offsets.to_pylist(), features.is_valid().to_pylist()
    keys, values = features.keys.to_pylist(), features.items
    raw, floats, ints = (kind(values.field(name)) for kind, name in ((_Bytes, "bytes_list"), (_Lists, "float_list"), (_Lists, "int64_list")))

    def feature(entry: int) -> tuple[list, int]:
        if raw.valid[entry]:
            parts, size = [], 0
            for view in raw.of(entry):
                parts += [_head(1, len(view)), view]
                size += len(parts[-2]) + len(view)
            return _enclosed(_FIELD_BY_KIND[BYTES], parts, size)
        for kind, lists in ((FLOAT, floats), (INT64, ints)):
            if lists.valid[entry]:
                encoded = encode_feature(kind, lists.of(entry))
                return [encoded], len(encoded)
        raise ValueError(f"feature {keys[entry]!r} holds no list")

    out, ends = bytearray(), [0]
    for row, known in enumerate(present):
        parts, size = [], 0
        for entry in sorted(range(offsets[row], offsets[row + 1]), key=keys.__getitem__) if known else ():
            name = keys[entry].encode()
            value, value_size = _enclosed(2, *feature(entry))
            whole, whole_size = _enclosed(1, [_head(1, len(name)), name, *value], len(_head(1, len(name))) + len(name) + value_size)
            parts += whole
            size += whole_size
        if known:
            for part in _enclosed(1, parts, size)[0]:
                out += part
        ends.append(len(out))
    validity = pa.array(present, pa.bool_()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(present), [validity, pa.py_buffer(np.array(ends, "<i4")), pa.py_buffer(out)])
