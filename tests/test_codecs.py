"""Byte-level helpers: CRC-32C, TFRecord framing, the Example wire format."""

from __future__ import annotations

import os
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import example as ex
from tessera.functions.crc32c import crc32c, crc32c_many, mask
from tessera.functions.tfrecord import BAD_CHECKSUM, EMPTY, OK, TRUNCATED, frame_records, scan_frames


def _bitwise_crc32c(data: bytes) -> int:
    c = 0xFFFFFFFF
    for b in data:
        c ^= b
        for _ in range(8):
            c = (c >> 1) ^ (0x82F63B78 if c & 1 else 0)
    return c ^ 0xFFFFFFFF


def test_crc32c_check_value():
    assert crc32c(b"123456789") == 0xE3069283
    assert crc32c(b"") == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=12))
def test_crc32c_matches_bitwise_definition(buffers):
    got = crc32c_many(buffers)
    assert [int(x) for x in got] == [_bitwise_crc32c(b) for b in buffers]


def test_crc32c_long_buffers():
    bufs = [os.urandom(n) for n in (4095, 4096, 4097, 70001)]
    assert [int(x) for x in crc32c_many(bufs)] == [_bitwise_crc32c(b) for b in bufs]


def test_frame_byte_vector():
    assert frame_records([b"abc"]).hex() == "0300000000000000" + "b099490e" + "616263" + "6e57f121"
    assert mask(crc32c(b"abc")) == 0x21F1576E


def test_scan_frames_outcomes():
    # Made up for the test: frames with flipped checksum bytes and files cut short.
    good = frame_records([b"one", b"", b"three"])
    bad_data = bytearray(good)
    bad_data[-1] ^= 0xFF
    bad_len = bytearray(frame_records([b"x"]))
    bad_len[8] ^= 0x01
    cut_header = good + b"\x05\x00\x00"
    cut_body = good + frame_records([b"payload"])[:-3]
    scans = scan_frames([good, bytes(bad_data), bytes(bad_len), cut_header, cut_body, b"", None])
    assert [s.status for s in scans] == [OK, BAD_CHECKSUM, BAD_CHECKSUM, TRUNCATED, TRUNCATED, EMPTY, EMPTY]
    assert [len(s.frames) for s in scans] == [3, 2, 0, 3, 3, 0, 0]
    assert scans[0].valid_bytes == len(good)
    assert scans[1].stop_index == 2
    assert scans[3].stop_index == 3 and scans[3].valid_bytes == len(good)


def test_scan_first_frame_only():
    data = frame_records([b"first", b"second"]) + b"junk"
    (scan,) = scan_frames([data], max_frames=1)
    assert scan.frames == [(12, 5)]
    assert scan.valid_bytes == 21


def test_example_byte_vector():
    encoded = ex.encode_example({"image/class/label": (ex.INT64, [7])})
    assert encoded.hex() == "0a1c0a1a0a11696d6167652f636c6173732f6c6162656c12051a030a0107"
    assert ex.decode_example(encoded) == {"image/class/label": (ex.INT64, [7])}


def _len_field(num: int, payload: bytes) -> bytes:
    out = bytearray([(num << 3) | 2])
    n = len(payload)
    while n >= 0x80:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out) + payload


def test_example_unpacked_and_negative_ints():
    # int64 list written unpacked (one varint field per value), with a negative value.
    neg = (-42) & 0xFFFFFFFFFFFFFFFF
    varint = bytearray()
    while neg >= 0x80:
        varint.append((neg & 0x7F) | 0x80)
        neg >>= 7
    varint.append(neg)
    ints = bytes([0x08, 0x07]) + bytes([0x08]) + bytes(varint)
    feature = _len_field(3, ints)
    entry = _len_field(1, b"k") + _len_field(2, feature)
    record = _len_field(1, _len_field(1, entry))
    assert ex.decode_example(record) == {"k": (ex.INT64, [7, -42])}


def test_example_floats_bytes_and_empty_feature():
    feats = {"f": (ex.FLOAT, [0.5, -2.0]), "b": (ex.BYTES, [b"x", b""]), "i": (ex.INT64, [])}
    decoded = ex.decode_example(ex.encode_example(feats))
    assert decoded["f"] == (ex.FLOAT, [0.5, -2.0])
    assert decoded["b"] == (ex.BYTES, [b"x", b""])
    assert decoded["i"] == (ex.INT64, [])
    no_list = _len_field(1, _len_field(1, _len_field(1, b"none") + _len_field(2, b"")))
    assert ex.decode_example(no_list) == {"none": (None, [])}


def test_example_unparsable_inputs():
    for junk in (b"\x0a\xff", b"\x07", bytes([0x0A, 0x05, 0x0A, 0x03, 0x0A, 0x01, 0xFF]), struct.pack("<Q", 2**63)):
        try:
            ex.decode_example(junk)
        except ex.DecodeError:
            continue
        raise AssertionError(f"accepted {junk!r}")


def test_example_unknown_fields_are_skipped():
    record = bytes([0x10, 0x05]) + _len_field(1, b"")
    assert ex.decode_example(record) == {}


def test_maps_encode_like_single_examples():
    lists = {"bytes_list": None, "float_list": None, "int64_list": None}
    maps = [
        {"z": lists | {"bytes_list": [b"x" * 300, b""]}, "a": lists | {"int64_list": [-1, 1 << 40]}, "é": lists | {"float_list": [0.5, -2.0]}},
        None, {}, {"empty": lists | {"int64_list": []}, "none": lists | {"bytes_list": []}}, {"k": lists | {"bytes_list": [b"y"]}},
    ]
    value = pa.struct([("bytes_list", pa.list_(pa.binary())), ("float_list", pa.list_(pa.float32())), ("int64_list", pa.list_(pa.int64()))])
    column = pa.array([None if m is None else list(m.items()) for m in maps], pa.map_(pa.string(), value))
    kinds = {"bytes_list": ex.BYTES, "float_list": ex.FLOAT, "int64_list": ex.INT64}
    expected = [None if m is None else ex.encode_example({k: next((kinds[n], x) for n, x in v.items() if x is not None) for k, v in m.items()}) for m in maps]
    assert ex.encode_maps(column).to_pylist() == expected
    assert ex.encode_maps(column[2:]).to_pylist() == expected[2:]
