"""JPEG header probing, the baseline JPEG encoder and Radiance HDR decoding."""

from __future__ import annotations

import os
import struct

import numpy as np

from tessera.functions import jpeg


def _segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _sof(marker: int, h: int, w: int, comps: int, precision: int = 8) -> bytes:
    return _segment(marker, struct.pack(">BHHB", precision, h, w, comps) + b"\x01\x11\x00" * comps)


def test_probe_frame_types_and_exif():
    exif = _segment(0xE1, b"Exif\x00\x00" + b"\x00" * 40)
    base = b"\xff\xd8" + exif + _sof(0xC0, 480, 640, 3) + _segment(0xDA, b"\x00" * 10)
    h = jpeg.probe(base)
    assert (h.width, h.height, h.components, h.progressive, h.packable) == (640, 480, 3, False, True)
    prog = jpeg.probe(b"\xff\xd8" + b"\xff\xff" + _sof(0xC2, 10, 20, 1))
    assert (prog.progressive, prog.components, prog.packable) == (True, 1, True)
    lossless = jpeg.probe(b"\xff\xd8" + _sof(0xC3, 10, 20, 3))
    assert lossless is not None and not lossless.packable
    twelve_bit = jpeg.probe(b"\xff\xd8" + _sof(0xC1, 10, 20, 3, precision=12))
    assert not twelve_bit.packable


def test_probe_rejects_non_jpegs():
    # Made up for the test: PNG bytes, a scan before any frame header, a JPEG cut short.
    png = b"\x89PNG\r\n\x1a\n" + b"\x00" * 30
    scan_first = b"\xff\xd8" + _segment(0xDA, b"\x00" * 4) + _sof(0xC0, 1, 1, 3)
    cut_before_header = b"\xff\xd8" + _segment(0xE0, b"JFIF\x00" + b"\x00" * 9)[:8]
    for data in (png, scan_first, cut_before_header, b"", None, b"\xff\xd8"):
        assert jpeg.probe(data) is None


def _imageio_decode(spark, folder: str, data: bytes):
    """Decode with the JDK's ImageIO: an independent JPEG decoder."""
    path = os.path.join(folder, "probe.jpg")
    with open(path, "wb") as f:
        f.write(data)
    jvm = spark.sparkContext._jvm
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.File(path))


def test_encoder_output_decodes_with_jdk(spark, scratch_dir):
    h, w = 37, 53
    yy, xx = np.mgrid[0:h, 0:w]
    rgb = np.stack([xx * 4, yy * 6, np.full_like(xx, 128)], axis=-1).astype(np.uint8)
    data = jpeg.encode(rgb, quality=95)
    hdr_probe = jpeg.probe(data)
    assert (hdr_probe.width, hdr_probe.height, hdr_probe.components) == (w, h, 3)
    img = _imageio_decode(spark, scratch_dir, data)
    assert (img.getWidth(), img.getHeight()) == (w, h)
    raster = img.getRaster()
    r, g, b = (raster.getSample(20, 10, band) for band in range(3))
    assert abs(r - 80) <= 8 and abs(g - 60) <= 8 and abs(b - 128) <= 8
    grey = _imageio_decode(spark, scratch_dir, jpeg.encode(np.full((9, 17), 200, dtype=np.uint8)))
    assert (grey.getWidth(), grey.getHeight()) == (17, 9)
    assert abs(grey.getRaster().getSample(3, 3, 0) - 200) <= 3


def _radiance(width: int, height: int, pixels: bytes, extra: bytes = b"") -> bytes:
    return b"#?RADIANCE\nFORMAT=32-bit_rle_rgbe\nEXPOSURE=2.0\n" + extra + b"\n" + f"-Y {height} +X {width}\n".encode() + pixels
