"""Byte formats checked against independent implementations: the JDK and protobuf."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from tessera.functions import example as ex
from tessera.functions.crc32c import crc32c_many
from tessera.functions.tfrecord import scan_frames


def test_crc32c_matches_the_jdk(spark):
    jvm = spark.sparkContext._jvm
    rng = random.Random(11)
    buffers = [bytes(rng.getrandbits(8) for _ in range(n)) for n in (0, 1, 7, 8, 63, 64, 65, 1000, 5000)]
    ours = [int(x) for x in crc32c_many(buffers)]
    for data, mine in zip(buffers, ours):
        crc = jvm.java.util.zip.CRC32C()
        crc.update(bytearray(data))
        assert crc.getValue() == mine


def _example_class():
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory

    f = descriptor_pb2.FileDescriptorProto(name="example_check.proto", package="check", syntax="proto3")

    def message(name, fields):
        m = f.message_type.add(name=name)
        for num, fname, ftype, label, type_name in fields:
            fd = m.field.add(name=fname, number=num, type=ftype, label=label)
            if type_name:
                fd.type_name = type_name
        return m

    T, L = descriptor_pb2.FieldDescriptorProto, descriptor_pb2.FieldDescriptorProto
    message("BytesList", [(1, "value", T.TYPE_BYTES, L.LABEL_REPEATED, None)])
    message("FloatList", [(1, "value", T.TYPE_FLOAT, L.LABEL_REPEATED, None)])
    message("Int64List", [(1, "value", T.TYPE_INT64, L.LABEL_REPEATED, None)])
    feature = message(
        "Feature",
        [
            (1, "bytes_list", T.TYPE_MESSAGE, L.LABEL_OPTIONAL, ".check.BytesList"),
            (2, "float_list", T.TYPE_MESSAGE, L.LABEL_OPTIONAL, ".check.FloatList"),
            (3, "int64_list", T.TYPE_MESSAGE, L.LABEL_OPTIONAL, ".check.Int64List"),
        ],
    )
    feature.oneof_decl.add(name="kind")
    for fd in feature.field:
        fd.oneof_index = 0
    features = message("Features", [(1, "feature", T.TYPE_MESSAGE, L.LABEL_REPEATED, ".check.Features.FeatureEntry")])
    entry = features.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=T.TYPE_STRING, label=L.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=T.TYPE_MESSAGE, label=L.LABEL_OPTIONAL, type_name=".check.Feature")
    message("Example", [(1, "features", T.TYPE_MESSAGE, L.LABEL_OPTIONAL, ".check.Features")])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("check.Example"))


def test_example_decoder_matches_protobuf(small):
    Example = _example_class()
    from google.protobuf.message import DecodeError

    rows = pq.read_table(os.path.join(small, "shard_files.parquet")).to_pylist()
    checked = 0
    for row in rows:
        (scan,) = scan_frames([row["content"]])
        for off, n in scan.frames:
            rec = row["content"][off : off + n]
            try:
                msg = Example.FromString(rec)
            except DecodeError:
                with pytest.raises(ex.DecodeError):
                    ex.decode_example(rec)
                continue
            theirs = {}
            for key, feat in msg.features.feature.items():
                kind = feat.WhichOneof("kind")
                if kind is None:
                    theirs[key] = (None, [])
                else:
                    name = {"bytes_list": ex.BYTES, "float_list": ex.FLOAT, "int64_list": ex.INT64}[kind]
                    theirs[key] = (name, list(getattr(feat, kind).value))
            assert ex.decode_example(rec) == theirs
            checked += 1
    assert checked > 0


def test_jpeg_probe_matches_jdk_headers(spark, small, scratch_dir):
    from tessera.functions import jpeg

    jvm = spark.sparkContext._jvm
    rows = pq.read_table(os.path.join(small, "image_files.parquet")).to_pylist()
    compared = 0
    for i, row in enumerate(rows):
        name = row["rel_path"].lower()
        if not name.endswith((".jpg", ".jpeg")):
            continue
        header = jpeg.probe(row["content"])
        path = os.path.join(scratch_dir, f"{i}.jpg")
        with open(path, "wb") as f:
            f.write(row["content"])
        stream = jvm.javax.imageio.ImageIO.createImageInputStream(jvm.java.io.File(path))
        readers = jvm.javax.imageio.ImageIO.getImageReaders(stream)
        jdk_size = None
        if readers.hasNext():
            reader = readers.next()
            reader.setInput(stream)
            try:
                jdk_size = (reader.getWidth(0), reader.getHeight(0))
            except Exception:
                jdk_size = None
        stream.close()
        if header is not None and header.packable:
            assert jdk_size == (header.width, header.height), row["rel_path"]
            compared += 1
        elif jdk_size is not None and row["content"][:2] == b"\xff\xd8":
            # The JDK finds a size only where our probe found a frame header too.
            assert header is not None, row["rel_path"]
    assert compared > 0
