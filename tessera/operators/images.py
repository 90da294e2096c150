"""Image operators: header probes, HDR conversion and tf.Example building.

Byte-level work runs in Arrow-batched UDFs (no per-row serialisation); the
feature maps themselves are built and merged with Spark's map functions, and
only the final serialisation to bytes goes back to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import example as ex
from tessera.functions import hdr, jpeg
from tessera.sources.records import FEATURE_TYPE

JPEG_PROBE = T.StructType(
    [
        T.StructField("readable", T.BooleanType()),
        T.StructField("marker", T.IntegerType()),
        T.StructField("precision", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("components", T.IntegerType()),
        T.StructField("progressive", T.BooleanType()),
        T.StructField("packable", T.BooleanType()),
    ]
)

HDR_PROBE = T.StructType(
    [
        T.StructField("readable", T.BooleanType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("format", T.StringType()),
        T.StructField("exposure", T.DoubleType()),
    ]
)

CONVERTED = T.StructType(
    [
        T.StructField("jpeg", T.BinaryType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

_JPEG_PROBE_ARROW = pa.struct(
    [
        ("readable", pa.bool_()),
        ("marker", pa.int32()),
        ("precision", pa.int32()),
        ("width", pa.int32()),
        ("height", pa.int32()),
        ("components", pa.int32()),
        ("progressive", pa.bool_()),
        ("packable", pa.bool_()),
    ]
)
_HDR_PROBE_ARROW = pa.struct(
    [("readable", pa.bool_()), ("width", pa.int32()), ("height", pa.int32()), ("format", pa.string()), ("exposure", pa.float64())]
)
_CONVERTED_ARROW = pa.struct([("jpeg", pa.binary()), ("width", pa.int32()), ("height", pa.int32())])


def _jpeg_probe_values(contents: Iterable[bytes | None]) -> list[dict]:
    out = []
    for c in contents:
        if c is None:
            out.append(None)
            continue
        h = jpeg.probe(c)
        if h is None:
            out.append({"readable": False})
        else:
            out.append(
                {
                    "readable": True,
                    "marker": h.marker,
                    "precision": h.precision,
                    "width": h.width,
                    "height": h.height,
                    "components": h.components,
                    "progressive": h.progressive,
                    "packable": h.packable,
                }
            )
    return out


@F.arrow_udf(JPEG_PROBE)
def probe_jpeg(content: pa.Array) -> pa.Array:
    """Frame-header fields of JPEG bytes; pixels are not decoded."""
    return pa.array(_jpeg_probe_values(content.to_pylist()), _JPEG_PROBE_ARROW)


def _hdr_probe_values(contents: Iterable[bytes | None]) -> list[dict]:
    out = []
    for c in contents:
        if c is None:
            out.append(None)
            continue
        h = hdr.parse_header(c)
        if h is None or hdr.decode_pixels(c, h) is None:
            out.append({"readable": False})
        else:
            out.append({"readable": True, "width": h.width, "height": h.height, "format": h.format, "exposure": h.exposure})
    return out


@F.arrow_udf(HDR_PROBE)
def probe_hdr(content: pa.Array) -> pa.Array:
    """Header fields of Radiance HDR bytes; readable only when all pixels decode."""
    return pa.array(_hdr_probe_values(content.to_pylist()), _HDR_PROBE_ARROW)


def hdr_converter(exposure: float = 0.0, gamma: float | None = None, resize: float | None = None, quality: int = 92):
    """An Arrow UDF turning HDR bytes into baseline JPEG bytes with the given options.

    Radiance values are scaled by 2**exposure, clamped, and encoded as sRGB
    (or with ``gamma``); ``resize`` scales both sides.  Unreadable input
    gives a null struct.
    """
    if not 1 <= quality <= 100:
        raise ValueError("quality must be within 1..100")
    if resize is not None and resize <= 0:
        raise ValueError("resize must be positive")
    if gamma is not None and gamma <= 0:
        raise ValueError("gamma must be positive")

    @F.arrow_udf(CONVERTED)
    def convert(content: pa.Array) -> pa.Array:
        out = []
        for c in content.to_pylist():
            h = hdr.parse_header(c)
            px = hdr.decode_pixels(c, h) if h is not None else None
            if px is None:
                out.append(None)
                continue
            img = hdr.tone_map(hdr.rgbe_to_float(px), exposure=exposure, gamma=gamma, resize=resize)
            if max(img.shape[:2]) > 0xFFFF:  # more than a JPEG header can state
                out.append(None)
                continue
            out.append({"jpeg": jpeg.encode(img, quality), "width": img.shape[1], "height": img.shape[0]})
        return pa.array(out, _CONVERTED_ARROW)

    return convert


# ---------------------------------------------------------------------------
# Feature maps


def bytes_feature(value: Column) -> Column:
    return F.struct(
        F.array(value.cast("binary")).alias("bytes_list"),
        F.lit(None).cast("array<float>").alias("float_list"),
        F.lit(None).cast("array<bigint>").alias("int64_list"),
    ).cast(FEATURE_TYPE)


def int64_feature(value: Column) -> Column:
    return F.struct(
        F.lit(None).cast("array<binary>").alias("bytes_list"),
        F.lit(None).cast("array<float>").alias("float_list"),
        F.array(value.cast("bigint")).alias("int64_list"),
    ).cast(FEATURE_TYPE)


def image_examples(df: DataFrame, label: int | Column = 1002, path: str = "path", content: str = "content") -> DataFrame:
    """Add ``features``: the eight standard image features of each row.

    Needs ``width`` and ``height`` (from the frame header).  Colorspace is
    always 'RGB' and channels 3, as the packing job writes them.
    """
    label_col = label if isinstance(label, Column) else F.lit(label)
    feats = F.create_map(
        F.lit("image/colorspace"), bytes_feature(F.lit("RGB")),
        F.lit("image/width"), int64_feature(F.col("width")),
        F.lit("image/height"), int64_feature(F.col("height")),
        F.lit("image/channels"), int64_feature(F.lit(3)),
        F.lit("image/format"), bytes_feature(F.lit("JPEG")),
        F.lit("image/filename"), bytes_feature(F.col(path)),
        F.lit("image/encoded"), bytes_feature(F.col(content)),
        F.lit("image/class/label"), int64_feature(label_col),
    )
    return df.withColumn("features", feats)


def parse_constant_features(items: Iterable[str] | None) -> dict[str, str]:
    """``key=value`` items split at the first '='; items without '=' are ignored; last wins."""
    out: dict[str, str] = {}
    for item in items or []:
        if "=" in item:
            k, v = item.split("=", 1)
            out[k] = v
    return out


def override_features(features: Column, extra: Column, keys: list[str]) -> Column:
    """Entries of ``extra`` replace those of ``features`` with the same keys."""
    kept = F.map_filter(features, lambda k, v: ~k.isin(keys)) if keys else features
    return F.map_concat(kept, extra)


def with_constant_features(df: DataFrame, items: Iterable[str] | None) -> DataFrame:
    """Add string features from ``key=value`` items, overriding standard ones."""
    consts = parse_constant_features(items)
    if not consts:
        return df
    extra = F.create_map(*[x for k, v in consts.items() for x in (F.lit(k), bytes_feature(F.lit(v)))])
    return df.withColumn("features", override_features(F.col("features"), extra, list(consts)))


def with_background_features(df: DataFrame, bg_path: str, bg_content: str, bg_label: Column | int = 1003) -> DataFrame:
    """Add background filename, bytes and label where a background was found."""
    label_col = bg_label if isinstance(bg_label, Column) else F.lit(bg_label)
    keys = ["image/bg_filename", "image/bg_encoded", "image/class/bg_label"]
    extra = F.create_map(
        F.lit(keys[0]), bytes_feature(F.col(bg_path)),
        F.lit(keys[1]), bytes_feature(F.col(bg_content)),
        F.lit(keys[2]), int64_feature(label_col),
    )
    return df.withColumn(
        "features",
        F.when(F.col(bg_content).isNotNull(), override_features(F.col("features"), extra, keys)).otherwise(F.col("features")),
    )


@F.arrow_udf(T.BinaryType())
def encode_examples(features: pa.Array) -> pa.Array:
    """Serialise feature maps as tf.Example bytes, keys in sorted order."""
    return ex.encode_maps(features)


def mirror_paths(df: DataFrame, out_root: str, ext: str = ".jpeg", rel_path: str = "rel_path") -> DataFrame:
    """Add ``dest_rel_path`` and ``dest_path``: same directories, only the last extension swapped."""
    from tessera.functions.paths import replace_extension

    dest = replace_extension(rel_path, ext)
    return df.withColumn("dest_rel_path", dest).withColumn("dest_path", F.concat(F.lit(out_root.rstrip("/") + "/"), dest))


def convert_hdr(df: DataFrame, content: str = "content", exposure: float = 0.0, gamma: float | None = None,
                resize: float | None = None, quality: int = 92) -> DataFrame:
    """Add ``jpeg``, ``width`` and ``height`` converted from HDR bytes (null when unreadable)."""
    converted = hdr_converter(exposure=exposure, gamma=gamma, resize=resize, quality=quality)(F.col(content))
    return df.withColumn("_converted", converted).select(
        "*", F.col("_converted.jpeg").alias("jpeg"), F.col("_converted.width").alias("width"), F.col("_converted.height").alias("height")
    ).drop("_converted")
