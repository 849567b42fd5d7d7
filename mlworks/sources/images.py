"""Decoded images written as ordinary PNG files, in one folder per group."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from mlworks.session import ship_package
from mlworks.sources.files import read_images


def encode_png(height: int, width: int, channels: int, data: bytes) -> bytes:
    """A PNG file from row-major pixels of one grey channel, or of blue, green and red."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)[:, :, ::-1].reshape(height, -1)
    lines = np.pad(pixels, ((0, 0), (1, 0))).tobytes()  # a 0 before each line: stored unfiltered

    def chunk(name: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))

    header = struct.pack(">IIBBBBB", width, height, 8, 0 if channels == 1 else 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


class PngFiles(DataSource):
    """``df.write.format("png_files").save(folder)``: one file ``folder/<folder>/<name>.png`` per row.

    Rows have ``folder``, ``name``, ``height``, ``width``, ``nChannels`` and
    ``data``. A name decides its file alone, so writing again, or a task's
    second attempt, replaces files with equal ones.
    """

    @classmethod
    def name(cls) -> str:
        return "png_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _PngWriter(self.options["path"])


class _PngWriter(DataSourceWriter):
    def __init__(self, path: str):
        self._path = path

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self._path)
        made: set[str] = set()
        for row in iterator:
            if row["folder"] not in made:
                store.create_dir(f"{root}/{row['folder']}", recursive=True)
                made.add(row["folder"])
            with store.open_output_stream(f"{root}/{row['folder']}/{row['name']}.png") as out:
                out.write(encode_png(row["height"], row["width"], row["nChannels"], bytes(row["data"])))
        return WriterCommitMessage()


def unwritable(image: str) -> Column:
    """Why an image can't be written to a file; null if it can."""
    height, width, channels, data = (F.col(f"{image}.{part}") for part in ("height", "width", "nChannels", "data"))
    size = height.cast("long") * width * channels
    return (F.when(~F.coalesce((height > 0) & (width > 0), F.lit(False)), "size")
            .when(~F.coalesce(channels.isin(1, 3), F.lit(False)), "channels")
            .when(~F.coalesce(F.length(data) == size, F.lit(False)), "data"))


def write_image_files(df: DataFrame, image: str, key: str, group: str, folder: str) -> None:
    """Write images to PNG files named by their ``key``, in a folder per ``group``.

    Folder names are URL-encoded with ``~`` for ``%``; an empty group is ``~``.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(PngFiles)
    name = F.when(F.col(group) == "", "~").otherwise(F.translate(F.url_encode(F.col(group)), "%", "~"))
    (df.select(name.alias("folder"), F.col(key).cast("string").alias("name"), f"{image}.height", f"{image}.width",
               f"{image}.nChannels", f"{image}.data").write.format("png_files").mode("append").save(folder))


def read_image_files(spark: SparkSession, folder: str, key: str, group: str) -> DataFrame:
    """``(key, group, height, width, nChannels, data)`` of the files that :func:`write_image_files` wrote."""
    parts = F.split("image.origin", "/")
    name = F.element_at(parts, -2)
    return read_images(spark, f"{folder}/*").select(
        F.regexp_extract(F.element_at(parts, -1), r"^(.*)\.png$", 1).alias(key),
        F.when(name == "~", "").otherwise(F.url_decode(F.translate(name, "~", "%"))).alias(group),
        "image.height", "image.width", "image.nChannels", "image.data")
