"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips footer-based inference, fixes the column
types a job relies on and fails early when a delivered file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mlworks.session import table_path

# Numeric page columns that the crawl delivers as text, in their table order.
PAGE_NUMERIC_COLUMNS = [
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
    "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased",
    "frameTagRatio", "hasDomainLink", "html_ratio", "image_ratio", "is_news",
    "lengthyLinkDomain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "numberOfLinks", "numwords_in_url",
    "parametrizedLinkRatio", "spelling_errors_ratio",
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IMAGE_TYPE = _struct(
    ("origin", T.StringType()), ("height", T.IntegerType()), ("width", T.IntegerType()),
    ("nChannels", T.IntegerType()), ("mode", T.IntegerType()), ("data", T.BinaryType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "viewers": _struct(
        ("user_id", T.LongType()), ("age", T.IntegerType()), ("gender", T.StringType()),
        ("occupation", T.StringType()), ("zip_code", T.StringType()),
    ),
    "films": _struct(
        ("film_id", T.LongType()), ("title", T.StringType()), ("release_date", T.StringType()),
        ("video_release_date", T.StringType()), ("url", T.StringType()),
        ("genre_flags", T.ArrayType(T.ByteType())),
    ),
    "genres": _struct(("name", T.StringType()), ("genre_index", T.IntegerType())),
    "ratings": _struct(
        ("user_id", T.LongType()), ("film_id", T.LongType()), ("rating", T.IntegerType()),
        ("rated_at", T.LongType()),
    ),
    "purchase_log": _struct(
        ("purchase_id", T.LongType()), ("received_at", T.TimestampType()),
        ("user_name", T.StringType()), ("product", T.StringType()), ("price", T.DoubleType()),
    ),
    "web_pages": _struct(
        ("url", T.StringType()), ("urlid", T.LongType()), ("boilerplate", T.StringType()),
        ("alchemy_category", T.StringType()), ("alchemy_category_score", T.StringType()),
        *[(c, T.StringType()) for c in PAGE_NUMERIC_COLUMNS],
        ("label", T.IntegerType()),
    ),
    "bike_hours": _struct(
        ("instant", T.LongType()), ("station_id", T.LongType()), ("dteday", T.StringType()),
        ("season", T.IntegerType()), ("yr", T.IntegerType()), ("mnth", T.IntegerType()),
        ("hr", T.IntegerType()), ("holiday", T.IntegerType()), ("weekday", T.IntegerType()),
        ("workingday", T.IntegerType()), ("weathersit", T.IntegerType()),
        ("temp", T.DoubleType()), ("atemp", T.DoubleType()), ("hum", T.DoubleType()),
        ("windspeed", T.DoubleType()), ("casual", T.IntegerType()),
        ("registered", T.IntegerType()), ("cnt", T.IntegerType()),
    ),
    "posts": _struct(
        ("post_id", T.LongType()), ("newsgroup", T.StringType()), ("path", T.StringType()),
        ("text", T.StringType()),
    ),
    "signal_lines": _struct(
        ("line_id", T.LongType()), ("received_at", T.TimestampType()), ("line", T.StringType()),
    ),
    "faces": _struct(
        ("face_id", T.LongType()), ("person", T.StringType()), ("file_name", T.StringType()),
        ("image", IMAGE_TYPE),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Open table ``name`` as a file stream with its declared schema.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its parent folder restricted to that file name,
    since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
