"""Hand tables over as delimited text and load such files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.plans.films import films
from mlworks.session import shared_path
from mlworks.sources.files import delimited_record, record_fields

CATALOG_TEXTS = ["title", "release_date", "video_release_date", "url"]
GENRES = 19


def write_film_catalog(catalog: DataFrame, path: str) -> None:
    """One line per film: id, texts and a field for each genre flag."""
    texts = F.array(*[F.col(c).cast("string") for c in ("film_id", *CATALOG_TEXTS)])
    flags = F.coalesce(F.col("genre_flags").cast("array<string>"), F.array().cast("array<string>"))
    catalog.select(delimited_record(F.concat(texts, flags)).alias("value")).write.text(path)


def read_film_catalog(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Films with their declared types, and the lines with a wrong number of fields with the reason."""
    expected = 1 + len(CATALOG_TEXTS) + GENRES
    rows = spark.read.text(path).withColumn("fields", record_fields(F.col("value")))
    whole = F.size("fields") == expected
    loaded = rows.where(whole).select(
        F.col("fields")[0].cast("bigint").alias("film_id"),
        *[F.col("fields")[i].alias(name) for i, name in enumerate(CATALOG_TEXTS, start=1)],
        F.slice("fields", expected - GENRES + 1, GENRES).cast("array<tinyint>").alias("genre_flags"))
    reason = F.concat(F.size("fields").cast("string"), F.lit(f" fields instead of {expected}"))
    return loaded, rows.where(~whole).select(F.col("value").alias("line"), reason.alias("reason"))


def film_catalog_text_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The film catalog after a round trip through text files; malformed records are stored apart."""
    base = shared_path(spark, "film_catalog_text_exchange", fresh=True)
    write_film_catalog(films(spark, root), f"{base}/text")
    loaded, malformed = read_film_catalog(spark, f"{base}/text")
    malformed.write.parquet(f"{base}/malformed")
    return loaded
