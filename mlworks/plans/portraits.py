"""Jobs over the portrait archive (``faces``): grey pixel vectors and eigenfaces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.functions.arrays import list_column, row_slices, vector_rows
from mlworks.operators.features import image_features
from mlworks.operators.linalg import NUMBERS_AT_ONCE, fix_signs, map_rows, randomised_svd, row_matrix
from mlworks.operators.neighbours import nearest_other
from mlworks.operators.vectors import dimension_stats, standardize
from mlworks.session import shared_path, written_once
from mlworks.sources.images import read_image_files, unwritable, write_image_files
from mlworks.sources.tables import read_table

IMAGE_SIDE = 50
AGREEMENT_COLUMNS = ("component int, singular_value double, approx_singular_value double, alignment double, "
                     "agreeing long")


def portrait_pixels(spark: SparkSession, root: str, side: int = IMAGE_SIDE) -> DataFrame:
    """face_id and the grey, resized, row-major pixels of every portrait that decoded."""
    faces = read_table(spark, root, "faces")
    return image_features(faces, "image", side, side, key="face_id", out="pixels")


def eigenfaces(pixels: DataFrame, k: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Leading singular values and right singular vectors of the centred pixel matrix.

    The mean face is a per-pixel aggregate; the SVD runs on Spark's
    distributed row matrix, so only k vectors of length d reach the driver.
    """
    centred = standardize(pixels, "pixels", "centred", with_mean=True, with_std=False,
                          stats=dimension_stats(pixels, "pixels"))
    n = centred.count()
    d = len(centred.first().centred) if n else 0
    k = max(0, min(k, n, d))
    if k == 0:
        return np.array([]), np.zeros((d, 0))
    svd = row_matrix(centred, "centred").computeSVD(k, computeU=False)
    values = np.asarray(svd.s.toArray())
    vectors = fix_signs(np.asarray(svd.V.toArray()))
    order = np.argsort(values)[::-1]
    return values[order], vectors[:, order]


def portrait_eigenfaces(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Leading eigenfaces of the centred 50x50 grey portraits with their singular values."""
    pixels = portrait_pixels(spark, root).cache()
    values, vectors = eigenfaces(pixels, k)
    total = float(np.sum(values ** 2)) or 1.0
    rows = [(i + 1, float(v), float(v * v / total), [float(x) for x in vectors[:, i]])
            for i, v in enumerate(values)]
    out = spark.createDataFrame(rows, "component int, singular_value double, share_of_leading double, "
                                      "eigenface array<double>")
    out.write.mode("overwrite").parquet(shared_path(spark, "portrait_eigenfaces", fresh=True))
    pixels.unpersist()
    return out


def portrait_projection(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each portrait's coordinates on the ``k`` leading eigenfaces and its distance from their span."""
    faces = read_table(spark, root, "faces").dropDuplicates(["face_id"])
    pixels = written_once(image_features(faces, "image", IMAGE_SIDE, IMAGE_SIDE, "face_id", resize="nearest"),
                          "portrait_projection", "pixels")
    _, vectors = eigenfaces(pixels, k)
    mean = np.array([r["m"] for r in pixels.select(F.posexplode("pixels").alias("i", "x")).groupBy("i")
                    .agg(F.avg("x").alias("m")).orderBy("i").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, len(mean), NUMBERS_AT_ONCE):
            centred = vector_rows(part.column("pixels")) - mean
            scores = centred @ vectors
            residual = np.linalg.norm(centred - scores @ vectors.T, axis=1)
            padded = np.pad(scores, ((0, 0), (0, k - scores.shape[1])))
            yield pa.RecordBatch.from_arrays([part.column("face_id"), list_column(padded), pa.array(residual)],
                                             ["face_id", "scores", "residual"])

    projected = pixels.mapInArrow(run, "face_id long, scores array<double>, residual double")
    return projected.join(faces.select("face_id", "person"), "face_id").select("face_id", "person", "scores", "residual")


def portrait_person_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Name the person in each portrait by the portrait whose eigenface scores are most similar.

    How many portraits are named right, among people with several of them, is
    written next to the result.
    """
    scores = written_once(portrait_projection(spark, root).select("face_id", "person", "scores"), "portrait_person_recognition", "scores")
    people = scores.select(F.col("face_id").alias("match_face_id"), F.col("person").alias("matched_person"))
    named = written_once(
        scores.select("face_id", "person")
        .join(nearest_other(scores, "face_id", "scores").withColumnRenamed("match", "match_face_id"), "face_id")
        .join(people, "match_face_id", "left")
        .select("face_id", "person", "match_face_id", "matched_person", "distance",
                (F.col("person") == F.col("matched_person")).alias("correct")), "portrait_person_recognition", "matches")
    (named.groupBy("person").agg(F.count(F.lit(1)).alias("portraits"), F.count_if("correct").alias("correct")).where("portraits > 1")
     .agg(F.sum("portraits").alias("portraits"), (F.sum("correct") / F.sum("portraits")).alias("share_correct"))
     .write.parquet(shared_path(spark, "portrait_person_recognition", "report", fresh=True)))
    return named


def portrait_projection_agreement(spark: SparkSession, root: str, k: int = 10, tolerance: float = 0.01) -> DataFrame:
    """Compare the eigenfaces of a randomised decomposition, fit for very wide images, with the exact ones.

    Per component: both singular values, how well the directions agree, and
    how many portraits get the same score up to ``tolerance`` of the singular
    value.
    """
    faces = read_table(spark, root, "faces").dropDuplicates(["face_id"])
    pixels = written_once(image_features(faces, "image", IMAGE_SIDE, IMAGE_SIDE, "face_id", resize="nearest"),
                          "portrait_projection_agreement", "pixels")
    entries = pixels.select(F.col("face_id").alias("row"), F.posexplode("pixels").alias("column", "value"))
    found = randomised_svd(entries, k, centre=True)
    exact_values, exact = eigenfaces(pixels, k)
    known = exact_values > 1e-6 * max(exact_values, default=0.0)
    exact_values, exact = exact_values[known], exact[:, known]
    n = min(len(exact_values), len(found.values))
    directions = np.zeros((exact.shape[0], len(found.values)))
    for r in found.directions.toLocalIterator():
        directions[r["column"]] = r["v"]
    products = (exact[:, :n] * directions[:, :n]).sum(axis=0)
    if not n:
        return spark.createDataFrame([], AGREEMENT_COLUMNS)
    mean = np.array([r["m"] for r in entries.groupBy("column").agg(F.avg("value").alias("m")).orderBy("column").collect()])
    centred = pixels.select("face_id", F.col("pixels").alias("v"))
    scores = map_rows(centred, "v", mean, exact[:, :n] * np.where(products < 0, -1.0, 1.0))
    limits = F.array(*[F.lit(float(value) * tolerance) for value in exact_values[:n]])
    agreeing = (scores.join(found.scores.select(F.col("row").alias("face_id"), F.slice("v", 1, n).alias("w")), "face_id")
                .select(F.posexplode(F.zip_with(F.zip_with("v", "w", lambda a, b: F.abs(a - b)), limits, lambda d, most: d <= most))
                        .alias("place", "same")).groupBy("place").agg(F.count_if("same").alias("agreeing")))
    rows = [(i, i + 1, float(exact_values[i]), float(found.values[i]), float(abs(products[i]))) for i in range(n)]
    return (spark.createDataFrame(rows, "place int, component int, singular_value double, approx_singular_value double, alignment double")
            .join(agreeing, "place").select("component", "singular_value", "approx_singular_value", "alignment", "agreeing"))


def portrait_file_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Write portraits as PNG files in one folder per person and read them back.

    Those that can't be written are kept in a table beside the files, with the reason.
    """
    base = shared_path(spark, "portrait_file_exchange", fresh=True)
    faces = read_table(spark, root, "faces").withColumn("reason", unwritable("image"))
    faces.where("reason IS NOT NULL").write.parquet(f"{base}/unwritable")
    write_image_files(faces.where("reason IS NULL"), "image", "face_id", "person", f"{base}/files")
    return read_image_files(spark, f"{base}/files", "face_id", "person").withColumn("face_id", F.col("face_id").cast("long"))


PORTRAIT_FILE_EXCHANGE_SQL = """
SELECT face_id, person, image.height AS height, image.width AS width, image.nChannels AS nChannels, image.data AS data
FROM faces WHERE image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3)
  AND octet_length(image.data) = image.height * image.width * image.nChannels
"""
