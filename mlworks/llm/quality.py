"""Score text quality from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.batches import text_bytes
from mlworks.session import ship_package, table_path

SAMPLE_ROWS = 20_000
BINS = 48
THRESHOLD = 0.7
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2

_MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n\t ", dtype=np.uint8)


def text_features(text: bytes) -> list[float]:
    """How a text is written, not what it says: sizes and shares of its bytes, words and lines."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    lower = text.lower().split()
    lines = text.split(b"\n")
    letters = max(counts[65:91].sum() + counts[97:123].sum(), 1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return [
        float(np.log1p(len(words))), counts[65:91].sum() / letters, counts[48:58].sum() / size,
        counts[128:].sum() / size, counts[:9].sum() / size, *(counts[_MARKS] / n),
        len(set(lower)) / n, len(set(lower)) / n ** 0.75, sum(map(eq, lower, lower[1:])) / n,
        lengths.sum() / n, float(lengths.std()) if words else 0.0, float(np.log1p(lengths.max())) if words else 0.0,
        len(lines) / n, len(set(lines)) / len(lines), max(map(len, lines)) / size,
    ]


class QualityModel:
    """An additive model over binned features; the score is the chance of being good."""

    def __init__(self, edges: np.ndarray, weights: np.ndarray, bias: float):
        self.edges, self.weights, self.bias = edges, weights, bias

    @staticmethod
    def bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, "right") for e, f in zip(edges, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        at = self.bins(features, self.edges)
        raw = self.bias + self.weights[np.arange(len(self.edges)), at].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = BINS,
                            steps: int = 400, rate: float = 0.05, decay: float = 2e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk of the logistic loss.

    Unlabelled texts are a mixture: a share ``prior`` is good. Their risk as
    bad texts, less ``prior`` times that of the trusted good ones, estimates
    the risk on bad texts alone. Where that estimate falls below zero, the
    model has begun to fit the sample, and the step goes back up instead.
    At the end, the scores are shifted so that a share ``prior`` of the
    unlabelled texts reaches ``THRESHOLD``.
    """
    both = np.concatenate([good, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    width = bins * len(edges)
    offsets = np.arange(len(edges)) * bins
    cells_good = QualityModel.bins(good, edges) + offsets
    cells_all = QualityModel.bins(unlabelled, edges) + offsets
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(cells: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        sums = np.bincount(cells.ravel(), np.repeat(slopes, cells.shape[1]), minlength=width)
        return np.append(sums, slopes.sum()) / len(cells)

    for step in range(1, steps + 1):
        raw_good = weights[cells_good].sum(axis=1) + weights[-1]
        raw_all = weights[cells_all].sum(axis=1) + weights[-1]
        chance_good, chance_all = 1 / (1 + np.exp(-raw_good)), 1 / (1 + np.exp(-raw_all))
        bad_risk = np.logaddexp(0, raw_all).mean() - prior * np.logaddexp(0, raw_good).mean()
        bad_slope = gradient(cells_all, chance_all) - prior * gradient(cells_good, chance_good)
        slope = (prior * gradient(cells_good, chance_good - 1) + bad_slope) if bad_risk >= 0 else -bad_slope
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    level = np.quantile(weights[cells_all].sum(axis=1), 1 - prior)
    return QualityModel(edges, weights[:-1].reshape(len(edges), bins),
                        float(np.log(THRESHOLD / (1 - THRESHOLD)) - level + 1e-9))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``rows`` trusted good texts and ``rows`` texts of any kind.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 not). Only good
    labels mark texts; all labels together estimate the share of good ones.
    Held-out documents' labels are never read. The samples are the ids with
    the smallest hashes, so they don't depend on partitioning. Without a
    good label there is no model.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior:
        return None

    def sample(ids: DataFrame, good: bool) -> DataFrame:
        return (ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                .select(F.col("doc_id").alias("__id"), F.lit(good).alias("good")))

    chosen = sample(known.where("quality = 1").select("doc_id"), True).unionByName(
        sample(docs.select("doc_id"), False))  # at most 2 * rows ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(t) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array(features, pa.list_(pa.float64()))], names=["good", "features"])

    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
             .select("good", "text").mapInArrow(run, "good boolean, features array<double>").toArrow())
    good = table.column("good").to_numpy()
    features = np.array(table.column("features").to_pylist(), dtype=np.float64)
    if not good.any() or good.all():
        return None
    return fit_positive_unlabelled(features[good], features[~good], min(prior, 0.99))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)`` of every row; null and empty texts are scored like any other.

    Without a model, nothing speaks against a text, and all score 1.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.array([text_features(t) for t in text_bytes(batch.column("text"))])
                scores = model.scores(features) if model else np.ones(batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with all their columns.

    Each row is judged by its own text, whatever its ``doc_id``; null and
    repeated ids are no reason to go.
    """
    model = train_quality_model(docs, labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(np.array([text_features(t) for t in text_bytes(batch.column("text"))]))
                yield batch.filter(pa.array(scores >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    return score_documents(docs, train_quality_model(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
