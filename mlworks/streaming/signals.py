"""Streaming jobs over the regression feed: parsing with a quarantine, and
online least squares with one gradient step per 10-second window.

The online model is a recurrence over windows in time order:
``w_k = w_{k-1} - (s/n_k) X_k'(X_k w_{k-1} - y_k)``. Each step is an affine
map of the previous weights, and affine maps compose associatively, so the
recurrence runs as a distributed scan. Every chunk of consecutive windows
composes its own map in parallel; chunk maps are composed in tasks, level by
level, until few are left; the weights at the start of each chunk are then
handed down the same levels, and every chunk is replayed from its start to
score rows and store the weights after each window. Chunks are bounded by
rows, and a window with more rows is summed and scored in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlworks.operators.evaluation import cumulative_sums
from mlworks.operators.vectors import parse_labeled_lines
from mlworks.session import ship_package, written_once
from mlworks.streaming.runner import batch_folder, run_available, start

WINDOW_SECONDS = 10
# Rows of consecutive windows that one task composes into a single map.
MAX_CHUNK_ROWS = 200_000
# Neighbouring maps that one task composes into the next level's map.
FAN_OUT = 64


def parse_stream(stream: DataFrame, out_dir: str, checkpoint: str, dim: int = 100,
                 available_now: bool = True):
    """Write valid rows and quarantined lines (with a reason) of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, bad = parse_labeled_lines(batch, "line", dim)
        valid.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/valid", batch_id))
        bad.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/quarantine", batch_id))

    return start(stream, checkpoint, sink=write, available_now=available_now)


def run_parse(stream: DataFrame, out_dir: str, checkpoint: str, dim: int = 100) -> DataFrame:
    """Parse the whole stream and return the valid rows written so far."""
    run_available(parse_stream(stream, out_dir, checkpoint, dim))
    return stream.sparkSession.read.parquet(f"{out_dir}/valid").drop("batch_id")


def _windowed(valid: DataFrame, time_col: str, window_seconds: int, max_chunk_rows: int) -> DataFrame:
    """Rows with their ``window``, its ``size``, and the ``chunk`` and ``piece`` they are worked on in.

    A chunk holds whole consecutive windows and fewer than twice
    ``max_chunk_rows`` rows. A larger window is a chunk of its own, with an
    odd number, and is cut into pieces. Chunk numbers rise with time.
    """
    micros = F.unix_micros(F.col(time_col))
    rows = valid.select("line_id", F.col("label").cast("double").alias("label"), "features",
                        F.floor(micros / (window_seconds * 1_000_000)).alias("window"))
    per_window = rows.groupBy("window").agg(F.count(F.lit(1)).alias("size"))
    totals = cumulative_sums(per_window, [F.col("window").asc()], ["size"])
    large = F.col("size") > max_chunk_rows
    chunks = totals.select("window", "size", (2 * F.floor((F.col("size_cum") - F.col("size")) / F.lit(max_chunk_rows))
                                              + large.cast("long")).alias("chunk"))
    piece = F.when(large, F.pmod(F.xxhash64("line_id"), F.ceil(F.col("size") / max_chunk_rows))).otherwise(0)
    return rows.join(chunks, "window").withColumn("piece", piece)


def _by_window(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Rows in order, their features and labels, and the span of each window."""
    pdf = pdf.sort_values(["window", "line_id"])
    bounds = np.flatnonzero(np.diff(pdf["window"].to_numpy())) + 1
    spans = list(zip([0, *bounds.tolist()], [*bounds.tolist(), len(pdf)]))
    return pdf, np.stack(pdf["features"].to_numpy()).astype(float), pdf["label"].to_numpy(dtype=float), spans


def _chunk_maps(pdf: pd.DataFrame, steps: Sequence[float]) -> pd.DataFrame:
    """What the rows of a chunk, or of a piece of one, do to the weights, per step size.

    The map is ``w_out = w_in + D w_in + c``; ``D`` and ``c`` of the pieces
    of a window add up to those of the window.
    """
    pdf, x, y, spans = _by_window(pdf)
    size, first = pdf["size"].to_numpy(), pdf.iloc[0]
    out = []
    for step in steps:
        m, c = np.eye(x.shape[1]), np.zeros(x.shape[1])
        with np.errstate(over="ignore", invalid="ignore"):
            for a, b in spans:
                k = step / size[a]
                m, c = m - k * (x[a:b].T @ (x[a:b] @ m)), c - k * (x[a:b].T @ (x[a:b] @ c - y[a:b]))
            out.append((first["chunk"], first["piece"], step, (m - np.eye(len(c))).ravel(), c, len(spans), first["window"]))
    return pd.DataFrame(out, columns=["chunk", "piece", "step", "d", "c", "windows", "window"])


MAP_SCHEMA = "chunk long, piece long, step double, d array<double>, c array<double>, windows long, window long"


def _in_order(maps: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, int]]:
    """The maps of one step size by time, pieces added up: chunk, matrix, constant, windows and first window."""
    for chunk, pieces in maps.groupby("chunk"):
        c = np.sum(pieces["c"].tolist(), axis=0)
        matrix = np.eye(len(c)) + np.sum(pieces["d"].tolist(), axis=0).reshape(len(c), -1)
        yield chunk, matrix, c, int(pieces["windows"].max()), pieces["window"].min()


def _compose(maps: pd.DataFrame) -> pd.DataFrame:
    """One map per step size for a group of consecutive chunks."""
    out = []
    for step, own in maps.groupby("step"):
        m, c, windows = None, None, 0
        with np.errstate(over="ignore", invalid="ignore"):
            for _, matrix, constant, n, _ in _in_order(own):
                m, c = (matrix, constant) if m is None else (matrix @ m, matrix @ c + constant)
                windows += n
            out.append((own["chunk"].iloc[0] // FAN_OUT, 0, step, (m - np.eye(len(c))).ravel(), c, windows,
                        own["window"].min()))
    return pd.DataFrame(out, columns=["chunk", "piece", "step", "d", "c", "windows", "window"])


def _pass_weights(maps: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Weights before and after each chunk of a group, from those before the group."""
    out = []
    for step, own in maps.groupby("step"):
        w = np.array(starts.loc[starts["step"] == step, "before"].iloc[0], dtype=float)
        with np.errstate(over="ignore", invalid="ignore"):
            for chunk, matrix, constant, _, window in _in_order(own):
                after = matrix @ w + constant
                out.append((chunk, step, w, after, window))
                w = after
    return pd.DataFrame(out, columns=["chunk", "step", "before", "after", "window"])


START_SCHEMA = "chunk long, step double, before array<double>, after array<double>, window long"


def _replay(pdf: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Score each row before its window's step; also the weights after each window that is here as a whole."""
    if not len(pdf):
        return pd.DataFrame(columns=REPLAY_SCHEMA.names)
    pdf, x, y, spans = _by_window(pdf)
    size, windows = pdf["size"].to_numpy(), pdf["window"].to_numpy()
    frames = []
    for step, start in zip(starts["step"], starts["before"]):
        w, predictions, after = np.array(start, dtype=float), np.empty(len(y)), []
        with np.errstate(over="ignore", invalid="ignore"):
            for a, b in spans:
                predictions[a:b] = x[a:b] @ w
                if b - a == size[a]:
                    w = w - step / (b - a) * (x[a:b].T @ (predictions[a:b] - y[a:b]))
                    after.append((windows[a], w))
        none = [None] * len(after)
        frames.append(pd.DataFrame({
            "kind": ["row"] * len(y) + ["weights"] * len(after),
            "line_id": pd.array([*pdf["line_id"], *none], dtype="Int64"),
            "window": [*windows, *(window for window, _ in after)], "step": step,
            "label": pd.array([*y, *none], dtype="Float64"),
            "prediction": np.append(predictions, np.full(len(after), np.nan)),
            "weights": [None] * len(y) + [w for _, w in after]}))
    return pd.concat(frames)


REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("window", T.LongType()), T.StructField("step", T.DoubleType()),
    T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def online_linear_scan(valid: DataFrame, steps: Sequence[float] = (0.01,), dim: int = 100,
                       time_col: str = "received_at", window_seconds: int = WINDOW_SECONDS,
                       max_chunk_rows: int = MAX_CHUNK_ROWS, initial: dict | None = None,
                       prior_windows: dict | None = None) -> tuple[DataFrame, dict]:
    """Run the windowed online regression for each step size, from zero or ``initial`` weights.

    Returns the replay table (a row per scored line and a row of weights after
    every non-empty window, per step) and a dict ``step -> (final weights,
    number of non-empty windows)``; ``prior_windows`` adds windows already
    processed before ``valid``. At most ``FAN_OUT`` maps per step size reach
    the driver, however long the feed.
    """
    spark = valid.sparkSession
    ship_package(spark)
    steps = [float(s) for s in steps]
    rows = written_once(_windowed(valid, time_col, window_seconds, max_chunk_rows), "online_regression", "rows")
    levels = [written_once(rows.groupBy("chunk", "piece").applyInPandas(lambda pdf: _chunk_maps(pdf, steps), MAP_SCHEMA),
                           "online_regression", "maps")]
    group = F.floor(F.col("chunk") / FAN_OUT).alias("group")
    last = levels[0].agg(F.max("chunk")).first()[0] or 0
    while len(levels) == 1 or last >= FAN_OUT:
        levels.append(written_once(levels[-1].groupBy(group).applyInPandas(_compose, MAP_SCHEMA),
                                   "online_regression", "maps"))
        last //= FAN_OUT
    top = levels.pop().orderBy("chunk").collect()
    starts, final = [], {}
    for s in steps:
        w = np.asarray((initial or {}).get(s, np.zeros(dim)), dtype=float)
        windows = int((prior_windows or {}).get(s, 0))
        with np.errstate(over="ignore", invalid="ignore"):
            for r in (r for r in top if r.step == s):
                starts.append((r.chunk, s, w.tolist(), None, None))
                d, c = np.array(r.d, dtype=float), np.array(r.c, dtype=float)  # NaN of a diverged model comes back as None
                w = w + d.reshape(dim, dim) @ w + c
                windows += r.windows
        final[s] = (w, windows)
    passed = spark.createDataFrame(starts, START_SCHEMA)
    for level in reversed(levels):
        passed = written_once(level.groupBy(group).cogroup(passed.groupBy(F.col("chunk").alias("group")))
                              .applyInPandas(_pass_weights, START_SCHEMA), "online_regression", "starts")
    pieces = levels[0].select("chunk", "piece", "step").join(passed, ["chunk", "step"])
    replay = (rows.groupBy("chunk", "piece").cogroup(pieces.groupBy("chunk", "piece"))
              .applyInPandas(_replay, REPLAY_SCHEMA))
    large = passed.where("chunk % 2 = 1").select(
        F.lit("weights").alias("kind"), F.lit(None).cast("long").alias("line_id"), "window", "step",
        F.lit(None).cast("double").alias("label"), F.lit(None).cast("double").alias("prediction"),
        F.col("after").alias("weights"))
    seconds = F.col("window") * F.lit(window_seconds)
    return replay.unionByName(large).withColumn("window_start", F.timestamp_seconds(seconds)).drop("window"), final


def store_replay(replay: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-window weights and scored rows; returns the stored table."""
    replay.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    return replay.sparkSession.read.parquet(out_dir)


def final_weights_frame(spark: SparkSession, final: dict, step: float) -> DataFrame:
    w, windows = final[float(step)]
    rows = [(i, float(v) if np.isfinite(v) else None, int(windows)) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, "feature_index int, weight double, batches bigint")


def model_errors(replay: DataFrame) -> DataFrame:
    """Rows, MSE and RMSE of each model in each window, scored before it learned from the window."""
    scored = replay.where(F.col("kind") == "row")
    err = F.pow(F.col("prediction") - F.col("label"), 2)
    agg = scored.groupBy("window_start", "step").agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse"))
    finite = F.abs(F.col("mse")) < F.lit(float("inf"))
    return agg.select(
        "window_start",
        F.concat(F.lit("step_"), F.col("step").cast("string")).alias("model"),
        "rows",
        F.when(finite, F.col("mse")).alias("mse"),
        F.when(finite, F.sqrt("mse")).alias("rmse"))


def resume_online_scan(valid: DataFrame, stored: DataFrame | None, steps: Sequence[float] = (0.01,),
                       dim: int = 100, window_seconds: int = WINDOW_SECONDS) -> tuple[DataFrame, dict]:
    """Continue a stored online regression with the rows it has not seen.

    The earliest window holding an unseen line is found; the stored weights
    after the window before it are the starting point, and only windows from
    there on are recomputed (late lines can fall into earlier windows). The
    stored rows and weights of earlier windows are kept as they are.
    """
    steps = [float(s) for s in steps]
    if stored is None:
        return online_linear_scan(valid, steps, dim, window_seconds=window_seconds)
    seen = stored.where(F.col("kind") == "row").select("line_id").distinct()
    fresh = valid.join(seen, "line_id", "left_anti")
    start_col = F.timestamp_micros(F.floor(F.unix_micros("received_at") / (window_seconds * 1_000_000))
                                   * (window_seconds * 1_000_000))
    first_new = fresh.select(F.min(start_col)).first()[0]
    weights = stored.where(F.col("kind") == "weights")
    if first_new is None:
        final = {}
        for s in steps:
            last = (weights.where(F.col("step") == s)
                    .agg(F.max_by("weights", "window_start").alias("w"), F.count(F.lit(1)).alias("n")).first())
            final[s] = (np.array(last.w if last.w is not None else np.zeros(dim), dtype=float), int(last.n))
        return stored, final
    before = weights.where(F.col("window_start") < F.lit(first_new))
    initial, prior = {}, {}
    for s in steps:
        last = (before.where(F.col("step") == s)
                .agg(F.max_by("weights", "window_start").alias("w"), F.count(F.lit(1)).alias("n")).first())
        initial[s] = np.array(last.w, dtype=float) if last.w is not None else np.zeros(dim)
        prior[s] = int(last.n)
    later = valid.where(start_col >= F.lit(first_new))
    replay, final = online_linear_scan(later, steps, dim, window_seconds=window_seconds,
                                       initial=initial, prior_windows=prior)
    kept = stored.where(F.col("window_start") < F.lit(first_new)).select(*replay.columns)
    return kept.unionByName(replay), final


def latest_model_version(spark: SparkSession, model_dir: str) -> str | None:
    """Folder of the newest stored model version under ``model_dir``, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(model_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = sorted(st.getPath().getName() for st in fs.listStatus(path)
                      if st.getPath().getName().startswith("v="))
    return f"{model_dir}/{versions[-1]}" if versions else None


def run_online_regression(stream: DataFrame, base: str, steps: Sequence[float] = (0.01,), dim: int = 100
                          ) -> tuple[DataFrame, dict]:
    """Parse the stream into ``base``, then bring the stored model up to date and store it.

    Each run writes a new model version next to the old ones, so a stop
    during the write leaves the previous version intact.
    """
    spark = stream.sparkSession
    valid = run_parse(stream, f"{base}/parsed", f"{base}/checkpoint", dim)
    model_dir = f"{base}/model"
    current = latest_model_version(spark, model_dir)
    stored = spark.read.parquet(current) if current else None
    replay, final = resume_online_scan(valid, stored, steps, dim)
    version = 0 if current is None else int(current.rsplit("=", 1)[1]) + 1
    out = store_replay(replay, f"{model_dir}/v={version:06d}")
    return out, final
