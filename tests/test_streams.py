import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mlworks.plans import shop, signals
from mlworks.sources.tables import SCHEMAS
from mlworks.streaming import purchases as ps
from mlworks.streaming.runner import run_available
from oracle import assert_same, duck_rows

EXACT = [
    (shop.purchase_feed_ingest, shop.PURCHASE_FEED_INGEST_SQL),
    (shop.purchase_stream_batch_kpis, shop.PURCHASE_STREAM_BATCH_KPIS_SQL),
    (shop.purchase_line_stream, shop.PURCHASE_LINE_STREAM_SQL),
    (shop.purchase_stream_user_totals, shop.PURCHASE_STREAM_USER_TOTALS_SQL),
    (signals.signal_stream_parse, signals.SIGNAL_STREAM_PARSE_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_stream_final_result_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), sql, tables)


def _split_feed(spark, root, parts):
    """Copy the feed into several files so a stream can be stopped between them."""
    src = spark.read.schema(SCHEMAS["purchase_log"]).parquet(f"{root}/purchase_log.parquet")
    folder = tempfile.mkdtemp(prefix="feed-")
    ordered = src.withColumn("__part", F.ntile(parts).over(Window.orderBy("received_at", "purchase_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/in/part={i}")
    return folder


def test_restart_gives_same_final_state(spark, data_root):
    root = os.path.join(data_root, "odd")
    folder = _split_feed(spark, root, 4)
    schema = SCHEMAS["purchase_log"]
    stream_dir = f"{folder}/stream"
    os.makedirs(stream_dir)
    cp, ingest_dir, totals_dir = f"{folder}/cp", f"{folder}/table", f"{folder}/totals"
    for i in (1, 2, 3, 4):
        os.rename(f"{folder}/in/part={i}", f"{stream_dir}/part={i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)
        run_available(ps.ingest(stream, ingest_dir, cp + "/ingest"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)
        run_available(ps.user_total_updates(stream, totals_dir, cp + "/totals"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)
        run_available(ps.interval_partials(stream, f"{folder}/partials", cp + "/intervals"))
    # A replay with nothing new adds nothing.
    stream = spark.readStream.schema(schema).parquet(stream_dir)
    run_available(ps.ingest(stream, ingest_dir, cp + "/ingest"))
    got = spark.read.parquet(ingest_dir).select("purchase_id", "received_at", "user_name", "product", "price")
    assert_same(got, shop.PURCHASE_FEED_INGEST_SQL, root)
    assert_same(ps.user_totals_state(spark, totals_dir), shop.PURCHASE_STREAM_USER_TOTALS_SQL, root)
    assert_same(ps.interval_figures(spark, f"{folder}/partials"), shop.PURCHASE_STREAM_BATCH_KPIS_SQL, root)


def _brute_force(root, steps):
    _, rows = duck_rows(signals.SIGNAL_STREAM_PARSE_SQL, root)
    rows.sort(key=lambda r: (int(r[1].timestamp() * 1_000_000) // 10_000_000, r[0]))
    windows = {}
    for r in rows:
        windows.setdefault(int(r[1].timestamp() * 1_000_000) // 10_000_000, []).append(r)
    out = {}
    for s in steps:
        w = np.zeros(100)
        preds = {}
        errs = {}
        for k in sorted(windows):
            x = np.array([r[3] for r in windows[k]])
            y = np.array([r[2] for r in windows[k]])
            with np.errstate(over="ignore", invalid="ignore"):
                p = x @ w
                for r, v in zip(windows[k], p):
                    preds[r[0]] = v
                errs[k] = float(np.mean((p - y) ** 2))
                w = w - s / len(y) * (x.T @ (p - y))
        out[s] = (w, preds, errs, len(windows))
    return out


def test_online_regression_equals_sequential_loop(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    want = _brute_force(root, [0.01, 1.0])
    got = signals.signal_stream_online_regression(spark, root).orderBy("feature_index").collect()
    assert np.allclose([r.weight for r in got], want[0.01][0], rtol=1e-7, atol=1e-9)
    assert got[0].batches == want[0.01][3]
    preds = {r.line_id: r.prediction for r in signals.signal_stream_predict(spark, root).collect()}
    assert set(preds) == set(want[0.01][1])
    assert all(abs(preds[i] - v) <= 1e-7 * max(1, abs(v)) for i, v in want[0.01][1].items())
    cmp_rows = signals.signal_stream_model_comparison(spark, root).collect()
    assert {r.model for r in cmp_rows} == {"step_0.01", "step_1.0"}
    small = {int(r.window_start.timestamp()) // 10: r.mse for r in cmp_rows if r.model == "step_0.01"}
    for k, v in want[0.01][2].items():
        assert abs(small[k] - v) <= 1e-6 * max(1, abs(v))


def test_online_scan_does_not_depend_on_chunking(spark, data_root):
    from mlworks.streaming.signals import online_linear_scan
    root = os.path.join(data_root, "sf0.001")
    valid = signals.valid_signals(spark, root)
    scans = [online_linear_scan(valid, [0.01], 100, max_chunk_rows=rows) for rows in (1_000_000, 3)]
    (_, one), (_, many) = scans
    assert one[0.01][1] == many[0.01][1]
    assert np.allclose(one[0.01][0], many[0.01][0], rtol=1e-9, atol=1e-12)
    whole, cut = ({(r.kind, r.line_id, r.window_start): r.weights or r.prediction for r in replay.collect()}
                  for replay, _ in scans)
    assert whole.keys() == cut.keys() and all(np.allclose(whole[k], cut[k], rtol=1e-7, atol=1e-9) for k in whole)


def test_a_window_larger_than_a_chunk_is_summed_in_pieces(spark):
    from mlworks.streaming.signals import online_linear_scan
    rng = np.random.default_rng(3)
    x, seconds = rng.normal(size=(300, 4)), np.repeat([5, 15, 25, 1000], [10, 250, 20, 20])
    y = x @ [1.0, -2.0, 0.5, 3.0]
    rows = [(i, float(y[i]), x[i].tolist(), int(seconds[i])) for i in range(300)]
    valid = (spark.createDataFrame(rows, "line_id long, label double, features array<double>, at long")
             .withColumn("received_at", F.timestamp_seconds("at")))
    replay, final = online_linear_scan(valid, [0.1, 0.5], 4, max_chunk_rows=30)
    stored = {(r.step, int(r.window_start.timestamp())): r.weights for r in replay.where("kind = 'weights'").collect()}
    scored = {(r.step, r.line_id): r.prediction for r in replay.where("kind = 'row'").collect()}
    assert len(scored) == 600 and len(stored) == 8
    for step in (0.1, 0.5):
        w = np.zeros(4)
        for second in (5, 15, 25, 1000):
            own = np.flatnonzero(seconds == second)
            assert np.allclose([scored[step, i] for i in own], x[own] @ w)
            w = w - step / len(own) * x[own].T @ (x[own] @ w - y[own])
            assert np.allclose(stored[step, second // 10 * 10], w)
        assert np.allclose(final[step][0], w) and final[step][1] == 4


def test_a_model_that_diverges_keeps_its_windows_without_an_error(spark):
    from mlworks.streaming.signals import model_errors, online_linear_scan
    rows = [(i, 1.0, [10.0, -7.0], 10 * i) for i in range(400)]
    valid = (spark.createDataFrame(rows, "line_id long, label double, features array<double>, at long")
             .withColumn("received_at", F.timestamp_seconds("at")))
    replay, final = online_linear_scan(valid, [0.001, 1.0], 2, max_chunk_rows=50)
    errors = {(r.model, int(r.window_start.timestamp())): r.mse for r in model_errors(replay).collect()}
    assert len(errors) == 800 and not np.isfinite(final[1.0][0]).any() and final[1.0][1] == 400
    assert errors["step_1.0", 0] == 1 and errors["step_1.0", 3990] is None
    assert errors["step_0.001", 3990] < 1e-9


def test_event_lines_survive_a_restart(spark, tmp_path):
    # made-up purchase lines for the test, most of them malformed
    lines = ["Anna,Red Plate,12.50", " bo ,\"Blue\" Cup\r,3e1", "Anna,Red Plate,12.50", "broken line", "a,b,", "a,b,NaN", "a,b,1e999",
             "a,b,1,2", "", "a,b,1d", "a,b, 1"]
    folder = tmp_path / "lines"
    folder.mkdir()
    for i, line in enumerate(lines):
        (folder / f"{i}.txt").write_bytes(line.encode() + b"\n")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    query = ps.ingest_lines(ps.line_stream(spark, str(folder), 2), table, checkpoint, available_now=False)
    while not query.recentProgress:
        query.processAllAvailable()
    query.stop()
    (folder / "late.txt").write_bytes(b"Cy,Green Pot,7\nlast")
    for _ in range(2):
        run_available(ps.ingest_lines(ps.line_stream(spark, str(folder), 2), table, checkpoint))
    rows = spark.read.parquet(table).collect()
    assert sorted((r.user_name, r["product"], r.price) for r in rows if r.reason is None) == [
        (" bo ", '"Blue" Cup\r', 30.0), ("Anna", "Red Plate", 12.5), ("Anna", "Red Plate", 12.5), ("Cy", "Green Pot", 7.0)]
    assert sorted((r.reason, r.line) for r in rows if r.reason) == sorted(
        [(reason, line) for line, reason in zip(lines[3:], ["field count", "price", "price", "price", "field count", "field count",
                                                            "price", "price"])] + [("field count", "last")])


def test_online_regression_resumes_from_stored_weights(spark, data_root):
    from mlworks.streaming.signals import run_online_regression
    root = os.path.join(data_root, "sf0.01")
    lines = spark.read.schema(SCHEMAS["signal_lines"]).parquet(f"{root}/signal_lines.parquet")
    folder = tempfile.mkdtemp(prefix="feedlines-")
    stream_dir = f"{folder}/stream"
    # by line_id, so the second file also carries lines of earlier windows
    lines.where("line_id % 2 = 0").coalesce(1).write.parquet(f"{folder}/in/part=1")
    lines.where("line_id % 2 = 1").coalesce(1).write.parquet(f"{folder}/in/part=2")
    os.makedirs(stream_dir)
    base = f"{folder}/run"
    finals = []
    for i in (1, 2):
        os.rename(f"{folder}/in/part={i}", f"{stream_dir}/part={i}")
        stream = spark.readStream.schema(SCHEMAS["signal_lines"]).parquet(stream_dir)
        _, final = run_online_regression(stream, base, [0.01])
        finals.append(final)
    stream = spark.readStream.schema(SCHEMAS["signal_lines"]).parquet(stream_dir)
    replay, again = run_online_regression(stream, base, [0.01])
    want = _brute_force(root, [0.01])[0.01]
    for final in (finals[1], again):
        assert np.allclose(final[0.01][0], want[0], rtol=1e-7, atol=1e-9)
        assert final[0.01][1] == want[3]
    preds = {r.line_id: r.prediction for r in replay.where("kind = 'row'").collect()}
    assert set(preds) == set(want[1])
    assert all(abs(preds[i] - v) <= 1e-7 * max(1, abs(v)) for i, v in want[1].items())


def test_stream_quarantine_matches_sql(spark, tables):
    assert_same(signals.signal_stream_quarantine(spark, tables), signals.SIGNAL_STREAM_QUARANTINE_SQL, tables)
