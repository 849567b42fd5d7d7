import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mlworks.operators.features import PIXELS_AT_ONCE, _pixel_batches, _to_grey_resized
from mlworks.plans import portraits
from mlworks.sources.images import read_image_files, unwritable, write_image_files
from oracle import assert_same


def test_resize_keeps_constant_images_constant():
    data = bytes([200] * (64 * 64))
    out = _to_grey_resized(64, 64, 1, data, 50, 50)
    assert out.shape == (2500,) and np.allclose(out, 200.0)
    colour = bytes([10, 20, 30] * (32 * 32))  # made-up BGR pixels for the test
    grey = _to_grey_resized(32, 32, 3, colour, 50, 50)
    assert np.allclose(grey, 0.114 * 10 + 0.587 * 20 + 0.299 * 30)


def test_eigenfaces_match_numpy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    pixels = portraits.portrait_pixels(spark, root)
    rows = pixels.orderBy("face_id").collect()
    faces = spark.read.parquet(f"{root}/faces.parquet")
    decoded = faces.where(F.col("image.data").isNotNull() & (F.col("image.height") > 0)).count()
    assert len(rows) == decoded
    x = np.array([r.pixels for r in rows])
    x = x - x.mean(axis=0)
    want = np.linalg.svd(x, compute_uv=False)[:10]
    got = portraits.portrait_eigenfaces(spark, root).orderBy("component").collect()
    assert np.allclose([r.singular_value for r in got], want[: len(got)], rtol=1e-5)


def test_area_resize_averages_every_box():
    rng = np.random.default_rng(1)
    image = rng.integers(0, 256, (64, 37), dtype=np.uint8)
    out = _to_grey_resized(64, 37, 1, image.tobytes(), 50, 50).reshape(50, 50)
    for i, j in ((0, 0), (7, 30), (31, 12), (49, 49)):
        top, left = i * 64 // 50, j * 37 // 50
        box = image[top:max((i + 1) * 64 // 50, top + 1), left:max((j + 1) * 37 // 50, left + 1)]
        assert np.isclose(out[i, j], box.mean())


def test_projection_matches_numpy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    faces = spark.read.parquet(f"{root}/faces.parquet").where("image.data IS NOT NULL").orderBy("face_id").collect()
    pixels = []
    for r in faces:
        image = np.frombuffer(r.image.data, np.uint8).reshape(r.image.height, r.image.width, -1).astype(float)
        grey = image[:, :, 0] if image.shape[2] == 1 else image @ [0.114, 0.587, 0.299]
        at = [[int((i + 0.5) * n / 50) for i in range(50)] for n in grey.shape]
        pixels.append(grey[np.ix_(*at)].ravel())
    centred = np.array(pixels) - np.mean(pixels, axis=0)
    components = np.linalg.svd(centred, full_matrices=False)[2][:10]
    components *= np.sign(components[np.arange(10), np.abs(components).argmax(axis=1)])[:, None]
    scores = centred @ components.T
    got = portraits.portrait_projection(spark, root).orderBy("face_id").collect()
    assert [(r.face_id, r.person) for r in got] == [(r.face_id, r.person) for r in faces]
    assert np.allclose([r.scores for r in got], scores, atol=1e-3)
    assert np.allclose([r.residual for r in got], np.linalg.norm(centred - scores @ components, axis=1), atol=1e-3)


def test_randomised_eigenfaces_agree(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = portraits.portrait_projection_agreement(spark, root).orderBy("component").collect()
    n = portraits.portrait_projection(spark, root).count()
    scores = np.array([r.scores for r in portraits.portrait_projection(spark, root).collect()])
    values = np.linalg.norm(scores, axis=0)
    assert [r.component for r in rows] == list(range(1, 11))
    assert np.allclose([r.singular_value for r in rows], values, rtol=1e-6)
    assert np.allclose([r.approx_singular_value for r in rows], values, rtol=1e-3)
    for i, r in enumerate(rows[:-1]):
        if values[i + 1] < 0.95 * values[i] and (i == 0 or values[i] < 0.95 * values[i - 1]):
            assert r.alignment >= 0.99 and r.agreeing == n


def test_portraits_survive_as_files(spark, tables):
    assert_same(portraits.portrait_file_exchange(spark, tables), portraits.PORTRAIT_FILE_EXCHANGE_SQL, tables)


def test_image_files_of_any_group(spark, tmp_path):
    rng = np.random.default_rng(7)
    shapes = [(1, 1, 1), (3, 5, 3), (7, 2, 1), (4, 4, 3), (2, 9, 1), (0, 5, 1), (2, 2, 4), (2, 2, 3)]
    groups = ["é ü", "", "~", "a/b=c%20", "A", "a", "x", "x"]
    rows = [(i, g, (h, w, c, rng.integers(0, 256, h * w * c, dtype=np.uint8).tobytes()[: None if i < 7 else 5]))
            for i, (g, (h, w, c)) in enumerate(zip(groups, shapes))] + [(8, "x", None)]
    frame = spark.createDataFrame(rows, "id long, g string, image struct<height int, width int, nChannels int, data binary>")
    frame = frame.withColumn("reason", unwritable("image"))
    assert [r.reason for r in frame.orderBy("id").collect()] == [None] * 5 + ["size", "channels", "data", "size"]
    for _ in range(2):
        write_image_files(frame.where("reason IS NULL"), "image", "id", "g", str(tmp_path))
    found = read_image_files(spark, str(tmp_path), "id", "g").collect()
    assert sorted((int(r.id), r.g, (r.height, r.width, r.nChannels, bytes(r.data))) for r in found) == rows[:5]


def test_pixels_of_many_images_come_in_small_batches():
    images = [bytes([i % 251] * 4) for i in range(1500)]  # made-up images of 2 x 2 pixels for the test
    batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), *[pa.array([n] * 1500) for n in (2, 2, 1)], pa.array(images)],
                                       ["face_id", "h", "w", "c", "d"])
    found = list(_pixel_batches(iter([batch]), ["face_id"], "pixels", 50, 50, "area"))
    assert len(found) > 1 and all(b.num_rows * 2500 <= PIXELS_AT_ONCE for b in found)
    assert [i for b in found for i in b.column("face_id").to_pylist()] == list(range(1500))
    pixels = np.concatenate([b.column("pixels").flatten().to_numpy().reshape(-1, 2500) for b in found])
    assert np.allclose(pixels, (np.arange(1500) % 251)[:, None])
