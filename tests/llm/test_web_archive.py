"""Archived pages against plain hashing, and WARC files against the pages they came from."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mlworks.llm import web_archive
from mlworks.llm.skew import join_facts

SCHEMA = "page_id long, url string, html string, header string"
PAGES = [
    (1, "http://a.example/", "<p>same</p>", "x"), (7, "http://b.example/", "<p>same</p>", "y"),
    (5, None, "<p>same</p>", None), (2, "http://c.example/\r\nX: 1", "", None), (3, "http://d.example/", None, None),
    (-4, "http://e.example/", "line\r\n\r\nbreaks \r\n\r\n", None), (9, "http://f.example/", "é" * 100_000, None),
    (11, "http://g.example/", "twice", None), (11, "http://g.example/", "twice", None), (None, "http://h.example/", "twice", None),
    (None, None, "only without id", None),
]


def expected(pages, min_bytes=0):
    bodies = [(i, (html or "").encode()) for i, _, html, *_ in pages]
    largest: dict = {}
    for i, body in bodies:
        largest[body] = max(largest.get(body, i), i, key=lambda x: (x is not None, x or 0))
    rows = []
    for i, body in bodies:
        response = i == largest[body] or len(body) < min_bytes
        rows.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if response else "revisit", None if response else largest[body]))
    return sorted(rows, key=str)


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_records_read_back(spark, tmp_path, min_bytes):
    folder = str(tmp_path / "archive")
    web_archive.store_pages(spark.createDataFrame(PAGES, SCHEMA), folder, min_bytes)
    records = web_archive.restore_records(spark, folder)
    assert sorted(map(tuple, web_archive.archived_pages(records).collect()), key=str) == expected(PAGES, min_bytes)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({(html or "") for _, _, html, _ in PAGES})
    assert (sorted(bytes(r.payload) for r in records.collect())
            == sorted((html or "").encode() for _, _, html, _ in PAGES))


def test_warc_files_hold_whole_records(spark, tmp_path):
    folder, files = str(tmp_path / "archive"), str(tmp_path / "files")
    web_archive.store_pages(spark.createDataFrame(PAGES, SCHEMA), folder)
    web_archive.write_warc_files(web_archive.restore_records(spark, folder), files)
    bodies, revisits = [], 0
    for path in glob.glob(os.path.join(files, "*.gz")):
        with gzip.open(path) as data:
            while data.readline() == b"WARC/1.1\r\n":
                fields = dict(line.rstrip(b"\r\n").split(b": ", 1) for line in iter(data.readline, b"\r\n"))
                http, _, body = data.read(int(fields[b"Content-Length"])).partition(b"\r\n\r\n")
                assert data.read(4) == b"\r\n\r\n" and http.startswith(b"HTTP/1.1 200")
                assert b"X" not in fields
                if fields[b"WARC-Type"] == b"revisit":
                    revisits += 1
                    assert not body and b"WARC-Refers-To" in fields
                else:
                    bodies.append(body)
                    assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(hashlib.sha1(body).digest())
            assert not data.read()
    want = expected(PAGES)
    assert revisits == sum(r[3] == "revisit" for r in want)
    assert sorted(map(len, bodies)) == sorted(r[1] for r in want if r[3] == "response")


def test_damage_is_found(spark, tmp_path):
    folder, bad = str(tmp_path / "archive"), str(tmp_path / "bad")
    web_archive.store_pages(spark.createDataFrame(PAGES[:3], SCHEMA), folder)
    spark.read.parquet(f"{folder}/records").write.parquet(f"{bad}/records")
    stored = spark.read.parquet(f"{folder}/payloads")
    stored.withColumn("payload", F.lit(b"changed")).write.parquet(f"{bad}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        web_archive.archived_pages(web_archive.restore_records(spark, bad)).collect()


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.store_pages(spark.createDataFrame([], SCHEMA), folder)
    assert web_archive.archived_pages(web_archive.restore_records(spark, folder)).collect() == []


def test_given_tables(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet")).select("page_id", "url", "html").collect()
    assert sorted(map(tuple, web_archive.page_archive(spark, tables).collect()), key=str) == expected(pages)


def test_frequent_keys_are_dealt_out(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key"))
    facts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    joined = join_facts(rows, facts, "key", F.col("id"), parts=10)
    assert joined.count() == 5000
    assert joined.where("first != least(key, id) OR copies != if(key = 0, 3000, 1)").count() == 0
