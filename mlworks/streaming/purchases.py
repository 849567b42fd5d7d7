"""Streaming jobs over the purchase feed: exactly-once ingest, per-interval
headline figures and never-expiring per-buyer totals.

Redelivered events are removed by a stateful ``dropDuplicates`` on
``purchase_id`` without a watermark, so no event is dropped for arriving
late; the state lives in RocksDB. Outputs that a restart may replay are
written per micro-batch folder and rewritten on replay, so a stop at any
point followed by a restart from the checkpoint gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.streaming.runner import batch_folder, run_available, start, use_rocksdb_state

INTERVAL_SECONDS = 10


def interval_start(ts: str, seconds: int = INTERVAL_SECONDS):
    """Start of the tumbling interval (whole multiples of ``seconds`` UTC) holding ``ts``."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(F.floor(micros / (seconds * 1_000_000)) * (seconds * 1_000_000))


def ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append each distinct purchase once to a Parquet table (the file sink commits per batch)."""
    use_rocksdb_state(stream.sparkSession)
    deduped = stream.dropDuplicates(["purchase_id"])
    return start(deduped, checkpoint, fmt="parquet", path=out_dir, available_now=available_now)


def interval_partials(stream: DataFrame, out_dir: str, checkpoint: str, seconds: int = INTERVAL_SECONDS,
                      available_now: bool = True):
    """Write per-batch partial figures per interval: product counts and revenue, and buyers.

    Because duplicates are removed across the whole stream first, partials of
    different batches never count a purchase twice and can simply be added.
    """
    use_rocksdb_state(stream.sparkSession)
    deduped = stream.dropDuplicates(["purchase_id"]).withColumn("window_start", interval_start("received_at", seconds))

    def write(batch: DataFrame, batch_id: int) -> None:
        products = batch.groupBy("window_start", "product").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(18,2)")).alias("revenue"))
        buyers = batch.select("window_start", "user_name").distinct()
        products.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/products", batch_id))
        buyers.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/buyers", batch_id))

    return start(deduped, checkpoint, sink=write, available_now=available_now)


def interval_figures(spark: SparkSession, partial_dir: str) -> DataFrame:
    """Headline figures per interval from the partials: one row per interval with purchases."""
    products = (spark.read.parquet(f"{partial_dir}/products")
                .groupBy("window_start", "product").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    buyers = (spark.read.parquet(f"{partial_dir}/buyers")
              .groupBy("window_start").agg(F.count_distinct("user_name").alias("users")))
    totals = products.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("product").alias("item"))).alias("best"))
    return (totals.join(buyers, "window_start", "left")
            .select("window_start", "purchases", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    "revenue", F.col("best.item").alias("best_product"),
                    (-F.col("best.neg")).cast("bigint").alias("best_product_count")))


def user_total_updates(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Running purchases and revenue per buyer as keyed state that never expires.

    Update mode emits only the buyers a batch changed; each emitted row holds
    the buyer's full running totals and is stored under its batch id.
    """
    use_rocksdb_state(stream.sparkSession)
    totals = (stream.dropDuplicates(["purchase_id"])
              .groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.sum(F.col("price").cast("decimal(18,2)")).alias("revenue")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            batch_folder(out_dir, batch_id))

    return start(totals, checkpoint, sink=write, mode="update", available_now=available_now)


def user_totals_state(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest totals of every buyer from the stored updates."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("user_name").agg(
        F.max_by(F.struct("purchases", "revenue"), F.col("batch")).alias("t"))
    return latest.select("user_name", F.col("t.purchases").cast("bigint").alias("purchases"),
                         F.coalesce(F.col("t.revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def run_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    run_available(ingest(stream, out_dir, checkpoint))
    return stream.sparkSession.read.parquet(out_dir)


def run_interval_figures(stream: DataFrame, partial_dir: str, checkpoint: str) -> DataFrame:
    run_available(interval_partials(stream, partial_dir, checkpoint))
    return interval_figures(stream.sparkSession, partial_dir)


def run_user_totals(stream: DataFrame, updates_dir: str, checkpoint: str) -> DataFrame:
    run_available(user_total_updates(stream, updates_dir, checkpoint))
    return user_totals_state(stream.sparkSession, updates_dir)


PRICE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Purchases as ``user_name,product,price`` texts, a null as nothing."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("user_name", "product", "price")]
    return purchases.select(F.concat_ws(",", *fields).alias("value"))


def parse_event_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``(user_name, product, price, line, reason)`` of text lines, in a batch or a stream.

    A line needs exactly three fields, the third a finite decimal number. Any
    other line keeps only its text and the ``reason`` it can't be used.
    Quotes are ordinary characters.
    """
    fields = F.split(F.col(line), ",", -1)
    price = F.when(fields[2].rlike(PRICE_TEXT), fields[2].try_cast("double"))
    reason = (F.when(F.size(fields) != 3, "field count")
              .when(price.isNull() | (F.abs(price) == float("inf")), "price"))
    return lines.select(
        *[F.when(reason.isNull(), value).alias(name) for name, value in
          (("user_name", fields[0]), ("product", fields[1]), ("price", price))],
        F.when(reason.isNotNull(), F.col(line)).alias("line"), reason.alias("reason"))


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The lines of all text files in ``folder``, now and later; only a line feed ends a line."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder)


def ingest_lines(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append parsed lines to a Parquet table with a folder for each ``reason``, so that unusable lines lie apart."""
    writer = parse_event_lines(lines).writeStream.option("checkpointLocation", checkpoint).partitionBy("reason")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.format("parquet").option("path", out_dir).start()
