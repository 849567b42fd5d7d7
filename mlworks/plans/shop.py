"""Jobs over the web shop's purchase feed (``purchase_log``).

The feed redelivers some events: rows sharing a ``purchase_id`` are copies
and count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.operators.patterns import frequent_itemsets
from mlworks.operators.profiling import purchase_summary
from mlworks.session import shared_path
from mlworks.sources.tables import read_table, stream_table
from mlworks.streaming.purchases import (ingest_lines, line_stream, purchase_lines, run_ingest, run_interval_figures,
                                         run_user_totals)
from mlworks.streaming.runner import run_available

# Headline figures of the feed: distinct purchases and buyers, exact revenue,
# and the best seller (ties to the smallest product string).
PURCHASE_KPIS_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchase_log ORDER BY purchase_id),
best AS (
  SELECT product, count(*) AS n FROM p GROUP BY product
  ORDER BY n DESC, product ASC LIMIT 1
)
SELECT count(*)::BIGINT AS purchases,
       count(DISTINCT user_name)::BIGINT AS users,
       coalesce(sum(price::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS revenue,
       (SELECT product FROM best) AS best_product,
       coalesce((SELECT n FROM best), 0)::BIGINT AS best_product_count
FROM p
"""


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchase feed read with its declared schema."""
    return read_table(spark, root, "purchase_log")


def purchase_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers, revenue and the best-selling product with its count."""
    return purchase_summary(purchases(spark, root))


# Product sets held by at least a fifth of buyers.
def buyer_baskets(feed: DataFrame) -> DataFrame:
    """One basket per buyer: the distinct products of their distinct purchases."""
    return (feed.dropDuplicates(["purchase_id"])
            .groupBy("user_name")
            .agg(F.array_sort(F.collect_set("product")).alias("items")))


def frequent_product_sets(spark: SparkSession, root: str, min_support: float = 0.2) -> DataFrame:
    """Sets of products bought by at least ``min_support`` of all buyers."""
    return frequent_itemsets(buyer_baskets(purchases(spark, root)), "items", min_support)


# ------------------------------------------------------------------ streams

def purchase_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a purchase table holding each purchase_id once."""
    base = shared_path(spark, "purchase_feed_ingest", fresh=True)
    stream = stream_table(spark, root, "purchase_log")
    out = run_ingest(stream, f"{base}/table", f"{base}/checkpoint")
    return out.select("purchase_id", "received_at", "user_name", "product", "price")


PURCHASE_FEED_INGEST_SQL = """
SELECT DISTINCT ON (purchase_id) purchase_id, received_at, user_name, product, price
FROM purchase_log ORDER BY purchase_id
"""


def purchase_stream_batch_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline purchase figures per 10-second interval of received_at, from the stream."""
    base = shared_path(spark, "purchase_stream_batch_kpis", fresh=True)
    stream = stream_table(spark, root, "purchase_log")
    return run_interval_figures(stream, f"{base}/partials", f"{base}/checkpoint")


PURCHASE_STREAM_BATCH_KPIS_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) *, to_timestamp(floor(epoch_us(received_at) / 10000000) * 10)
                  AS window_start FROM purchase_log ORDER BY purchase_id),
c AS (SELECT window_start, product, count(*) AS n FROM p GROUP BY window_start, product),
best AS (SELECT window_start, product, n FROM (
           SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, product) AS rn FROM c)
         WHERE rn = 1)
SELECT p.window_start, count(*)::BIGINT AS purchases, count(DISTINCT p.user_name)::BIGINT AS users,
       coalesce(sum(p.price::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS revenue,
       any_value(b.product) AS best_product, any_value(b.n)::BIGINT AS best_product_count
FROM p JOIN best b USING (window_start) GROUP BY p.window_start
"""


def purchase_stream_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final running purchase count and revenue per buyer, kept as never-expiring stream state."""
    base = shared_path(spark, "purchase_stream_user_totals", fresh=True)
    stream = stream_table(spark, root, "purchase_log")
    return run_user_totals(stream, f"{base}/updates", f"{base}/checkpoint")


PURCHASE_STREAM_USER_TOTALS_SQL = """
SELECT user_name, count(*)::BIGINT AS purchases, coalesce(sum(price::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT DISTINCT ON (purchase_id) * FROM purchase_log ORDER BY purchase_id) GROUP BY user_name
"""


def purchase_line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Purchases read as a stream of text lines; malformed lines stay in the written table's quarantine folders."""
    base = shared_path(spark, "purchase_line_stream", fresh=True)
    purchase_lines(read_table(spark, root, "purchase_log")).write.text(f"{base}/lines")
    run_available(ingest_lines(line_stream(spark, f"{base}/lines"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").where("reason IS NULL").select("user_name", "product", "price")


PURCHASE_LINE_STREAM_SQL = """
WITH lines AS (SELECT unnest(string_split(concat_ws(',', user_name, product, coalesce(price::VARCHAR, '')), chr(10))) AS line
               FROM purchase_log),
f AS (SELECT string_split(line, ',') AS f FROM lines)
SELECT f[1] AS user_name, f[2] AS product, f[3]::DOUBLE AS price FROM f
WHERE len(f) = 3 AND regexp_matches(f[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
"""


def purchase_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers and exact revenue per UTC hour of the feed, redeliveries counted once."""
    feed = purchases(spark, root).withColumn("hour_start", F.date_trunc("hour", F.col("received_at")))
    return purchase_summary(feed, by=["hour_start"]).select("hour_start", "purchases", "users", "revenue")


PURCHASE_HOURLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) *, date_trunc('hour', received_at) AS hour_start
           FROM purchase_log ORDER BY purchase_id)
SELECT hour_start, count(*)::BIGINT AS purchases, count(DISTINCT user_name)::BIGINT AS users,
       coalesce(sum(price::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS revenue
FROM p GROUP BY hour_start
"""
