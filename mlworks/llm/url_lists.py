"""Judge page captures by dated URL lists, as the lists stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 32
_URL = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)[^/?#]*([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals ``[valid_from, valid_to)`` of being listed.

    ``entries`` holds ``list_name``, ``pattern``, ``dated`` and ``listed``
    (false: taken off). An entry holds until the next one for the same list
    and pattern; an open interval has a null end. Of entries with the same
    date, being listed wins. Rows with a null name, pattern or date are
    without effect; a null ``listed`` counts as listed.
    """
    states = (entries.dropna(subset=["list_name", "pattern", "dated"])
              .groupBy("list_name", F.lower(F.trim("pattern")).alias("pattern"), "dated")
              .agg(F.max(F.coalesce("listed", F.lit(True))).alias("listed")))
    history = Window.partitionBy("list_name", "pattern").orderBy("dated")
    return (states.withColumn("valid_to", F.lead("dated").over(history)).where("listed")
            .select("list_name", "pattern", F.col("dated").alias("valid_from"), "valid_to"))


def url_keys(url: Column) -> Column:
    """All patterns that would cover a URL.

    A host pattern (``example.org``) covers the host and its subdomains, a
    path pattern (``www.example.org/a/b``) that path on that host and all
    below it. Letter case, scheme, user, port, query and fragment don't count.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda s: s != "")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i + 1)))
    return F.when(host != "", F.concat(hosts, paths))


def _period(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / (86_400 * PERIOD_DAYS))


def match_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists``, the names of all lists that cover a capture at its fetch time, and ``blocked``.

    ``captures`` needs ``url`` and ``fetched_at``; all rows and columns stay,
    except that older ``lists`` and ``blocked`` columns are replaced. A null
    or unreadable URL and a null time match nothing.

    The as-of join meets on pattern and period: intervals are cut at the ends
    of 32-day periods, so a host with a third of all captures and a pattern
    with a long history are spread over periods, and only entries of the same
    period are compared. Copies of a capture are judged once.
    """
    captures = captures.drop("lists", "blocked")
    last = captures.agg(F.max("fetched_at")).first()[0]
    asked = captures.select("url", "fetched_at").dropna().distinct()
    keys = (asked.withColumn("pattern", F.explode(url_keys(F.col("url"))))
            .withColumn("period", _period(F.col("fetched_at"))))
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    intervals = (validity_intervals(entries).where(F.col("valid_from") <= F.lit(last))
                 .withColumn("period", F.explode(F.sequence(_period(F.col("valid_from")), _period(until)))))
    hits = (keys.join(intervals, ["pattern", "period"])
            .where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
            .groupBy(F.col("url").alias("__url"), F.col("fetched_at").alias("__at"))
            .agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    return (captures.join(hits, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
            .drop("__url", "__at")
            .withColumn("blocked", F.col("lists").isNotNull())
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))))
