"""Main text of web pages, told from the template by a style tree of each site."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.batches import text_bytes
from mlworks.llm.scratch import SavedTable
from mlworks.session import ship_package, table_path

MIN_IMPORTANCE = 0.5
MIN_PAGES = 8
COUNTED_AT_ONCE = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*>(?:.*?</\1\s*>|.*\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text.
TEMPLATE_TAGS = frozenset("head nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark a branch as template, advert or reader comment.
TEMPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget widgets".split())
MAIN_TAGS = frozenset(("article", "main"))


class Branch:
    """An open element: its place in the style tree, whether it is template, and the main element it is in.

    ``main`` numbers the outermost ``article`` or ``main`` element; 0 is outside.
    """

    __slots__ = ("tag", "node", "template", "main")

    def __init__(self, tag: str, node: int, template: bool, main: int):
        self.tag, self.node, self.template, self.main = tag, node, template, main


def walk(html: str) -> Iterator[tuple[str | None, list[Branch], bool]]:
    """Texts of a page in order, each with its open elements.

    Also yields ``None`` for the text wherever a block begins or ends. The
    flag tells whether the text follows a line break or space of markup.
    A style-tree node is the path of block elements with their names, digits
    left out, so that pages of one template share nodes. Unclosed
    paragraphs, items and cells end where the next one begins.
    """
    open_branches = [Branch("", 0, False, 0)]
    at = 0
    for match in _TOKEN.finditer(html):
        if match.start() > at:
            yield html[at:match.start()], open_branches, False
        at = match.end()
        tag = (match[3] or "").lower()
        if match[1]:
            if match[1].lower() not in INLINE:
                yield None, open_branches, False
        elif tag in ("br", "img"):
            yield " ", open_branches, True
        elif tag and tag not in INLINE:
            yield None, open_branches, False
            if match[2]:
                _close(open_branches, {tag}, frozenset())
            elif tag not in VOID:
                _close(open_branches, {"p"}, frozenset(("td", "th", "li", "div", "article", "section")))
                if tag in ("li", "dt", "dd", "tr", "td", "th"):
                    _close(open_branches, {"td", "th", tag} if tag in ("td", "th", "tr") else {tag, "dt", "dd"} - (
                        set() if tag in ("dt", "dd") else {"dt", "dd"}), frozenset(("ul", "ol", "dl", "table")))
                open_branches.append(_branch(open_branches[-1], tag, match[4] or "", at))
    if at < len(html):
        yield html[at:], open_branches, False


def _close(open_branches: list[Branch], tags: set[str], within: frozenset[str]) -> None:
    """End the innermost open element of one of ``tags``, with all below it; not beyond ``within``."""
    for depth in range(len(open_branches) - 1, 0, -1):
        if open_branches[depth].tag in tags:
            del open_branches[depth:]
            return
        if open_branches[depth].tag in within:
            return


def _branch(parent: Branch, tag: str, attributes: str, at: int) -> Branch:
    names = " ".join(value.strip("\"'").lower() for _, value in _NAMES.findall(attributes)) if attributes else ""
    words = set(re.split(r"[^a-z]+", names)) if names else set()
    main = parent.main or (at if tag in MAIN_TAGS or "main" in words else 0)
    template = (parent.template or tag in TEMPLATE_TAGS or tag == "header" and not main
                or bool(words & TEMPLATE_NAMES) and tag not in MAIN_TAGS and tag != "body")
    node = xxhash.xxh3_64_intdigest(f"{parent.node}/{tag} {re.sub('[0-9]+', '', names)}") >> 1
    return Branch(tag, node, template, main)


def page_blocks(html: str) -> Iterator[tuple[Branch, str]]:
    """Each block of text outside template branches, with the element that holds it."""
    line: list[str] = []
    holder = None
    for text, branches, _ in chain(walk(html), [(None, [], False)]):
        if text is not None:
            if not branches[-1].template:
                holder = branches[-1]
                line.append(text)
        elif line:
            block = " ".join(unescape("".join(line)).split())
            line.clear()
            if block:
                yield holder, block


def _leaf(node: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{node} {text}".encode("utf-8", "replace")) >> 1


def page_leaves(html: str) -> Iterator[tuple[int, bool, int]]:
    """``(node, whole, content)`` for the style-tree nodes of a page that hold text.

    One row stands for all text of the node and how it is divided into
    blocks, so both content and presentation count; the others for each
    different block.
    """
    blocks: dict[int, list[str]] = defaultdict(list)
    for holder, text in page_blocks(html):
        blocks[holder.node].append(text)
    for node, texts in blocks.items():
        yield node, True, _leaf(node, "\n".join(texts))
        for text in set(texts):
            yield node, False, _leaf(node, text)


def main_text(html: str, unimportant: frozenset[int] | None = None) -> str:
    """The page's main text, one line a block.

    Template branches and the ``unimportant`` leaves of the site's tree are
    left out, unless nothing else is there. Of what remains, ``article`` and
    ``main`` elements are a hint: only they count, unless the text outside is
    longer than the longest of them.
    """
    blocks = list(page_blocks(html))
    if unimportant is not None:
        blocks = [block for block in blocks if _leaf(block[0].node, block[1]) not in unimportant] or blocks
    sizes: Counter = Counter()
    for holder, text in blocks:
        sizes[holder.main] += len(text)
    outside = sizes.pop(0, 0)
    hinted = bool(sizes) and max(sizes.values()) >= outside
    return "\n".join(text for holder, text in blocks if holder.main or not hinted)


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def unimportant_nodes(pages: DataFrame, min_importance: float = MIN_IMPORTANCE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, nodes)``: the leaves of each host's style tree that hold template text.

    All pages of a host are merged into one tree. A node's importance is the
    entropy of its content and presentation over the pages that have it, from
    0 (always the same) to 1 (always different). The texts repeated in an
    unimportant node are template, and so is a text that alone makes a node
    unimportant, whatever stands beside it. A text on fewer than ``min_pages``
    pages never is. Hosts with fewer pages have no row. Counts are summed
    before and after the shuffle, so a host with a third of all pages is no
    burden.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), text_bytes(batch.column("html"))):
                counts.update((host, *leaf) for leaf in page_leaves(html.decode("utf-8", "replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield _count_batch(counts)
                    counts.clear()
        if counts:
            yield _count_batch(counts)

    n_log_n = F.col("n") * F.log("n")
    repeated = F.when(~F.col("whole") & (F.col("n") >= min_pages), F.struct("content", n_log_n.alias("weight")))
    limit = (1 - min_importance) * F.col("pages") * F.log("pages")
    return (pages.select(_host(F.col("url")).alias("host"), "html")
            .mapInArrow(run, "host string, node long, whole boolean, content long, n long")
            .groupBy("host", "node", "whole", "content").agg(F.sum("n").alias("n"))
            .groupBy("host", "node")
            .agg(F.sum(F.when(F.col("whole"), F.col("n"))).alias("pages"),
                 F.sum(F.when(F.col("whole"), n_log_n)).alias("same"), F.collect_list(repeated).alias("texts"))
            .where(F.col("pages") >= min_pages)
            .select("host", F.filter("texts", lambda t: F.greatest("same", t["weight"]) > limit)["content"].alias("nodes"))
            .groupBy("host").agg(F.flatten(F.collect_list("nodes")).alias("nodes")))


def _count_batch(counts: Counter) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.bool_(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(zip(*counts), kinds)), pa.array(counts.values(), pa.int64())],
        names=["host", "node", "whole", "content", "n"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, from its whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments go, by what their elements are called or by
    the site's style tree, inside articles as well. Character references are decoded, and white space
    within a block becomes one space. A null or empty page gives an empty
    text; pages without a readable URL count as one site.
    """
    # Written first, so that Spark knows its size and can leave the pages where they are.
    nodes = SavedTable(unimportant_nodes(pages), "site-nodes").df.select(F.col("host").alias("__host"), F.col("nodes").alias("__nodes"))
    known = (pages.select("page_id", "url", "html", _host(F.col("url")).alias("__of"))
             .join(nodes, F.col("__of") == F.col("__host"), "left").select("page_id", "url", "html", "__nodes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.decode("utf-8", "replace"), None if found is None else frozenset(found))
                     for html, found in zip(text_bytes(batch.column("html")), batch.column("__nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return known.mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    found = extract_main_text(spark.read.parquet(table_path(folder, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))
