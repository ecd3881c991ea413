"""Extract the main text of web pages, with the help of all pages of a site.

A page's own markup says a lot: articles are marked as such, and menus,
adverts or comments by their element, role or class.  What it doesn't say, the
site's other pages do.  Their element trees are merged into one style tree per
host, in which an element's place and classes name a node.  Every node has two
entropies over the pages that have it: one of its presentation (the child
elements), one of its content.  A menu or notice that looks and reads the same
on each page has hardly any, while articles differ from page to page.  Branches
of low importance are removed from each page.

Exact copies of a page count once.  A node is judged only when MIN_PAGES
different pages have it, when its markup sets it apart from plain paragraphs
or the page marks no article, and it is never removed from a page of whose text
it holds more than half.  So articles that a site has many times stay whole.

Pages are parsed twice, since keeping what was parsed would take more room than
the pages.  In between, only hashes move: one row per page and node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored
from cinelake.llm.page_blocks import Element, Page, digest

#: How much the layouts found for a node take away from the weight of its content, per layout.
DECAY = 0.9
LEAST_IMPORTANCE = 0.35
MIN_PAGES = 5
#: Pages with removed branches up to which their list is sent to every executor.
BROADCAST_PAGES = 200_000
COPIES = 64


@dataclass
class Article:
    """What a page's markup leaves of it, and the nodes in that which the style tree may remove."""

    blocks: list[tuple[str, Element]]
    marked: bool

    @classmethod
    def of(cls, html: str) -> Article:
        page = Page(html)
        found: dict[Element, tuple[bool, Element | None]] = {}  # dropped?, outermost article or main around it
        for e in page.elements:
            dropped, main = found.get(e.parent, (False, None))
            dropped = dropped or (e.aside or e.tag == "header" and not main) and not e.headed
            found[e] = (dropped, main or (e if e.main and not dropped else None))
        live = [(text, e, found.get(e, (False, None))[1]) for text, e in page.blocks if not found.get(e, (False, None))[0]]
        mains = {main for _, _, main in live if main}
        mains = {m for m in mains if m.headed} or mains
        return cls([(text, e) for text, e, main in live if not mains or main in mains], bool(mains))

    def nodes(self) -> Iterator[tuple[Element, bool]]:
        """The elements around the text, and whether each may be removed."""
        for e in dict.fromkeys(a for _, e in self.blocks for a in e.ancestors()):
            yield e, not e.main and not e.headed and e.tag not in ("html", "body") and (e.named or not self.marked)

    def text(self, host: str, removed: set[int]) -> str:
        """The blocks joined by line breaks, without those in removed nodes."""
        kept = self.blocks
        if removed:
            total = sum(len(text) for text, _ in kept)
            inside: dict[Element, int] = {}
            for text, e in kept:
                for a in e.ancestors():
                    inside[a] = inside.get(a, 0) + len(text)
            gone = {e for e, removable in self.nodes() if removable and node_key(host, e) in removed and 2 * inside[e] <= total}
            kept = [(text, e) for text, e in kept if gone.isdisjoint(e.ancestors())]
        return "\n".join(text for text, _ in kept)


def node_key(host: str, element: Element) -> int:
    return digest(f"{host} {element.path}")


def host_of(url: str | None) -> str:
    """The host in lower case without `www.`; empty for URLs without one, whose pages are not compared."""
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def page_key() -> Column:
    return F.xxhash64("url", "html")


def page_nodes(pages: DataFrame) -> DataFrame:
    """(page, text_key, node, removable, layout, content): a row for each page and node around its text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page", "url", "html"))):
                host = host_of(url)
                if host and html:
                    article = Article.of(html)
                    text_key = digest(article.text(host, set()))
                    for e, removable in article.nodes():
                        rows.append((page, text_key, node_key(host, e), removable, digest(" ".join(e.layout)), digest(str(e.contents))))
            names = ["page", "text_key", "node", "removable", "layout", "content"]
            kinds = [pa.bool_() if name == "removable" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    schema = "page long, text_key long, node long, removable boolean, layout long, content long"
    return pages.select(page_key().alias("page"), "url", "html").mapInArrow(describe, schema)


def style_tree(nodes: DataFrame) -> DataFrame:
    """(node, pages, layouts, importance) of every node: the entropies of its layouts and contents over different pages."""
    features = F.explode(F.create_map(F.lit(True), "layout", F.lit(False), "content")).alias("is_layout", "value")
    counts = nodes.select("text_key", "node", features).distinct().groupBy("node", "is_layout", "value").agg(F.count("*").alias("n"))
    of = lambda layout, x: F.sum(F.when(F.col("is_layout") == layout, x).otherwise(0))
    spread = F.col("n") * F.log("n")
    sums = counts.groupBy("node").agg(
        of(True, F.col("n")).alias("pages"), of(True, F.lit(1)).alias("layouts"), of(True, spread).alias("by_layout"), of(False, spread).alias("by_content")
    )
    entropy = lambda sum_: F.when(F.col("pages") > 1, 1 - F.col(sum_) / F.col("pages") / F.log("pages")).otherwise(1.0)
    weight = F.pow(F.lit(DECAY), "layouts")
    return sums.select("node", "pages", "layouts", ((1 - weight) * entropy("by_layout") + weight * entropy("by_content")).alias("importance"))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(page, removed): for pages with branches of low importance, those branches."""
    nodes = stored(page_nodes(pages), "page-nodes")
    low = style_tree(nodes).filter((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= MIN_PAGES))
    # A large site's nodes lie on a large share of all pages, so each is copied and the pages are dealt over the copies.
    low = low.select("node", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    dealt = nodes.filter("removable").select("page", "node", F.pmod("page", F.lit(COPIES)).cast("int").alias("copy"))
    return stored(dealt.join(low, ["node", "copy"]).groupBy("page").agg(F.collect_set("node").alias("removed")), "removed-nodes")


def extracted_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of (page_id, url, html).

    NULL and empty pages, and pages without an article, have an empty text.
    Repeated rows give repeated results.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    removed = unimportant_nodes(pages).withColumnRenamed("page", "_page")
    if removed.limit(BROADCAST_PAGES + 1).count() <= BROADCAST_PAGES:
        removed = F.broadcast(removed)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("url", "html", "removed")))
            texts = [Article.of(html).text(host_of(url), set(gone or ())) if html else "" for url, html, gone in rows]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = pages.join(removed, page_key() == F.col("_page"), "left").select("page_id", "url", "html", "removed")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
