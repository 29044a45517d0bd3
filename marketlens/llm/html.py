"""Main text of web pages, without what a site repeats from page to page.

A page is read once into text blocks and the element subtrees that hold them.  Each subtree has a hash
of its markup and text.  Spark counts on how many pages of a host each hash occurs; subtrees
that recur on several of them are the site's template and go, with all they hold.  Pages count only if
they differ in their other text: an article that a site serves under many addresses is no template.
Headings, paragraphs and cells of the article itself stay however often they recur.  Where the markup names no article, it is
the smallest element that holds most of what does not recur.
What the markup itself declares to be no content (navigation, footers, forms, scripts, adverts, comments...) goes anyway.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from marketlens.llm.common import map_arrow, read_documents, saved, slices

#: A subtree is template if it is on so many pages of its host, however large the host.
TEMPLATE_PAGES = 5
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
NO_CONTENT = frozenset("head script style noscript template nav footer aside form iframe object svg math canvas audio video "
                       "button select textarea dialog menu".split())
#: Classes, ids and roles that mark what is no part of the text...
NO_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: ...also together with words that only tell its place or form, as in "site-footer" or "comment-list", but
#: not with others: "social-history" is an article's own.
LAYOUT_WORDS = frozenset("area bar block body bottom box col column container content desktop fixed form global header inner item items "
                         "left link links list main mobile outer page panel primary right row secondary section site sticky top "
                         "wrap wrapper".split())
#: Elements whose id is often made from the heading that it stands for.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p section li dt dd td th tr".split())
#: Elements of the text itself: inside an article they are content however often they recur.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr tbody table ul ol dl article main body html".split())
#: Elements that a start tag of the same group closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
ENDS_PARAGRAPH = frozenset("p div ul ol dl table section article aside header footer nav form main figure blockquote pre "
                           "h1 h2 h3 h4 h5 h6 hr address fieldset details".split())
LISTS = frozenset("ul ol dl table".split())
NAME_WORDS = re.compile(r"[a-z]+")
#: Pages that are read together, in bytes.
RUN_BYTES = 4 << 20
#: For hashing a run of blocks from sums over those before it: a prime and a factor.
PRIME, FACTOR = (1 << 61) - 1, 0x1B873593CC9E2D51 % ((1 << 61) - 1)


def is_no_content(tag: str, given: dict[str, str | None]) -> bool:
    """Whether an element's class, role or id says that it is no part of the text."""
    names = f"{given.get('class') or ''} {given.get('role') or ''} {'' if tag in ANCHORED else given.get('id') or ''}"
    for name in names.lower().split():
        words = set(NAME_WORDS.findall(name))
        if words & NO_CONTENT_NAMES and words <= NO_CONTENT_NAMES | LAYOUT_WORDS:
            return True
    return False


class Page(HTMLParser):
    """Text blocks of a page in order, each with whether it stands in an article, and the subtrees
    over them as ``(hash, first block, block after the last, whether it is prose)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.hashes: list[int] = []
        self.sums = [0]  # of the hashes before each block
        self.subtrees: list[tuple[int, int, int, bool]] = []
        self.open: list[tuple[str, str, int, bool, int]] = []  # tag, start tag, blocks before it, a subtree to count, text before it
        self.text: list[str] = []
        self.dropped = self.articles = self.links = 0
        self.unlinked = 0  # characters outside links
        self.feed(html)
        self.close()
        while self.open:
            self._leave()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.articles > 0))
            self.hashes.append(xxh64_intdigest(text.encode("utf-8", "replace")))
            self.sums.append((self.sums[-1] * FACTOR + self.hashes[-1]) % PRIME)

    def _leave(self) -> None:
        tag, start, first, counted, unlinked = self.open.pop()
        if tag not in INLINE:
            self._end_block()
        self.dropped -= start == ""
        self.articles -= tag in ("article", "main") and start != ""
        self.links -= tag == "a" and start != ""
        stop = len(self.blocks)
        if counted and stop > first:
            held = (self.sums[stop] - self.sums[first] * pow(FACTOR, stop - first, PRIME)) % PRIME
            menu = tag in LISTS and unlinked == self.unlinked
            self.subtrees.append((xxh64_intdigest(f"{start} {stop - first} {held}") - (1 << 63), first, stop, tag in PROSE and not menu))

    def _close_until(self, tags: set[str] | frozenset[str], scope: frozenset[str]) -> None:
        """Leave the innermost open element of ``tags``, if none of ``scope`` stands between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self._leave()
                return
            if self.open[i][0] in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close_until({"p"}, frozenset({"td", "th", "div", "article", "section", "li", "button"}))
        elif tag in CLOSED_BY:
            self._close_until(CLOSED_BY[tag], frozenset({"ul", "ol", "dl", "table"}))
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        given = dict(attrs)
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        page_header = tag == "header" and not self.articles
        holds_page = tag in ("html", "body", "article", "main")
        if self.dropped or tag in NO_CONTENT or page_header or hidden or (attrs and not holds_page and is_no_content(tag, given)):
            self.dropped += 1
            self.open.append((tag, "", len(self.blocks), False, 0))
            return
        self.articles += tag in ("article", "main")
        self.links += tag == "a"
        counted = tag not in INLINE and not holds_page and not (self.articles and tag in PROSE)
        names = sorted(" ".join(given.get(k) or "" for k in ("class", "id", "role")).split()) if attrs else []
        self.open.append((tag, f"{tag} {names}", len(self.blocks), counted, self.unlinked))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close_until({tag}, frozenset() if tag not in INLINE else frozenset({"td", "div", "article", "section"}))

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if not self.links:
                self.unlinked += len(data.strip())


def page_host(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def main_blocks(blocks: list[str], gone: list[dict], elements: list[dict]) -> list[str]:
    """The blocks of a page that are left once template is ``gone``.

    ``elements`` are those that may be the article, where the markup names none.  Prose in it stays.
    """
    def outside(spans: list[dict]) -> list[bool]:
        steps = [0] * (len(blocks) + 1)
        for span in spans:
            steps[span["first"]] += 1
            steps[span["stop"]] -= 1
        return [not depth for depth in accumulate(steps[:-1])]

    kept = outside(gone)
    if any(span["prose"] for span in gone):
        own = [0, *accumulate(len(text) if keep else 0 for text, keep in zip(blocks, kept))]
        holding = [e for e in elements if 2 * (own[e["stop"]] - own[e["first"]]) > own[-1]]
        article = min(holding, key=lambda e: (e["stop"] - e["first"], e["first"]), default={"first": 0, "stop": len(blocks)})
        without_prose = outside([span for span in gone if not span["prose"]])
        kept[article["first"]:article["stop"]] = without_prose[article["first"]:article["stop"]]
    return [text for text, keep in zip(blocks, kept) if keep and text]


SPAN = "struct<first: int, stop: int, prose: boolean>"


def read_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``page_id, url, host, digest, blocks, subtrees, elements`` per row.  Where a page has articles, only the blocks in
    them count, unless they are empty; else ``elements`` are those that may be the article.  ``others`` of a subtree
    stands for the page's text outside it."""
    def batch(rows):
        for part in slices(rows, pc.fill_null(pc.binary_length(rows["html"]), 0).to_pylist(), RUN_BYTES):
            digests, blocks, subtrees, elements = [], [], [], []
            for html in part["html"].to_pylist():
                page = Page(html or "")
                digests.append(xxh3_128_digest((html or "").encode("utf-8", "replace")))
                inside = any(within for _, within in page.blocks)
                blocks.append([text if within or not inside else "" for text, within in page.blocks])
                sums = [0, *accumulate(h if text else 0 for h, text in zip(page.hashes, blocks[-1]))]
                subtrees.append([{"hash": h, "first": a, "stop": b, "prose": prose,
                                  "others": (sums[-1] - sums[b] + sums[a]) % (1 << 64) - (1 << 63)}
                                 for h, a, b, prose in page.subtrees])
                elements.append([] if inside else [s for s in subtrees[-1] if not s["prose"]])
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(map(page_host, part["url"].to_pylist()), pa.string()),
                 pa.array(digests, pa.binary()), pa.array(blocks, pa.list_(pa.string())),
                 pa.array(subtrees, pa.list_(pa.struct([("hash", pa.int64()), *span, ("others", pa.int64())]))),
                 pa.array(elements, pa.list_(pa.struct(span)))],
                ["page_id", "url", "host", "digest", "blocks", "subtrees", "elements"])

    span = [("first", pa.int32()), ("stop", pa.int32()), ("prose", pa.bool_())]
    slim = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_arrow(slim, batch, "page_id long, url string, host string, digest binary, blocks array<string>, subtrees array<"
                                  f"struct<hash: long, first: int, stop: int, prose: boolean, others: long>>, elements array<{SPAN}>")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page_id, url, text`` per row: the main text, its blocks in page order joined by one space.

    A null or empty page has an empty text.  Pages without a readable address count as one host.
    Each row has its text, but copies of a page count as one page of their host.  Other columns are not read.
    """
    read = read_pages(pages, id_col, url_col, html_col)
    found = saved(read.filter(F.size("subtrees") > 0).select("host", "digest", "subtrees")).select("host", "digest", F.inline("subtrees"))
    templates = saved(found.select("host", "hash", "others").distinct().groupBy("host", "hash").count()
                      .filter(F.col("count") >= template_pages).select("host", "hash"))
    # Equal pages of a host lose the same subtrees, so host and digest stand for the page.
    gone = saved(found.join(templates, ["host", "hash"], "left_semi").groupBy("host", "digest")
                 .agg(F.collect_set(F.struct("first", "stop", "prose")).alias("gone")))

    def texts(rows):
        for part in slices(rows, pc.multiply(pc.list_value_length(rows["blocks"]), 100).to_pylist(), RUN_BYTES):
            columns = (part[name].to_pylist() for name in ("blocks", "gone", "elements"))
            text = [" ".join(main_blocks(blocks, gone or [], elements)) for blocks, gone, elements in zip(*columns)]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    return map_arrow(read.drop("subtrees").join(gone, ["host", "digest"], "left"), texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_documents(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
