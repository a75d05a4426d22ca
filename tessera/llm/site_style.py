"""Main text of web pages with a site style tree.

The pages of a host are merged into one tree: nodes with the same path of tags
and classes become one. A node whose content or layout differs from page to
page is important; one that repeats itself, such as a notice on every page, is
not, and is removed from each page, also inside articles. Tags and class names that state
their part in a page (menus, footers, adverts and the like) decide first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved

LEAST_IMPORTANCE = 0.3
FEW_PAGES = 5  # below this number of pages a node's repetition proves nothing
#: Tags that are never part of the main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "textarea",
         "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Tags that hold the main text.
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that stand within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Tags whose end may be left out: those that a new one ends, and the tags beyond which it does not.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"})}
#: Tags that end an open paragraph, and those beyond which they do not.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
                  "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu",
                  "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
PARAGRAPH_SCOPE = {"button", "caption", "object", "table", "td", "template", "th"}
#: Whole names in class, id and role attributes of branches that are not main text.
#: Longer names that contain such a word can mean anything; the style tree decides about them.
PARTS = re.compile(
    r"(?<!\S)(ads?([-_](slot|unit|box|banner|container|wrapper|\d+))?|advert\w*|banner|breadcrumbs?|comments?([-_][\w-]+)?|commentlist|consent|cookies?|disclaimer|disqus|footer|gdpr|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)(?!\S)")
TAIL = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")  # a tag that the end of a page cuts off


class Page(HTMLParser):
    """Splits a page into blocks of text, each with the path of its node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, whether its tag leaves it out, doubts
        self.blocks: list[tuple[str, list[tuple[str, tuple[int, ...]]]]] = []  # path, and texts with their doubts
        self.doubts = 0  # branches so far whose names say that they are not main text
        self.wrappers: set[int] = set()  # those that hold an article or main element
        self.main_outside = False  # whether such an element is in none of them
        self.text: list[tuple[str, tuple[int, ...]]] = []

    def flush(self) -> None:
        if self.text:
            self.blocks.append((self.open[-1][1], self.text))
        self.text = []

    def end_open(self, tags: set[str], scope: set[str]) -> None:
        """End the innermost open node that has one of ``tags``, unless one of ``scope`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
            elif self.open[i][0] not in scope:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        if tag in INLINE and not PARTS.search(names):
            return
        if tag not in INLINE:
            self.flush()
        if tag in ENDS_PARAGRAPH:
            self.end_open({"p"}, PARAGRAPH_SCOPE)
        if tag in VOID:
            return
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        _, path, out, doubts = self.open[-1]
        out = out or tag in ASIDE or tag == "header" and not any(t in MAIN for t, *_ in self.open)
        if tag in MAIN and not out:
            self.wrappers.update(doubts)
            self.main_outside |= not doubts
        elif tag not in MAIN and tag != "body" and PARTS.search(names):
            self.doubts += 1
            doubts = (*doubts, self.doubts)
        self.open.append((tag, f"{path}/{tag}" + "".join(f".{n}" for n in re.findall(r"[a-z_-]+", names)), out, doubts))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append((data, self.open[-1][3]))


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """(path, text) of each block of a page that its markup does not leave out, in page order.

    A branch that holds the page's only article or main element stays, whatever its names say.
    """
    page = Page()
    page.feed(TAIL.sub("", html or ""))
    page.close()
    page.flush()
    wrappers = set() if page.main_outside else page.wrappers
    texts = [(path, "".join(text for text, doubts in parts if wrappers.issuperset(doubts))) for path, parts in page.blocks]
    return [(path, " ".join(text.split())) for path, text in texts if text and not text.isspace()]


def host(url: str | None) -> str:
    """The host of a URL in lower case; empty if there is none."""
    found = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.I)
    return found[1].lower() if found else ""


def unimportant_nodes(blocks: DataFrame) -> DataFrame:
    """(host, paths): the nodes of each host's style tree that carry too little information.

    ``blocks`` has host, page, path and text, one row per block. With m pages, a
    text on k of them has the entropy log k / log m, from 0 for a text of one
    page to 1 for one of all pages; the importance of a node's content is 1 less
    the mean entropy of its texts. The importance of its presentation is the
    entropy of its layouts, the numbers of blocks it has on its pages. A node is
    as important as the greater of the two.
    """
    entropy = lambda k: F.sum(F.col(k) * F.log(k)) / F.sum(k) / F.log(F.first("m"))
    on_page = saved(blocks.groupBy("host", "path", "page").agg(F.count("*").alias("layout"), F.collect_set(F.xxhash64("text")).alias("texts")), "nodes")
    nodes = on_page.groupBy("host", "path").agg(F.count("*").alias("m")).where(F.col("m") >= FEW_PAGES)
    texts = on_page.select("host", "path", F.explode("texts").alias("text")).groupBy("host", "path", "text").agg(F.count("*").alias("k"))
    layouts = on_page.groupBy("host", "path", "layout").agg(F.count("*").alias("k"))
    content = texts.join(nodes, ["host", "path"]).groupBy("host", "path").agg((1 - entropy("k")).alias("content"))
    presentation = layouts.join(nodes, ["host", "path"]).groupBy("host", "path").agg((1 - entropy("k")).alias("presentation"))
    return (content.join(presentation, ["host", "path"]).where(F.greatest("content", "presentation") < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.collect_set("path").alias("paths")))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    The text has no menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles or reader comments. White space inside a block is one space,
    and so is each border between blocks. A null or empty page has an empty
    text. Pages without a URL share a host of their own. Rows may repeat. An
    article that a host repeats as a whole stays. So does a repeated notice whose
    node has the same path of tags and classes as changing text.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    block = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"path": p, "text": t} for p, t in page_blocks(h.as_py())] for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([host(u) for u in batch.column("url").to_pylist()], pa.string()),
                 pa.array(found, block)], ["page_id", "url", "host", "blocks"])

    parsed = saved(pages.select("page_id", F.col("url").cast("string").alias("url"), "html")
                   .mapInArrow(run, f"page_id {id_type}, url string, host string, blocks array<struct<path:string,text:string>>"), "page-blocks")
    shared = parsed.select("host", F.xxhash64("page_id", "url").alias("page"), F.explode("blocks").alias("block")).select("host", "page", "block.*")
    nodes = saved(unimportant_nodes(shared), "unimportant-nodes")
    repeated = lambda b: F.array_contains(F.coalesce("paths", F.array().cast("array<string>")), b.path)
    inside = lambda b: b.path.rlike("/(article|main)(?![a-z])")
    kept = F.filter("blocks", lambda b: ~repeated(b) | inside(b) & ~F.col("changes"))
    return (parsed.join(nodes, "host", "left").withColumn("changes", F.exists("blocks", lambda b: inside(b) & ~repeated(b)))
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b.text), " ").alias("text")))
