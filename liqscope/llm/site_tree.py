"""Main text of web pages from the style tree of their site.

The pages of a host are merged into one tree of elements, told apart by tag and class. For each element
the tree knows how varied its children are from page to page (presentation) and how evenly its texts
recur (content); both entropies make its importance. Branches of low importance, such as menus and
notices that every page repeats, are cut from each page. An element whose tag or class names it as page
furniture counts less, so that it stays only if both its layout and its texts vary. Such a name says nothing
about an element with the headline or most of the page's text: a form or a "with-sidebar" box may hold the
whole page. Articles are never judged by how often their text recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Elements below this importance are cut.
LEAST = 0.6
#: What an element counts that is named as page furniture.
NAMED = 0.65
#: Weight of the content against the presentation for one kind of children; more kinds shift it.
CONTENT = 0.9

#: Tasks that the pages of one site can be dealt to.
SPREAD = 32

#: Of what may stand in a page's head only the title has text of its own, so the head needs no end tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<title(?=[\s/>]).*?(?:</title\s*>|(?=</head\s*>|<body[\s>])|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements opened further down lie beside each other, so that unclosed tags cannot nest without end.
DEEPEST = 200
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
MAIN = frozenset(["article", "main"])
#: An opening tag ends open elements of these kinds that cannot hold it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
FURNITURE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsored|toolbar|"
    r"widget)(?:$|[\s_-])", re.I)
#: Not furniture inside an article.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)


@dataclass
class Node:
    """An element: its place in the tree of the site, and texts and elements in page order."""

    tag: str
    path: int
    furniture: bool = False
    parts: list = field(default_factory=list)
    inside: bool = False  # is or lies in an article
    main: bool = False  # is or holds an article
    headline: bool = False  # is or holds a headline of the first rank
    size: int = 0  # characters of text outside links


def parse(html: str) -> Node:
    """The tree of a page. Tags that are never closed, or closed without being open, do no harm."""
    root = Node("", 0)
    stack, at = [root], 0

    def add(text: str) -> None:
        stack[-1].parts.append(unescape(text))
        if (size := len(text.strip())) and not any(n.tag == "a" for n in stack):
            for holder in stack:
                holder.size += size

    for m in TOKEN.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "head":
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        ends = ENDS.get(tag, ("p",) if tag in BLOCK else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag in BLOCK and stack[i].tag != "p":
                break
        names = " ".join(sorted(a or b or c for _, a, b, c in ATTRIBUTE.findall(m[4]))) if m[4] else ""
        above = stack[-1]
        header = tag == "header" or tag not in ("html", "body") and HEADER_NAMES.search(names)
        node = Node(tag, xxh3_64_intdigest(f"{above.path} {tag} {names}") >> 1,
                    bool(header and not above.inside or tag in FURNITURE_TAGS and tag != "header" or
                         names and tag not in ("html", "body") and FURNITURE_NAMES.search(names)),
                    inside=above.inside or tag in MAIN, main=tag in MAIN, headline=tag == "h1")
        if node.main or node.headline:
            for holder in stack:
                holder.main |= node.main
                holder.headline |= node.headline
        above.parts.append(node)
        if tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)
    if at < len(html):
        add(html[at:])
    return root


def blocks(node: Node, low: frozenset[int] = frozenset()) -> list[str]:
    """The texts of all blocks in page order, without the branches in `low` that do not hold the article."""
    done, line, whole = [], [], node.size

    def visit(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, str):
                line.append(part)
            elif part.path in low and not (part.main and 2 * part.size > whole):
                line.append(" ")
            elif part.tag in BLOCK:
                close()
                visit(part)
                close()
            else:
                line.append(" " if part.tag == "br" else "")
                visit(part)

    def close() -> None:
        if text := " ".join("".join(line).split()):
            done.append(text)
        line.clear()

    visit(node)
    close()
    return done


def observations(root: Node) -> Iterator[tuple[int, bool, bool, int]]:
    """(path, furniture, is content, value) of every element that may be cut: once a page for each value."""
    seen = set()
    stack = [root]
    while stack:
        node = stack.pop()
        inner = [p for p in node.parts if not isinstance(p, str)]
        stack += inner
        furniture = node.furniture and not node.headline and 2 * node.size <= root.size
        if node is root or not node.furniture and (node.tag not in BLOCK or node.main or node.inside):
            continue
        seen.add((node.path, furniture, False, xxh3_64_intdigest(repr([*dict.fromkeys(p.path for p in inner)])) >> 1))
        seen.update((node.path, furniture, True, xxh3_64_intdigest(t) >> 1) for t in blocks(node))
    # The children of one page's copies of an element count as one look.
    looks: dict[tuple[int, bool], int] = {}
    for path, furniture, content, value in seen:
        if content:
            yield path, furniture, True, value
        else:
            looks[path, furniture] = looks.get((path, furniture), 0) ^ value
    for (path, furniture), value in looks.items():
        yield path, furniture, False, value


def low_branches(pages: DataFrame, least: float = LEAST) -> DataFrame:
    """(site, low): the branches of each site whose importance is below `least`, from (site, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(site, *found) for site, html in zip(*(c.to_pylist() for c in batch.columns))
                    for found in observations(parse(html or ""))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["site", "path", "furniture", "content", "value"])

    seen = (pages.select("site", "html").mapInArrow(run, "site string, path long, furniture boolean, content boolean, value long")
            .groupBy("site", "path", "content", "value")
            .agg(F.count("*").alias("pages"), F.count_if("furniture").alias("named")))
    look = ~F.col("content")
    n, log_n = F.col("pages"), F.log("pages")
    sums = seen.groupBy("site", "path").agg(
        F.sum(F.when(look, n)).alias("m"), F.sum(F.when(look, F.col("named"))).alias("named"), F.count(F.when(look, 1)).alias("kinds"),
        F.sum(F.when(look, n * log_n)).alias("looks"), F.avg(F.when(F.col("content"), log_n)).alias("texts"))
    log_m = F.log("m")
    varied = F.when(F.col("m") > 1, 1 - F.col("looks") / F.col("m") / log_m).otherwise(1.0)
    unique = F.when(F.col("m") > 1, 1 - F.coalesce("texts", F.lit(0.0)) / log_m).otherwise(1.0)
    weight = F.pow(F.lit(CONTENT), "kinds")
    # A single page tells nothing about what varies, so there the name decides.
    name = F.when(2 * F.col("named") <= F.col("m"), 1.0).when(F.col("m") > 1, NAMED).otherwise(0.0)
    importance = ((1 - weight) * varied + weight * unique) * name
    return sums.where(importance < least).groupBy("site").agg(F.collect_list("path").alias("low"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
            least: float = LEAST) -> DataFrame:
    """(id, url, text) of every page: its blocks without the site's low branches, one to a line.

    A null or empty page gives an empty text. Pages without a host are each a site of their own.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    site = F.when(host != "", host).otherwise(F.concat(F.lit("page "), F.col(id_col).cast("string")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), site.alias("site"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows: dict[tuple, frozenset] = {}
            texts = []
            for html, low in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist()):
                key = tuple(low or ())
                texts.append("\n".join(blocks(parse(html or ""), lows.setdefault(key, frozenset(key)))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    # A site may hold much of the web's pages, so each site's branches go to several tasks.
    low = low_branches(rows, least).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "url"), F.lit(SPREAD)).cast("int"))
    return (dealt.join(low, ["site", "part"], "left").select("id", "url", "html", "low")
            .mapInArrow(run, f"id {dict(rows.dtypes)['id']}, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
