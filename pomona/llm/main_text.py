"""The main text of web pages, found with a style tree per site.

The element trees of all pages of a host are merged: elements with the same
ancestors, tags and names share a node. A node matters as far as its texts and
its layout differ from page to page, measured by entropy; what a site repeats on
many pages is template. Branches of little importance are removed from each page,
as are elements that declare by tag or name that they are no part of an article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.steps import store
from pomona.llm.text_kernels import batch_slices
from pomona.operators.images import ship_library
from pomona.session import new_work_dir, reliable_checkpoint
from pomona.sources.tables import read_table

#: Nodes less important than this are template.
THRESHOLD = 0.3
#: Share of a node's importance that comes from its texts; the rest is layout.
CONTENT_SHARE = 0.9
#: A host's own tree weighs as much as that of all hosts when it has this many pages.
ENOUGH_PAGES = 20

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and never text of an article.
RAW_TAGS = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that by definition hold no text of an article.
NOISE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav noscript object search select svg template video".split())
#: Words in class, id or role that name a part of a page beside its article.
NOISE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promotion related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Page headers; within an article a header holds its title.
HEADER_WORDS = frozenset("header masthead".split())
#: Words that turn such a name into a statement about the rest of the page ("has-sidebar").
STATE_WORDS = frozenset("closed disabled enabled free has no open with without".split())
#: An opening tag ends these open elements, up to the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"})}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|</(?![a-zA-Z])[^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>?""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PLAIN, IN_FORM, NOISE = 0, 1, 2
ANYWHERE, IN_MAIN, IN_ARTICLE = 0, 1, 2


class Element(NamedTuple):
    """An open element: its tag and place in the style tree, whether it is noise,
    the landmark around it, and whether something since that landmark has a name."""

    tag: str
    path: int
    noise: int
    landmark: int
    named: bool
    block: bool


class Block(NamedTuple):
    text: str
    place: Element


class Names(NamedTuple):
    """What a tag with its class, id and role says of an element."""

    label: int
    named: bool
    noise: bool
    header: bool
    main: bool


@lru_cache(maxsize=1 << 16)
def _names(tag: str, attributes: str) -> Names:
    tokens = sorted({t for found in _NAMES.findall(attributes) for t in "".join(found).split()})
    main = tag in ("main", "article") or re.search(r"role\s*=\s*[\"']?main\b", attributes, re.IGNORECASE) is not None
    noise, header = tag in NOISE_TAGS, tag == "header"
    for token in tokens if tag not in ("html", "body") else ():
        words = [w.lower() for w in _WORD.findall(token)]
        if STATE_WORDS.isdisjoint(words):
            noise |= not NOISE_WORDS.isdisjoint(words[:1] if main else words)
            header |= not HEADER_WORDS.isdisjoint(words) and not main
    label = " ".join([tag, *(re.sub(r"\d\d+", "", t) for t in tokens)])
    return Names(crc32(label.encode("utf-8", "replace")), bool(tokens), noise, header, main)


def _open(tag: str, attributes: str, parent: Element) -> Element:
    names, block = _names(tag, attributes), tag in BLOCK_TAGS
    landmark = max(parent.landmark, IN_ARTICLE if tag == "article" else IN_MAIN if names.main else ANYWHERE)
    if names.noise or parent.noise == NOISE or names.header and landmark == ANYWHERE:
        noise = NOISE
    elif tag == "form":
        noise = IN_FORM
    else:  # some sites wrap the whole page in a form
        noise = PLAIN if names.main else parent.noise
    path = (parent.path * 1000003 + names.label) & (2**63 - 1) if block else parent.path
    return Element(tag, path, noise, landmark, not names.main and (parent.named or names.named), block)


def text_blocks(page: str) -> list[Block]:
    """The texts of a page's block elements in order, with their places.

    White space is joined to single spaces and character references are decoded.
    Missing end tags are understood as browsers do for paragraphs, list items and
    table cells; other elements end with the one around them.
    """
    root = Element("", 0, PLAIN, ANYWHERE, False, True)
    stack, blocks, pieces = [root], [], []
    opened, around = Counter(), root

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, around))

    def pop_to(size: int) -> None:
        for element in stack[size:]:
            opened[element.tag] -= 1
        del stack[size:]

    def nearest_block() -> int:
        at = len(stack) - 1
        while not stack[at].block:
            at -= 1
        return at

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        text_end = found.start() if found else len(page)
        if text_end > at and (around.noise or not stack[-1].noise):
            pieces.append(html.unescape(page[at:text_end]))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW_TAGS:
            if not closing:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        block = tag in BLOCK_TAGS
        if block:
            flush()
        if closing:
            if opened[tag]:
                place = len(stack) - 1
                while stack[place].tag != tag and (block or not stack[place].block):
                    place -= 1
                if stack[place].tag == tag:
                    pop_to(place)
        else:
            if block:
                inner = nearest_block()
                if stack[inner].tag == "p":
                    pop_to(inner)
                siblings, limits = IMPLIED_ENDS.get(tag, ((), ()))
                if any(opened[s] for s in siblings):
                    place = len(stack) - 1
                    while place and stack[place].tag not in siblings and stack[place].tag not in limits:
                        place -= 1
                    if stack[place].tag in siblings:
                        pop_to(place)
            if tag not in VOID_TAGS:
                stack.append(_open(tag, attributes, stack[-1]))
                opened[tag] += 1
        if block:
            around = stack[nearest_block()]
    flush()
    return blocks


def article_text(blocks: list[Block], template: frozenset[int] = frozenset()) -> str:
    """The blocks that belong to the article, one per line.

    If a page marks its article or main part, only that counts. Unnamed elements
    of a marked article always stay, whatever the site's tree says of them.
    """
    kept = [b for b in blocks if b.place.noise == PLAIN]
    landmark = max((b.place.landmark for b in kept), default=ANYWHERE)
    return "\n".join(b.text for b in kept if b.place.landmark == landmark and
                     (b.place.path not in template or landmark and not b.place.named))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


TREE_SCHEMA = "site string, digest long, nodes array<struct<path:long,kind:int,value:long,chars:long>>"
_PAGE, _TEXT, _LAYOUT = 0, 1, 2


def _page_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page adds to its site's tree: its nodes, their distinct texts,
    and how many texts each of them has."""
    for batch in batches:
        for part in batch_slices(batch, "html"):
            digests, sizes, rows = [], [], []
            for page in part.column("html").to_pylist():
                blocks = text_blocks(page or "")
                digests.append(_hash("\n".join(b.text for b in blocks if b.place.noise == PLAIN)))
                texts = {(b.place.path, _hash(b.text)): len(b.text) for b in blocks}
                layout = Counter(b.place.path for b in blocks)
                rows += [(path, _TEXT, value, chars) for (path, value), chars in texts.items()]
                rows += [(path, _LAYOUT, n, 0) for path, n in layout.items()]
                rows += [(path, _PAGE, 0, 0) for path in layout]
                sizes.append(len(texts) + 2 * len(layout))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            nodes = pa.StructArray.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])],
                ["path", "kind", "value", "chars"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("site"), pa.array(digests, pa.int64()), pa.ListArray.from_arrays(offsets, nodes)],
                ["site", "digest", "nodes"])


def _importance(nodes: DataFrame, *keys: str) -> DataFrame:
    """Importance of every node from the number of pages ``n`` of its texts and layouts.

    With m pages, a text on n of them has the entropy log n / log m: 0 if only one page has
    it, 1 if all do. Layouts count the other way round: their entropy is high if pages differ.
    """
    is_text, is_layout = F.col("kind") == _TEXT, F.col("kind") == _LAYOUT
    n, log_pages = F.col("n"), F.log("pages")
    return (nodes.groupBy(*keys)
            .agg(F.sum(F.when(F.col("kind") == _PAGE, n)).alias("pages"),
                 F.avg(F.when(is_text, F.log(n))).alias("text_logs"),
                 F.sum(F.when(is_layout, n * F.log(n))).alias("layout_logs"), F.sum("chars").alias("chars"))
            .withColumn("text", 1 - F.col("text_logs") / log_pages)
            .withColumn("layout", 1 - F.col("layout_logs") / F.col("pages") / log_pages)
            .withColumn("importance", F.when(F.col("pages") == 1, 1.0).otherwise(
                CONTENT_SHARE * F.col("text") + (1 - CONTENT_SHARE) * F.col("layout")))
            .select(*keys, "pages", "importance", "chars"))


def site_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """``site`` and ``template``: the nodes of each site's tree that are no content.

    Takes ``site`` and ``html``. Pages with equal texts outside menus and the like count
    once. The trees of small sites are backed by one tree of all sites. A node with more
    than half of a site's text is never template, so that a site full of copies keeps its
    articles.
    """
    trees = pages.mapInArrow(_page_trees, TREE_SCHEMA).dropDuplicates(["site", "digest"])
    counts = (trees.select("site", F.inline("nodes")).groupBy("site", "path", "kind", "value")
              .agg(F.count("*").alias("n"), F.sum("chars").alias("chars")))
    counts = reliable_checkpoint(counts)
    everywhere = _importance(
        counts.groupBy("path", "kind", "value").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars")), "path")
    own = _importance(counts, "site", "path")
    both = own.join(everywhere.select("path", F.col("importance").alias("common")), "path")
    importance = ((F.col("pages") * F.col("importance") + ENOUGH_PAGES * F.col("common"))
                  / (F.col("pages") + ENOUGH_PAGES))
    whole = own.groupBy("site").agg(F.sum("chars").alias("site_chars"))
    return (both.where(importance < THRESHOLD).join(whole, "site").where("2 * chars <= site_chars")
            .groupBy("site").agg(F.collect_set("path").alias("template")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch_slices(batch, "html"):
            texts = [article_text(text_blocks(page or ""), frozenset(template or ()))
                     for page, template in zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """One row per page: ``key``, ``url``, ``text`` and ``n_chars``, its code points.

    The text has one line per block of the article, without menus, headers, footers,
    sidebars, notices, adverts, forms and comments. A null or empty page has an
    empty text, pages without a URL form one site, repeated rows are all returned, and
    other columns are left out.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        site_of(F.col(url)).alias("site"), F.col(source).alias("html"))
    # a stored table has a known size, so that a small one is broadcast and no page is shuffled
    templates = store(site_templates(rows.select("site", "html")), new_work_dir(pages.sparkSession, "site-templates"))
    found = rows.join(templates, "site", "left").select("id", "url", "html", "template").mapInArrow(
        _extract, "id long, url string, text string, n_chars long")
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text", "n_chars")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
