"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A page of median length serves as the
host's wrapper: every other page's tree of blocks is aligned with it by simple
tree matching, which finds the largest set of matching nodes in order.  A text
that stands unchanged at its aligned node on most different pages of the host
is template; what varies is content.  Text inside ``article`` and ``main`` is
content in any case.  Blocks whose element says that they are menus, footers,
adverts, forms or comments are left out everywhere.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import saved
from flowlens.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|iframe|textarea|svg|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements and whole names in class, id and role that mark what is not the article.
SIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert alerts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted"
    " recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-menu newsletter-signup"
    " related-posts share-buttons site-footer site-nav social-share".split()
)
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup"
    " hr html legend li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
MAIN_TAGS = frozenset(("article", "main"))
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DEEPEST = 60  # texts nested deeper belong to the block at this depth
PAGES, SHARE = 5, 0.6  # a template text stands on so many different pages and this share of a host's different pages
MAIN_SHARE = 0.5  # ``article`` and ``main`` elements with less of a page's text are teasers, not its article
WRAPPERS_MB = 32  # wrappers up to this size together are sent to every task, larger ones are joined


class Node:
    """Block element with its children; a leaf holds a text and its number.

    ``side`` tells that the element or one around it is not the article,
    ``fixed`` that this doesn't rest on names alone, and ``named`` is the
    place in the page of an element whose own names say so.
    """

    __slots__ = ("tag", "children", "text", "words", "side", "fixed", "named", "main", "shape", "content")

    def __init__(self, tag: str, text: int = -1, words: str = ""):
        self.tag, self.text, self.words, self.children = tag, text, words, []
        self.side, self.fixed, self.named, self.main = False, False, -1, False


def _is_hidden(attributes: str) -> bool:
    """Whether an element says that it is not shown, by its own attributes and not by words in their values."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    values = {name: "".join(value) for name, *value in ATTRIBUTE.findall(lower)}
    shown = re.sub(r"\s", "", values.get("style", ""))
    return "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in shown


def _is_side(tag: str, attributes: str, in_main: bool) -> bool:
    return tag in SIDE_TAGS or tag == "header" and not in_main or bool(attributes) and _is_hidden(attributes)


def _has_side_name(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    return any(not SIDE_NAMES.isdisjoint("".join(found).lower().split()) for found in NAMES.findall(attributes))


def parse(page: str, around: frozenset[int] = frozenset()) -> tuple[Node, list[str]]:
    """Tree of blocks and their texts: from ``article`` or ``main`` elements where a page has most of its text there.

    The root's ``main`` tells whether it has.  Names don't count on the
    elements that start at the places ``around``: those that hold the first
    ``article`` or ``main``, which are found on the way.
    """
    root = Node("html")
    stack, texts, buffer, in_main = [root], [], [], []
    opened, met = Counter(), set()

    def flush() -> None:
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text and not stack[-1].side:
            stack[min(len(stack), DEEPEST) - 1].children.append(Node("#text", len(texts), text))
            texts.append(text)
            in_main.append(stack[-1].main)

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            buffer.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if tag in BLOCK_TAGS:
                flush()
            if opened[tag]:
                flush()
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        top = stack[-1]
        fixed = _is_side(tag, token["attributes"], top.main)
        named = not fixed and token.start() not in around and _has_side_name(tag, token["attributes"])
        if tag == "br":
            buffer.append(" ")
        if tag not in BLOCK_TAGS and not fixed and not named:
            continue
        flush()
        if tag in EMPTY_TAGS:
            continue
        if tag in MAIN_TAGS and not fixed and not named:
            while stack[-1].side and stack[-1].tag in SIDE_TAGS:
                close(len(stack) - 1)  # a menu that was never closed ends where the article starts
            if tag not in met and not stack[-1].fixed:
                met.add(tag)
                holders = {node.named for node in stack if node.named >= 0}
                if holders:
                    return parse(page, around | holders)
        elif len(stack) > 1 and (top.tag == "p" and tag in BLOCK_TAGS or top.tag == tag and tag in ("li", "dt", "dd", "td", "th", "tr")):
            close(len(stack) - 1)
        top = stack[-1]
        node = Node(tag)
        node.fixed, node.named = fixed or top.fixed, token.start() if named else -1
        node.side, node.main = fixed or named or top.side, top.main or tag in MAIN_TAGS
        if len(stack) < DEEPEST:
            top.children.append(node)
        stack.append(node)
        opened[tag] += 1
    buffer.append(page[at:])
    flush()
    inside = sum(len(t) for t, m in zip(texts, in_main) if m)
    root.main = inside > 0 and inside >= MAIN_SHARE * sum(map(len, texts))
    if root.main:
        texts = [t if m else "" for t, m in zip(texts, in_main)]
    return root, texts


def _number(node: Node, shapes: dict[tuple, int], contents: dict[tuple, int]) -> None:
    """Give equal trees equal numbers: ``shape`` by their elements alone, ``content`` by their texts as well."""
    for child in node.children:
        _number(child, shapes, contents)
    node.shape = shapes.setdefault((node.tag, *(c.shape for c in node.children)), len(shapes))
    node.content = contents.setdefault((node.tag, node.words, *(c.content for c in node.children)), len(contents))


def _equal_ends(a: list[int], b: list[int]) -> int:
    """How many numbers two rows have in common at their beginnings."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _largest_match(a: list[int], b: list[int], trees: list[tuple], sizes: dict, placed: bool = True) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two rows of shapes: size of the largest match in order and, if ``placed``, its pairs.

    Of several largest matches it is the one whose pairs stand furthest back.
    The table of all pairs is computed line by line; only some lines are kept,
    and those between them are found again on the way back.
    """
    ends = _equal_ends(a[::-1], b[::-1])  # always in that match
    pairs = [(len(a) - i, len(b) - i) for i in range(1, ends + 1)]
    total = sum(_size(x, x, trees, sizes) for x in a[len(a) - ends :])
    a, b = a[: len(a) - ends], b[: len(b) - ends]
    if not a or not b:
        return total, pairs
    rows, row = np.unique(a, return_inverse=True)
    columns, column = np.unique(b, return_inverse=True)
    weights = np.array([[_size(x, y, trees, sizes) for y in columns.tolist()] for x in rows.tolist()], np.int32)

    def following(line: np.ndarray, i: int) -> np.ndarray:
        found = np.zeros_like(line)
        np.maximum(line[1:], line[:-1] + weights[row[i]][column[: len(line) - 1]], out=found[1:])
        return np.maximum.accumulate(found)

    step = math.isqrt(len(a)) + 1
    line, kept = np.zeros(len(b) + 1, np.int32), []
    for i in range(len(a)):
        if placed and i % step == 0:
            kept.append(line)
        line = following(line, i)
    total, j = total + int(line[-1]), len(b)
    for first in range((len(kept) - 1) * step, -1, -step):
        lines = [kept.pop()[: j + 1]]
        for i in range(first, min(first + step, len(a))):
            lines.append(following(lines[-1], i))
        i = len(lines) - 1
        while i and j:
            weight = weights[row[first + i - 1], column[j - 1]]
            if weight and lines[i][j] == lines[i - 1][j - 1] + weight:
                i, j = i - 1, j - 1
                pairs.append((first + i, j))
            elif lines[i][j] == lines[i - 1][j]:
                i -= 1
            else:
                j -= 1
    return total, pairs


def _size(a: int, b: int, trees: list[tuple], sizes: dict) -> int:
    """Nodes in the largest match of two trees, given by their shapes; 0 if their roots differ."""
    (tag, *inner), (other, *others) = trees[a], trees[b]
    if tag != other:
        return 0
    if not inner or not others:
        return 1
    if (a, b) not in sizes:
        sizes[a, b] = 1 + _largest_match(inner, others, trees, sizes, placed=False)[0]
    return sizes[a, b]


def _matched(a: list[Node], b: list[Node], trees: list[tuple], sizes: dict) -> list[tuple[Node, Node]]:
    """Pairs of the largest match of two rows of children; what is wholly unchanged at either end stays together."""
    start = _equal_ends([x.content for x in a], [y.content for y in b])
    pairs, a, b = list(zip(a[:start], b)), a[start:], b[start:]
    return pairs + [(a[i], b[j]) for i, j in _largest_match([x.shape for x in a], [y.shape for y in b], trees, sizes)[1]]


def align(page: Node, wrapper: Node) -> list[tuple[int, int]]:
    """Numbers of the texts of a page and of the wrapper that stand at matching nodes."""
    shapes, contents = {}, {}
    _number(page, shapes, contents)
    _number(wrapper, shapes, contents)
    trees = list(shapes)
    found, open_pairs, sizes = [], [(page, wrapper)], {}
    while open_pairs:
        a, b = open_pairs.pop()
        if a.text >= 0:
            found.append((a.text, b.text))
        elif a.children and b.children:
            open_pairs.extend(_matched(a.children, b.children, trees, sizes))
    return found


@lru_cache(maxsize=1000)
def _wrapper(page: str) -> tuple[Node, list[str]]:
    return parse(page)


def _content(tree: Node, texts: list[str]) -> int | None:
    """Hash of a page's texts; None if it has none that could be template."""
    return None if tree.main or not any(texts) else xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63)


def constant_texts(page: str, wrapper: str) -> dict:
    """Hash of the page's ``content``, and numbers of the wrapper's ``texts`` that it has unchanged at the same node."""
    (tree, texts), (frame, fixed) = parse(page), _wrapper(wrapper)
    content = _content(tree, texts)
    if content is None or not set(texts).intersection(fixed) - {""}:
        return {"content": content, "texts": []}
    return {"content": content, "texts": [j for i, j in align(tree, frame) if texts[i] and texts[i] == fixed[j]]}


def main_text(page: str, wrapper: str | None = None, template: list[int] | None = None) -> str:
    """Article text of a page, one line per block, without the wrapper's ``template`` texts."""
    tree, texts = parse(page)
    if template and not tree.main:
        frame, fixed = _wrapper(wrapper)
        drop = {i for i, j in align(tree, frame) if j in template and texts[i] == fixed[j]}
        left = [t for i, t in enumerate(texts) if t and i not in drop]
        if left:  # a page with nothing else is a copy of the wrapper and keeps its text
            return "\n".join(left)
    return "\n".join(t for t in texts if t)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Wrapper of each host that has a template: ``host, wrapper, template``.

    ``pages`` has ``host`` and ``html``.  Only pages with text outside
    ``article`` and ``main`` count, and those with the same texts count once.
    A host with fewer than ``PAGES`` of them has no template.
    """

    @F.arrow_udf("bigint")
    def content(page: pa.Array) -> pa.Array:
        return pa.array([_content(*parse(p.as_py())) for p in page], pa.int64())

    # Orders pages by length and tells them apart; a double holds it exactly.
    place = F.length("html") * F.lit(1 << 20) + F.pmod(F.xxhash64("html"), F.lit(1 << 20))
    different = pages.select("host", content("html").alias("content"), place.alias("place")).filter("content is not null")
    different = different.groupBy("host", "content").agg(F.min("place").alias("place"))
    hosts = different.groupBy("host").agg(F.count("*").alias("pages"), F.percentile_approx("place", 0.5).alias("place"))
    hosts = saved(hosts.filter(F.col("pages") >= PAGES))
    chosen = pages.withColumn("place", place).join(_sent(hosts, F.octet_length("host") + 16), ["host", "place"])
    wide = saved(chosen.groupBy("host").agg(F.min("html").alias("wrapper"), F.first("pages").alias("pages")))

    @F.arrow_udf("struct<content: bigint, texts: array<int>>")
    def constant(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        kind = pa.struct([("content", pa.int64()), ("texts", pa.list_(pa.int32()))])
        return pa.array([constant_texts(p.as_py(), w.as_py()) for p, w in zip(page, wrapper)], kind)

    same = pages.join(_sent(wide, F.octet_length("wrapper")), "host").select("host", constant("html", "wrapper").alias("c"))
    same = same.select("host", "c.content", F.explode("c.texts").alias("text")).distinct()
    counts = same.groupBy("host", "text").count().join(wide.select("host", "pages"), "host")
    fixed = counts.filter((F.col("count") >= PAGES) & (F.col("count") >= SHARE * F.col("pages")))
    template = fixed.groupBy("host").agg(F.collect_list("text").alias("template"))
    return saved(wide.join(template, "host").select("host", "wrapper", "template"))


def _sent(hosts: DataFrame, size: Column) -> DataFrame:
    """Mark rows of hosts for sending to every task if they are small enough together."""
    total = hosts.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(hosts) if total <= WRAPPERS_MB << 20 else hosts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order.  A null or empty
    page has an empty text.  Pages whose ``url`` is null or has no host share
    one wrapper.  Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))
    wrappers = learn_wrappers(rows.select("host", "html"))

    @F.arrow_udf("string")
    def extracted(page: pa.Array, wrapper: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), w.as_py(), t.as_py()) for p, w, t in zip(page, wrapper, template)], pa.string())

    found = rows.join(_sent(wrappers, F.octet_length("wrapper")), "host", "left").select("page_id", "url", extracted("html", "wrapper", "template").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all stored pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
