"""Main text of web pages by wrapper induction.

Pages of one host are made from common templates. Every page becomes a tree of its block
elements, in which neighbouring siblings of one kind (paragraphs, list items) are one slot. The
host's most frequent tree is the reference, and the others are aligned with it by simple tree
matching. A slot with the same text on nearly all of the host's pages belongs to the template;
slots that vary are content.

Menus and adverts vary too. Elements that say what they are (by tag, or by the last word of a class,
id or role, as in "site-footer") are left out, and where a page marks its article, only that is read.

Trees are counted and aligned once for each host and tree, not for each page, and no task gathers
a host's pages.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitlab.llm.tables import quoted, written

#: Elements that are laid out as blocks; all others are inline markup.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol option p pre "
    "section select summary svg table tbody td template textarea tfoot th thead title tr ul".split()
)
#: Elements, and words in class, id and role, that mark what isn't the article.
CHROME_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript select svg template textarea title".split()
)
CHROME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: An article may have a header of its own, with its title.
PAGE_HEADER = frozenset({"header", "masthead"})
#: An element closes the open one of these that it can't be in.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: How far up an element looks for one to close.
LISTS = frozenset("ol ul dl table tbody thead tfoot".split())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|[^<]++|<""",
    re.S,
)
#: Where elements end whose content is plain text.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*(?:>|\Z)", re.I) for tag in ("script", "style")}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    kind: str
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    content: bool = True
    article: bool = False


def parse(html: str | None) -> Node:
    """The tree of block elements; texts are numbered in page order, with white space made one space."""
    root = Node("page")
    path, open_text, count = [root], [], 0

    def end_text() -> None:
        nonlocal count
        if text := " ".join("".join(open_text).split()):
            path[-1].texts.append((count, text))
            count += 1
        open_text.clear()

    html = html or ""
    at = 0
    while token := TOKEN.match(html, at):
        at = token.end()
        closing, tag, rest = token.groups()
        tag = tag and tag.lower()
        if tag is None:
            if not token[0].startswith(("<!", "<?")):
                open_text.append(unescape(token[0]))
        elif tag in RAW_ENDS:
            # its content isn't markup, whatever it looks like
            end = None if closing else RAW_ENDS[tag].search(html, at)
            at = at if closing else end.end() if end else len(html)
        elif tag == "br":
            open_text.append(" ")
        elif tag in BLOCKS:
            end_text()
            if closing:
                while any(n.kind.split(".")[0] == tag for n in path[1:]) and path.pop().kind.split(".")[0] != tag:
                    pass
                continue
            for depth in range(len(path) - 1, 0, -1):
                open_tag = path[depth].kind.split(".")[0]
                if open_tag == "p" or open_tag in CLOSES.get(tag, ()):
                    del path[depth:]
                elif open_tag in LISTS or open_tag not in CLOSES.get(tag, ()):
                    break
            if tag != "hr":
                path.append(_opened(tag, rest, path[-1]))
    end_text()
    return root


def _opened(tag: str, rest: str, parent: Node) -> Node:
    names = {re.split(r"[-_:]+", name)[-1] for value in NAMED.findall(rest) for name in value.strip("\"'").lower().split()}
    chrome = tag in CHROME_TAGS or names & CHROME_NAMES
    article = parent.article or (tag in ("article", "main") and not chrome)
    chrome = chrome or (not article and (tag in PAGE_HEADER or names & PAGE_HEADER))
    node = Node(".".join([tag, *sorted(names & (CHROME_NAMES | PAGE_HEADER))]), content=parent.content and not chrome, article=article)
    parent.children.append(node)
    return node


def fold(root: Node) -> Node:
    """The tree with neighbours of one kind merged, on every level."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        merged: list[Node] = []
        for child in node.children:
            if merged and merged[-1].kind == child.kind:
                merged[-1].children += child.children
                merged[-1].texts += child.texts
            else:
                merged.append(child)
        node.children = merged
        waiting += merged
    return root


def read_page(html: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The page's tree as a string, and its possible content as (slot, text) in page order.

    Slots are the tree's nodes, numbered as they begin.
    """
    shape, blocks, number = [], [], 0
    has_article = False
    waiting: list[Node | None] = [fold(parse(html))]
    while waiting:
        node = waiting.pop()
        if node is None:
            shape.append(")")
            continue
        shape.append(f"{node.kind}(")
        if node.content:
            has_article |= node.article
            blocks += [(order, number, text, node.article) for order, text in node.texts]
        number += 1
        waiting += [None, *reversed(node.children)]
    return "".join(shape), [(slot, text) for _, slot, text, article in sorted(blocks) if article or not has_article]


@lru_cache(4096)
def read_shape(shape: str) -> tuple:
    """The tree of a string from ``read_page``: (kind, slot, children)."""
    path: list[tuple] = [("", -1, [])]
    number = 0
    for kind in re.findall(r"([^()]+)\(|\)", shape):
        if kind:
            path.append((kind, number, []))
            path[-2][2].append(path[-1])
            number += 1
        else:
            path.pop()
    return path[0][2][0]


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two trees share in order and level, and their slots."""
    # the pairs of nodes being matched, outermost first; trees may be nested deeper than Python calls
    open_pairs, result = [_match(a, b)], None
    while open_pairs:
        try:
            inner = open_pairs[-1].send(result)
        except StopIteration as done:
            open_pairs.pop()
            result = done.value
        else:
            open_pairs.append(_match(*inner))
            result = None
    return result


def _match(a: tuple, b: tuple) -> Generator[tuple, tuple, tuple]:
    """One step of ``match_trees``: yields pairs of children, and is sent their matches."""
    if a[0] != b[0]:
        return 0, []
    above = [(0, [])] * (len(b[2]) + 1)
    for child in a[2]:
        row = [(0, [])]
        for i, other in enumerate(b[2]):
            best = max(row[i], above[i + 1], key=lambda m: m[0])
            if child[0] == other[0]:
                size, pairs = yield child, other
                if size + above[i][0] > best[0]:
                    best = (size + above[i][0], above[i][1] + pairs)
            row.append(best)
        above = row
    return above[-1][0] + 1, [(a[1], b[1]), *above[-1][1]]


PAGE = T.StructType().add("shape", "string").add("page", "long")
PAGE = PAGE.add("blocks", T.ArrayType(T.StructType().add("slot", "integer").add("text", "string")))


def _read_pages(pages: DataFrame) -> DataFrame:
    schema = T.StructType([*pages.drop("html").schema, *PAGE])
    returned = to_arrow_schema(schema)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for html in part["html"].to_pylist():
                shape, blocks = read_page(html)
                number = xxhash.xxh64_intdigest("\n".join(text for _, text in blocks)) >> 1
                rows.append((shape, number, [{"slot": slot, "text": text} for slot, text in blocks]))
            read_columns = zip(*rows) if rows else [[]] * 3
            kept = [part[c] for c in schema.names[: -len(PAGE)]]
            new = [pa.array(c, f.type) for c, f in zip(read_columns, list(returned)[-len(PAGE) :])]
            yield pa.RecordBatch.from_arrays([*kept, *new], schema=returned)

    return pages.mapInArrow(read, schema)


def template_slots(read: DataFrame, least_share: float, least_pages: int) -> DataFrame:
    """The slots that hold template text: ``host``, ``shape``, ``template`` (an array of slots)."""
    shapes = read.groupBy("host", "shape").count()
    reference = shapes.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("reference"))

    @F.udf("array<struct<slot:int,same:int>>")
    def aligned(shape: str, other: str) -> list[tuple[int, int]]:
        return match_trees(read_shape(shape), read_shape(other))[1]

    slots = shapes.join(reference, "host").select("host", "shape", F.inline(aligned("shape", "reference")))
    slots = written(slots, "aligned-slots")
    # pages with the same content count once, so that copies don't look like a template
    texts = read.select("host", "shape", "page", F.explode("blocks").alias("block"))
    texts = texts.groupBy("host", "shape", "page", F.col("block.slot").alias("slot")).agg(F.sum(F.xxhash64("block.text").cast("decimal(38,0)")).alias("value"))
    values = texts.join(slots, ["host", "shape", "slot"]).groupBy("host", "same", "value").agg(F.count("*").alias("n"))
    fixed = values.groupBy("host", "same").agg(F.sum("n").alias("pages"), F.max("n").alias("most"))
    fixed = fixed.where((F.col("pages") >= least_pages) & (F.col("most") >= least_share * F.col("pages")))
    return slots.join(fixed, ["host", "same"]).groupBy("host", "shape").agg(F.collect_set("slot").alias("template"))


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_share: float = 0.9,
    least_pages: int = 10,
) -> DataFrame:
    """The main text of every page row: ``id``, ``url``, ``text``.

    Blocks are joined by one space in page order; a page without any gives an empty text, as do
    null and empty pages. A slot is template text if at least ``least_pages`` different pages of
    the host have it and ``least_share`` of them agree in it. Pages without a host are compared
    with each other. Repeated rows give repeated results; other columns are ignored.
    """
    url = F.col(quoted(url_col)).cast("string")
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    chosen = pages.select(F.col(quoted(id_col)).alias("id"), url.alias("url"), host.alias("host"), F.col(quoted(html_col)).cast("string").alias("html"))
    read = written(_read_pages(chosen), "read-pages")
    template = written(template_slots(read, least_share, least_pages), "page-templates")
    marked = read.join(template, ["host", "shape"], "left")
    fixed = F.coalesce(F.col("template"), F.array().cast("array<int>"))
    content = F.filter("blocks", lambda block: ~F.array_contains(fixed, block["slot"]))
    return marked.select("id", "url", F.array_join(F.transform(content, lambda block: block["text"]), " ").alias("text"))
