"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hydrospark.llm.words import slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^'"<>]|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "title", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that are part of a line of text. They are no nodes of their own, so bold words don't thin a paragraph out.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr img math mrow mi mo mn mtext msup msub mfrac msqrt".split())
#: An element's start tag closes an open one of these, up to the nearest element that may hold both.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"ul", "ol", "dl", "table", "select", "article", "section", "main", "div", "body", "td", "th", "blockquote"}
UNWANTED_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "video", "audio"}
NAMED_FREELY = {"article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|aside|comments?|replies|disqus|respond|cookies?|"
    r"consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|share|sharing|social|related|recommended|"
    r"menu|nav\w*|breadcrumbs?|pagination|pager|footer|foot|masthead|topbar|toolbar|widget|search|login|contentinfo|"
    r"complementary|navigation|site-header|page-header)(?=$|[\s_-])", re.I)


@dataclass
class Node:
    """An element. ``parts`` holds its text pieces and child nodes in page order."""

    tag: str
    parent: Node | None
    unwanted: bool = False
    parts: list[str | Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a block isn't part of an article. Names say so for containers only: a heading may be called anything."""
    if tag in UNWANTED_TAGS:
        return True
    if tag == "header":  # a heading inside the article belongs to it
        return not in_article
    return tag not in NAMED_FREELY and any(UNWANTED_NAMES.search(m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes))


def parse(page: str) -> Node:
    """A tree of block elements; unclosed and stray tags are put right as browsers do in the common cases.

    Open elements are counted by tag, so a tag that closes nothing costs no search.
    """
    root = node = Node("body", None)
    at, linked, opened = 0, False, Counter()

    def close(upto: Node) -> Node:
        """Close all open elements down to ``upto`` and return the one around it."""
        inner = node
        while inner is not upto.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while match := _TAG.search(page, at):
        _add_text(node, page[at:match.start()], linked)
        at, tag, closing = match.end(), (match[2] or "").lower(), match[1]
        if not tag:
            continue
        if tag in RAW:
            if not closing and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            _add_text(node, " ", False)
        elif tag in INLINE:
            if tag == "a":
                linked = not closing
                node.links += linked
        elif closing:
            if opened[tag] > 0:
                open_one = node
                while open_one.tag != tag:
                    open_one = open_one.parent
                node, linked = close(open_one), False
        elif tag not in ("html", "body"):
            ends = CLOSES.get(tag, {"p"})
            if any(opened[end] > 0 for end in ends):
                open_one = node
                while open_one.parent and open_one.tag not in ends and open_one.tag not in HOLDS:
                    open_one = open_one.parent
                if open_one.tag in ends:
                    node = close(open_one)
            in_article = opened["article"] + opened["main"] > 0
            child = Node(tag, node, node.unwanted or _is_unwanted(tag, match[3], in_article))
            node.parts.append(child)
            if tag not in VOID:
                node = child
                opened[tag] += 1
    _add_text(node, page[at:], linked)
    return root


def _add_text(node: Node, text: str, linked: bool) -> None:
    if text and not node.unwanted:
        text = html.unescape(text)
        node.parts.append(text)
        n = len("".join(text.split()))
        node.chars += n
        node.link_chars += n if linked else 0


def _nodes(root: Node) -> list[Node]:
    """All wanted nodes, parents before their children."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.unwanted]
    return found


def measure(root: Node) -> list[Node]:
    """Set the composite text density of every node: characters per tag, lowered where much of the text is links."""
    nodes = _nodes(root)
    for node in reversed(nodes):
        if node.parent:
            for name, own in (("chars", 0), ("link_chars", 0), ("tags", 1), ("links", 0)):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name) + own)
    of_page = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, plain = max(node.tags, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + of_page * node.chars + math.e)
            spread = node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
            node.density = node.chars / tags * math.log(max(spread, 1.0) + 1e-9) / max(base, 1.0) if node.link_chars else node.chars / tags
            node.density = max(node.density, 0.0)
        if node.parent:
            node.parent.density_sum += node.density
    return nodes


def main_node(root: Node) -> Node:
    """The subtree with the largest sum of child densities, widened along its path to the body.

    An ancestor joins while it is as dense as the whole body, the threshold that headings and single-paragraph
    sections beside the densest part still meet.
    """
    nodes = measure(root)
    best = max(nodes, key=lambda n: n.density_sum)
    while best.parent and best.parent.parent and best.parent.density >= root.density:
        best = best.parent
    return best


def extract(page: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty for a null page or one without text."""
    if not page:
        return ""
    blocks, line = [], []
    waiting: list[str | Node | None] = [main_node(parse(page))]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line = []
        if part and not part.unwanted:
            waiting += [None, *reversed(part.parts)]
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text and n_chars (its code points) to every row of ``pages``, from the column html.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments don't count
    as text. Pages without any give an empty text. Existing columns text and n_chars are replaced; others stay.
    """
    pages = pages.drop("text", "n_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [extract(x) for x in batch.column("html").to_pylist()]
            columns = {n: batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
