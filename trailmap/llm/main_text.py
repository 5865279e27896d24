"""Extracts the main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.sources.tables import read_table

#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "select", "svg", "object", "head", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block of text; every other tag ends one block and starts the next.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Opening one of these ends the nearest open element of the first set, unless one of the second holds it.
ENDS = {
    "p": ({"p"}, None),
    "option": ({"option"}, None),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "fieldset", "label"}
#: Words of a class, id or role that name an element's purpose.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|paywall"
    r"|nav\w*|menu\w*|breadcrumbs?|header|footer|sidebar|side|widget|related|recommend\w*|share|social|comments?|comment\w*|replies|disqus"
    r"|login|signup|search|pagination|pager|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|main|content|body|text)(?=$|[\s_-])", re.I)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING = re.compile(r"display\s*:\s*none", re.I)
#: A class such as has-sidebar tells what stands beside the text, not what the element is.
_BESIDE = re.compile(r"(?<![^\s_-])(?:has|with|no|without)[_-][^\s]*", re.I)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    mark: float  # what the nearest telling ancestor says: above 0 content, below 0 boilerplate
    path: tuple[int, ...]  # the numbers of the open elements


def attributes_of(text: str) -> dict[str, str]:
    """The attributes of an opening tag; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(value))
    return found


def _mark(tag: str, attributes: dict[str, str], parents: list[tuple[str, int, float]]) -> float:
    """Evidence from an element's kind and names; 0 if it has none."""
    if tag in BOILERPLATE_TAGS or "hidden" in attributes or _HIDING.search(attributes.get("style", "")):
        return -6.0
    names = _BESIDE.sub("", " ".join(attributes[x] for x in ("class", "id", "role") if x in attributes))
    if names and tag not in ("html", "body") and BOILERPLATE_NAMES.search(names):
        return -6.0
    if tag in CONTENT_TAGS:
        return 4.0
    if tag == "header":  # an article's own header holds its title
        return 0.0 if any(x[0] in CONTENT_TAGS for x in parents) else -6.0
    return 2.0 if names and CONTENT_NAMES.search(names) else 0.0


def _end_for(tag: str, stack: list[tuple[str, int, float]]) -> None:
    """Takes off the stack what an opening ``tag`` ends without a closing tag."""
    ended, within = ENDS.get(tag, ((), None))
    for i in range(len(stack) - 1, -1, -1) if ended else ():
        if stack[i][0] in ended:
            del stack[i:]
            return
        if within is None or stack[i][0] in within:
            return


def text_blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page, in order, however badly its tags are nested."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float]] = []
    parts: list[str] = []
    linked = links = at = count = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            mark = next((x[2] for x in reversed(stack) if x[2]), 0.0)
            blocks.append(Block(text, linked, mark, tuple(x[1] for x in stack)))
        parts.clear()
        linked = 0

    while at < len(page):
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        end, tag, attributes = found[1], found[2].lower(), found[3]
        if tag == "a":
            links = 0 if end else int("href" in attributes_of(attributes))  # without one it marks a place
        if tag in RAW and not end:
            if not attributes.endswith("/"):
                over = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                if over or tag in ("script", "style"):  # an unclosed head doesn't swallow the page
                    at = over.end() if over else len(page)
            close()
            continue
        if tag in INLINE:
            if tag in ("br", "img"):
                parts.append(" ")
            continue
        close()
        if end:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            _end_for(tag, stack)
            count += 1
            stack.append((tag, count, _mark(tag, attributes_of(attributes), stack)))
    close()
    return blocks


def content_score(block: Block) -> float:
    """The classifier's log-odds that a block is content: its surroundings, length, links and sentence marks."""
    words = block.text.count(" ") + 1
    score = block.mark + min(words, 40) / 20 - 0.75
    score -= 3.0 * min(1.0, block.linked / max(1, len(block.text)))
    return score + (0.5 if block.text[-1] in ".!?:\"'”»。" else -0.25)


def neighbor_weight(one: Block, other: Block) -> float:
    """How strongly two blocks want the same label: more, the fewer elements part them."""
    if one.mark * other.mark < 0:
        return 0.0
    shared = 0
    for a, b in zip(one.path, other.path):
        if a != b:
            break
        shared += 1
    return 1.0 / (1 + len(one.path) + len(other.path) - 2 * shared)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source's side of a minimum cut; ties go to the sink.

    A node's score, if positive, is its capacity from the source, else to the
    sink. A node whose score outweighs all its edges stays on its side, so its
    edges are turned into capacities first; flow is then pushed along shortest
    paths through the undecided rest.
    """
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        if weight > 0:
            around[a][b] = around[a].get(b, 0.0) + weight
            around[b][a] = around[b].get(a, 0.0) + weight
    left = list(scores)
    side: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(left[node]) >= sum(around[node].values()):
            side[node] = left[node] > 0
            for other, weight in around[node].items():
                left[other] += weight if side[node] else -weight
                del around[other][node]
                waiting.append(other)
            around[node] = {}
    while True:
        came: dict[int, int] = {i: -1 for i, s in enumerate(side) if s is None and left[i] > 1e-12}
        queue, sink = deque(came), None
        while queue:
            node = queue.popleft()
            if left[node] < -1e-12:
                sink = node
                break
            for other, room in around[node].items():
                if room > 1e-12 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink is None:
            return [s if s is not None else i in came for i, s in enumerate(side)]
        path = [sink]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([left[path[-1]], -left[sink], *(around[b][a] for a, b in zip(path, path[1:]))])
        left[path[-1]] -= flow
        left[sink] += flow
        for a, b in zip(path, path[1:]):
            around[b][a] -= flow
            around[a][b] += flow


def main_text(page: str) -> str:
    """The page's content blocks, joined by spaces."""
    blocks = text_blocks_of(page)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, neighbor_weight(blocks[i - 1], block)))
        sibling = last.get(block.path[:-1])
        if sibling is not None and sibling < i - 1:  # the block before it in the same element
            edges.append((sibling, i, neighbor_weight(blocks[sibling], block)))
        last[block.path[:-1]] = i
    content = minimum_cut([content_score(x) for x in blocks], edges)
    return " ".join(block.text for block, kept in zip(blocks, content) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        lengths = pa.array([len(x) for x in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``<id>, url, text, n_chars`` for every page: its article without menus, adverts, forms and comments.

    Each block of text is a node. A classifier's log-odds tie it to content or
    boilerplate, blocks that follow each other or share an element hold
    together, and the minimum cut sets them apart. Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined in page order.

    Null and empty pages, and pages without content, give an empty text.
    Repeated rows give equal texts; an empty table gives no rows.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    found = rows.mapInArrow(_extract, "id long, url string, text string, n_chars long")
    return found.withColumnRenamed("id", id_column).withColumnRenamed("url", url_column)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page of ``pages``."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
