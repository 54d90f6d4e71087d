"""The main text of web pages, told from menus, notices and comments by a minimum cut.

A page is read into blocks of text, each in its place in the element tree.  Every block is a
node between two terminals, content and boilerplate.  A classifier sets the capacities to the
terminals: what the markup says of the block's surroundings, and how blocks of its shape (link
share, length, sentence end) are spread over both sides in the corpus.  Blocks next to each
other and blocks of one parent are tied together, the closer the tighter.  The minimum cut is
the labelling that contradicts classifier and ties least; it keeps a two-word paragraph
between paragraphs and drops a sentence between links.
"""

from __future__ import annotations

import html
import math
import re
import sys
from collections import Counter, deque
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The shapes of blocks are learned from this many pages at most.
SAMPLE_PAGES = 2000

# Capacities, in thousandths of a log odds: what the markup says outright, what a class name
# suggests, the most that a block's shape says, and the tie of two neighbours.
STATED, SUGGESTED, MOST_BY_SHAPE, TIE = 12_000, 4_000, 3_000, 1_500

_NAME_END = r"(?=[\s/>]|\Z)"
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
# Elements whose contents are no text of the page.
_UNREAD = "script style title textarea noscript template iframe noframes".split()
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_UNREAD)}){_NAME_END}{_REST}(?:.*?</\1{_NAME_END}[^>]*+(?:>|\Z)|.*\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_REST})|<[!?/][^>]*+(?:>|\Z)|([^<]++|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li main "
    "menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends these open elements, up to the nearest of the elements behind them.
_ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
         "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
         "option": ("option", "select")}
_ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in _ENDS.items()}
_CELLS = frozenset("td th caption table".split())
# Elements nested deeper become siblings, as in browsers.
_DEEPEST = 512

_BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu button select fieldset head".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar "
    "toolbar".split())
# Words in class names and ids of elements that hold no part of an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner "
    "cookie cookies consent gdpr notice notices notification alert disclaimer newsletter "
    "subscribe subscription signup login search sidebar widget widgets nav navbar navigation menu "
    "breadcrumb breadcrumbs masthead footer copyright comment comments disqus discussion replies reply "
    "respond share sharing social related recommended popular trending pagination pager popup modal "
    "overlay toolbar topbar".split())
_CONTENT_WORDS = frozenset("article content entry post story main text body".split())


@dataclass
class Element:
    parent: int
    tag: str
    # Negative: boilerplate; positive: content; 0: the markup says nothing.
    says: int = 0
    size: int = 0
    leads: bool = False  # it holds a main heading or the main element
    depth: int = 0


@dataclass
class Block:
    text: str
    element: int
    links: int  # characters of the text inside links


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element(-1, "")])
    blocks: list[Block] = field(default_factory=list)


def _stated(tag: str, attributes: str, in_article: bool) -> int:
    """What a start tag says of the element's text."""
    given = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(values))
    role = given.get("role", "").lower()
    hidden = "hidden" in given or given.get("aria-hidden") == "true" \
        or "display:none" in given.get("style", "").replace(" ", "").lower()
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or hidden or (tag == "header" and not in_article):
        return -STATED
    names = [n for n in f"{given.get('class', '')} {given.get('id', '')}".split()
             if not re.match("(?:has|no|with|without)[-_]", n)]
    root = tag in ("article", "main", "body", "html")
    # Names on an element that holds the article often list what else the page has.
    words = {w.lower() for n in names for w in ([n] if root else re.findall("[A-Z]?[a-z]+|[A-Z]+", n))}
    if words & _BOILERPLATE_WORDS or ("header" in words and not in_article and not root):
        return -STATED
    if tag in ("article", "main") or role in ("main", "article") or given.get("itemprop") == "articleBody":
        return STATED
    return SUGGESTED if words & _CONTENT_WORDS and tag not in ("html", "body") else 0


def read_page(source: str | None) -> Page:
    """Blocks of text and the elements around them; broken markup is closed as browsers do."""
    page = Page()
    elements, stack, texts, links = page.elements, [0], [], 0
    opened: Counter = Counter()  # open elements by tag

    def end_block() -> None:
        nonlocal texts, links
        if texts:
            text = " ".join("".join(texts).split())
            if text:
                at = stack[-1]
                while at and elements[at].tag not in _BLOCKS:
                    at = elements[at].parent
                page.blocks.append(Block(text, at, min(links, len(text))))
                elements[at].size += len(text)
            texts, links = [], 0

    def close(names: Collection[str], until: frozenset[str]) -> None:
        """Ends the innermost open element of the given names, and all inside it."""
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = elements[stack[i]].tag
            if tag in names:
                opened.subtract([elements[e].tag for e in stack[i:]])
                del stack[i:]
                return
            if tag in until:
                return

    for piece in _PIECE.finditer(source or ""):
        ending, tag, rest, text = piece.group(2, 3, 4, 5)
        if text:
            text = html.unescape(text) if "&" in text else text
            texts.append(text)
            if opened["a"]:
                links += len(text.strip())
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCKS or tag == "hr":
            end_block()
        elif tag == "br":
            texts.append(" ")
        if ending:
            close((tag,), _CELLS if tag in _BLOCKS else _BLOCKS)
            continue
        if tag in _VOID:
            continue
        if tag in _BLOCKS:
            close(("p", "head"), _CELLS)
            if tag in _ENDS:
                close(*_ENDS[tag])
        if tag in ("h1", "main"):
            for i in stack:
                elements[i].leads = True
        if len(stack) > _DEEPEST:
            opened[elements[stack.pop()].tag] -= 1
        says = _stated(tag, rest, opened["article"] + opened["main"] > 0) if tag in _BLOCKS else 0
        elements.append(Element(stack[-1], tag, says, depth=len(stack)))
        opened[tag] += 1
        stack.append(len(elements) - 1)
    end_block()
    return page


def surroundings(page: Page) -> list[int]:
    """What the markup around each element says of its text; boilerplate outweighs content.

    An element that holds the main heading and most of the text is not boilerplate as a whole,
    whatever it is called: some sites wrap a page in one form.
    """
    elements = page.elements
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
    said = [0]
    for element in elements[1:]:
        above = said[element.parent]
        own = 0 if element.leads and 2 * element.size > elements[0].size and element.says < 0 else element.says
        said.append(min(above, own) if min(above, own) < 0 else max(above, own))
    return said


def shape(block: Block) -> tuple[str, ...]:
    """How a block looks, whatever the markup says.

    Length and sentence end are told apart by link share: a short text outside links says
    little, however short menu items are.
    """
    links = min(3, 4 * block.links // len(block.text))
    ends = block.text.rstrip("\"'”’»)")[-1:] in ".!?…。！？"
    return f"links {links}", f"length|{links} {min(len(block.text), 255).bit_length()}", f"sentence|{links} {ends}"


def _cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """For each node, whether it lies on the content side of the minimum cut.

    A positive score is the capacity from the content terminal, a negative one that to the
    boilerplate terminal.  A node whose score outweighs all its ties is decided at once and
    passes its ties on as scores; maximum flow decides what is left.  Content wins draws.
    """
    scores, near = list(scores), [{} for _ in scores]
    for a, b, weight in ties:
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    bound = [sum(n.values()) for n in near]
    side: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        i = waiting.popleft()
        if side[i] is not None or (scores[i] < bound[i] and -scores[i] <= bound[i]):
            continue
        side[i] = scores[i] >= 0
        for j, weight in near[i].items():
            if side[j] is None:
                scores[j] += weight if side[i] else -weight
                bound[j] -= weight
                waiting.append(j)
    free = [i for i, s in enumerate(side) if s is None]
    if free:
        kept = _max_flow_side(free, scores, near)
        for i in free:
            side[i] = i in kept
    return side


def _max_flow_side(free: list[int], scores: list[int], near: list[dict[int, int]]) -> set[int]:
    """Nodes from which no flow can reach the boilerplate terminal any more."""
    source, sink, inside = -1, -2, set(free)
    room: dict[int, dict[int, int]] = {source: {}, sink: {}}
    for i in free:
        room[i] = {j: w for j, w in near[i].items() if j in inside}
        room[i] |= {source: 0, sink: max(0, -scores[i])}
        room[source][i], room[sink][i] = max(0, scores[i]), 0

    def levels() -> dict[int, int]:
        """Steps from each node to the sink along edges with room."""
        found, queue = {sink: 0}, deque([sink])
        while queue:
            i = queue.popleft()
            for j in room[i]:
                if j not in found and room[j][i] > 0:
                    found[j] = found[i] + 1
                    queue.append(j)
        return found

    while source in (level := levels()):
        path, ways, at = [source], {i: list(room[i]) for i in level}, dict.fromkeys(level, 0)
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [source]
                continue
            while at[i] < len(ways[i]):
                j = ways[i][at[i]]
                if room[i][j] > 0 and level.get(j) == level[i] - 1:
                    path.append(j)
                    break
                at[i] += 1
            else:
                path.pop()
                if path:
                    at[path[-1]] += 1
    reach = levels()
    return {i for i in free if i not in reach}


def block_ties(page: Page) -> list[tuple[int, int, int]]:
    """Ties of each block to the one before it, and to the last one with the same parent."""
    elements, ties, last = page.elements, [], {}

    def apart(a: int, b: int) -> int:
        """Steps up to the nearest element around both, from the deeper one."""
        steps = 0
        while a != b:
            down = elements[a].depth - elements[b].depth
            a, b = elements[a].parent if down >= 0 else a, elements[b].parent if down <= 0 else b
            steps += 1
        return steps

    for i, block in enumerate(page.blocks):
        if i:
            ties.append((i - 1, i, TIE // max(1, apart(page.blocks[i - 1].element, block.element))))
        parent = elements[block.element].parent
        if last.get(parent, i - 1) != i - 1:
            ties.append((last[parent], i, TIE))
        last[parent] = i
    return ties


def main_blocks(source: str | None, costs: dict[str, int]) -> list[str]:
    """Texts of the blocks on the content side of the page's minimum cut."""
    page = read_page(source)
    said = surroundings(page)
    scores = []
    for block in page.blocks:
        by_shape = sum(costs.get(part, 0) for part in shape(block))
        scores.append(said[block.element] + max(-MOST_BY_SHAPE, min(MOST_BY_SHAPE, by_shape)))
    return [b.text for b, kept in zip(page.blocks, _cut(scores, block_ties(page))) if kept]


def fit_shapes(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, int]:
    """Log odds, in thousandths, that a block of a given shape is content.

    Learned from blocks whose markup states what they are, on at most ``sample`` pages (more
    only if pages are repeated), picked by a hash of the address.  Where no page has such
    markup, shapes say nothing.
    """
    place = F.xxhash64("url")
    last = pages.select(place.alias("place")).orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    if last is None:
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for source in batch["html"]:
                page = read_page(source)
                said = surroundings(page)
                for block in page.blocks:
                    if abs(said[block.element]) == STATED:
                        found.update((part, said[block.element] > 0) for part in shape(block))
        yield pd.DataFrame([(part, content, n) for (part, content), n in found.items()],
                           columns=["part", "content", "n"])

    rows = pages.where(place <= last).select("html") \
        .mapInPandas(count, "part string, content boolean, n bigint") \
        .groupBy("part", "content").agg(F.sum("n").alias("n")).collect()  # a few dozen shapes
    counts = {(r["part"], r["content"]): r["n"] for r in rows}
    totals = Counter()
    for (part, content), n in counts.items():
        totals[part.split()[0], content] += n

    def share(part: str, content: bool) -> float:
        return (counts.get((part, content), 0) + 1) / (totals[part.split()[0], content] + 8)

    if not all(any(c == content for _, c in counts) for content in (True, False)):
        return {}
    return {part: round(1000 * math.log(share(part, True) / share(part, False)))
            for part in {part for part, _ in counts}}


def with_main_text(pages: DataFrame, costs: dict[str, int]) -> DataFrame:
    """``page_id, url, text`` of every page: the article, one block after another.

    Blocks are joined by an empty line.  White space inside a block, line breaks included,
    is one space; character references are decoded.  Null and empty pages, and pages without
    an article, have an empty text.  Other columns of ``pages`` are not returned.
    """
    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(main_blocks(s, costs)) for s in sources], dtype=object)

    return pages.select("page_id", "url", main_text("html").alias("text"))
