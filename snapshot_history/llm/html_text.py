"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier scores each block as
content or boilerplate from its surroundings, its links and its length; the
scores are the capacities from the terminals of a graph. Blocks that follow
each other, or that share a parent element, are joined by edges that make it
costly to label them differently. The minimum cut, found by maximum flow, is
the cheapest labelling: a short line amid an article stays with the article.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from snapshot_history.llm import text_arrays as ta

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)"""
    r"""(?P<rest>(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*))*+)>""",  # a quote opens a value only after "="
    re.S,
)
_HREF = re.compile(r"(?<![\w-])href\s*=", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that tell what a page has, lacks or is filed under, not what an element holds.
_ABOUT_PAGE = re.compile(r"(?<![\w-])(?:has|with|no|category|tag)-[^\s\"'>]+", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])""", re.I)
_NOT_SHOWN = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*display\s*:\s*none|'[^']*display\s*:\s*none)""", re.I)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "title", "iframe", "select", "button", "object"}
#: Those of them that run to the end of the page if they are not closed.
UNPARSED = {"script", "style", "textarea", "title", "iframe"}
#: Elements within a line; every other element ends a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements without content.
EMPTY = {"br", "hr", "input", "meta", "link"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Paragraphs end where another block starts, with or without an end tag.
PARAGRAPHS = {"p", *HEADINGS}
#: Parts of lists and tables, each with the elements that it ends if they were left open.
PARTS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"},
}
#: Elements that hold boilerplate by their meaning.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
ARTICLE = {"article", "main"}
#: Parts of class, id and role names that tell of boilerplate.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer",
    "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "pager", "popup", "promo", "recommended", "reply", "replies", "sidebar",
    "signup", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: Names of boilerplate that page builders also give to what holds the article.
AMBIGUOUS_NAMES = {"related", "search", "share", "sharing", "social", "widget"}
CONTENT_NAMES = {"article", "content", "entry", "post", "story"}
#: Words that make the name before them a property of the element: "ad-free", "comments-enabled".
PROPERTIES = {"allowed", "closed", "disabled", "enabled", "free", "off", "on", "open"}

#: Weights of the classifier; positive speaks for content.
BIAS, IN_ARTICLE, IN_BOILERPLATE, CONTENT_NAME, HEADING = -1.0, 4.0, -12.0, 1.5, 1.0
#: The most that the surroundings speak for text under an ambiguous name; sentences of some length outweigh it.
AMBIGUOUS = -1.25
PER_WORD, MOST_WORDS, SENTENCE, ALL_LINKS = 0.1, 20, 0.5, -4.0
#: Weights of the edges between blocks that follow each other, and between those of one parent.
ADJACENT, SAME_PARENT = 0.3, 0.7
#: Capacities up to this count as used up.
NO_ROOM = 1e-9


class Block:
    """A stretch of text without inner block, with what the classifier looks at."""

    __slots__ = ("parts", "linked", "prior", "parent")

    def __init__(self, prior: float, parent: int) -> None:
        self.parts: list[str] = []
        self.linked = 0
        self.prior, self.parent = prior, parent


def _boilerplate_names(names: list[list[str]]) -> tuple[bool, bool]:
    """Whether names, each split into its parts, clearly tell of boilerplate, and whether they may.

    A name that only describes its element ("ad-free") leaves it open. So does a name that ends in another
    word ("banner-image") if the element is also named as content ("post").
    """
    content = any(len(parts) == 1 and parts[0] in CONTENT_NAMES for parts in names)
    clear = doubtful = False
    for parts in names:
        for part, following in zip(parts, [*parts[1:], None]):
            if part in BOILERPLATE_NAMES:
                if following in PROPERTIES or content and following:
                    doubtful = True
                else:
                    clear = True
    return clear, doubtful


def _prior_inside(prior: float, tag: str, rest: str, in_article: bool) -> float:
    """What the surroundings say about the blocks inside an element, from ``prior``, what they say about itself."""
    if tag in ("html", "body"):  # their names describe the page
        return prior
    if rest and (_NOT_SHOWN.search(rest) or "hidden" in rest and _HIDDEN.search(_QUOTED.sub("", rest))):
        return prior + IN_BOILERPLATE
    whole = [
        [part.lower() for part in _NAME_PART.findall(name)]
        for match in _NAMES.finditer(rest)
        for name in _ABOUT_PAGE.sub("", match[1] or match[2] or match[3] or "").split()
    ]
    names = {part for parts in whole for part in parts}
    clear, doubtful = _boilerplate_names(whole) if names & BOILERPLATE_NAMES else (False, False)
    if tag in BOILERPLATE or clear or (not in_article and (tag == "header" or "header" in names)):
        return prior + IN_BOILERPLATE
    if doubtful or names & AMBIGUOUS_NAMES:
        prior = min(prior, AMBIGUOUS)
    if tag in ARTICLE:
        return prior + IN_ARTICLE
    return prior + (CONTENT_NAME if names & CONTENT_NAMES else 0.0)


def blocks_of(html: str) -> list[Block]:
    """Blocks of a page in page order, blank ones included."""
    open_elements: list[tuple[str, float, int, bool]] = [("", BIAS, 0, False)]
    blocks = [Block(BIAS, 0)]
    done, elements = 0, 0
    link_depth = 0  # open elements around the current link; 0 outside links
    never_closed: set[str] = set()

    def text(end: int) -> None:
        if end > done:
            blocks[-1].parts.append(html[done:end])
            if link_depth:
                blocks[-1].linked += end - done

    match = _MARKUP.search(html)
    while match:
        text(match.start())
        done = match.end()
        tag = (match["tag"] or "").lower()
        if tag in RAW:
            if not (match["close"] or tag in never_closed or match["rest"].endswith("/") and tag not in UNPARSED):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, done)
                if end or tag in UNPARSED:
                    done = end.end() if end else len(html)
                else:
                    never_closed.add(tag)
        elif tag == "a":
            link_depth = 0 if match["close"] or not _HREF.search(match["rest"]) else len(open_elements)
        elif tag and tag not in INLINE:
            if match["close"]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth][0] == tag:
                        del open_elements[depth:]
                        break
                if len(open_elements) < link_depth:  # a link left open ends with the element that it stands in
                    link_depth = 0
            elif tag not in EMPTY:
                ended = PARAGRAPHS | PARTS.get(tag, set())
                while open_elements[-1][0] in ended:
                    open_elements.pop()
                if len(open_elements) < link_depth:
                    link_depth = 0
                _, prior, parent, in_article = open_elements[-1]
                prior = _prior_inside(prior, tag, match["rest"], in_article) + (HEADING if tag in HEADINGS else 0.0)
                if tag not in PARAGRAPHS:
                    elements += 1
                inner = parent if tag in PARAGRAPHS else elements
                if not match["rest"].endswith("/"):
                    open_elements.append((tag, prior, inner, in_article or tag in ARTICLE))
                # Items of a list and cells of a row belong together; blocks within one belong to it.
                blocks.append(Block(prior, parent if tag in PARTS else inner))
                match = _MARKUP.search(html, done)
                continue
            _, prior, parent, _ = open_elements[-1]
            blocks.append(Block(prior, parent))
        match = _MARKUP.search(html, done)
    text(len(html))
    return blocks


def score(block: Block, text: str) -> float:
    """The classifier's score of a block; above 0 it looks like content."""
    words = text.count(" ") + 1
    links = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
    sentence = SENTENCE if text[-1] in ".!?…\"”»" else 0.0
    return block.prior + PER_WORD * min(words, MOST_WORDS) + sentence + ALL_LINKS * links


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling (True: content) with the least total cost.

    A label against a block's score costs the score's size; two joined blocks
    with different labels cost the edge's weight.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    labels: list[bool | None] = [None] * len(scores)
    # A block whose score outweighs all its edges keeps its label in any minimum cut.
    waiting = deque(range(len(scores)))
    while waiting:
        i = waiting.popleft()
        if labels[i] is None and abs(scores[i]) > sum(near[i].values()):
            labels[i] = scores[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                scores[j] += weight if labels[i] else -weight
                waiting.append(j)
            near[i] = {}
    rest = [i for i, label in enumerate(labels) if label is None]
    if rest:
        content = _source_side(rest, scores, near)
        for i in rest:
            labels[i] = i in content
    return [bool(label) for label in labels]


def _source_side(nodes: list[int], scores: list[float], near: list[dict[int, float]]) -> set[int]:
    """Maximum flow by blocking flows; the nodes still reachable from the source.

    Each round finds every node's distance from the source, then fills all shortest paths in one walk.
    """
    source, sink = -1, -2
    free = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        free[source][i], free[i][source] = max(scores[i], 0.0), 0.0
        free[i][sink], free[sink][i] = max(-scores[i], 0.0), 0.0
    ways = {i: list(free[i]) for i in free}
    while True:
        distance = {source: 0}
        queue = deque([source])
        while queue:
            at = queue.popleft()
            for to, room in free[at].items():
                if room > NO_ROOM and to not in distance:
                    distance[to] = distance[at] + 1
                    queue.append(to)
        if sink not in distance:
            return set(distance) - {source}
        tried = dict.fromkeys(distance, 0)
        path = [source]
        while path:
            at = path[-1]
            if at == sink:
                steps = list(pairwise(path))
                flow = min(free[a][b] for a, b in steps)
                for a, b in steps:
                    free[a][b] -= flow
                    free[b][a] += flow
                full = next(i for i, (a, b) in enumerate(steps) if free[a][b] <= NO_ROOM)
                del path[full + 1:]
            elif tried[at] == len(ways[at]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                to = ways[at][tried[at]]
                if free[at][to] > NO_ROOM and distance.get(to) == distance[at] + 1:
                    path.append(to)
                else:
                    tried[at] += 1


def main_text(html: str) -> str:
    """Text of the blocks labelled as content, joined by single spaces."""
    found = [(block, " ".join(unescape("".join(block.parts)).split())) for block in blocks_of(html)]
    found = [(block, text) for block, text in found if text]
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if i:
            edges[i - 1, i] = ADJACENT
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last[block.parent] = i
    labels = minimum_cut([score(*x) for x in found], edges)
    return " ".join(text for (_, text), content in zip(found, labels) if content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    The whole page is read. A null or empty page, or one without content, gives an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "html"):
                texts = [main_text(html or "") for html in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    source = pages.select("page_id", "url", "html")
    id_type = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
