"""Main text of web pages by container paths that the pages of a host agree on.

Each page's containers are scored by the text of their own blocks: long running text counts, links
and page furniture do not. The path of the best container, written with tags and generalised
classes, is the page's vote; an article around it takes its place if that adds running text.
Votes are added up per host in Spark, and every page is extracted again with the path that won on its
host, if the page has it, and else with its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.tables import keep

SPACE = re.compile(r"\s+")
#: A comment, a declaration, or a tag with its attributes; quotes may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S
)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""")

#: Elements whose content is no text of the page; it ends at their own end tag only.
OPAQUE = {
    "script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "annotation",
    "annotation-xml",
}
VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
#: Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "big", "strike", "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext",
    "mspace", "mstyle", "mpadded", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover",
    "munderover", "mmultiscripts", "mfenced", "menclose", "mtable", "mtr", "mtd",
}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
FURNITURE_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"
}
FURNITURE_WORD = (
    r"(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|sidebar|side|widget\w*|related|recommended|share|sharing|social|cookies?|consent"
    r"|notice|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|comments?|respond|replies|disqus|pager"
    r"|pagination|tags|toolbar|legal|copyright)"
)
#: A whole class or id that consists of such words: "cookie-notice", but not "has-sidebar".
FURNITURE_NAMES = re.compile(rf"(?<!\S){FURNITURE_WORD}(?:[_-]{FURNITURE_WORD})*(?!\S)", re.I)
#: Names that some sites also give to a wrapper around the whole page; so do some with <form>.
WRAPPER_NAMES = re.compile(r"widget|promo|related|share|social|popup|modal|overlay|login|legal|toolbar|tags", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|entry|post|story)(?:$|[\s_-])", re.I)
#: A whole class or id of an element that holds one article with its title.
POST_NAMES = re.compile(
    r"(?<!\S)(?:article|h?entry|post|story)(?:[_-](?:\d+|body|container|wrapper))?(?!\S)", re.I
)
#: An open <p> ends where one of these begins; items of a list or table end each other.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
SIBLINGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
CONTAINERS = {"article", "main", "section", "div", "td", "body", "html"}


class Node:
    """An open or closed element: its tag, path step, parent and the text below it.

    ``unseen`` elements are never shown. ``furniture`` is hidden; ``wrapper`` says that it may be around
    the article instead. ``in_article`` and ``in_main`` also hold for the elements themselves.
    """

    __slots__ = (
        "tag", "step", "parent", "depth", "unseen", "furniture", "wrapper", "article", "in_article", "in_main",
        "hidden", "score", "running", "linked",
    )

    def __init__(
        self, tag: str, step: str, parent: Node | None, unseen=False, furniture=False, wrapper=False,
        article=False,
    ):
        self.tag, self.step, self.parent = tag, step, parent
        self.depth = parent.depth + 1 if parent else 0
        self.unseen = unseen or bool(parent and parent.unseen)
        self.furniture, self.wrapper, self.article, self.hidden = furniture, wrapper, article, False
        self.in_article = article or bool(parent and parent.in_article)
        self.in_main = tag in ("article", "main") or bool(parent and parent.in_main)
        self.score, self.running, self.linked = 0.0, 0, 0

    def path(self) -> str:
        steps, node = [], self
        while node:
            steps.append(node.step)
            node = node.parent
        return "/".join(reversed(steps))


def _open(tag: str, attributes: str, parent: Node | None) -> Node:
    values = {}
    if attributes and not attributes.isspace():
        for name, double, single, bare, flag in ATTRIBUTE.findall(attributes):
            values[(name or flag).lower()] = double or single or bare
    classes, ident = values.get("class", ""), values.get("id", "")
    names = f"{classes} {ident}"
    unseen = (
        tag == "head"
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    # inside an article the ids of headings and sections are names of its topics
    topic = parent and parent.in_article and (tag == "section" or tag in HEADINGS)
    named = [] if tag in ("html", "body", "article", "main") else FURNITURE_NAMES.findall(classes if topic else names)
    always = tag in FURNITURE - {"form"} or values.get("role", "").lower() in FURNITURE_ROLES
    if tag == "header" or HEADER_NAMES.search(names):
        # the header of an article holds its title, that of a page its logo and menu
        always = always or not (parent and parent.in_main or ARTICLE_NAMES.search(names))
    furniture = always or tag == "form" or bool(named)
    wrapper = furniture and not always and all(map(WRAPPER_NAMES.fullmatch, named))
    article = tag in ("article", "main") or (tag in CONTAINERS - {"html", "body"} and bool(POST_NAMES.search(names)))
    steps = sorted(re.sub(r"\d+", "0", classes).replace("/", "_").split())
    return Node(tag, ".".join([tag, *steps]), parent, unseen, furniture, wrapper, article)


def _hide(nodes: list[Node], found: list[tuple[Node, str, int]]) -> list[tuple[Node, str, int]]:
    """The blocks outside page furniture. Only a wrapper around the article itself is spared.

    Leaves the characters of visible text and links below each of ``nodes``, which are in page order.
    """

    def add_up(shown: list[tuple[Node, str, int]]) -> None:
        for node in nodes:
            node.running = node.linked = 0
        for node, text, linked in shown:
            linked = min(linked, len(text))
            node.running += len(text) - linked
            node.linked += linked
        for node in reversed(nodes):
            if node.parent:
                node.parent.running += node.running
                node.parent.linked += node.linked

    add_up(found)
    spared = _around_article(nodes)
    for node in nodes:
        node.hidden = bool(node.parent and node.parent.hidden) or (node.furniture and node not in spared)
    shown = [block for block in found if not block[0].hidden]
    if len(shown) < len(found):
        add_up(shown)
    return shown


def _around_article(nodes: list[Node]) -> set[Node]:
    """Elements that are named like furniture, but hold the article.

    There are none if an article stands outside all furniture. Otherwise these are the wrappers around
    the longest article, or on pages without one those with most of the running text.
    """
    covered, closed = set(), set()
    for node in nodes:
        if node.furniture or node.parent in covered:
            covered.add(node)
        if node.furniture and not node.wrapper or node.parent in closed:
            closed.add(node)
    articles = [node for node in nodes if node.article and node.running and node not in closed]
    if not articles:
        return {n for n in nodes if n.wrapper and n not in closed and n.running > nodes[0].running / 2}
    spared, up = set(), max(articles, key=lambda node: (node not in covered, node.running))
    while up:
        if up.wrapper:
            spared.add(up)
        up = up.parent
    return spared


def blocks(html: str) -> list[tuple[Node, str, int]]:
    """The visible blocks of text in page order: their element, text and characters in links."""
    found: list[tuple[Node, str, int]] = []
    node = Node("html", "html", None)
    nodes = [node]
    parts: list[str] = []
    linked, in_link, at, size = 0, 0, 0, len(html)
    open_tags: Counter[str] = Counter()

    def leave(last: Node) -> Node:
        """Close all open elements up to ``last``."""
        up = node
        while up is not last:
            open_tags[up.tag] -= 1
            up = up.parent
        open_tags[last.tag] -= 1
        return last.parent

    def flush() -> None:
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", unescape("".join(parts))).strip()
            parts.clear()
            if text and not node.unseen:
                found.append((node, text, linked))
        linked = 0

    while at < size:
        match = MARKUP.search(html, at)
        text = html[at : match.start() if match else size]
        if text:
            parts.append(text)
            linked += len(text) * (in_link > 0)
        if not match:
            break
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in OPAQUE and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in INLINE:
            continue
        flush()
        if closing:
            if tag not in ("html", "body") and open_tags[tag]:
                up = node
                while up.tag != tag:
                    up = up.parent
                node = leave(up)
        elif tag not in VOID and tag != "html":
            if tag in ENDS_PARAGRAPH and node.tag == "p":
                node = leave(node)
            elif tag in SIBLINGS and any(open_tags[other] for other in SIBLINGS[tag]):
                up = node
                while up.parent and up.tag not in SIBLINGS[tag] | {
                    "ul", "ol", "dl", "table", "select"
                }:
                    up = up.parent
                if up.tag in SIBLINGS[tag]:
                    node = leave(up)
            node = _open(tag, match[3], node)
            open_tags[tag] += 1
            nodes.append(node)
    flush()
    return _hide(nodes, found)


def _best(found: list[tuple[Node, str, int]]) -> Node | None:
    """The container with most running text of its own.

    A block counts fully for its nearest container and less for those further out, so a wrapper
    wins only when the text is spread over several containers inside it.
    """
    seen: dict[int, Node] = {}
    for node, text, linked in found:
        worth = len(text) - 2.0 * linked
        share, up = 1.0, node
        while up and share > 0.1:
            if up.tag in CONTAINERS:
                seen[id(up)] = up
                up.score += worth * share * (1.5 if up.tag in ("article", "main") else 1.0)
                share *= 0.7
            up = up.parent
    best = max(seen.values(), key=lambda n: n.score, default=None)
    return best and _whole_article(best, found)


def _whole_article(best: Node, found: list[tuple[Node, str, int]]) -> Node:
    """The outermost article around ``best``, while each adds more running text than links."""
    up = best.parent
    while up:
        if up.article:
            running, linked = up.running - best.running, up.linked - best.linked
            if linked:
                # a title is often a link to its own page
                titles = sum(
                    min(n, len(text)) for node, text, n in found
                    if n and node.tag == "h1" and _is_below(node, up) and not _is_below(node, best)
                )
                running, linked = running + titles, linked - titles
            if linked > running:
                break
            best = up
        up = up.parent
    return best


def _is_below(node: Node | None, top: Node) -> bool:
    while node and node is not top:
        node = node.parent
    return node is top


def page_vote(html: str) -> str | None:
    best = _best(blocks(html))
    return best.path() if best else None


def main_text(html: str, path: str | None) -> str:
    """The text below the containers at ``path``, or below the page's best one if it has none."""
    found = blocks(html)
    if path:
        depth = path.count("/")
        chosen = _below(found, lambda node: node.depth == depth and node.path() == path)
        if chosen:
            return " ".join(chosen)
    best = _best(found)
    return " ".join(_below(found, lambda node: node is best)) if best else ""


def _below(found: list[tuple[Node, str, int]], is_top: Callable[[Node], bool]) -> list[str]:
    """The texts that lie in an element which ``is_top`` accepts."""
    inside: dict[Node | None, bool] = {None: False}
    texts = []
    for node, text, _ in found:
        trail, up = [], node
        while up not in inside:
            trail.append(up)
            if is_top(up):
                inside[up] = True
            else:
                up = up.parent
        inside.update(dict.fromkeys(trail, inside[up]))
        if inside[node]:
            texts.append(text)
    return texts


def _host(url):
    """Host of a URL in lower case, without port; null for none."""
    return F.nullif(
        F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
        F.lit(""),
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, url, text and n_chars (its code points). Pages without a host vote together.
    Null and empty pages have the text ''. Repeated rows vote and are returned each; ties between
    paths go to the first in order; an empty table gives an empty result; other columns play no part.
    """

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [page_vote(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(paths, pa.string())], ["host", "path"]
            )

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("html"), batch.column("path")
            out = [main_text(html.as_py() or "", path.as_py()) for html, path in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())],
                ["page_id", "url", "text"],
            )

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        _host(F.col("url")).alias("host"),
    )
    counted = (
        rows.select("host", "html").mapInArrow(votes, "host string, path string")
        .where("path is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    )
    first = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = keep(
        counted.withColumn(
            "_place", F.row_number().over(first)
        ).where("_place = 1").select(F.col("host").alias("voter"), "path"),
        "host-paths",
    )
    found = rows.join(
        winners, F.col("host").eqNullSafe(F.col("voter")), "left"
    ).select("page_id", "url", "html", "path")
    return found.mapInArrow(
        texts, "page_id long, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))
