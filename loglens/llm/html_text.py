"""Main text of web pages by consensus on where a host keeps its articles.

Every page names the container that holds most of its running text, as a generalised path of tags and
classes. Pages of a host vote, and each page is then extracted again from the path that won; a page
without that path keeps its own choice. Page furniture inside the container is left out.
"""

from __future__ import annotations

import html as references
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|select|svg|math|iframe|object|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|aria-hidden|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|\Z)""", re.I)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = set("html body main article section div td center".split())
_BLOCKS = _CONTAINERS | set("address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li menu nav ol p pre search summary table tbody tfoot th thead tr ul".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_FURNITURE = set("nav footer aside form button dialog menu search input label".split())
#: Words in a class, id or role that mark page furniture wherever they stand in a name.
_FURNITURE_WORDS = (
    r"ads?|adv|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|footer|cookies?|consent|gdpr|popup|modal|overlay|"
    r"newsletter|subscri\w+|signup|login|comments?|commentlist|respond|disqus|widget|toolbar|pagination|pager|complementary|contentinfo|navigation"
)
#: Words that may also name an article's subject (side-effects, share-prices): they count at the end of a name or before a layout word.
_EVERYDAY_WORDS = r"banner|side|foot|notices?|notification|alert|search|form|share|sharing|social|related|recommend\w*|replies|reply|discussion"
_LAYOUT_WORDS = r"area|articles|bar|block|box|buttons?|col|column|container|content|field|icons|inner|items|left|links?|list|media|message|panel|posts|right|rail|section|stories|thread|tools|top|wrap|wrapper|\d+"
_FURNITURE_NAME = re.compile(
    rf"(?:^|[\s_-])(?:(?:{_FURNITURE_WORDS})(?:$|[\s_-])|(?:{_EVERYDAY_WORDS})(?:[_-]+(?:{_LAYOUT_WORDS}))*(?:$|\s))", re.I
)
#: Names of a site's header; that of a post or story belongs to the article.
_HEADER_NAME = re.compile(r"(?<!post[_-])(?<!entry[_-])(?<!story[_-])(?<!article[_-])(?:(?<=[\s_-])|^)(?:header|masthead|topbar)(?:$|[\s_-])", re.I)


class _Element:
    __slots__ = ("tag", "path", "parent", "container", "dropped", "own", "text", "links")

    def __init__(self, tag: str, path: str, parent: _Element | None, dropped: bool):
        self.tag, self.path, self.parent, self.dropped = tag, path, parent, dropped
        self.container = self if tag in _CONTAINERS or parent is None else parent.container
        self.own = self.text = self.links = 0


def _open(tag: str, rest: str, parent: _Element) -> _Element:
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)} if rest else {}
    named = " ".join(found.get(x, "") for x in ("class", "id", "role"))
    structural = tag in ("html", "body", "main", "article")
    dropped = parent.dropped or tag in _FURNITURE or "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    dropped = dropped or bool(named and tag not in _HEADINGS and (not structural or parent.tag == "article" or parent.dropped) and _FURNITURE_NAME.search(named))
    if not dropped and (tag == "header" or named and not structural and tag not in _HEADINGS and _HEADER_NAME.search(named)):
        inside = parent
        while inside.parent and inside.tag not in ("article", "main"):
            inside = inside.parent
        dropped = not inside.parent
    path = parent.path
    if tag in _CONTAINERS:
        kind = re.sub(r"\d+", "#", found.get("class", "").split()[0]) if found.get("class", "").split() else ""
        path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
    return _Element(tag, path, parent, dropped)


def read_blocks(page: str) -> tuple[list[tuple[str, _Element]], list[_Element]]:
    """Blocks of visible text with the element that holds each, and all containers, in page order."""
    here = _Element("", "", None, False)
    containers, blocks, parts, at, links = [here], [], [], 0, 0

    def finish() -> None:
        nonlocal links
        if parts:
            text = " ".join(references.unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append((text, here))
                if not here.dropped:
                    here.container.own += len(text) if here.tag == "h1" else max(0, len(text) - 2 * links)
        links = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            links += found.start() - at if here.tag == "a" else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            finish()
        elif tag == "br":
            parts.append(" ")
        if found["close"]:
            match = here
            while match.parent and match.tag != tag:
                match = match.parent
            if match.parent and (tag in _BLOCKS or not crosses_block(here, match)):
                here = match.parent
        elif tag not in _VOID:
            if tag in _BLOCKS:
                while here.parent and (here.tag == "p" or here.tag not in _BLOCKS or (here.tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd"))):
                    here = here.parent
            here = _open(tag, found["rest"], here)
            if here.container is here:
                containers.append(here)
    if at < len(page):
        parts.append(page[at:])
    finish()
    return blocks, containers


def crosses_block(inner: _Element, outer: _Element) -> bool:
    """Whether a block lies between an element and its ancestor."""
    while inner is not outer:
        if inner.tag in _BLOCKS:
            return True
        inner = inner.parent
    return False


def best_container(containers: list[_Element]) -> tuple[_Element, _Element]:
    """The container of the page's article, and the core that it was widened from.

    The core holds most running text of its own, or is the article element around that. Without such an
    element it is widened as long as a container around it has running text beside it.
    """
    for c in reversed(containers):
        c.text += c.own
        if c.parent:
            c.parent.container.text += c.text
    core = max(containers, key=lambda c: c.own)
    wider = core
    while wider.parent:
        if wider.tag in ("article", "main") and not wider.dropped:
            return wider, wider
        wider = wider.parent.container
    best = around = core
    while around.parent:
        around = around.parent.container
        if around.text > best.text:
            best = around
    return best, core


def container_path(page: str) -> str:
    """Generalised path of the page's best container; empty without visible text."""
    blocks, containers = read_blocks(page)
    return best_container(containers)[0].path if blocks else ""


def main_text(page: str, path: str | None) -> str:
    """Blocks under the containers at `path`, or under the page's best one if it has none there.

    Containers that hold nothing but links are left out, unless they lie in the core of the article.
    """
    blocks, containers = read_blocks(page)
    best, core = best_container(containers)
    blocks = [(text, e) for text, e in blocks if not e.dropped and (e.container.text > 0 or _within(e, {id(core)}))]
    chosen = {id(c) for c in containers if c.path == path and not c.dropped} if path else set()
    chosen = chosen if any(_within(e, chosen) for _, e in blocks) else {id(best)}
    return "\n\n".join(text for text, element in blocks if _within(element, chosen))


def _within(element: _Element | None, chosen: set[int]) -> bool:
    while element:
        if id(element) in chosen:
            return True
        element = element.parent
    return False


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    pages: page_id, url, html. Returns page_id, url, text, n_chars (code points). Character references
    are decoded, white space inside a block becomes one blank, blocks are joined by an empty line.
    Null and empty pages, and pages without visible text, give an empty text; pages without a host
    vote together; repeated rows are extracted each time. Of paths with equal votes the last in order
    wins. Texts of any length are extracted whole; an empty table gives an empty one, and columns other
    than page_id, url and html are ignored.
    """
    paths = F.arrow_udf(_paths, "string")
    votes = pages.select(host_of(F.col("url")).alias("host"), paths("html").alias("path")).where("path <> ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    found = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(stage(winners, "host-paths"), "host", "left")
    texts = F.arrow_udf(_texts, "string")
    return found.select("page_id", "url", texts("html", "path").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def _paths(pages: pa.Array) -> pa.Array:
    return pa.array([container_path(page.as_py() or "") for page in pages], pa.string())


def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "", path.as_py()) for page, path in zip(pages, paths, strict=True)], pa.string())
