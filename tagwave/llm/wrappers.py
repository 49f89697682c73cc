"""Extract the main text of web pages with wrappers learnt from the pages of each host.

Pages that come from one template differ in texts, in optional parts and in how
often parts repeat. A wrapper states this as a regular expression without
alternatives. It is inferred by aligning page after page: a part that only some
pages have becomes optional, neighbouring copies of a part become a repeated
group, and a text that differs becomes a slot. The wrapper then tells which
parts are the same on different pages. Whether a page marks its article is
decided for each page, as a host may use several templates.

Each task aligns the pages it reads, so only one partial wrapper per host and
task is shuffled, also for a host with most of the pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Collection, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.llm.url_filter import url_host

TOKENS = re.compile(
    r"""<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|([^<]+|<)""", re.S)
ATTRIBUTES = re.compile(r"""\b(class|id|role|itemprop|hidden)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
# Their content is no text of the page, and holds no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
# Comments and elements without markup in them, each up to its own end, whatever it holds.
WITHOUT_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(%s)(?=[\s/>])(?:"[^"]*"|'[^']*'|[^'">])*(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)""" % "|".join(sorted(RAW)), re.S | re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# An open element of the second kind ends where an element of the first kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
ARTICLE = {"article", "main", "articlebody"}
# Elements, and names in their class, id or role, that mark everything but the article.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "gdpr", "pager",
    "pagination", "recommended", "related", "replies", "sponsor", "sponsored"}
# These also name the layout or state of a part that holds the whole page, and then mark nothing.
LAYOUT_WORDS = {
    "alert", "alertdialog", "banner", "hidden", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "overlay", "popup", "promo", "promotion", "search", "share", "sharing", "sidebar", "signup", "social", "subscribe",
    "toolbar", "widget"}
HEADER_WORDS = {"header", "masthead"}  # the head of an article belongs to it, that of a page doesn't
# Words that leave the meaning of a name as it is, as in 'site-footer' or 'comment-list'.
BOX_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "buttons", "col", "column", "container", "content", "form", "icons", "inner", "left",
    "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot",
    "text", "thread", "top", "unit", "wrap", "wrapper"}
LONGEST_GROUP = 4
# Within a marked article, a text counts as part of the template if so many pages of the host share it.
TEMPLATE_PAGES = 16
BROADCAST_HOSTS = 200_000


class Block(NamedTuple):
    path: str
    text: str


class Part(NamedTuple):
    """One part of a wrapper: the path of a text, or a group of such.

    ``text`` is the digest of a constant text. ``page`` is the digest of the page
    that has the part, and None once different pages have it.
    """
    shape: str
    repeated: bool
    optional: bool
    text: int | None
    page: int | None = None


def _label(tag: str, attributes: str) -> str:
    """The tag with the names in its class, id and role, digits left out."""
    names = set()
    if attributes and ("=" in attributes or "hidden" in attributes):
        for name, value in ATTRIBUTES.findall(attributes):
            names.update("-".join(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower())) for n in value.split())
            if name.lower() == "hidden":
                names.add("hidden")
    return ".".join([tag, *sorted(names - {""})])


def blocks(page: str | None) -> list[Block]:
    """The texts of a page between block boundaries, with white space and references resolved."""
    stack: list[tuple[str, str]] = []
    found: list[Block] = []
    text: list[str] = []
    linked, plain = 0, 0

    def flush() -> None:
        nonlocal linked, plain
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = "/".join(label for tag, label in stack if tag not in INLINE)
            found.append(Block(path + "@links" * (linked > 0 and not plain), joined))
        text.clear()
        linked = plain = 0

    for token in TOKENS.finditer(WITHOUT_MARKUP.sub("", page or "")):
        closing, tag, attributes, words = token.groups()
        if words is not None:
            text.append(words)
            if words.strip():
                inside = any(t == "a" for t, _ in stack)
                linked, plain = linked + inside, plain + (not inside)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE and tag not in VOID and tag not in RAW or tag == "hr":
            flush()
        elif tag == "br":
            text.append(" ")
        if tag in VOID:
            continue
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in stack[at:])):
                del stack[at:]
        elif tag not in RAW:
            if tag not in INLINE:  # a paragraph ends where another block begins
                ends = ENDED_BY.get(tag, set()) | {"p"}
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ends:
                        del stack[i:]
                        break
                    if stack[i][0] in LISTS or stack[i][0] not in INLINE and tag not in ENDED_BY:
                        break
            stack.append((tag, _label(tag, attributes)))
    flush()
    return found


def fold(parts: list[Part]) -> list[Part]:
    """Turn neighbouring copies of up to LONGEST_GROUP parts into one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[Part] = []
        i = 0
        while i < len(parts):
            group, end = parts[i:i + size], i + size
            shapes = [p.shape for p in group]
            while [p.shape for p in parts[end:end + size]] == shapes:
                end += size
            if end == i + size or len(group) < size:
                out.append(parts[i])
                i += 1
                continue
            shape = shapes[0] if size == 1 else "(" + " ".join(p.shape + "+" * p.repeated for p in group) + ")"
            texts, pages = [p.text for p in parts[i:end]], {p.page for p in parts[i:end]}
            constant = None not in texts and len(pages) == 1
            out.append(Part(shape, True, False, zlib.crc32(repr(texts).encode()) if constant else None,
                            pages.pop() if len(pages) == 1 else None))
            i = end
        parts = out
    return parts


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper that fits both: parts in only one of them become optional, differing texts slots."""
    n, m = len(wrapper), len(page)
    if [p.shape for p in wrapper] == [p.shape for p in page]:
        pairs: list[tuple[int | None, int | None]] = list(zip(range(n), range(n)))
    else:
        common = [[0] * (m + 1) for _ in range(n + 1)]
        for i in range(n - 1, -1, -1):
            for j in range(m - 1, -1, -1):
                same = wrapper[i].shape == page[j].shape
                common[i][j] = common[i + 1][j + 1] + 1 if same else max(common[i + 1][j], common[i][j + 1])
        pairs, i, j = [], 0, 0
        while i < n or j < m:
            if i < n and j < m and wrapper[i].shape == page[j].shape:
                pairs.append((i, j))
                i, j = i + 1, j + 1
            elif j == m or i < n and common[i + 1][j] >= common[i][j + 1]:
                pairs.append((i, None))
                i += 1
            else:
                pairs.append((None, j))
                j += 1
    out = []
    for i, j in pairs:
        if i is None or j is None:
            out.append((wrapper[i] if j is None else page[j])._replace(optional=True))
        else:
            a, b = wrapper[i], page[j]
            out.append(Part(a.shape, a.repeated or b.repeated, a.optional or b.optional, a.text if a.text == b.text else None,
                            a.page if a.page == b.page else None))
    return fold(out) if any(a.shape == b.shape for a, b in zip(out, out[1:])) else out


def page_parts(page: str | None) -> list[Part]:
    """The parts of one page. Pages whose articles differ in digits only, such as a date or a counter, count as the same."""
    found = blocks(page)
    article = re.sub(r"\d+", "", "\n".join(b.text for b in article_blocks(found)))
    digest = zlib.crc32(article.encode("utf-8", "replace"))
    return fold([Part(b.path, False, False, zlib.crc32(b.text.encode("utf-8", "replace")), digest) for b in found])


def expression(wrapper: list[Part]) -> str:
    """The wrapper as a regular expression over paths; #text marks slots."""
    return " ".join(f"{p.shape}{'=#text' if p.text is None else ''}{'+' * p.repeated}{'?' * p.optional}" for p in wrapper)


def boilerplate_paths(wrapper: list[Part]) -> list[str]:
    """The paths whose text is the same on different pages; copies of one page don't tell."""
    constant: dict[str, bool] = {}
    for part in wrapper:
        for path in re.findall(r"[^\s()+]+", part.shape):
            constant[path] = constant.get(path, True) and part.text is not None and part.page is None
    return [path for path, same in constant.items() if same]


class Place(NamedTuple):
    """What the marks above a block say: in an article, in something else or maybe so within it, in something else anywhere, and the ancestors that may say so."""
    article: bool
    aside_within: bool
    layout_within: bool
    aside: bool
    layout: tuple[str, ...]


def _named(names: list[str], words: set[str], beside: set[str] = ASIDE_WORDS | LAYOUT_WORDS | BOX_WORDS) -> bool:
    """Whether a name has one of the words, and else only those that may stand ``beside`` it."""
    return any(words & (parts := set(name.split("-"))) and parts <= words | beside for name in names)


@lru_cache(1 << 16)
def _place(path: str) -> Place:
    steps = path.removesuffix("@links").split("/")
    # Names of the whole page tell nothing about its parts.
    labels = [label[:1] if label[0] in ("html", "body") else label for label in (step.split(".") for step in steps)]
    article = next((i for i, label in enumerate(labels) if _named(label, ARTICLE, BOX_WORDS)), None)
    asides = [i for i, label in enumerate(labels) if label[0] in ASIDE_TAGS or _named(label[1:], ASIDE_WORDS)]
    layout = [i for i, label in enumerate(labels) if label[0] == "form" or _named(label[1:], LAYOUT_WORDS)
              or (article is None or i < article) and _named(label, HEADER_WORDS)]
    within = [any(article is not None and i > article for i in marks) for marks in (asides + layout, layout)]
    return Place(article is not None, *within, bool(asides),
                 tuple("/".join(steps[:i + 1]) for i in layout))


def article_blocks(found: list[Block], boilerplate: Collection[str] = (), pages: int = 0) -> list[Block]:
    """The blocks of a page that hold its article.

    ``boilerplate`` are the paths whose text the wrapper of the host's ``pages`` found
    to be the same on different pages. Left are the blocks with text of their own, not
    just links. Marks support the choice: where a page marks an article, the rest goes,
    and links in the article stay. Its texts are taken for boilerplate only if at least
    TEMPLATE_PAGES pages have them. A part named after its layout, such as 'sidebar',
    goes if it lies in the article. Around the article it goes unless it holds most of
    the text.
    """
    template = set(boilerplate) if pages >= TEMPLATE_PAGES else set()
    rest = [(b, place) for b in found if not (place := _place(b.path)).aside]
    own = [(b, place) for b, place in rest
           if (b.path not in template if place.article else not b.path.endswith("@links") and b.path not in boilerplate)]
    if any(place.article and not place.layout_within for _, place in own):
        own = [(b, place) for b, place in own if not place.layout_within]
    inside: dict[str, int] = {}
    for b, place in own:
        for part in place.layout:
            inside[part] = inside.get(part, 0) + len(b.text)
    half = sum(len(b.text) for b, _ in own) / 2
    own = [(b, place) for b, place in own if all(inside[part] > half for part in place.layout)]
    return ([b for b, place in own if place.article] or [b for b, _ in own]
            or [b for b in found if (place := _place(b.path)).article and not place.aside_within])


def infer_wrappers(pages: DataFrame, host: Column) -> DataFrame:
    """Per host: pages, the wrapper as an expression, and the paths with the same text on different pages."""
    schema = "host string, pages long, wrapper string"

    def merge(known: tuple[int, list[Part]] | None, pages: int, parts: list[Part]) -> tuple[int, list[Part]]:
        return (pages, parts) if known is None else (known[0] + pages, align(known[1], parts))

    def local(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, tuple[int, list[Part]]] = {}
        for frame in frames:
            for name, page in zip(frame["host"], frame["html"]):
                wrappers[name] = merge(wrappers.get(name), 1, page_parts(page))
        yield pd.DataFrame([(name, n, json.dumps(w)) for name, (n, w) in wrappers.items()], columns=["host", "pages", "wrapper"])

    def joined(frame: pd.DataFrame) -> tuple[int, list[Part]]:
        known = None
        for n, wrapper in sorted(zip(frame["pages"], frame["wrapper"])):
            known = merge(known, int(n), [Part(*p) for p in json.loads(wrapper)])
        return known

    def whole(frame: pd.DataFrame) -> pd.DataFrame:
        n, wrapper = joined(frame)
        return pd.DataFrame({"host": [frame["host"].iloc[0]], "pages": [n], "wrapper": [expression(wrapper)],
                             "boilerplate": [boilerplate_paths(wrapper)]})

    partial = pages.select(host.alias("host"), "html").mapInPandas(local, schema)
    return partial.groupBy("host").applyInPandas(whole, schema + ", boilerplate array<string>")


def extract_text(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the article of each page: its blocks in page order, one per line.

    Needs a url column and html. A null or empty page, and one without article,
    gives ''. Pages with a null or relative url share one wrapper; repeated rows
    are extracted alike. Columns of ``pages`` named host, boilerplate,
    host_pages or text are replaced.
    """
    pages = pages.drop("host", "boilerplate", "host_pages", "text")
    wrappers = infer_wrappers(pages, url_host(F.col(url))).select("host", "boilerplate", F.col("pages").alias("host_pages")).persist()
    if wrappers.count() <= BROADCAST_HOSTS:
        wrappers = F.broadcast(wrappers)
    located = pages.withColumn("host", url_host(F.col(url))).join(wrappers, "host", "left")

    @F.pandas_udf(T.StringType())
    def article_text(page: pd.Series, boilerplate: pd.Series, host_pages: pd.Series) -> pd.Series:
        out = []
        for source, paths, n in zip(page, boilerplate, host_pages):
            out.append("\n".join(b.text for b in article_blocks(blocks(source), set(paths) if paths is not None else (), n)))
        return pd.Series(out, dtype=object)

    return located.withColumn("text", article_text("html", "boilerplate", "host_pages")).select(*pages.columns, "text")
