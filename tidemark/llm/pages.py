"""Main text of web pages, with a style tree per site.

Pages of one host share templates. Their element trees are merged into one tree per host,
and each branch is rated by how much its content and its layout vary from page to page (as
entropy). Menus, notices and slogans repeat and rate low; articles differ and rate high.
The part of a page that holds nearly all its high branches is its main part and stays whole,
as article elements do; elsewhere low branches are removed, but a heading stays with the text
below it. Of the rest, elements whose tag, role or name says that they are no article text
are left out. Copies of a page count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.storage import map_texts, small_side, stored
from tidemark.llm.words import slices

# A branch is judged once this many pages of its host have it, and removed below this rating.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.2

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
                  r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that an opening tag of the same kind closes.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that show no text of the page.
HIDDEN = {"head", "noscript", "template", "svg", "math", "canvas", "object", "audio", "video", "applet", *RAW}
NO_ARTICLE = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
# Names in class, id and role attributes that mark other parts than the article, alone or
# joined with each other and with places (cookie-notice, left-sidebar).
NO_ARTICLE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
    "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these, names of parts that never hold the main text, however long they are.
NEVER_MAIN = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "comment", "comments", "consent", "cookie",
              "cookies", "disqus", "gdpr", "replies", "respond", "sponsor", "sponsored"}
PLACES = {"area", "block", "bottom", "box", "left", "list", "main", "page", "primary", "right", "secondary", "section",
          "site", "top"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th"}
# Elements that divide a page into parts; a heading outside one is none of its text.
PARTS = {"div", "section", "article", "main"}
HEADERS = {"header", "page-header", "site-header"}
# Elements that no class name rules out.
NEVER_NAMED = {"html", "body", *ARTICLE}
# Without a headline to tell, an element with this share of a page's text holds the main text.
MAIN_SHARE = 0.9


class Block(NamedTuple):
    branch: str
    text: str
    # the outermost article or main element around it, counted from 1; 0 outside of any
    article: int
    # whether a tag or name around it says that it is no article text
    ruled_out: bool
    # the innermost element around it that may be none either (a form, or by its name)
    doubtful: int


class _Open(NamedTuple):
    tag: str
    branch: str
    hidden: bool
    article: int
    ruled_out: bool
    doubtful: int


def _ruling_names(names: list[str]) -> set[str]:
    """Words of those names of an element that say that it is no article text. Names count
    as a whole: has-sidebar and no-comments are no sidebar and no comments."""
    found: set[str] = set()
    for name in names:
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if not NO_ARTICLE_NAMES.isdisjoint(words) and all(w in NO_ARTICLE_NAMES or w in PLACES for w in words):
            found.update(words)
    return found


def _left_out(blocks: list[Block], above: list[int]) -> list[bool]:
    """For each doubtful element whether its text is left out; ``above`` has the one around
    each, 0 being the page.

    One that holds the main text stays: most of the page's text with its headline, or
    nearly all text without one."""
    sizes, titled = [0] * len(above), [False] * len(above)
    for block in blocks:
        if _tag(block.branch.rpartition("/")[2]) == "h1":
            titled[block.doubtful] = True
        else:
            sizes[block.doubtful] += len(block.text)
    for i in range(len(above) - 1, 0, -1):
        sizes[above[i]] += sizes[i]
        titled[above[i]] |= titled[i]
    out = [False]
    for i in range(1, len(above)):
        out.append(out[above[i]] or sizes[i] <= sizes[0] * (0.5 if titled[i] else MAIN_SHARE))
    return out


def _tag(style: str) -> str:
    return style.partition(".")[0]


def page_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The page's blocks of text in order, with the branch of elements each hangs on, and the
    doubtful element around each doubtful one. Broken markup is read as browsers do in the
    common cases (missing end tags, tags cut off at the end)."""
    blocks: list[Block] = []
    above_doubtful = [0]
    articles = 0
    open_tags = [_Open("", "", False, 0, False, 0)]
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            inner = open_tags[-1]
            if text and not inner.hidden:
                blocks.append(Block(inner.branch, text, inner.article, inner.ruled_out, inner.doubtful))

    at = 0
    while True:
        tag = _TAG.search(html, at)
        pieces.append(unescape(html[at:tag.start() if tag else len(html)]))
        if tag is None:
            end_block()
            return blocks, above_doubtful
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            pieces.append(" ")
        if name in VOID or name in INLINE and not _NAMES.search(tag[3]):
            if name not in INLINE:
                end_block()
            continue
        if tag[1]:
            if name in INLINE and open_tags[-1].tag != name:
                continue
            if any(x.tag == name for x in open_tags):
                end_block()
                while open_tags.pop().tag != name:
                    pass
            continue
        names = [n for m in _NAMES.finditer(tag[3]) for n in (m[1] or m[2] or m[3] or "").lower().split()]
        named_out = set() if name in NEVER_NAMED else _ruling_names(names)
        if name in INLINE and not named_out:
            continue
        end_block()
        if name in SIBLINGS and open_tags[-1].tag == name:
            open_tags.pop()
        above = open_tags[-1]
        article = above.article
        if not article and (name in ARTICLE or "main" in names and name not in NEVER_NAMED):
            articles += 1
            article = articles
        header = not article and name not in NEVER_NAMED and (name == "header" or not HEADERS.isdisjoint(names))
        ruled_out = above.ruled_out or header or name in NO_ARTICLE or not NEVER_MAIN.isdisjoint(named_out)
        doubtful = above.doubtful
        if not ruled_out and (named_out or name == "form"):
            above_doubtful.append(doubtful)
            doubtful = len(above_doubtful) - 1
        style = ".".join([name, *sorted({w for n in names for w in re.split(r"[^a-z]+", n)} - {""})])
        open_tags.append(_Open(name, f"{above.branch}/{style}", above.hidden or name in HIDDEN, article, ruled_out, doubtful))
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(html, at)
            at = end.start() if end else len(html)
            pieces.clear()


def _main_part(blocks: list[Block], removed: set[str]) -> str:
    """The branch of the innermost part with nearly all text of the branches that are not
    removed; an empty string if only the whole page has that much."""
    rest = [(b.branch.split("/"), len(b.text)) for b in blocks if not (b.article or b.ruled_out or b.branch in removed)]
    enough = MAIN_SHARE * sum(size for _, size in rest)
    depth = inner = 0
    path: list[str] = []
    while rest:
        path, depth = rest[0][0], depth + 1
        sizes: Counter[str] = Counter()
        for steps, size in rest:
            if len(steps) > depth:
                sizes[steps[depth]] += size
        step = max(sizes, key=sizes.__getitem__, default="")
        if not step or sizes[step] < enough:
            break
        rest = [r for r in rest if len(r[0]) > depth and r[0][depth] == step]
        if _tag(step) in PARTS:
            inner = depth
    return "/".join(path[:inner + 1]) if inner else ""


def _without(blocks: list[Block], removed: set[str]) -> list[Block]:
    """The blocks that stay: those in articles and in the page's main part, those outside the
    removed branches, and headings of such text in the same part of the page."""
    if removed.isdisjoint(b.branch for b in blocks):
        return blocks
    main = _main_part(blocks, removed)
    kept: list[Block] = []
    below = ""
    for block in reversed(blocks):
        above, _, style = block.branch.rpartition("/")
        stays = block.article > 0 or block.branch not in removed or main != "" and f"{block.branch}/".startswith(f"{main}/")
        if _tag(style) in HEADINGS:
            stays = stays or below.startswith(above + "/") and not any(
                _tag(s) in PARTS for s in below[len(above) + 1:].split("/"))
        else:
            below = block.branch if stays else ""
        if stays:
            kept.append(block)
    return kept[::-1]


def main_text(html: str, removed: set[str]) -> str:
    """The page's text without the removed branches and without what tags and names rule out,
    joined by blank lines: that inside article and main elements if one of them holds more
    than all text outside (teasers may be articles too), else all."""
    blocks, above = page_blocks(html)
    blocks = [b for b in _without(blocks, removed) if not b.ruled_out]
    out = _left_out(blocks, above)
    blocks = [b for b in blocks if not out[b.doubtful]]
    sizes = Counter({0: 0})
    for block in blocks:
        sizes[block.article] += len(block.text)
    only_articles = max(sizes.values()) > sizes[0]
    return "\n\n".join(b.text for b in blocks if b.article or not only_articles)


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def unimportant_branches(pages: DataFrame, min_pages: int = MIN_PAGES,
                         min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Each host's branches that say little: ``host`` and ``branches``.

    A branch's importance is the larger of two entropies over the host's pages, each as a
    share of its largest possible value: that of its texts, and that of its layout (how
    many blocks it holds). Pages with equal texts, besides parts that tags or names rule
    out, are one page. Branches inside articles
    are never removed, so they are not rated."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "html"):
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), texts):
                content: dict[str, list[str]] = {}
                page = blake2b(digest_size=16)
                for block in page_blocks((html or b"").decode())[0]:
                    if not block.ruled_out:
                        page.update(block.text.encode() + b"\n")
                    if not block.article:
                        content.setdefault(block.branch, []).append(block.text)
                rows += [(host, branch, page.digest(), "\n".join(found), len(found)) for branch, found in content.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.string(), pa.string(), pa.binary(), pa.string(), pa.int32()))],
                names=["host", "branch", "page", "content", "blocks"])
    found = map_texts(pages.select(_host().alias("host"), "html"), nodes,
                      "host string, branch string, page binary, content string, blocks int")
    found = found.select("host", "branch", "page", F.xxhash64("content").alias("content"), "blocks").distinct()
    values = found.select("host", "branch", F.explode(F.array(
        F.struct(F.lit("text").alias("of"), F.col("content").alias("value")),
        F.struct(F.lit("layout").alias("of"), F.col("blocks").cast("bigint").alias("value")))).alias("v")).select("host", "branch", "v.*")
    times = F.col("times")
    n = F.sum(times)
    entropy = (F.log2(n) - F.sum(times * F.log2(times)) / n) / F.log2(n)
    return (values.groupBy("host", "branch", "of", "value").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("host", "branch", "of").agg(n.alias("pages"), F.when(n > 1, entropy).otherwise(1.0).alias("entropy"))
            .groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
            .where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
            .groupBy("host").agg(F.collect_list("branch").alias("branches")))


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text, blocks joined by blank lines) and ``n_chars``
    for every row of ``pages`` (``page_id``, ``url``, ``html``). Character references are
    decoded and white space inside a block is one blank. Null and empty pages have empty
    texts; pages without a readable host form one site; repeated rows give equal rows."""
    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "html"):
            found = [main_text((html or b"").decode(), set(removed or ()))
                     for html, removed in zip(texts, batch.column("branches").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             names=["page_id", "url", "text"])
    removed = small_side(stored(unimportant_branches(pages, min_pages, min_importance), "page-branches"))
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(removed, "host", "left")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (map_texts(rows.select("page_id", "url", "html", "branches"), text,
                      f"page_id {id_type}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint")))
