"""Main text of web pages, told from the fixed text of their site.

A page is read as a stream of text blocks, each named by the tags around it. What many pages of
a host have in common, the same text at the same tag path, is part of the site's template; what
differs is the content. A page's text is the content of its article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import chunks, wider
from tillbook.llm.url_filter import url_host
from tillbook.session import materialize

# Elements inside a line of text; they neither start a block nor name a slot.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video title textarea select".split())
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

FURNITURE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
# Elements that are never furniture, whatever their class says about the page.
FRAMES = frozenset("html body main article".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[-_. ])(?:nav|navigation|navbar|menu|breadcrumbs?|sidebar|header|footer|banner|ads?|advert|advertisement|"
    r"promo|sponsor(?:ed)?|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|"
    r"related|recommended|comments?|replies|reply|discussion|complementary|contentinfo)(?:$|[-_. ])", re.I)
# Words that name an element inside an article together with one of the above, such as share-buttons.
FURNITURE_PARTS = frozenset("area bar block body box button buttons container content count form heading icons inner items links "
                            "list panel posts section signup slot stories text title top bottom unit widget wrapper".split())
ARTICLE = re.compile(r"(?:^|>)(?:article|main)(?:\.[^>]*)?(?=>|$)|\.[^>]*\b(?:articlebody|article-body|post-content|entry-content)\b[^>]*", re.I)

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACES = re.compile(r"\s+")
_DISCUSSION = re.compile(r"(?:^|[-_. ])(?:comments?|replies|reply|discussion)(?:$|[-_. ])", re.I)
_TITLES = frozenset("h1 h2 h3 h4 h5 h6 dt th caption".split())
_LISTS = re.compile(r"(?:>(?:ul|ol|li|dl|dt|dd|table|thead|tbody|tr|td|th|p|h[1-6])(?:\.[^>]*)?)+$")


def text_slots(html: str) -> list[tuple[str, str, int]]:
    """The page's blocks of text in order: tag path, text and how much of it is links."""
    slots: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", unescape("".join(pieces))).strip()
        if text:
            slots.append((">".join(label for _, label in stack), text, linked))
        pieces.clear()
        linked = 0

    at, last_end = 0, html.rfind(">")
    never_closed: set[str] = set()  # hidden elements without an end in the rest of the page
    while at < len(html):
        if at <= last_end:
            tag = _MARKUP.search(html, at)
            text = html[at:tag.start() if tag else len(html)]
        else:  # no tag can follow, only a comment without an end
            tag, text = None, html[at:].partition("<!--")[0]
        pieces.append(text)
        linked += len(text) * (in_link > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = 0 if tag["end"] else 1
            if name == "br":
                pieces.append(" ")
            continue
        close_block()
        if tag["end"]:
            if any(name == open_name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in HIDDEN:
            end = None if name in never_closed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if not end:
                never_closed.add(name)
            at = end.end() if end else (len(html) if name in ("script", "style") else at)
            continue
        while stack and (stack[-1][0] in CLOSES.get(name, ()) or name in ENDS_PARAGRAPH and stack[-1][0] == "p"):
            stack.pop()
        if name not in VOID and not tag["attributes"].endswith("/"):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(tag["attributes"]))
            stack.append((name, f"{name}.{re.sub(r'[>0-9]+', 'N', names)}" if names else name))
    close_block()
    return slots


@lru_cache(maxsize=100_000)
def furniture(path: str) -> tuple[str, ...]:
    """The elements around a block that look like a menu, footer, form, notice or the like.

    A header inside an article belongs to it, since it holds the heading. So do headings, whatever
    they are named, and sections named for what they tell, such as discussion or related-work.
    """
    found, inside, steps = [], False, path.split(">")
    for depth, step in enumerate(steps, 1):
        tag, _, names = step.partition(".")
        if tag in FRAMES:
            inside = inside or tag in ("article", "main")
        elif tag in FURNITURE_TAGS and not (tag == "header" and inside) or names and (
                _names_furniture(tag, names) if inside else FURNITURE_NAMES.search(names)):
            found.append(">".join(steps[:depth]))
    return tuple(found)


def _names_furniture(tag: str, names: str) -> bool:
    """Whether a class or id inside an article says furniture as a whole, not just in part."""
    if tag in _TITLES:
        return False
    for name in names.lower().split():
        rest = [part for part in re.split("[-_.]+", name) if part and part != "n" and part not in FURNITURE_PARTS]
        if rest and rest != ["discussion"] and all(FURNITURE_NAMES.fullmatch(part) for part in rest):
            return True
    return False


def _frames(slots: list[tuple[str, str, int]]) -> set[str]:
    """Elements that look like furniture by name, but hold the article or most of the page's text.

    Text right inside such an element does not count, nor does a discussion beside other text.
    """
    total, clean, clean_article = 0, 0, False
    held: Counter[str] = Counter()
    articles: Counter[str] = Counter()
    for path, text, links in slots:
        own, around = max(len(text) - links, 0), furniture(path)
        total += own
        if not around:
            clean += own
            clean_article = clean_article or bool(ARTICLE.search(path))
        for element in around:
            if path != element:
                held[element] += own
                if ARTICLE.search(path, len(element)):
                    articles[element] += own
    if clean_article:
        return set()
    return {element for element, chars in held.items()
            if (2 * chars > total or articles[element]) and not (clean and _DISCUSSION.search(element.rpartition(">")[2]))}


def article_slots(slots: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """The blocks of the page's article.

    Navigation, notices, comments and the like are told by tag or class. Of the rest, all that is
    marked as article or main counts. Where nothing is marked, every block counts that is not
    mostly links, and so do lists of links that stand among such blocks.
    """
    frames = _frames(slots)
    rest = [s for s in slots if all(element in frames for element in furniture(s[0]))]
    if marked := [s for s in rest if ARTICLE.search(s[0])]:
        return marked
    places = {_LISTS.sub("", path) for path, text, links in rest if 2 * links <= len(text)}
    return [s for s in rest if 2 * s[2] <= len(s[1]) or _LISTS.sub("", s[0]) in places]


def block_key(path: str, text: str) -> int:
    """A 64-bit hash of a text and its place."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(slots: list[tuple[str, str, int]], fixed: Collection[int] = ()) -> str:
    """The article's blocks without the site's fixed text, joined by line ends.

    A fixed title stays if content follows it. Where fixed text is over half of the article, the
    site's pages are copies of each other, and all of it stays.
    """
    article = article_slots(slots)
    if fixed:
        content: list[tuple[str, str, int]] = []
        follows = False
        for slot in reversed(article):
            is_fixed = block_key(*slot[:2]) in fixed
            if not is_fixed or follows and slot[0].rpartition(">")[2].partition(".")[0] in _TITLES:
                content.append(slot)
            follows = not is_fixed
        if 2 * sum(len(text) for _, text, _ in content) >= sum(len(text) for _, text, _ in article):
            article = content[::-1]
    return "\n".join(text for _, text, _ in article)


def fixed_texts(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """One row (host_key, fixed) per host with fixed text: the keys of its blocks.

    Fixed is what at least three pages of the host, and half of them, have at the same tag path.
    Pages with the same longest block are copies and count as one.
    """
    chosen = pages.select(F.xxhash64(host_col).alias("host_key"), F.col(html_col).alias("html"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            hosts, keys, copies = [], [], []
            for host, html in zip(batch.column("host_key").to_pylist(), batch.column("html").to_pylist()):
                if article := article_slots(text_slots(html or "")):
                    own = {block_key(path, text) for path, text, _ in article}
                    longest = max(article, key=lambda s: (len(s[1]), s[1]))
                    hosts += [host] * len(own)
                    keys += own
                    copies += [block_key("", longest[1])] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (hosts, keys, copies)], ["host_key", "block", "copy"])

    seen = materialize(chosen.mapInArrow(blocks, "host_key long, block long, copy long").distinct())
    sizes = seen.select("host_key", "copy").distinct().groupBy("host_key").agg(F.count("*").alias("pages"))
    shared = seen.groupBy("host_key", "block").agg(F.count("*").alias("having")).where("having >= 3")
    return (shared.join(sizes, "host_key").where("having >= pages / 2")
            .groupBy("host_key").agg(F.collect_list("block").alias("fixed")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, url, text, n_chars) per page: the article without the site's furniture.

    Character references are decoded, white space within a block becomes one space, blocks are
    joined by one line end. Null and empty pages, and pages of furniture alone, have an empty
    text. Pages without a host (null or relative url) count as one site.
    """
    hosted = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"),
                          F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host"))
    fixed = materialize(fixed_texts(hosted))
    joined = hosted.withColumn("host_key", F.xxhash64("host")).join(fixed, "host_key", "left").select(
        id_col, "url", "html", "host_key", "fixed")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, frozenset[int]] = {}
        for batch in chunks(batches, "html"):
            texts = []
            for row, host in enumerate(batch.column("host_key").to_pylist()):
                if host not in known:
                    if len(known) > 10_000:
                        known.clear()
                    known[host] = frozenset(batch.column("fixed")[row].as_py() or ())
                texts.append(main_text(text_slots(batch.column("html")[row].as_py() or ""), known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, "url", "text", "n_chars"])

    schema = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url")).schema
    return joined.mapInArrow(read, wider(schema, "text string, n_chars long"))
