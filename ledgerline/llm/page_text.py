"""Main text of web pages: passages that a host repeats from page to page are found and left out.

A page is a stream of tokens, a mark for each container before its words. A run of PASSAGE_TOKENS
tokens that two pages of a host have is repeated, and so are its tokens. They are taken out of each
page's text, and what only that page says stays, whatever container it is in. What the markup states
outright is taken at its word: an article is never boilerplate, even if another page repeats it, and
scripts, menus, forms and the like are never text, even on a host with a single page. So repeats are
searched among all pages of a host, but only for blocks on which the markup is silent.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import split_by_keys
from ledgerline.llm.scratch import saved
from ledgerline.llm.words import _BASE, WHITE_SPACE, mix, separator_table, word_hashes

PASSAGE_TOKENS = 8
_IN_WORD = separator_table(WHITE_SPACE)

#: Elements whose content is never text.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select"
#: Elements that are no part of an article, wherever they stand.
ASIDES = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
#: Elements that hold a page; their names tell what else is on it.
PAGE = {"html", "body"}
#: Words in the class, id or role of an element that say the same, unless they say what it has or belongs to.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?!(?:no|has|with|without|category|tag|type)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|comments?|respond|sidebar|"
    r"menu|nav\w*|breadcrumbs?|footer|share|sharing|social|related|newsletter|subscribe|popup|modal)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of an article that is a reader's comment.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comments?|reply)(?:[_-](?:body|content|item|text))?(?:$|\s)", re.IGNORECASE)
#: Elements whose end tag may be missing: the tags that end them, and the lists or tables that may stand inside.
OPEN_ENDED = {
    "p": (None, ()),
    "li": ({"li"}, ("ul", "ol", "menu")),
    "dt": ({"dt", "dd"}, ("dl",)),
    "dd": ({"dt", "dd"}, ("dl",)),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)),
    "th": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)),
    "tr": ({"tr", "tbody", "tfoot"}, ("table",)),
}
#: Elements that run on within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """A run of text between block elements; ``main``: inside an article; ``aside``: the markup says it is no text."""

    container: str
    main: bool
    aside: bool
    text: str

    @property
    def undecided(self) -> bool:
        """Whether the markup leaves open if this is text."""
        return not self.main and not self.aside


class Aside:
    """An element that is no text, from its begin tag on."""

    def __init__(self, name: str, by_name: bool):
        self.name, self.by_name, self.nested, self.inside = name, by_name, 1, 0

    def ends_before(self, name: str, opens: bool) -> bool:
        """Whether a tag of a block element ends this element, whose own end tag is missing, and stands after it."""
        if self.name not in OPEN_ENDED:
            return False
        enders, holders = OPEN_ENDED[self.name]
        if enders is None:
            return opens or name != self.name
        if name in holders:
            self.inside += 1 if opens else -1
        return self.inside < 0 or opens and not self.inside and name in enders

    def ends_with(self, name: str, opens: bool) -> bool:
        """Count elements of the same name; whether a tag is this element's end tag."""
        if name == self.name and not self.inside:
            self.nested += 1 if opens else -1
        return self.nested == 0


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space made single.

    Where class names would leave a page without any text, an article inside such an element is text after all.
    """
    blocks = list(_blocks(page, False))
    return blocks if any(not b.aside for b in blocks) else list(_blocks(page, True))


def _blocks(page: str, articles_count: bool) -> Iterator[Block]:
    container, article, at = "body", 0, 0
    aside: Aside | None = None
    parts: list[str] = []

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield Block(container, article > 0, aside is not None, text)

    for tag in TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        opens = not tag["end"]
        if name in VOID or tag["rest"].endswith("/"):
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(tag["rest"])) if opens and tag["rest"] else ""
        is_article = name in ("article", "main")
        comment = name == "article" and COMMENT_NAMES.search(names) is not None
        if aside and (aside.ends_before(name, opens) or is_article and opens and not comment and (name == "main" or articles_count and aside.by_name)):
            aside, container = None, "article" if article else "body"
        if aside:
            if aside.ends_with(name, opens):
                aside, container = None, "article" if article else "body"
        elif is_article and not comment:
            article = article + 1 if opens else max(article - 1, 0)
            container = name if opens else "body"
        elif opens and name not in PAGE:
            if names or name in ASIDES or name in ("header", "section", "div", "table", "ul", "ol"):
                container = f"{name}.{names}" if names else name
            by_name = comment or ASIDE_NAMES.search(names) is not None
            if by_name or name in ASIDES or name == "header" and not article:
                aside = Aside(name, by_name and not comment)
    parts.append(page[at:])
    yield from block()


def page_passages(pages: list[list[Block]], undecided: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of PASSAGE_TOKENS tokens of each page: page index, place of the first token, and hash.

    With ``undecided``, only runs that reach into an undecided block.
    """
    blocks = [(n, b) for n, page in enumerate(pages) for b in page]
    none = np.empty(0, np.int64)
    if not blocks:
        return none, none, none.view(np.uint64)
    texts = [f"<{'.'.join(b.container.split())}> {b.text}" for _, b in blocks]
    rows, words = word_hashes(pa.array(texts, pa.string()), _IN_WORD)
    page = np.array([n for n, _ in blocks])[rows]
    count = max(len(words) - PASSAGE_TOKENS + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(PASSAGE_TOKENS):
        hashes = mix(hashes * _BASE + words[k : k + count])
    wanted = page[:count] == page[len(page) - count :]
    if undecided:
        before = np.append(0, np.cumsum(np.array([b.undecided for _, b in blocks])[rows]))
        wanted &= before[len(before) - count :] > before[:count]
    at = np.flatnonzero(wanted)
    return page[at], at - np.searchsorted(page, page[at]), hashes[at]


def _listed(page: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(page, np.arange(count + 1)), pa.int32()), values)


def _undecided_passages(page: Column, host_id: Column) -> Column:
    """Where each page has passages that are left out if its host repeats them."""

    @F.arrow_udf("array<struct<place: int, passage: bigint>>")
    def undecided(bodies: pa.Array, hosts: pa.Array) -> pa.Array:
        pages = [page_blocks(b.as_py() or "") for b in bodies]
        page, place, hashes = page_passages([p if any(b.undecided for b in p) else [] for p in pages], True)
        passage = mix(hashes ^ hosts.to_numpy(zero_copy_only=False).view(np.uint64)[page]).view(np.int64)
        both = pa.StructArray.from_arrays([pa.array(place, pa.int32()), pa.array(passage)], ["place", "passage"])
        return _listed(page, len(bodies), both)

    return undecided(page, host_id)


def _distinct_passages(page: Column, host_id: Column) -> Column:
    """All passages of each page, each once."""

    @F.arrow_udf("array<bigint>")
    def distinct(bodies: pa.Array, hosts: pa.Array) -> pa.Array:
        page, _, hashes = page_passages([page_blocks(b.as_py() or "") for b in bodies], False)
        passage = mix(hashes ^ hosts.to_numpy(zero_copy_only=False).view(np.uint64)[page])
        order = np.lexsort((passage, page))
        page, passage = page[order], passage[order]
        new = np.ones(len(page), bool)
        new[1:] = (page[1:] != page[:-1]) | (passage[1:] != passage[:-1])
        return _listed(page[new], len(bodies), pa.array(passage[new].view(np.int64)))

    return distinct(page, host_id)


def host_of(url: Column) -> Column:
    """The host in a URL in lower case; empty for a null or malformed one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def repeated_places(pages: DataFrame) -> DataFrame:
    """Where pages have passages that another page of their host has too, in undecided blocks.

    Takes the columns host_id, body_id (hashes of the host and of the page) and html. Returns host_id,
    body_id and places, the first tokens of the passages. Equal pages share a row and count as one page.
    """
    asked = saved(
        pages.select("host_id", "body_id", _undecided_passages(F.col("html"), F.col("host_id")).alias("found")).where(F.size("found") > 0),
        "undecided_passages",
    )
    places = asked.dropDuplicates(["host_id", "body_id"]).select("host_id", "body_id", F.inline("found"))
    near, _ = split_by_keys(pages, "host_id", asked.select("host_id"))
    had = near.select("body_id", F.explode(_distinct_passages(F.col("html"), F.col("host_id"))).alias("passage"))
    had, _ = split_by_keys(had, "passage", asked.select(F.explode("found.passage").alias("passage")))
    shared = saved(had.groupBy("passage").agg(F.min("body_id").alias("one"), F.max("body_id").alias("other")).where("one <> other").select("passage"), "repeated_passages")
    return places.join(shared, "passage").groupBy("host_id", "body_id").agg(F.collect_set("place").alias("places"))


def own_words(words: list[str], repeated: np.ndarray) -> str:
    """The words of a block without repeated runs.

    A shorter run than PASSAGE_TOKENS stays unless it is the whole block: it only happens to border on a passage.
    """
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    keep = np.ones(len(words), bool)
    for begin, end in edges.reshape(-1, 2):
        if end - begin >= min(PASSAGE_TOKENS, len(words)):
            keep[begin:end] = False
    return " ".join(word for word, own in zip(words, keep, strict=True) if own)


def main_text(page: str, places: list[int]) -> str:
    """The blocks of a page without what its host repeats at ``places``, joined by empty lines."""
    blocks = page_blocks(page)
    if not places:
        return "\n\n".join(b.text for b in blocks if not b.aside)
    split = [b.text.split(" ") for b in blocks]
    repeated = np.zeros(sum(len(words) + 1 for words in split), bool)
    for place in places:
        repeated[place : place + PASSAGE_TOKENS] = True
    kept, at = [], 0
    for block, words in zip(blocks, split, strict=True):
        if not block.aside:
            kept.append(own_words(words, repeated[at + 1 : at + 1 + len(words)]) if block.undecided else block.text)
        at += len(words) + 1
    return "\n\n".join(text for text in kept if text)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "main_text") -> DataFrame:
    """Add the main text of every page as column ``out``; empty if there is none or the page is null.

    Other columns stay as they are, and one of the name ``out`` is replaced.
    """
    columns, row = pages.columns, F.col("row")
    held = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.xxhash64(host_of(F.col(url))).alias("host_id"),
        F.xxhash64(page).alias("body_id"),
    )
    found = saved(repeated_places(held.select("host_id", "body_id", row.getField(page).alias("html"))), "repeated_places")

    @F.arrow_udf("string")
    def text(bodies: pa.Array, places: pa.Array) -> pa.Array:
        rows = zip(bodies, places, strict=True)
        return pa.array([main_text(b.as_py() or "", at.as_py() or []) for b, at in rows], pa.string())

    some, others = split_by_keys(held, "body_id", found)
    joined = some.join(found, ["host_id", "body_id"], "left")
    rows = joined.unionByName(others.withColumn("places", F.lit(None).cast("array<int>")))
    kept = [row.getField(c).alias(c) for c in columns if c != out]
    return rows.select(*kept, text(row.getField(page), F.col("places")).alias(out))
