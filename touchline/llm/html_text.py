"""Main text of web pages, found through the template that the pages of a host share.

The tokens of a page are its containers and its blocks of text, each known by its place.  Tokens that occur
equally often on every page of a host have the same occurrence vector and form an equivalence class.  A class
that holds containers and frames different articles is part of the host's template, and so are its texts.  All
other text that is not set aside belongs to the page itself, and the innermost container that holds all of it
is the slot of the article.  Classes nested in that slot are content, however they are spread over the host's
pages.  Vectors are compared by sums of hashes, so no host's pages are ever gathered, however many it has."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import load, stored

#: A comment, an element whose content is not text, or a declaration.
UNSEEN = (
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*+"
    r"(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)|<[!?][^>]*+>?"
)
TAG = r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9]*+)(?P<attributes>%s)(?P<end>>?)"
#: Markup whose attributes may hold ">" in quotes, and markup in which any ">" ends a tag.
QUOTED = re.compile(UNSEEN + TAG % r"""(?:"[^"]*+"|'[^']*+'|[^>"'])*+""", re.S | re.I)
UNQUOTED = re.compile(UNSEEN + TAG % "[^>]*+", re.S | re.I)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that hold other blocks; they make up templates.
CONTAINERS = frozenset(
    "html body main article section div nav aside header footer form table td ul ol li dialog blockquote figure details".split()
)
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 dl dt dd tr th thead tbody tfoot caption pre figcaption hr address fieldset summary head".split()
)
#: Elements that never hold the article.
ASIDE = frozenset("head nav aside footer dialog button menu".split())
#: Elements around the whole page.
OUTERMOST = frozenset(["", "html", "body"])
#: Words that mark an element as no part of the article, by class, id or role: anywhere, and by id outside it only.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent popup modal "
    "newsletter comment comments replies disqus".split()
)
OUTER_WORDS = frozenset(
    "banner notice notices nav navbar navigation menu menus breadcrumb breadcrumbs sidebar footer masthead share sharing "
    "social related search login signup subscribe widget widgets contentinfo complementary".split()
)
#: Words that may stand beside them in one name; any other word, as in "share-prices", names a subject.
BESIDE_WORDS = frozenset(
    "site page main top bottom left right inner outer wrapper wrap container box bar area section block slot list links "
    "link buttons button icons items item posts stories articles form message text global primary secondary sticky".split()
)
#: Share of a page's running text by which the body of its article is located.
MOST = 0.8


class Block(NamedTuple):
    """A block of text: its container, whether most of it is link text other than a headline, and the text."""

    container: int
    linked: bool
    text: str


def _markup(page: str) -> Iterator[re.Match[str]]:
    """Markup in page order.  From a tag with an open quote on, quotes have no meaning, so that no part of
    a page is searched again and again."""
    pattern, at = QUOTED, 0
    while m := pattern.search(page, at):
        if pattern is QUOTED and m["name"] and not m["end"]:
            pattern = UNQUOTED
            continue
        yield m
        at = m.end()


def set_aside(element: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, advert or the like, by its kind or its names."""
    if element in ASIDE or (element == "header" and not in_article):
        return True
    if element in ("html", "body", "main", "article") and not in_article:
        return False
    for kind, value in NAMED.findall(attributes):
        words = ASIDE_WORDS
        if not in_article:
            words = words | OUTER_WORDS | {"header"}
        elif kind.lower() != "id":  # ids in an article are marks to link to
            words = words | OUTER_WORDS
        for name in value.strip("\"'").split():
            parts = {w.lower() for w in WORD.findall(name)}
            if parts & words and parts <= words | BESIDE_WORDS:
                return True
    return False


class Page:
    """The containers of a page as a tree, and its blocks of text in page order, without those set aside.

    Container 0 is the page itself.  Every other one has a greater number than the one around it."""

    def __init__(self, content: str) -> None:
        self.around, self.element, self.key = [0], [""], [0]
        self.blocks: list[Block] = []
        self._forms, self._wrappers = [0], {0}
        self._read(content)
        # A form around an article is a wrapper of the page; others are no text.
        self.blocks = [b for b in self.blocks if self._forms[b.container] in self._wrappers]

    def _open(self, element: str, attributes: str, around: int) -> int:
        labels = " ".join(value.strip("\"'") for _, value in NAMED.findall(attributes))
        self.around.append(around)
        self.element.append(element)
        self.key.append(_hash(f"{self.key[around]}/{element}.{re.sub('[0-9]+', 'N', labels)}"))
        number = len(self.around) - 1
        self._forms.append(self._forms[around] or (number if element == "form" else 0))
        return number

    def _read(self, content: str) -> None:
        stack = [("", 0, False, False)]  # element, container, set aside, in an article
        opened: Counter[str] = Counter()
        text: list[str] = []
        linked = plain = at = 0
        in_link = aside = False
        for m in [*_markup(content), None]:
            if piece := content[at : m.start() if m else None]:
                text.append(piece)
                size = len(piece) - piece.count(" ")
                linked, plain = (linked + size, plain) if in_link else (linked, plain + size)
            name = (m["name"] or "").lower() if m else "body"
            at = m.end() if m else at
            if name == "a":
                in_link = not m["close"] and "href" in m["attributes"].lower()
            elif name == "br":
                text.append(" ")
            if name not in BLOCKS and name not in ASIDE:
                continue
            _, container, outer, in_article = stack[-1]
            if text and not (aside or outer) and (block := " ".join(html.unescape("".join(text)).split())):
                self.blocks.append(Block(container, linked > plain and name != "h1", block))
            text.clear()
            linked = plain = 0
            aside = False
            if not m:
                break
            if m["close"]:
                while opened[name]:
                    opened[stack[-1][0]] -= 1
                    if stack.pop()[0] == name:
                        break
                continue
            if name == "li" and stack[-1][0] == "li":
                opened["li"] -= 1
                stack.pop()
                _, container, outer, in_article = stack[-1]
            aside = outer or set_aside(name, m["attributes"], in_article)
            if name in ("article", "main", "h1") and not aside:
                self._wrappers.add(self._forms[container])
            if name in CONTAINERS or name in ASIDE:
                number = container if aside else self._open(name, m["attributes"], container)
                stack.append((name, number, aside, in_article or name in ("article", "main")))
                opened[name] += 1
                aside = False

    def token(self, block: Block) -> int:
        """A block of text at its place, as a number."""
        return _hash(f"{self.key[block.container]}:{block.text}")

    def innermost(self, blocks: list[Block], share: float = 1) -> int:
        """The innermost container with at least this share of the text of ``blocks``."""
        held = [0] * len(self.around)
        for block in blocks:
            held[block.container] += len(block.text)
        for number in range(len(held) - 1, 0, -1):
            held[self.around[number]] += held[number]
        return max(n for n, size in enumerate(held) if size >= share * held[0]) if blocks else 0

    def within(self, container: int, blocks: list[Block]) -> list[Block]:
        """Those of ``blocks`` that stand in a container."""
        inside = [n == container for n in range(len(self.around))]
        for number in range(container + 1, len(inside)):
            inside[number] = inside[self.around[number]]
        return [b for b in blocks if inside[b.container]]

    def article(self, container: int) -> int:
        """The outermost article element around a container, or the container itself."""
        found = at = container
        while at:
            found = at if self.element[at] == "article" else found
            at = self.around[at]
        return found


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def _running(blocks: list[Block]) -> list[Block]:
    return [b for b in blocks if not b.linked]


TOKENS = "host string, token long, container boolean, part long, body long"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each page, with a hash of the page and the token's count, and one of the article's body."""
    for batch in batches:
        rows: list[tuple[str, int, bool, int, int]] = []
        for host, content in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            page, name = Page(content), _hash(content)
            body = page.within(page.innermost(_running(page.blocks), MOST), page.blocks)
            article = _hash("\n".join(b.text for b in body))
            for container, tokens in ((True, page.key), (False, map(page.token, page.blocks))):
                rows += [(host, t, container, _hash(f"{name}:{n}"), article) for t, n in Counter(tokens).items()]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "token", "container", "part", "body"]
        )


def templates(pages: DataFrame) -> DataFrame:
    """The texts of each ``host`` of ``pages`` (``host``, ``html``) that belong to its template: an array of
    tokens, ``fixed``.

    They stand on more than half of the host's pages, around at least two different articles, and have the
    occurrence vector of a container."""
    low = F.col("part").bitwiseAND(F.lit(2**32 - 1))
    tokens = (
        pages.select("host", "html")
        .mapInArrow(_tokens, TOKENS)
        .groupBy("host", "token", "container")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.struct(F.sum(low), F.sum(F.shiftright("part", 32))).alias("vector"),
            (F.min("body") < F.max("body")).alias("frames"),
        )
        .filter("frames")
    )
    every = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    classes = (
        tokens.join(every, "host")
        .filter("2 * pages > all_pages")
        .groupBy("host", "vector")
        .agg(F.max("container").alias("valid"), F.collect_list(F.when(~F.col("container"), F.col("token"))).alias("texts"))
    )
    return classes.filter("valid and size(texts) > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def main_text(content: str, fixed: Collection[int] = ()) -> str:
    """Text of the article's slot: all that is neither set aside nor, outside the article's body, one of the
    ``fixed`` texts of the host's template.  Links before and after an article that stands directly in the
    page's body are menus."""
    page = Page(content)
    found = page.blocks
    if fixed:
        own = [b for b in found if page.token(b) not in fixed]
        body = page.innermost(_running(own), MOST)
        inner = set() if page.element[body] in OUTERMOST else set(page.within(body, found))
        found = [b for b in found if b in inner or page.token(b) not in fixed] or found
    running = _running(found) or [b for b in found if page.element[page.article(b.container)] == "article"]
    slot = page.article(page.innermost(running))
    found = page.within(slot, found)
    if running and page.element[slot] in OUTERMOST:
        places = [n for n, b in enumerate(found) if not b.linked]
        found = found[places[0] : places[-1] + 1] if places else found
    return "\n\n".join(b.text for b in found)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, fixed = batch.column("html").to_pylist(), batch.column("fixed").to_pylist()
        texts = [main_text(page or "", frozenset(own or ())) for page, own in zip(pages, fixed, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"])


def extract_text(pages: DataFrame, carry: list[str]) -> DataFrame:
    """Main text of every page (``url``, ``html``), without menus, headers, footers, sidebars, notices,
    adverts, forms, comments, scripts or markup.

    Returns a row for every row of ``pages``, repeated ones included: ``doc`` (struct of the ``carry``
    columns) and ``text``, its blocks joined by an empty line.  A null page gives an empty text; pages
    without an address form a host of their own.  The time for a page grows with its length, also where its
    tags or quotes are never closed.  A host with one page shows no template, so only the names and kinds of
    its elements tell what to leave out."""
    rows = pages.select(
        F.struct(*[F.col(c) for c in carry]).alias("doc"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]*:?//([^/?#]*)", 1)), F.lit("")).alias("host"),
        "url",
        "html",
    )
    fixed = stored(templates(rows.filter("html is not null")))
    joined = rows.join(fixed, "host", "left").select("doc", "html", "fixed")
    return joined.mapInArrow(_extract, rows.select("doc").schema.add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    found = extract_text(load(spark, folder, "pages"), ["page_id", "url"])
    return found.select("doc.page_id", "doc.url", "text", F.char_length("text").cast("long").alias("n_chars"))
