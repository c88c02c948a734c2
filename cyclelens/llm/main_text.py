"""Main text of web pages, with each site's template removed.

Elements that never belong to an article (menus, forms, adverts, comments and
the like) are recognised by tag or by class and id words. Whatever else a site
repeats around its articles is found from the data: every remaining container's
subtree is hashed together with what else its page says, and a subtree that
stands beside many different contents on a large part of a host is deleted.

Copies of an article say the same around each of its parts, and a container
with most of its page's text speaks for an article, so neither makes a
template. Paragraphs and headings alone never count as template.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.sources.storage import new_run_dir, shared_dir, stored

TEMPLATE_PAGES = 5  # template stands beside so many different contents of a host at least,
TEMPLATE_SHARE = 0.2  # and beside this share of all its different contents
SALTS = 16

# Elements whose whole content is not article text.
NEVER_TEXT = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map "
    "nav header footer aside form button select textarea input dialog menu".split()
)
# Words in class, id or role that mark such content.
NEVER_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc "
    "header masthead footer sidebar aside complementary contentinfo related recommended widget "
    "comment comments reply replies discussion disqus "
    "notice notices alert cookie cookies consent gdpr popup modal overlay newsletter subscribe signup login "
    "share sharing social hidden".split()
)
# Class names that mark an advert even on a heading or inside a line.
ADVERTS = frozenset("ad ads advert adverts advertisement sponsored".split())
# Words in names that tell how a page is laid out, such as "post-with-sidebar", not what an element is.
LAYOUT_WORDS = frozenset("has with without no not".split())
LAYOUT_STARTS = frozenset("page site".split())
# What may stand beside those words in an id that names a role; any other word makes it a heading's anchor.
ID_WORDS = frozenset("main left right top bottom primary secondary global site page box bar area list block wrapper container".split())
# Elements that begin and end a block of text; all others are part of the running line.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption address hr details summary center fieldset legend hgroup search".split()
)
# Containers that a site's template is made of; text elements alone are never deleted.
CONTAINERS = frozenset("section div ul ol dl table details figure fieldset center search".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
HEAD_PARTS = frozenset("head base link meta title style script noscript template".split())
# All elements that the end tag of an inline element does not reach across.
PARTS = BLOCKS | frozenset("head header nav footer aside form menu dialog button object template svg select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset("td th caption".split())
_ROWS = _CELLS | {"tr"}
_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
_TABLE = frozenset(["table", "template"])
_LIST = PARTS - frozenset("li dt dd address div p".split())
# Tags whose start ends open elements of the first kinds, unless one of the second kinds stands between.
ENDS = {
    "li": (frozenset(["li"]), _LIST),
    "dt": (frozenset(["dt", "dd"]), _LIST),
    "dd": (frozenset(["dt", "dd"]), _LIST),
    "td": (_CELLS, _TABLE),
    "th": (_CELLS, _TABLE),
    "tr": (_ROWS, _TABLE),
    "thead": (_GROUPS, _TABLE),
    "tbody": (_GROUPS, _TABLE),
    "tfoot": (_GROUPS, _TABLE),
} | {tag: (HEADINGS, PARTS - HEADINGS) for tag in HEADINGS}
# What any block's start ends: a paragraph, and a drawing that was left open.
_LINES = (frozenset(["p"]), _CELLS | frozenset("table button object template".split()))
_DRAWING = (frozenset(["svg", "math"]), frozenset(["foreignobject", "template"]))

# An attribute with its value in quotes or without; a quote that is never closed is part of a name.
_ATTRIBUTE = r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|((?!["'])[^\s>]++)))?+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:"
    + re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE)
    + r"|[\s/=])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


def _attributes(source: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTES.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _never_text(tag: str, source: str, in_article: bool) -> bool:
    """Whether an element with these attributes is left out with all it holds.

    Names tell what containers and paragraphs are for; on headings and inside
    a line they are anchors and styles, unless they name an advert.
    """
    if tag in NEVER_TEXT:
        return not (in_article and tag == "header")  # an article's own header holds its heading
    if not source.strip() or tag in ("html", "body", "main", "article"):
        return False
    attributes = _attributes(source)
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true":
        return True
    if _UNSEEN.search(attributes.get("style", "")):
        return True
    classes = attributes.get("class", "").lower().split()
    if tag not in BLOCKS or tag in HEADINGS:
        return not ADVERTS.isdisjoint(classes)
    names = [_WORDS.findall(name) for name in [*classes, *attributes.get("role", "").lower().split()]]
    if tag != "section" and "section" not in classes:  # there, an id is the anchor of the section's heading
        words = _WORDS.findall(attributes.get("id", "").lower())
        names += [words] if NEVER_WORDS.union(ID_WORDS).issuperset(words) else []
    for words in names:
        if words and words[0] not in LAYOUT_STARTS and LAYOUT_WORDS.isdisjoint(words) and not NEVER_WORDS.isdisjoint(words):
            if not (in_article and "header" in words):
                return True
    return False


class _Page:
    """The text blocks of one page, each with the hashes of the containers around it."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, bool, list[int]]] = []  # text, inside the article, numbers of its containers
        self.containers: list[list[int]] = []  # first and last block of every container
        self.open: list[tuple[str, int]] = []  # tag, and its container's number or -1
        self.kinds: defaultdict[str, int] = defaultdict(int)  # open elements by tag
        self.left_out = -1  # place of the open element that is left out with all it holds, or -1
        self.line: list[str] = []
        self.articles = 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.line)).split())
        self.line.clear()
        if text:
            self.blocks.append((text, self.articles > 0, [number for _, number in self.open if number >= 0]))

    def enter(self, tag: str, leave_out: bool = False) -> None:
        number = -1
        if leave_out and self.left_out < 0:
            self.left_out = len(self.open)
        if self.left_out < 0:
            if tag in CONTAINERS:
                number = len(self.containers)
                self.containers.append([len(self.blocks), len(self.blocks)])
            self.articles += tag in ("article", "main")
        self.open.append((tag, number))
        self.kinds[tag] += 1

    def leave(self, depth: int) -> None:
        kept = self.open[depth : self.left_out if self.left_out >= 0 else None]
        if any(tag in PARTS for tag, _ in kept):
            self.end_block()
        while len(self.open) > depth:
            tag, number = self.open.pop()
            self.kinds[tag] -= 1
            if 0 <= self.left_out <= len(self.open):
                if self.left_out == len(self.open):
                    self.left_out = -1
                continue
            self.articles -= tag in ("article", "main")
            if number >= 0:
                self.containers[number][1] = len(self.blocks)

    def close(self, tags: frozenset[str], within: frozenset[str] = frozenset(), every: bool = False) -> None:
        """End the innermost open element of these kinds, or ``every`` one, that no element of ``within`` encloses."""
        wanted, found = 0, -1
        for tag in tags:
            wanted += self.kinds[tag]
        if not wanted:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if not wanted:
                break
            tag = self.open[depth][0]
            if tag in tags:
                found, wanted = depth, wanted - 1 if every else 0
            elif tag in within:
                break
        if found >= 0:
            self.leave(found)

    def start(self, tag: str) -> None:
        """End what the start of this element ends without an end tag."""
        if self.kinds["head"] and tag not in HEAD_PARTS:
            self.close(frozenset(["head"]), frozenset(["template"]))
        if tag in PARTS and tag not in HEAD_PARTS and tag not in ("svg", "button", "object", "select"):
            if self.kinds["svg"] or self.kinds["math"]:
                self.close(*_DRAWING)
            if tag in ENDS:
                self.close(*ENDS[tag], every=True)
            if self.kinds["p"]:
                self.close(*_LINES)

    def end(self, tag: str) -> None:
        if not self.kinds[tag] and tag not in HEADINGS:
            return
        if tag in PARTS:
            self.close(HEADINGS if tag in HEADINGS else frozenset([tag]), ENDS[tag][1] if tag in ENDS else frozenset())
            return
        before = len(self.open)
        self.close(frozenset([tag]), PARTS)
        if len(self.open) == before and self.left_out >= 0 and self.open[self.left_out][0] == tag:
            self.leave(self.left_out)  # blocks left open in a left-out inline element end with it


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _signed(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def page_blocks(source: str | None) -> tuple[list[tuple[str, list[int]]], list[tuple[int | None, int]]]:
    """The page's text blocks in order, each with the hashes of its containers, and what may show a template.

    The second list has, for every container with at most half of the text, its
    hash and that of the text outside it; its first entry is (None, hash of the
    whole text). Markup need not be well formed. If a fair part of the page's
    text stands in article or main elements, only that counts; a short teaser
    in one does not outweigh a story beside it.
    """
    source, page, at = source or "", _Page(), 0
    while at < len(source):
        found = _MARKUP.search(source, at)
        if page.left_out < 0:
            page.line.append(source[at : found.start() if found else len(source)])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing, single = bool(found[1]), tag in VOID or found[3].endswith("/")
        block = tag in BLOCKS or tag == "header"
        if closing:
            if block and page.left_out < 0:
                page.end_block()
            page.end(tag)
            continue
        page.start(tag)
        if tag in RAW and not single:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            if end:
                if page.left_out < 0:
                    page.end_block()
                at = end.end()
                continue
        leave_out = page.left_out < 0 and _never_text(tag, found[3], page.articles > 0)
        if page.left_out < 0:
            if block or (leave_out and tag in NEVER_TEXT):
                page.end_block()
            elif tag == "br":
                page.line.append(" ")
        if not single:
            page.enter(tag, leave_out)
    page.end_block()
    page.leave(0)
    inside_size = sum(len(text) for text, inside, _ in page.blocks if inside)
    some = inside_size * 2 >= sum(len(text) for text, inside, _ in page.blocks if not inside) and inside_size > 0
    sizes, sums = [0], [0]  # of the text that counts, up to each block
    for text, inside, _ in page.blocks:
        counts = inside or not some
        sizes.append(sizes[-1] + len(text) * counts)
        sums.append(sums[-1] + (_hash(text) if counts else 0))
    hashes, shown = [], [(None, _signed(sums[-1]))]
    for first, last in page.containers:
        held = sizes[last] - sizes[first]
        # A container with all of the text is the article's own frame, not a part that the site adds.
        hashes.append(_hash("\n".join(text for text, _, _ in page.blocks[first:last])) if held < sizes[-1] else None)
        if 0 < held * 2 <= sizes[-1]:
            shown.append((hashes[-1], _signed(sums[-1] - sums[last] + sums[first])))
    chosen = [(text, numbers) for text, inside, numbers in page.blocks if inside or not some]
    return [(text, [hashes[n] for n in numbers if hashes[n] is not None]) for text, numbers in chosen], shown


PARSED = (
    "page_id long, url string, host string, page long, texts array<string>, inside array<array<long>>, "
    "shown array<struct<subtree: long, rest: long>>"
)
_SHOWN = pa.list_(pa.struct([("subtree", pa.int64()), ("rest", pa.int64())]))


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [page_blocks(source) for source in batch.column("html").to_pylist()]
            blocks = [b for b, _ in read]
            texts = pa.array([[text for text, _ in b] for b in blocks], pa.list_(pa.string()))
            inside = pa.array([[hashes for _, hashes in b] for b in blocks], pa.list_(pa.list_(pa.int64())))
            shown = pa.array([[{"subtree": subtree, "rest": rest} for subtree, rest in s] for _, s in read], _SHOWN)
            names = ["page_id", "url", "host", "page"]
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, texts, inside, shown], [*names, "texts", "inside", "shown"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    named = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        host.alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    return named.mapInArrow(parse, PARSED)


def _template(parsed: DataFrame, template_pages: int) -> DataFrame:
    """(host, subtree) of the containers that stand beside enough different contents of their host."""
    shared_dir(parsed.sparkSession)
    shown = parsed.select("host", F.explode("shown").alias("shown")).select("host", "shown.*").distinct()
    counts = shown.groupBy("host", "subtree").count()
    counts = counts.where(F.col("subtree").isNull() | (F.col("count") >= template_pages)).checkpoint()
    contents = counts.where("subtree IS NULL").select("host", F.col("count").alias("contents"))
    found = counts.where("subtree IS NOT NULL").join(contents, "host")
    return found.where(F.col("count") >= F.col("contents") * TEMPLATE_SHARE).select("host", "subtree")


def main_texts(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order. A page without
    article text, or with null html, has an empty text. Pages whose url has no
    host count as one host. Repeated rows count as one page and stay repeated.
    """
    spark, parsed = pages.sparkSession, _parsed(pages)
    # What may be template is kept without the texts, which are as large as the pages and parsed again below.
    parts = parsed.select("host", "page", "shown", F.array_distinct(F.flatten("inside")).alias("subtrees"))
    parts = stored(spark, f"{new_run_dir(spark, 'pages')}/containers", parts)
    salt = F.pmod(F.col("page"), F.lit(SALTS))
    subtrees = parts.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
    template = _template(parts, template_pages).select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    # A large site's template is on all its pages: the salt spreads those rows over several tasks.
    removed = subtrees.withColumn("salt", salt).join(template.withColumn("salt", F.col("salt").cast("long")), ["host", "subtree", "salt"])
    removed = removed.groupBy("page").agg(F.collect_set("subtree").alias("removed"))
    joined = parsed.join(removed, "page", "left")
    kept = F.filter(
        F.arrays_zip("texts", "inside"),
        lambda block: ~F.coalesce(F.arrays_overlap(block["inside"], F.col("removed")), F.lit(False)),
    )
    text = F.array_join(F.transform(kept, lambda block: block["texts"]), "\n")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
