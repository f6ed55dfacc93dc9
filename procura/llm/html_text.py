"""The main text of web pages, without what belongs to the site.

A page's elements are read in one pass. Its main element is the longest
article, else the main part or the body. Within it, boilerplate is dropped by
its tag, role, class or id, and site templates by counting: the text of every
element is hashed, Spark counts on how many different pages of a host each hash
stands, and those on many are deleted. A text counts once for all pages whose
main text is equal, so copies of one article don't make its parts a template.
Headings, list items and table rows recur as labels of what differs, so they are
only deleted with the container around them, and words within a paragraph only
with the paragraph. A page of which templates would take more than half keeps
them: it is a near copy of others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import scratch_path
from . import spans

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template iframe svg math object textarea title select".split())
BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
            "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = set("aside details div dl figure ol section table ul".split())
#: Not taken for templates by themselves, nor is what they hold outside a container.
LABELS = HEADINGS | set("caption dd dt figcaption legend li summary tbody td tfoot th thead tr".split())
#: An opening tag ends an open element of these, up to the nearest of the others.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
IN_HEAD = set("base link meta noscript script style template title".split())

DROPPED_TAGS = RAW | set("nav footer aside form button dialog menu head".split())
DROPPED_ROLES = set("navigation contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words of a class or id that name boilerplate.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup paywall share sharing social related "
    "recommended recommendations sidebar comment comments disqus respond replies menu nav navbar navigation breadcrumb "
    "breadcrumbs footer copyright pagination pager toolbar login widget".split())
READER_NAMES = {"comment", "comments", "disqus", "respond", "replies"}
HEADER_NAMES = {"header", "masthead"}
KEPT, HEADER, DROPPED = range(3)


def _named(attributes: str) -> tuple[set[str], str]:
    """The words of an element's class and id, and its role."""
    words, role = set(), ""
    for name, *values in NAMED.findall(attributes):
        if name.lower() == "role":
            role = "".join(values).strip().lower()
        else:
            words |= {w.lower() for w in WORDS.findall("".join(values))}
    return words, role


class Page:
    """Elements in page order (a parent comes before its children), and pieces of text with their element and block."""

    def __init__(self, source: str):
        self.tags, self.parents, self.names = ["html"], [0], [(set(), "")]
        self.pieces: list[tuple[int, int, str]] = []
        self.block, self.open, self.opened = 0, [0], Counter(["html"])
        at = 0
        while found := MARKUP.search(source, at):
            self._text(source[at:found.start()])
            at = found.end()
            if tag := (found[2] or "").lower():
                if found[1]:
                    self._end(tag)
                elif self._start(tag, found[3]) and tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(source, at)
                    at = end.start() if end else len(source)
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], self.block, html.unescape(text)))

    def _pop(self, ends: set[str], stops: set[str]) -> None:
        """Close the innermost open element of ``ends``, unless one of ``stops`` is inside it."""
        if not any(self.opened[tag] for tag in ends):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in ends:
                self.opened.subtract(self.tags[e] for e in self.open[depth:])
                del self.open[depth:]
                return
            if tag in stops:
                return

    def _start(self, tag: str, attributes: str) -> bool:
        """Whether the element stays open."""
        if tag in BLOCK:
            self.block += 1
            self._pop({"p"}, BLOCK - {"p"})
        elif tag in ("br", "td", "th"):
            self._text(" ")
        if tag in ENDS:
            self._pop(*ENDS[tag])
        if tag not in IN_HEAD:
            self._pop({"head"}, set())
        if tag in VOID:
            return False
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(_named(attributes) if attributes else (set(), ""))
        self.open.append(len(self.tags) - 1)
        self.opened[tag] += 1
        return True

    def _end(self, tag: str) -> None:
        if tag in BLOCK:
            self.block += 1
        self._pop({tag}, set() if tag in BLOCK else BLOCK)

    def _sums(self, own: list[int]) -> list[int]:
        """Each element's own value and those of all elements inside."""
        out = own[:]
        for e in range(len(out) - 1, 0, -1):
            out[self.parents[e]] += out[e]
        return out

    def _states(self) -> list[int]:
        sizes = [0] * len(self.tags)
        for e, _, text in self.pieces:
            if self.tags[e] not in RAW:
                sizes[e] += len(text)
        sizes = self._sums(sizes)
        # a wrapper of the main part may be named after a part that it also has
        holds = self._sums([int(tag in ("main", "article", "h1") and not words & DROPPED_NAMES) for tag, (words, _) in zip(self.tags, self.names)])
        states, inside = [KEPT] * len(self.tags), [False] * len(self.tags)
        for e in range(1, len(self.tags)):
            tag, parent, (words, role) = self.tags[e], self.parents[e], self.names[e]
            inside[e] = inside[parent] or tag in ("article", "main") or role == "main"
            state = states[parent]
            if state == HEADER and tag in HEADINGS:
                state = KEPT
            part = sizes[e] * 2 <= sizes[0]
            named = words & READER_NAMES and not holds[e] or words & DROPPED_NAMES and part
            if tag in DROPPED_TAGS or role in DROPPED_ROLES or named:
                state = DROPPED
            elif tag == "header" or role == "banner" or part and words & HEADER_NAMES and tag not in HEADINGS:
                state = max(state, HEADER if inside[e] else DROPPED)
            states[e] = state
        return states

    def main_text(self) -> tuple[list[str], list[tuple[int, int, int]], int]:
        """Blocks of the main element, its parts as (hash, first block, last block), and a hash of all blocks.

        A part is what an element holds, or a block; elements that hold the same blocks are one part.
        """
        states = self._states()
        sizes = [0] * len(self.tags)
        for e, _, text in self.pieces:
            if states[e] == KEPT:
                sizes[e] += len(text.strip())
        sizes = self._sums(sizes)
        root = 0
        for wanted in (lambda e: self.tags[e] == "article", lambda e: self.tags[e] == "main" or self.names[e][1] == "main"):
            if found := [e for e in range(len(self.tags)) if wanted(e) and states[e] != DROPPED and sizes[e]]:
                root = max(found, key=lambda e: (sizes[e], -e))
                break
        within = [e == root for e in range(len(self.tags))]
        for e in range(root + 1, len(self.tags)):
            within[e] = within[self.parents[e]]
        blocks: dict[int, list] = {}
        for e, block, text in self.pieces:
            if within[e] and states[e] == KEPT:
                blocks.setdefault(block, [e, []])[1].append(text)
        texts = [(e, t) for e, parts in blocks.values() if (t := " ".join("".join(parts).split()))]
        first, last = [len(texts)] * len(self.tags), [-1] * len(self.tags)
        for i, (e, _) in enumerate(texts):
            first[e], last[e] = min(first[e], i), i
        label = [False] * len(self.tags)
        for e in range(root + 1, len(self.tags)):
            label[e] = self.tags[e] in LABELS or label[self.parents[e]] and self.tags[e] not in CONTAINERS
        parts = {(i, i) for i, (e, _) in enumerate(texts) if not label[e]}
        for e in range(len(self.tags) - 1, root, -1):
            if last[e] >= 0:
                outer = self.parents[e]
                first[outer], last[outer] = min(first[outer], first[e]), max(last[outer], last[e])
                if not label[e]:
                    parts.add((first[e], last[e]))
        sums = [0, *accumulate(xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) for _, t in texts)]
        return [t for _, t in texts], [((sums[b + 1] - sums[a]) % 2**64 - 2**63, a, b) for a, b in sorted(parts)], sums[-1] % 2**64 - 2**63


PARSED = pa.schema([("blocks", pa.list_(pa.string())),
                    ("parts", pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))),
                    ("whole", pa.int64())])


def _length(texts: Column) -> Column:
    return F.aggregate(texts, F.lit(0).cast("long"), lambda total, text: total + F.length(text))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", many: int = 10,
            share: float = 0.5) -> DataFrame:
    """(id, url, text) of every row: the main element's blocks in page order, joined by two newlines.

    White space within a block is one space, character references are decoded,
    and a page without main text (a NULL one, too) has an empty text. Elements
    that stand on at least ``many`` pages of a host and on this ``share`` of them,
    with different main text around them, are deleted, unless they hold more than
    half of the page's main text. Pages without a host in their URL count as one host.
    Parsed pages are stored in the session's checkpoint folder.
    """
    @spans.releasing
    def parse(batches):
        for batch in spans.slices(batches, "html"):
            blocks, parts, whole = zip(*(Page(x or "").main_text() for x in batch["html"].to_pylist()))
            parts = [[{"hash": h, "first": a, "last": b} for h, a, b in found] for found in parts]
            columns = [pa.array(x, field.type) for x, field in zip((blocks, parts, whole), PARSED)]
            yield pa.record_batch([batch["id"], batch["url"], *columns], names=["id", "url", *PARSED.names])

    # stored, since pages are read again to count and to delete templates
    path = scratch_path(pages.sparkSession, "pages")
    pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")) \
        .mapInArrow(parse, "id long, url string, blocks array<string>, parts array<struct<hash:long,first:int,last:int>>, whole long") \
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))) \
        .write.parquet(path)
    parsed = pages.sparkSession.read.parquet(path)
    pages_of = parsed.select("host", "whole").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counted = parsed.select("host", "whole", F.explode("parts.hash").alias("hash")).distinct().groupBy("host", "hash").count()
    # a host has few templates, since each takes its share of the pages; stored, their size tells how to join them
    path = scratch_path(pages.sparkSession, "templates")
    counted.where(F.col("count") >= many).join(pages_of, "host").where(F.col("count") >= share * F.col("pages")) \
        .groupBy("host").agg(F.collect_set("hash").alias("templates")).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)
    deleted = F.filter("parts", lambda part: F.array_contains("templates", part["hash"]))
    own = F.filter("blocks", lambda _, i: ~F.exists("deleted", lambda part: (part["first"] <= i) & (i <= part["last"])))
    left = F.when(_length(F.col("own")) * 2 >= _length(F.col("blocks")), F.col("own")).otherwise(F.col("blocks"))
    return parsed.join(templates, "host", "left").withColumn("deleted", deleted) \
        .withColumn("own", F.when(F.size("deleted") > 0, own).otherwise(F.col("blocks"))) \
        .select("id", "url", F.array_join(left, "\n\n").alias("text"))
