"""Main text of web pages, by deducing the template of each host.

The pages of a host are filled from a template. Its parts are told by their
occurrence vectors: how often a part, named by the containers it lies in,
occurs on each page of the host. Parts with the same vector form an equivalence
class. The class that occurs once on every page is the frame of the template;
its nested parts are slots. Menus, notices and the like are named as such by
their tag or class. The article is what remains around the slot with the most
text over all pages of the host: its article element, or else the lowest
container that also has the heading.

Vectors are summed as hashes, so a host of any size is one small row per part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import with_text_columns
from ledgerflow.session import materialize

# Elements that can hold an article or its surroundings; others only mark up the text inside.
CONTAINERS = frozenset("body main article section div td aside nav header footer form figure".split())
BLOCKS = CONTAINERS | frozenset("""
p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody caption pre blockquote address hr figcaption
""".split())
# Contents that are no text.
RAW = "script|style|noscript|template|svg|textarea|select|button|iframe|title"
SURROUNDINGS = frozenset("nav header footer aside form".split())
# Elements around the main text. Words in their class tell of the page's layout, as in has-sidebar.
MAIN = frozenset("body main article".split())
# Words in a class or id that name surroundings.
SURROUNDING_WORDS = frozenset("""
ad ads advert adverts advertisement banner promo promotion sponsored sidebar menu nav navigation breadcrumb
breadcrumbs header masthead footer copyright cookie cookies consent notice notices alert popup modal newsletter
subscribe signup login search share sharing social related recommended comment comments respond disqus
""".split())
# Words that go with them in names such as related-posts, but do not change what they say.
FILLING_WORDS = frozenset("""
area bar block bottom box btn button buttons container content form icons inner item items left link links list
outer panel post posts right section site slot top unit widget wrap wrapper
""".split())
PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


# Tasks that the pages of one host can be split over.
PARTS = 64


def _surrounds(name: list[str]) -> bool:
    """Whether a class inside an article names surroundings, and nothing but them: share-bar, but not social-policy."""
    return bool(name) and SURROUNDING_WORDS.issuperset(set(name) - FILLING_WORDS) and not FILLING_WORDS.issuperset(name)


def _name(tag: str, attributes: str, inside: bool) -> tuple[str, bool]:
    """An element's name in a path, without numbers, and whether it is known as surroundings."""
    given = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
    words = re.findall("[a-z]+", given)
    if tag in MAIN:
        named = False
    elif inside:
        named = any(_surrounds(re.findall("[a-z]+", name)) for name in given.split())
    else:
        named = not SURROUNDING_WORDS.isdisjoint(words)
    return ".".join([tag, *words]), tag in SURROUNDINGS or named


def blocks(page: str | None) -> Iterator[tuple[str, str, bool, bool]]:
    """(container path, text, part of the surroundings, main heading) of each block of a page, in order.

    A block with an empty text is given where a container opens.
    """
    path, aside, pieces, last = [""], [False], [], 0
    tags, heading = [""], False

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield path[-1], text, aside[-1], heading

    page = page or ""
    for m in PART.finditer(page):
        pieces.append(page[last:m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        yield from flush()
        heading = tag == "h1" and not m[2]
        if tag in CONTAINERS and not m[2]:
            name, around = _name(tag, m[4], "article" in tags)
            # A header inside the article holds its title.
            around = around and not (tag == "header" and "article" in tags)
            path.append(f"{path[-1]}/{name}")
            aside.append(aside[-1] or around)
            tags.append(tag)
            yield path[-1], "", aside[-1], False
        elif tag in tags:
            # An end tag also ends what was left open inside.
            keep = len(tags) - 1 - tags[::-1].index(tag) if tag in CONTAINERS else len(tags)
            del path[keep:], aside[keep:], tags[keep:]
    pieces.append(page[last:])
    yield from flush()


def _parts(pages: list[str | None]) -> list[list]:
    found = []
    for page in pages:
        counts, chars, headings = defaultdict(int), defaultdict(int), defaultdict(int)
        for path, text, around, heading in blocks(page):
            if not around:
                counts[path] += not text
                chars[path] += len(text)
                headings[path] += heading
        found.append([{"path": p, "occurs": n, "chars": chars[p], "headings": headings[p]} for p, n in counts.items()])
    return [found]


def host_of(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _around(path: Column) -> Column:
    """The paths of all containers around a path and the path itself, from outside."""
    return F.transform(F.sequence(F.lit(1), F.size(F.split(path, "/"))),
                       lambda i: F.array_join(F.slice(F.split(path, "/"), 1, i), "/"))


def article_slots(pages: DataFrame) -> DataFrame:
    """(host, slot) from pages (page_id, host, html): the path of the container that holds the articles.

    Text of containers outside the frame counts for the innermost slot of the
    frame around them. Each page is parsed once for this; its parts are stored.
    """
    parts = with_text_columns(pages.select("page_id", "host", "html"), "html", _parts,
                              "parts array<struct<path: string, occurs: int, chars: int, headings: int>>").select(
        "host", "page_id", F.explode("parts").alias("part")).select("host", "page_id", "part.*")
    vectors = materialize(parts.groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("page_id", "occurs")).alias("vector"), F.sum("occurs").alias("occurs"),
        F.max("occurs").alias("most"), F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars"),
        F.sum("headings").alias("headings")), "page-parts")
    classes = vectors.withColumn("widest", F.max("pages").over(Window.partitionBy("host"))).withColumn(
        # Once on every page: the same vector as the page itself.
        "frame", (F.col("pages") == F.col("widest")) & (F.col("most") <= 1))
    frame = classes.filter("frame").select("host", F.col("path").alias("slot"))
    # Each part's text goes to the longest path of the frame that leads to it.
    led = classes.select("host", "path", "chars", F.explode(_around(F.col("path"))).alias("slot")).join(frame, ["host", "slot"])
    inner = led.groupBy("host", "path", "chars").agg(F.max_by("slot", F.length("slot")).alias("slot"))
    texts = inner.groupBy("host", "slot").agg(F.sum("chars").alias("chars"))
    largest = texts.groupBy("host").agg(F.max_by("slot", F.struct("chars", "slot")).alias("slot"))
    titled = vectors.filter("headings > 0").groupBy("host").agg(
        F.max_by("path", F.struct("headings", "path")).alias("heading"))
    around = _around(F.col("slot"))
    article = F.filter(around, lambda path: F.regexp_extract(path, "([^/]*)$", 1).rlike(r"^article(\.|$)"))
    shared = F.filter(around, lambda path: F.startswith(F.concat("heading", F.lit("/")), F.concat(path, F.lit("/"))))
    return largest.join(titled, "host", "left").select("host", F.coalesce(
        F.try_element_at(article, F.lit(-1)), F.try_element_at(shared, F.lit(-1)), "slot").alias("slot"))


def _article(page: str | None, slot: str | None) -> str:
    texts = [(path, text) for path, text, around, _ in blocks(page) if text and not around]
    inside = [text for path, text in texts if slot and (path == slot or path.startswith(f"{slot}/"))]
    return "\n".join(inside or [text for _, text in texts])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page of pages (page_id, url, html).

    Blocks are joined by line ends. A page without the host's article slot
    gives all its text outside known surroundings. Null or empty pages give an
    empty text. Repeated rows are kept.
    """
    keyed = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    # The pages of a large host are dealt over several tasks, each with its own copy of the host's slot.
    slots = article_slots(keyed).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = keyed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int"))
    joined = dealt.join(slots, ["host", "part"], "left").select(
        "page_id", "url", F.concat(F.coalesce("slot", F.lit("")), F.lit("\n"), F.coalesce("html", F.lit(""))).alias("html"))

    def work(rows):
        return [[_article(page, slot) for slot, _, page in (r.partition("\n") for r in rows)]]

    return with_text_columns(joined, "html", work, "text string").drop("html")
