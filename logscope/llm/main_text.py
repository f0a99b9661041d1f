"""The main text of web pages, without what their site puts around it.

Pages of a site share menus, notices and footers.  Every element of a page is
hashed with all it holds, and the cluster counts on how many pages of a host
each hash stands; subtrees that recur are the site's template and are deleted.
Copies of one article recur too, so pages of the same title count once, and
what an ``article`` or ``main`` element holds is never taken for template.
Elements that name themselves as something else than text (``nav``, ``aside``,
class ``ad``) go everywhere, as small hosts show too few pages to compare.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.joins import sized_side
from logscope.session import shared_dir
from logscope.sources.tables import read_table

LEAST_PAGES = 3  # on so many pages of a host a subtree stands before it counts as template
LEAST_SHARE = 0.01  # and on this share of them, so a host's list is at most 100 pages' subtrees long

# Elements without an end tag, elements inside a line of text, and those that hold no text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output
                      q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
PARTS = frozenset("""applet aside audio button canvas datalist dialog footer menu nav noframes object select svg
                     template video""".split())
# Words of a class, id or role that mark an element as a part like those.
PART_NAMES = frozenset("""ad ads advert adverts advertisement advertising alertdialog breadcrumb breadcrumbs
                          comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
                          menu modal nav navbar navigation newsletter notice popup promo related search share sharing
                          sidebar social sponsor sponsored subscribe toolbar""".split())
# An open element ends where one of these begins: (element, those that end it).
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|title|textarea|iframe|noscript|noembed|xmp)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z)"
    r"(?P<inside>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Where a piece of text stands; forms and page headers are dropped but for a main text inside.
OUTSIDE, MAIN, DROPPED, AROUND = range(4)


@dataclass
class Open:
    """An element whose end has not come yet."""

    name: str
    place: int
    first: int  # its first piece of text
    before: int  # pieces before it that are not blank
    digest: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)


@dataclass
class Page:
    """The pieces of a page's text, where each stands, and the subtrees outside its main text."""

    title: str = ""
    pieces: list[str] = field(default_factory=list)
    places: list[int] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)  # hash, first piece, end


def names_part(attributes: str) -> bool:
    """Whether a class, id or role says that an element is not running text."""
    for kind, value in _NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [name] if kind.lower() == "id" else re.findall("[a-z]+", name)
            if words and words[0] not in ("has", "with", "no") and not PART_NAMES.isdisjoint(words):
                return True
    return False


def place_of(name: str, attributes: str, outer: int) -> int:
    """Where the text of a new element stands, given the place of the element around it."""
    if outer == DROPPED:
        return DROPPED
    if name in PARTS or name not in HEADINGS and name not in ("html", "body") and attributes and names_part(attributes):
        return DROPPED
    if name in ("article", "main"):
        return MAIN
    if name == "form":
        return DROPPED if outer == MAIN else AROUND
    return AROUND if name == "header" and outer == OUTSIDE else outer


def parse(source: str) -> Page:
    """Read a page in one pass; missing and surplus end tags do no harm."""
    page = Page()
    stack = [Open("", OUTSIDE, 0, 0)]
    open_names: Counter[str] = Counter()
    filled = 0  # pieces that are not blank

    def add(text: str) -> None:
        nonlocal filled
        words = " ".join(text.split())
        filled += bool(words)
        page.pieces.append(text)
        page.places.append(stack[-1].place)
        stack[-1].digest.update(words.encode("utf-8", "replace"))

    def close() -> None:
        done = stack.pop()
        open_names[done.name] -= 1
        digest = done.digest.intdigest()
        stack[-1].digest.update(digest.to_bytes(8, "little"))
        # A part inside a dropped one goes with it.
        if (filled > done.before and done.place != MAIN and stack[-1].place != DROPPED
                and done.name not in ("html", "body")):
            page.subtrees.append((digest, done.first, len(page.pieces)))

    last = 0
    for found in _MARKUP.finditer(source):
        if found.start() > last:
            add(html.unescape(source[last:found.start()]))
        last = found.end()
        name = (found["name"] or "").lower()
        if found["raw"]:
            if found["raw"].lower() == "title" and not page.title:
                page.title = " ".join(html.unescape(found["inside"]).split())
            continue
        if not name:
            continue
        if found["end"]:
            if open_names[name]:
                while stack[-1].name != name:
                    close()
                close()
        elif name in EMPTY:
            if name in ("br", "hr"):
                add(" ")
            continue
        else:
            if stack[-1].name == "p" and name not in INLINE or name in ENDED_BY.get(stack[-1].name, ()):
                close()
            if name not in INLINE:
                add(" ")
            place = place_of(name, found["attributes"], stack[-1].place)
            stack.append(Open(name, place, len(page.pieces), filled))
            stack[-1].digest.update(name.encode("utf-8", "replace"))
            open_names[name] += 1
            continue
        if name not in INLINE:
            add(" ")
    if last < len(source):
        add(html.unescape(source[last:]))
    while len(stack) > 1:
        close()
    return page


def signed(digest: int) -> int:
    """A 64-bit hash as Spark's long."""
    return digest - (1 << 64) if digest >> 63 else digest


def main_text(source: str | None, template: frozenset[int] = frozenset()) -> tuple[str, int]:
    """The main text of a page and how many of its subtrees belong to the site's ``template``."""
    page = parse(source or "")
    removed = [(first, end) for digest, first, end in page.subtrees if signed(digest) in template]
    removed.sort()
    starts, ends, reach = [], [], 0
    for first, end in removed:
        if end > reach:
            starts.append(first)
            ends.append(end)
            reach = end

    def in_template(i: int) -> bool:
        at = bisect_right(starts, i) - 1
        return at >= 0 and i < ends[at]

    for place in (MAIN, OUTSIDE):
        # Blank pieces stay: they part the blocks on both sides of what is left out.
        text = "".join(piece for i, (piece, here) in enumerate(zip(page.pieces, page.places))
                       if piece.isspace() or here == place and (place == MAIN or not in_template(i)))
        if text := " ".join(text.split()):
            return text, len(starts)
    return "", len(starts)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subtrees of each page, and part 0 for the page itself; page tells titles apart."""
    for batch in batches:
        hosts, parts, pages = [], [], []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = parse(source.as_py() or "")
            own = signed(xxhash.xxh3_64_intdigest(page.title or "".join(page.pieces)))
            found = {0} | {signed(digest) for digest, _, _ in page.subtrees}
            hosts += [host] * len(found)
            parts += found
            pages += [own] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(parts, pa.int64()),
                                          pa.array(pages, pa.int64())], names=["host", "part", "page"])


def host_of(url: Column) -> Column:
    """The host of an address in lower case; '' if it has none."""
    return F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Hashes of the subtrees that recur on each host: host and template."""
    shared_dir(pages.sparkSession)
    hosted = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("host != ''")
    counts = (hosted.mapInArrow(_subtrees, "host string, part long, page long").distinct()
              .groupBy("host", "part").agg(F.count("*").alias("n"))
              .where(F.col("n") >= LEAST_PAGES).checkpoint())
    sizes = counts.where("part = 0").select("host", F.col("n").alias("pages"))
    return (counts.where("part != 0").join(sizes, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("part").alias("template")).checkpoint())


def _extract(sources: pa.Array, hosts: pa.Array, templates: pa.Array) -> pa.Array:
    known: dict[str, frozenset[int]] = {}
    found = []
    for source, host, template in zip(sources, hosts.to_pylist(), templates):
        if host not in known:
            known[host] = frozenset(template.as_py() or ())
        found.append(main_text(source.as_py(), known[host]))
    return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                       pa.array([n for _, n in found], pa.int64())], names=["text", "template_parts"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns ``id_col``, ``url_col``, text (white space inside a block made one
    space, blocks joined by one), n_chars (its code points) and template_parts
    (subtrees deleted as the site's template).  A null html or one without
    text gives an empty text; pages without a host have no template.  Rows map
    one to one, repeated ones too; other columns are ignored; an empty table
    gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    joined = rows.join(sized_side(site_templates(pages, url_col, html_col)), "host", "left")
    extract = F.arrow_udf(_extract, "text string, template_parts long")
    return (joined.select("id", "url", extract("html", "host", "template").alias("found"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "found.text",
                    F.char_length("found.text").cast("long").alias("n_chars"), "found.template_parts"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the crawl."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
