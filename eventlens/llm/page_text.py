"""Main text of web pages. Each page is aligned with the page of the same host whose URL
path is nearest. What both have is the site's template and goes: lines outside articles, and
whole ``<article>`` elements beside articles that differ. What markup declares to be a menu,
advert, form or comment is never text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.session import join_path

#: What stands between a tag's name and its end. Only a quote after "=" opens a value, and a page may
#: end before its last tag does, so that no part of a broken page is read twice.
_INSIDE = r"""(?:[^>=]+|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+"""
#: Tags, comments and the elements whose content is no text.
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)(?![^\s/>]){_INSIDE}(?:>.*?(?:</\1(?![^\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"""
                  rf"""|<(/?)([a-z][^\s/>]*)({_INSIDE})(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*+=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]*)))?""")
_SPACE = re.compile(r"\s+")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
             "h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold an article's text, and words in class, id or role that say so. Within an
#: article only a whole class or role counts: a heading may well be called "related-work".
ASIDE = set("nav aside footer button select dialog menu iframe object head".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu sidebar aside "
                  "footer masthead breadcrumb breadcrumbs cookie cookies consent notice alert popup modal overlay newsletter subscribe "
                  "share sharing social related recommended comment comments reply replies disqus login signup search widget toolbar "
                  "pagination contentinfo complementary".split())
MAIN_WORDS = {"main", "article", "articlebody"}
ARTICLE, OPEN, FORM, APART = "article", "open", "form", "apart"


def zone_of(tag: str, attributes: str, around: str) -> str:
    """The zone inside an element: its own if it states one, else that around it."""
    if around == APART or tag in ASIDE or tag == "header" and around != ARTICLE:
        return APART
    given: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(value))
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or _UNSEEN.search(given.get("style", "")):
        return APART
    whole = {*given.get("class", "").lower().split(), *given.get("role", "").lower().split()}
    words = {w for name in (*whole, given.get("id", "").lower()) for w in re.split(r"[^a-z]+", name)}
    if (whole if around == ARTICLE else words) & ASIDE_WORDS:
        return APART
    if tag == "form":
        return APART if around == ARTICLE else FORM
    return ARTICLE if tag in ("article", "main") or words & MAIN_WORDS and around != ARTICLE else around


def blocks(page: str) -> list[tuple[str, str]]:
    """Zone and text of each block of a page, in order: character references decoded, white
    space made single spaces. Unclosed and stray tags are tolerated."""
    return [(zone, line) for zone, _, line in numbered_blocks(page)]


def numbered_blocks(page: str) -> list[tuple[str, int, str]]:
    """As ``blocks``, with the number of the innermost ``<article>`` around each block (from 1; 0 outside)."""
    found, text, zone, stack, at = [], [], (OPEN, 0), [], 0
    articles = 0
    unclosed: Counter[str] = Counter()  # so that only tags that are there are looked for

    def close() -> None:
        # References are decoded last: a decoded "<" is text, not markup.
        if line := _SPACE.sub(" ", html.unescape("".join(text))).strip():
            found.append((*zone, line))
        text.clear()

    def leave(name: str) -> tuple[str, int]:
        """Close the innermost element of that name and all in it; gives the zone and article around it."""
        while True:
            inner, around = stack.pop()
            unclosed[inner] -= 1
            if inner == name:
                return around

    for m in _TAG.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            close()
        if m[2]:
            if unclosed[tag]:
                around = leave(tag)
                if around != zone:
                    close()
                    zone = around
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in BLOCKS and unclosed["p"]:
                zone = leave("p")  # a block ends an open paragraph
            articles += tag == "article"
            inside = zone_of(tag, m[4], zone[0]), articles if tag == "article" else zone[1]
            if inside != zone:
                close()
            stack.append((tag, zone))
            unclosed[tag] += 1
            zone = inside
    text.append(page[at:])
    close()
    return found


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of lines with ``b``."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    common = {*range(head), *range(len(a) - tail, len(a))}
    known = set(a[head:len(a) - tail]) & set(b[head:len(b) - tail])  # others can't be aligned
    x = [i for i in range(head, len(a) - tail) if a[i] in known]
    y = [line for line in b[head:len(b) - tail] if line in known]
    # Hunt and Szymanski: extend the chains that end earliest in b.
    where: dict[str, list[int]] = {}
    for j, line in enumerate(y):
        where.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in x:
        for j in reversed(where[a[i]]):
            low, high = 0, len(ends)
            while low < high:
                mid = (low + high) // 2
                low, high = (mid + 1, high) if ends[mid] < j else (low, mid)
            chain = (i, chains[low - 1] if low else None)
            if low == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[low], chains[low] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        common.add(chain[0])
        chain = chain[1]
    return common


def own_lines(lines: list, articles: list[int], near: list) -> list[bool]:
    """Which ``lines`` of a page are its text, and which are template that the ``near`` page has too.

    ``articles`` numbers the ``<article>`` around each line. An article with any line of its own is
    kept whole, since different articles may well share lines. One that the near page has in full is a
    card of the site if both pages also have other text; if not, the pages carry the same article.
    Without numbers, each line is judged by itself.
    """
    shared = shared_lines(lines, near)
    if not articles:
        return [i not in shared for i in range(len(lines))]
    own = {articles[i] for i in range(len(lines)) if i not in shared}
    if not own or len(shared) == len(near):
        return [True] * len(lines)
    return [not a or a in own for a in articles]


def nearest(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``near_id``: the page before or after it in the order of URL paths within
    its ``host``, whichever shares the longer beginning of the path (the one before, if equal).

    The order is made once over all hosts and cut into ranges, so a host with most of the
    pages is spread over many tasks; only the edges of the ranges are matched afterwards.
    """
    place = F.struct("host", "path", "page_id")
    ranges = stored(pages.select(place.alias("at")).repartitionByRange("at").withColumn("part", F.spark_partition_id()))
    edges = ranges.groupBy("part").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    row = Window.orderBy("part")  # one row per range
    edges = edges.select("part", F.lag("last").over(row).alias("before"), F.lead("first").over(row).alias("after"))
    by = Window.partitionBy("part").orderBy("at")
    beside = (ranges.select("at", "part", F.lag("at").over(by).alias("a"), F.lead("at").over(by).alias("b")).join(edges, "part")
              .select("at", F.coalesce("a", "before").alias("a"), F.coalesce("b", "after").alias("b")))

    def nearer(host: pa.Array, path: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        """Whether the page before is the nearer one."""
        def common(h: str, p: str, other: dict | None) -> int:
            return len(commonprefix((p, other["path"]))) if other and other["host"] == h else -1

        return pa.array([common(h, p, x) >= common(h, p, y)
                         for h, p, x, y in zip(*(c.to_pylist() for c in (host, path, a, b)))], pa.bool_())

    before = F.arrow_udf(nearer, "boolean")("at.host", "at.path", "a", "b")
    near = F.when(before, F.col("a")).otherwise(F.col("b"))
    return (beside.withColumn("near", near).where("near.host = at.host")
            .select(F.col("at.page_id").alias("page_id"), F.col("near.page_id").alias("near_id")))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """The main text of each page: ``key``, ``url``, ``text`` (blocks joined by line feeds, empty
    if none) and ``n_chars``.

    Every page is aligned with its nearest page. One with a declared article gives the blocks of its
    articles, but no ``<article>`` that stands on both pages beside different text. A page without one
    gives its open blocks (those of its forms, if it has no others) but those that both pages have.
    Pages without a host, and single pages of a host, have no nearest page and lose nothing to it.
    Null pages give empty text. Keys should be unique.
    """
    kind = pages.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = [numbered_blocks(page or "") for page in part.column(2).to_pylist()]
                declared = [[(n, x) for z, n, x in f if z == ARTICLE] for f in found]
                # Some sites put the whole page into one form: its text counts if nothing else is there.
                plain = [OPEN if any(z == OPEN for z, *_ in f) else FORM for f in found]
                frame = [[x for z, _, x in f if z == p] for f, p in zip(found, plain)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([[n for n, _ in d] for d in declared], pa.list_(pa.int32())),
                     pa.array([[x for _, x in d] for d in declared], pa.list_(pa.string())),
                     pa.array(frame, pa.list_(pa.string()))], names=["page_id", "url", "articles", "declared", "frame"])

    read_pages = stored(pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(markup).alias("html"))
                        .mapInArrow(read, f"page_id {kind}, url string, articles array<int>, declared array<string>, frame array<string>"))
    address = F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^?#]*)", 2)
    pairs = nearest(read_pages.select("page_id", F.lower(address).alias("host"), path.alias("path")).where("host != ''"))

    article = F.size("declared") > 0
    lines = F.when(article, F.col("declared")).otherwise(F.col("frame"))

    def hashes(found: Column | str) -> Column:
        """Lines are compared by 64-bit hashes, so that no text is sent to other pages."""
        return F.transform(found, lambda x: F.xxhash64(x))

    # Keys may repeat, so a page is known by its key and its content.
    content = F.xxhash64("articles", "declared", "frame").alias("content")
    near = F.struct(hashes("declared").alias("declared"), hashes("frame").alias("frame"))
    other = read_pages.select(F.col("page_id").alias("near_id"), near.alias("near")).groupBy("near_id").agg(F.min("near").alias("near"))
    aligned = pairs.groupBy("page_id").agg(F.min("near_id").alias("near_id")).join(other, "near_id")
    compared = (read_pages.select("page_id", content, "articles", hashes(lines).alias("lines"), article.alias("article"))
                .dropDuplicates(["page_id", "content"]).join(aligned, "page_id")
                .withColumn("near", F.when(F.col("article"), F.col("near.declared")).otherwise(F.col("near.frame"))))

    def differ(lines: pa.Array, articles: pa.Array, near: pa.Array) -> pa.Array:
        return pa.array([own_lines(*page) for page in zip(*(c.to_pylist() for c in (lines, articles, near)))], pa.list_(pa.bool_()))

    own = F.arrow_udf(differ, "array<boolean>")("lines", "articles", "near")
    # Stored, so that Spark knows its size: where few pages lose lines, no text has to be moved.
    template = stored(compared.select("page_id", "content", own.alias("own")).where(F.array_contains("own", False)))
    found = read_pages.select("page_id", "url", content, lines.alias("lines")).join(template, ["page_id", "content"], "left")
    kept = F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x, i: F.get("own", i)))
    text = F.array_join(kept, "\n")
    return found.select(F.col("page_id").alias(key), F.col("url").alias(url), text.alias("text"),
                        F.char_length(text).cast("long").alias("n_chars"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page in the whole ``pages`` table."""
    return main_text(spark.read.parquet(join_path(root, "pages.parquet")))
