"""Main text of web pages: markup regions, and differencing against the pages with the nearest URLs.

Markup says for most lines whether they are content (in an article or main element) or furniture (menus, footers,
adverts and the like). The rest, on pages with and without an article, is settled by comparing pages: within a host, pages
are sorted by URL path, the lines of neighbours are aligned by their longest common subsequence, and what two pages share
outside content elements is their template.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.words import text_slices

CONTENT, OPEN = 1, 0
#: Runs of neighbouring pages; their first and last keys pass through Spark's driver (some tens of MB at most).
MOST_RUNS = 100_000
#: Characters of the text by which pages without a URL are sorted.
OPENING = 200
MAIN_TAGS = {"article", "main"}
DROPPED_TAGS = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "script", "select", "style",
    "svg", "template", "textarea",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Outside content elements, words in class, id or role that mark furniture, also with a number or in a hyphenated name.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s\d_-])",
    re.I,
)
#: Inside content elements, whole names that mark furniture, also with a number. Parts of names there tell the subject.
FURNITURE_NAME = re.compile(
    r"(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|popup|promos?|related|respond|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:[_-]?\d+)?",
    re.I,
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags that end an open paragraph without its end tag.
PARAGRAPH_ENDS = HEADINGS | {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
    "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}


class PageLines(HTMLParser):
    """Text blocks of a page in order, each with whether it stands in a content element. Furniture is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.stack: list[tuple[str, bool, bool]] = []
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append((text, CONTENT if any(main for _, main, _ in self.stack) else OPEN))

    def close_open(self, tag: str, bounds: set[str]) -> None:
        """End the innermost open ``tag``, unless an element of ``bounds`` was opened after it."""
        for place in range(len(self.stack) - 1, -1, -1):
            if self.stack[place][0] == tag:
                del self.stack[place:]
            elif self.stack[place][0] not in bounds:
                continue
            return

    @staticmethod
    def marks_furniture(tag: str, attrs: list[tuple[str, str | None]], content: bool) -> bool:
        if tag in MAIN_TAGS or tag in ("html", "body"):
            return False
        given = [(name, value) for name, value in attrs if name in ("class", "id", "role") and value]
        if not content:
            return bool(FURNITURE.search(" ".join(value for _, value in given)))
        # The id of a heading or section is a link target named after its subject.
        titled = tag == "section" or tag in HEADINGS
        return any(FURNITURE_NAME.fullmatch(word) for name, value in given if not (titled and name == "id") for word in value.split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in PARAGRAPH_ENDS:
            self.close_open("p", {"button", "caption", "object", "td", "template", "th"})
        if tag == "li":
            self.close_open("li", {"menu", "ol", "table", "ul"})
        if tag in VOID_TAGS:
            return
        inside = bool(self.stack) and self.stack[-1][2]
        content = any(main for _, main, _ in self.stack)
        header = tag == "header" and not content
        marked = self.marks_furniture(tag, attrs, content)
        if (marked or header or tag in DROPPED_TAGS) and tag in INLINE_TAGS and not inside:
            self.parts.append(" ")
        self.stack.append((tag, tag in MAIN_TAGS, inside or header or marked or tag in DROPPED_TAGS))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.flush()
        for place in range(len(self.stack) - 1, -1, -1):
            if self.stack[place][0] == tag:
                del self.stack[place:]
                break
            if tag in INLINE_TAGS and self.stack[place][0] not in INLINE_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.parts.append(data)

    @classmethod
    def of(cls, html: str) -> list[tuple[str, int]]:
        parser = cls()
        parser.feed(html)
        parser.close()
        parser.flush()
        return parser.lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of a longest common subsequence of two lists of lines."""
    places: dict[str, list[int]] = {}
    for place, line in enumerate(other):
        places.setdefault(line, []).append(place)
    ends: list[int] = []
    tails: list[tuple | None] = []
    for row, line in enumerate(page):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            link = (row, tails[length - 1] if length else None)
            ends[length : length + 1], tails[length : length + 1] = [place], [link]
    found, link = set(), tails[-1] if tails else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_lines(page: list[tuple[str, int]], neighbours: list[list[str]], copy_share: float) -> list[str]:
    """The page's content: the lines of its content elements, and those outside that no neighbour shares. A neighbour that
    shares over ``copy_share`` of the page's characters, and of those in content elements if there are any, is a copy of the
    page and says nothing about the template."""
    lines = [text for text, _ in page]
    inside = {place for place, (_, region) in enumerate(page) if region == CONTENT}
    if len(inside) == len(lines):
        return lines
    gone: set[int] = set()
    for other in neighbours:
        shared = shared_lines(lines, other)
        parts = [(shared, range(len(lines)))] + [(shared & inside, inside)] * bool(inside)
        if any(sum(len(lines[k]) for k in part) <= copy_share * sum(len(lines[k]) for k in whole) for part, whole in parts):
            gone |= shared - inside
    return [line for place, line in enumerate(lines) if place not in gone]


def page_runs(keys: DataFrame, run_pages: int) -> tuple[list[tuple], list[tuple]]:
    """First and last keys of runs of at most ``run_pages`` distinct keys, in the order of the keys."""
    key = F.struct(*keys.columns)
    # The ids number the rows of every sorted partition without gaps, so a run never spans two partitions.
    placed = keys.distinct().orderBy(*keys.columns).select(key.alias("key"), F.monotonically_increasing_id().alias("place"))
    runs = placed.groupBy(F.expr(f"place div {run_pages}")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    found = sorted((tuple(row.first), tuple(row.last)) for row in runs.select("first", "last").collect())
    return [first for first, _ in found], [last for _, last in found]


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html", copy_share: float = 0.7, run_pages: int = 2000
) -> DataFrame:
    """The pages with ``text`` in place of the HTML: the main text's blocks joined by line feeds, white space within a
    block as one space, character references decoded. A column named ``text`` is replaced.

    Null or empty HTML and pages of furniture alone give an empty text. Content elements are kept whole, also where pages
    quote the same passage. Null URLs are one host, sorted by how their texts begin. Equal URLs are neighbours. The sorted
    pages are cut into runs of ``run_pages`` (in tables of over 200 million pages: a hundred-thousandth of them), and each
    run also gets the border pages of the runs beside it. So every page meets its nearest URLs, however large its host is,
    and no task holds a whole host. Only rows that are equal in every column stay together.
    """
    names = [name for name in pages.columns if name not in (html_column, "text")]
    atomic = [field.name for field in pages.schema if isinstance(field.dataType, T.AtomicType)]
    url = F.coalesce(F.col(url_column), F.lit(""))
    packed = pages.select(
        F.regexp_extract(url, r"^(?:[^:/?#]+:)?//([^/?#]*)", 1).alias("host"),
        F.regexp_extract(url, r"^(?:[^:/?#]+:)?(?://[^/?#]*)?(.*)$", 1).alias("path"),
        F.xxhash64(*atomic).alias("mark"),
        F.struct(*names).alias("row"),
        F.col(html_column).alias("html"),
    )

    def opening(host: str, path: str, lines: list[tuple[str, int]]) -> str:
        return "" if host or path else "\n".join(text for text, _ in lines)[:OPENING]

    def open_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [opening("", "", PageLines.of(html or "")) for html in part.column("html").to_pylist()]
                yield pa.record_batch([*part.columns[:2], pa.array(texts, pa.string()), part.column("mark")], ["host", "path", "opening", "mark"])

    nameless = (F.col("host") == "") & (F.col("path") == "")
    named = packed.where(~nameless).select("host", "path", F.lit("").alias("opening"), "mark")
    unnamed = packed.where(nameless).select("host", "path", "mark", "html")
    keys = named.union(unnamed.mapInArrow(open_pages, "host string, path string, opening string, mark long"))
    firsts, lasts = page_runs(keys, max(run_pages, pages.count() // MOST_RUNS))

    line = T.StructType([T.StructField("text", T.StringType()), T.StructField("region", T.IntegerType())])
    key_fields = T.StructType.fromDDL("run int, own boolean, host string, path string, opening string, mark long").fields
    parsed = T.StructType([*key_fields, packed.schema["row"], T.StructField("lines", T.ArrayType(line))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("region", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch, "html"):
                lines = [PageLines.of(html or "") for html in part.column("html").to_pylist()]
                hosts, paths, marks = (part.column(name).to_pylist() for name in ("host", "path", "mark"))
                openings = [opening(*page) for page in zip(hosts, paths, lines, strict=True)]
                sent = []
                for place, key in enumerate(zip(hosts, paths, openings, marks, strict=True)):
                    run = bisect_right(firsts, key) - 1
                    sent.append((place, run, True))
                    if run > 0 and key == firsts[run]:
                        sent.append((place, run - 1, False))
                    if run + 1 < len(firsts) and key == lasts[run]:
                        sent.append((place, run + 1, False))
                places, runs, own = zip(*sent, strict=True)
                whole = pa.record_batch(
                    [
                        part.column("host"), part.column("path"), pa.array(openings, pa.string()), part.column("mark"), part.column("row"),
                        pa.array([[{"text": a, "region": b} for a, b in page] for page in lines], kind),
                    ],
                    parsed.names[2:],
                ).take(pa.array(places))
                yield pa.record_batch([pa.array(runs, pa.int32()), pa.array(own), *whole.columns], parsed.names)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("host", "path", "opening", "mark")])
        lines = [[(one["text"], one["region"]) for one in page] for page in table["lines"].to_pylist()]
        plain = [[text for text, _ in page] for page in lines]
        hosts, own = table["host"].to_pylist(), table["own"].to_pylist()
        texts = []
        for place in range(len(lines)):
            near = [plain[other] for other in (place - 1, place + 1) if 0 <= other < len(lines) and hosts[other] == hosts[place]]
            texts.append("\n".join(main_lines(lines[place], near, copy_share)) if own[place] else None)
        return pa.table({"row": table["row"], "text": pa.array(texts, pa.string())}).filter(table["own"])

    result = T.StructType([packed.schema["row"], T.StructField("text", T.StringType())])
    return packed.mapInArrow(parse, parsed).groupBy("run").applyInArrow(compare, result).select("row.*", "text")
