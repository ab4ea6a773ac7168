"""The main text of web pages, found by the template that pages of one host share.

Tokens are the containers of a page (each known by the containers around it) and the text inside them.
Tokens that occur equally often on the same pages of a host form an equivalence class. Classes
whose tokens occur once on each of their pages are valid; nested in each other, they make up the host's
template, and what lies between is filled in page by page. The slot that holds nearly all of the text
is the article. A slot in its class that says the same on every page, or has mostly links, belongs to the template.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from shardfold.session import scratch_path

#: Share of a page's text that its article holds at least, marked as an article or as any container.
ARTICLE, CONTAINER = 0.5, 0.8
#: Pages from which on a text that never changes counts as part of the template.
ENOUGH_PAGES = 3
#: Containers side by side with one name are told apart by their place up to this one.
PLACES = 8
#: Containers on less than one in this many pages of a host are not part of its template.
RARE = 50

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary tr td th address".split())
_LISTS = set("ul ol dl table thead tbody tfoot figure".split())
_CONTAINERS = _LISTS | set("html body div article main section header footer nav aside form fieldset details dialog menu center head".split())
_HEADINGS = {"h1", "h2"}
#: Elements an opening tag ends if they are still open, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_LEFT_OUT = set("head nav footer aside form menu dialog button select noscript template svg object audio video canvas".split())
_LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search form dialog menu alert".split())
#: A class or id with one of these words is about what else the page has.
_NOT_ITSELF = {"has", "no", "with", "without"}
#: Words in a class or id that mark what is not the article.
_LEFT_OUT_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related respond share sharing
    sidebar skip social sponsor sponsored subscribe toolbar""".split()
)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<about>[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|</?[a-zA-Z!?][^>]*>""", re.S
)
_ABOUT = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)


@lru_cache(1 << 16)
def _step(parent: int, step: str) -> int:
    """The number of a container: 63 bits that depend on all containers around it."""
    return int.from_bytes(blake2b(f"{parent} {step}".encode(), digest_size=8).digest()) >> 1


@lru_cache(1 << 12)
def _described(about: str) -> tuple[str, bool, bool]:
    """The class and id among a tag's attributes without long numbers, and if they mark a header or what is left out."""
    found = {name.lower(): value.strip("\"'").lower() for name, value in _ABOUT.findall(about)}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    words = [set(re.split("[^a-z]+", name)) for name in names.split()]
    said = set().union(*(w for w in words if w.isdisjoint(_NOT_ITSELF)))
    out = not said.isdisjoint(_LEFT_OUT_NAMES) or found.get("role") in _LEFT_OUT_ROLES
    out |= "hidden" in found or found.get("aria-hidden") == "true"
    return re.sub("[0-9]{3,}", "", names).strip(), "header" in said, out


class Page:
    """Text blocks of a page in order, each with the containers around it; what can't be the article is left out."""

    def __init__(self, html: str):
        #: Per container: the one around it, its kind and how often it occurs.
        self.containers: dict[int, list] = {0: [0, "", 1]}
        #: Per text block: containers around it, innermost last; text; characters in links; whether it is a heading.
        self.blocks: list[tuple[tuple, str, int, bool]] = []
        self._open: list[tuple[str, tuple, bool]] = [("", (0, None), False)]
        self._inside: list[Counter] = [Counter()]  # containers begun in each open element, by name
        self._pieces: list[str] = []
        self._linked, self._in_link, self._heading = 0, False, False
        at = 0
        while found := _TAG.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            name = (found["name"] or "").lower()
            if name and found["end"]:
                self._close(name)
            elif name:
                self._start(name, found["about"])
                if name in _RAW:
                    end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = unescape(text)
            self._pieces.append(text)
            self._linked += len(text) if self._in_link else 0

    def _flush(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text)), self._heading))
        self._pieces, self._linked, self._in_link, self._heading = [], 0, False, False

    def _start(self, name: str, about: str) -> None:
        if name == "br":
            self._text(" ")
        block = name in _CONTAINERS or name in _TEXT_BLOCKS or name == "hr"
        if block:
            self._flush()
            self._end_open({"p"} | _ENDS.get(name, set()))
        if name == "a":
            self._in_link = True
        if name in _VOID:
            return
        described, header, marked = _described(about) if about else ("", False, False)
        _, around, out = self._open[-1]
        if not out:
            out = name in _LEFT_OUT or name in _RAW or (marked and name not in ("html", "body", "main"))
            out |= (header or name == "header") and not self._within_article()
        if not block and not out:
            return
        if name in _CONTAINERS and not out:
            step = f"{name} {described}"
            self._inside[-1][step] += 1
            number = _step(around[0], f"{step} {min(self._inside[-1][step], PLACES)}")
            self.containers.setdefault(number, [around[0], name, 0])[2] += 1
            around = (number, around)
        if block:
            self._heading = name in _HEADINGS
        self._open.append((name, around, out))
        self._inside.append(Counter() if name in _CONTAINERS else self._inside[-1])

    def _within_article(self) -> bool:
        return any(name in ("article", "main") for name, _, _ in self._open)

    def _end_open(self, names: set[str]) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at][0]
            if name in names:
                del self._open[at:], self._inside[at:]
            elif name in _CONTAINERS:
                return

    def _close(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if name in _CONTAINERS or name in _TEXT_BLOCKS:
            self._flush()
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == name:
                del self._open[at:], self._inside[at:]
                return

    def text(self, articles: list[int], template: list[int]) -> str:
        """The blocks inside the first of ``articles`` that the page has, without those inside ``template``."""
        inside = next((number for number in articles if number in self.containers), 0)
        kept: dict[int, bool] = {}

        def keeps(around: tuple | None) -> bool:
            path = []
            while around and around[0] not in kept and around[0] != inside and around[0] not in template:
                path.append(around[0])
                around = around[1]
            found = bool(around) and (around[0] == inside or kept.get(around[0], False))
            kept.update(dict.fromkeys(path, found))
            return found

        return "\n".join(text for around, text, _, _ in self.blocks if keeps(around))

    def facts(self) -> Iterator[tuple]:
        """Per container: number, container around it, kind, occurrences, share of all text, share in links, heading, text hash."""
        sums = {number: [0, 0, False, 0] for number in self.containers}
        for around, text, linked, heading in self.blocks:
            own = sums[around[0]]
            own[0] += len(text)
            own[1] += linked
            own[2] |= heading
            own[3] += crc32(text.encode())
        for number in reversed(self.containers):
            outer = self.containers[number][0]
            if number:
                for i in (0, 1, 3):
                    sums[outer][i] += sums[number][i]
        whole = sums[0][0]
        for number, (outer, kind, times) in self.containers.items():
            size, linked, heading, said = sums[number]
            yield number, outer, kind, times, size / whole if whole else None, linked / size if size else None, heading, said


_FACTS = pa.schema([
    ("host", pa.string()), ("page", pa.int32()), ("number", pa.int64()), ("outer", pa.int64()), ("kind", pa.string()),
    ("times", pa.int32()), ("share", pa.float64()), ("linked", pa.float64()), ("heading", pa.bool_()), ("said", pa.int64()),
])


def _page_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The containers of pages (host, page, html)."""
    for batch in batches:
        pages = zip(*(column.to_pylist() for column in batch.columns))
        rows = ((host, page, *fact) for host, page, html in pages for fact in Page(html or "").facts())
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), _FACTS)], schema=_FACTS)


_TEMPLATE = "articles array<bigint>, template array<bigint>"


def host_template(tokens: list) -> tuple[list[int], list[int]]:
    """Where the pages of a host may have their article, innermost first, and the slots of its template to leave out."""
    about = {t["number"]: t for t in tokens}
    classes = defaultdict(list)  # tokens of the same occurrence vector, each once on its pages
    for t in tokens:
        if t["most"] == 1:
            classes[t["vector"], t["pages"]].append(t)

    def around(number: int) -> Iterator[dict]:
        while number:
            number = about[number]["outer"]
            yield about[number]

    def holds_article(t: dict) -> bool:
        least = ARTICLE if t["kind"] in ("article", "main") else CONTAINER
        return not t["number"] or (t["most"] == 1 and t["kind"] not in _LISTS and (t["share"] or 0) >= least)

    def is_whole(t: dict) -> bool:
        return holds_article(t) and (t["kind"] == "article" or t["headed"] >= 0.5)

    found = [t for t in tokens if holds_article(t) and not any(map(is_whole, around(t["number"])))]
    found.sort(key=lambda t: (-sum(1 for _ in around(t["number"])), t["number"]))
    template = []
    for article in found:
        if article["pages"] < ENOUGH_PAGES:
            continue
        for t in classes[article["vector"], article["pages"]]:
            fixed = (t["same"] and not article["same"]) or (t["linked"] or 0) > 0.5
            small = (t["share"] or 0) < 1 - CONTAINER and not t["headed"]
            if fixed and small and article in around(t["number"]):
                template.append(t["number"])
    return [t["number"] for t in found], sorted(set(template))


def templates(pages: DataFrame) -> DataFrame:
    """(host, articles, template) for every host of ``pages`` (host, url, html)."""
    page = F.hash("url", "html").bitwiseAND(F.lit((1 << 30) - 1)).alias("page")
    facts = pages.select("host", page, "html").mapInArrow(_page_facts, from_arrow_schema(_FACTS))
    tokens = facts.groupBy("host", "number").agg(
        F.min("outer").alias("outer"),
        F.min("kind").alias("kind"),
        F.max("times").alias("most"),
        F.count("page").alias("pages"),
        F.sum(F.col("page").cast("bigint") * F.col("times")).alias("vector"),
        F.avg("share").alias("share"),
        F.avg("linked").alias("linked"),
        F.avg(F.col("heading").cast("int")).alias("headed"),
        (F.min("said") == F.max("said")).alias("same"),
    )
    every = F.max("pages").over(Window.partitionBy("host"))
    common = tokens.withColumn("every", every).where(F.col("pages") * RARE >= F.col("every"))
    names = [c for c in tokens.columns if c != "host"]
    decided = F.udf(lambda rows: host_template([row.asDict() for row in rows]), _TEMPLATE)
    by_host = common.groupBy("host").agg(F.collect_list(F.struct(*names)).alias("tokens"))
    return by_host.select("host", decided("tokens").alias("t")).select("host", "t.*")


@F.arrow_udf(StringType())
def _texts(htmls: pa.Array, articles: pa.Array, template: pa.Array) -> pa.Array:
    found = zip(htmls, articles, template)
    return pa.array((Page(html.as_py() or "").text(a.as_py() or [], t.as_py() or []) for html, a, t in found), pa.string())


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` (url, html and any others) with the main text of each in column ``name``.

    Character references are decoded, white space in a block becomes one space, and blocks are lines. A page without an
    article, an empty and a NULL one have an empty text. Pages without a host share one template; pages that
    repeat count each. A column called ``name`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    path = scratch_path(pages.sparkSession, "templates")
    templates(pages.select(host.alias("host"), "url", "html")).write.parquet(path)
    known = pages.sparkSession.read.parquet(path).toDF("page host", "page articles", "page template")
    found = pages.join(known, host == F.col("page host"), "left")
    text = _texts("html", "`page articles`", "`page template`")
    others = [c for c in pages.columns if c != name]
    return found.select(*others, text.alias(name))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and how long it is."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
