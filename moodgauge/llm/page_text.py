"""The main text of web pages, by templates deduced from pages of the same host.

Pages of a host are made from one template, whose parts occur on every page while the data between
them vary. The tokens compared here are the containers of a page, told apart by their place in it.
Containers that occur equally often on the same pages of a host have equal occurrence vectors and form
a class. A class is valid if it occurs on enough pages and each of its members lies inside
another member, or inside one of a class on more pages; the valid classes nest into the host's template.
Template containers whose text never changes are boilerplate, and so are those whose name says so:
menus, headers, footers, sidebars, notices, adverts, forms and reader comments. What the
remaining slots hold is the page's text: those inside an article or main element, where the page has one.

Occurrence vectors are compared by a hash that is added up page by page, so a host with most of
the pages is aggregated like any other.

Defined cases: a NULL or empty page has empty text; a page with a NULL address belongs to a host of its
own; repeated pages count as often as they occur; markup that is cut off ends with the page; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.sources.scratch import small_side, stored

# Pages a container must occur on to belong to the template: this share of the host's, and this many
# with different text before an unchanging part counts as boilerplate.
MIN_SHARE = 0.1
MIN_CONSTANT_PAGES = 5
MAX_BROADCAST_HOSTS = 20_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skipped>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</(?P=skipped)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = {"html", "head", "body", "header", "nav", "main", "article", "section", "aside", "footer", "div", "form", "ul", "ol",
              "dl", "table", "menu", "dialog", "figure", "details"}
# Elements that begin a new block of text; other elements stand inside a line.
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre",
                       "figcaption", "summary", "address", "hr", "fieldset", "legend"}
MAIN = {"article", "main"}
BOILERPLATE = {"head", "header", "nav", "aside", "footer", "form", "menu", "dialog"}
# An article inside one of these is not the page's own. Names, forms and an unclosed head around an article say nothing about it.
BOILERPLATE_AROUND = {"header", "nav", "aside", "footer", "menu", "dialog"}
# Words that name boilerplate, and words that say nothing. A class or id names boilerplate only if it has no other words:
# "share-buttons" does, "market share" and "related-work" do not.
TELLING_WORDS = set("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal newsletter "
                    "subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer comment comments reply replies disqus "
                    "related share social search".split())
EMPTY_WORDS = set("area bar block bottom box btn button buttons container content form icons inner left links list main outer page post posts "
                  "right section site top widget wrap wrapper".split())
LABEL_WORD = re.compile(r"[^\W_]+")


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path of containers, text) of every block of a page, in order; containers are ``name`` or ``name.attributes``."""
    path: list[str] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        line = " ".join("".join(text).split())
        text.clear()
        if line:
            yield tuple(path), line

    for token in TOKEN.finditer(page):
        text.append(html.unescape(page[at:token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from flush()
        if name in CONTAINERS:
            if not token["close"]:
                labels = [a or b or c for _, a, b, c in ATTRIBUTE.findall(token["attributes"])] if token["attributes"] else []
                path.append(".".join([name, *labels]))
                yield tuple(path), ""
            else:
                open_at = [i for i, opened in enumerate(path) if opened.partition(".")[0] == name]
                del path[open_at[-1] if open_at else len(path):]
    text.append(html.unescape(page[at:]))
    yield from flush()


def is_boilerplate(container: str, in_main: bool) -> bool:
    """Whether a container's element or label names boilerplate; an article's own header holds its headline."""
    name, *labels = container.split(".")
    if name in BOILERPLATE:
        return not (in_main and name == "header")
    found = [set(LABEL_WORD.findall(label.lower())) for label in labels]
    return name not in MAIN | {"html", "body"} and any(words & TELLING_WORDS and words <= TELLING_WORDS | EMPTY_WORDS for words in found)


def main_text(page: str, constant: frozenset[str]) -> str:
    """The text in the page's remaining slots; ``constant`` are the template's paths with unchanging text."""
    kept: list[tuple[bool, str]] = []
    has_main = False
    judged: dict[tuple[str, ...], tuple[bool, bool]] = {}
    for path, line in blocks(page):
        if path not in judged:
            inside = [i for i, c in enumerate(path) if c.partition(".")[0] in MAIN]
            around, within = (path[:inside[0]], path[inside[0] + 1:]) if inside else ((), path)
            dropped = any(c.partition(".")[0] in BOILERPLATE_AROUND for c in around) or any(is_boilerplate(c, bool(inside)) for c in within)
            if constant:
                # What surrounds the article can be unchanging where only adverts beside it vary.
                first = inside[0] + 1 if inside else 0
                dropped |= any("/".join(path[:i + 1]) in constant for i in range(first, len(path)))
            judged[path] = dropped, bool(inside)
        dropped, in_main = judged[path]
        if line and not dropped:
            has_main |= in_main
            kept.append((in_main, line))
    return "\n".join(line for in_main, line in kept if in_main or not has_main)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def text_hash(lines: Iterable[str]) -> int:
    digest = hashlib.blake2b("\n".join(lines).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def page_containers(pages: DataFrame) -> DataFrame:
    """(host, page, path, parent, times, content, whole): each container of each page and how often it occurs.

    ``content`` is a hash of its text and ``whole`` one of the text it is a part of: that of the article and main
    elements for what stands in them, else the page's.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, source in zip(batch["host"], batch["page"], batch["html"]):
                times: dict[str, int] = {}
                texts: dict[str, list[str]] = {}
                lines: list[str] = []
                main_lines: list[str] = []
                inside_main: set[str] = set()
                for path, line in blocks(source or ""):
                    in_main = any(c.partition(".")[0] in MAIN for c in path)
                    if not line:
                        times["/".join(path)] = times.get("/".join(path), 0) + 1
                        if in_main:
                            inside_main.add("/".join(path))
                        continue
                    lines.append(line)
                    if in_main:
                        main_lines.append(line)
                    for i in range(len(path)):
                        texts.setdefault("/".join(path[:i + 1]), []).append(line)
                whole, main_whole = text_hash(lines), text_hash(main_lines)
                rows += [(host, page, p, p.rpartition("/")[0], n, text_hash(texts.get(p, ())), main_whole if p in inside_main else whole)
                         for p, n in times.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "parent", "times", "content", "whole"])

    return pages.mapInPandas(read, "host string, page long, path string, parent string, times long, content long, whole long")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, constant): the paths of each host's template whose text never changes."""
    containers = page_containers(pages)
    paths = stored(containers.groupBy("host", "path", "parent").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"),
        # Copies of a page show nothing: the text around an unchanging part must vary.
        ((F.min("content") == F.max("content")) & (F.countDistinct("whole") >= MIN_CONSTANT_PAGES)).alias("unchanging")), "containers")
    sizes = paths.groupBy("host").agg(F.max("pages").alias("host_pages"))
    frequent = paths.join(sizes, "host").filter(F.col("pages") >= MIN_SHARE * F.col("host_pages"))
    classes = frequent.groupBy("host", "vector").agg(
        F.first("pages").alias("pages"), F.collect_list(F.struct("path", "parent", "unchanging")).alias("members"))
    outer = frequent.select("host", F.col("path").alias("parent"), F.col("pages").alias("parent_pages"))
    nested = (classes.select("host", "pages", F.explode("members").alias("m")).select("host", "pages", "m.*")
              .join(outer, ["host", "parent"], "left")
              .filter((F.col("parent") == "") | (F.col("parent_pages") >= F.col("pages"))))
    constant = F.when(F.col("unchanging") & (F.col("parent") != ""), F.col("path"))
    return nested.groupBy("host").agg(F.collect_list(constant).alias("constant"))


def extract_page_text(pages: DataFrame, url: str = "url", source: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``into``: blocks in page order, one per line."""
    hosted = pages.withColumn("__host", host_of(F.col(url)))
    templates = stored(deduce_templates(hosted.select(
        F.col("__host").alias("host"), F.xxhash64(F.col(url), F.col(source)).alias("page"), F.col(source).alias("html"))), "templates")

    @F.pandas_udf("string")
    def text_of(sources: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(s or "", frozenset(() if c is None else c)) for s, c in zip(sources, constants)], dtype=object)

    constants = templates.select(F.col("host").alias("__host"), F.col("constant").alias("__constant"))
    return (hosted.join(small_side(constants, MAX_BROADCAST_HOSTS), "__host", "left")
            .withColumn(into, text_of(F.col(source), F.col("__constant"))).drop("__host", "__constant"))
