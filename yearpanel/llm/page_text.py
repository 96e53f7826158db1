"""Main text of web pages by template deduction.

Pages of one site share a template. Its tokens are found by how often they occur: tags
that have the same count on every page of the host form an equivalence class. The largest
class whose tags occur once a page is the outer template. Classes of several tags that
repeat together on all those pages, such as the records of a list, are nested in it. The
tags of both cut each page into slots. Where a site marks its articles, their slots are
extracted. Elsewhere every slot is that isn't in a menu, header, footer, sidebar, notice,
advert, form or comment section, except those with the same text on all pages: that text
is the template's. Pages that are all copies of each other can't show it and keep theirs.

Counts are compared by sums of hashes, which Spark adds up in parts. So no task ever
holds all pages of a host, however many it has.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.tables import if_small
from yearpanel.session import Workspace
from yearpanel.sources.tables import table_path

#: Elements whose text is never content.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "button", "textarea"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Elements that only mark words inside a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in an element's class, id or role that mark it as something beside the content.
BESIDE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "promoted", "related", "replies", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "widget", "complementary", "contentinfo", "search",
}
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_MAIN = re.compile(r"role\s*main\s*", re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def host_of(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def parts(page: str | None) -> Iterator[tuple[str, str, str]]:
    """Text and tags of a page: ("text", text, ""), ("open" or "close", element, names).
    Comments, scripts and styles are left out. Names are the words of class, id and role."""
    page, at = page or "", 0
    for found in _PART.finditer(page):
        if found.start() > at:
            yield "text", page[at : found.start()], ""
        at = found.end()
        if found[3]:
            labels = _NAMED.findall(found[4]) if "=" in found[4] and not found[2] else ()
            names = " ".join("role=main" if _MAIN.fullmatch(kind + "".join(x)) else "".join(x) for kind, *x in labels)
            yield ("close" if found[2] else "open"), found[3].lower(), names.lower()
    if at < len(page):
        yield "text", page[at:], ""


def is_beside(element: str, names: str) -> bool:
    """Whether an element's name or labels say that it isn't content. Labels of a whole page
    speak of its parts."""
    labelled = names != "" and element not in {"html", "body"}
    return element in ASIDE or (labelled and not BESIDE.isdisjoint(re.split(r"[^a-z0-9]+", names)))


def is_article(token: str) -> bool:
    """Whether a tag marks the main text."""
    element, names = _split(token)
    return (element in {"article", "main"} or "role=main" in names.split()) and not is_beside(element, names)


class Reader:
    """Walks over a page and keeps the open elements; each is (element, token). The slot is
    named by the template's tag before it."""

    def __init__(self, page: str | None, template: Iterable[str] = ()):
        self.page, self.open, self.slot = page, [], ""
        self.template = {token for token in template if _split(token)[0] not in INLINE}

    def __iter__(self):
        for kind, value, names in parts(self.page):
            if kind == "text":
                yield kind, value, ""
            elif kind == "open":
                token = f"{value} {names}".rstrip()
                if value not in VOID:
                    if value == "p":  # a paragraph ends where the next one starts
                        self._leave("p", stop=True)
                    self.open.append((value, token))
                    if token in self.template:
                        self.slot = token
                yield kind, value, token
            else:
                self._leave(value)
                yield kind, value, ""

    def _leave(self, element: str, stop: bool = False) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == element:
                closed = next((token for _, token in self.open[at:] if token in self.template), None)
                if closed is not None:
                    self.slot = f"/{closed}"
                del self.open[at:]
                return
            if stop and self.open[at][0] not in INLINE:
                return


def _count_tokens(batches):
    """Parts of each token's occurrence vector over the pages of a host."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for number, url, page in zip(batch["page_id"], batch["url"], batch["html"]):
            host, counts = host_of(url), Counter()
            for kind, _, token in Reader(page):
                if kind == "open":
                    counts[token] += 1
            for token, n in counts.items():
                vector = zlib.crc32(f"{number}:{url}:{n}".encode("utf-8", "replace"))
                row = seen.setdefault((host, token), [0, 0, 0])
                row[0] += 1
                row[1] += n
                row[2] += vector
        yield pd.DataFrame(
            [(*key, is_article(key[1]), *row) for key, row in seen.items()],
            columns=["host", "token", "article", "pages", "times", "vector"],
        )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Template of each host: ``host``, ``pages`` (how many have it), ``article`` (its tokens
    that mark the main text) and ``template`` (all its tokens).

    ``pages`` has ``page_id``, ``url`` and ``html``.
    """
    schema = "host string, token string, article boolean, pages long, times long, vector long"
    tokens = pages.select("page_id", "url", "html").mapInPandas(_count_tokens, schema)
    vectors = tokens.groupBy("host", "token", "article").agg(*[F.sum(c).alias(c) for c in ("pages", "times", "vector")])
    classes = vectors.groupBy("host", "vector", "pages", "times").agg(F.collect_list(F.struct("token", "article")).alias("tokens"))
    folder = Workspace(pages.sparkSession).path("classes")
    classes.where("pages = times or size(tokens) > 1").write.parquet(folder)
    classes = pages.sparkSession.read.parquet(folder)
    outer = classes.where("pages = times").groupBy("host").agg(
        F.max(F.struct("pages", F.size("tokens").alias("size"), "tokens")).alias("outer")
    ).select("host", "outer.pages", "outer.tokens")
    nested = classes.where("pages < times").join(outer.select("host", "pages"), ["host", "pages"])
    nested = nested.groupBy("host").agg(F.flatten(F.collect_list("tokens.token")).alias("nested"))
    return outer.join(nested, "host", "left").select(
        "host",
        "pages",
        F.transform(F.filter("tokens", lambda t: t["article"]), lambda t: t["token"]).alias("article"),
        F.concat("tokens.token", F.coalesce("nested", F.array().cast("array<string>"))).alias("template"),
    )


def _count_slots(batches):
    """Least and greatest checksum of a slot's text, wherever it occurs on the pages of a host."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for host, page, template in zip(batch["host"], batch["html"], batch["template"]):
            found = set()
            for slot, pieces in groupby(content(page, set(), template), itemgetter(0)):
                words = "".join(text for _, text in pieces).split()
                if words:
                    text = zlib.crc32(" ".join(words).encode("utf-8", "replace"))
                    row = seen.setdefault((host, slot), [0, text, text])
                    row[0] += slot not in found
                    row[1], row[2] = min(row[1], text), max(row[2], text)
                    found.add(slot)
        yield pd.DataFrame([(*key, *row) for key, row in seen.items()], columns=["host", "slot", "found", "least", "most"])


def template_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Slots whose text belongs to the template, for hosts that mark no article: ``host``,
    ``fixed``. ``pages`` has ``host`` and ``html``. It takes three pages to tell."""
    unmarked = templates.where((F.size("article") == 0) & (F.col("pages") >= 3))
    texts = pages.join(if_small(unmarked, 50_000), "host").select("host", "html", "template").mapInPandas(
        _count_slots, "host string, slot string, found long, least long, most long"
    )
    slots = texts.groupBy("host", "slot").agg(
        F.sum("found").alias("found"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    same = (F.col("found") >= F.col("pages")) & (F.col("least") == F.col("most"))
    compared = slots.join(if_small(unmarked.select("host", "pages"), 50_000), "host").withColumn("same", same)
    hosts = compared.groupBy("host").agg(F.collect_list(F.when(F.col("same"), F.col("slot"))).alias("fixed"), F.every("same").alias("copies"))
    return hosts.where("not copies").select("host", "fixed")


def content(page: str | None, article: set[str], template: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Text of a page that may be content, each with its slot. Blocks are parted by line breaks."""
    reader = Reader(page, template)
    for kind, value, _ in reader:
        if kind == "text":
            inside, beside = not article, False
            for element, token in reader.open:
                if element in HIDDEN:
                    break
                if token in article:
                    inside, beside = True, False  # labels of what surrounds an article speak of its other parts
                elif element in ASIDE or (element == "header" and not (inside and article)):
                    break
                elif is_beside(*_split(token)):
                    beside = True
            else:
                if inside and not beside:
                    yield reader.slot, " ".join(f"|{entities.unescape(value)}|".split())[1:-1]
        elif value not in INLINE:
            yield reader.slot, "\n"


def main_text(page: str | None, article: set[str], template: Iterable[str], fixed: set[str]) -> str:
    """Text in the slots of a page that hold content, one line per block."""
    text = "".join(text for slot, text in content(page, article, template) if text == "\n" or slot not in fixed)
    return "\n".join(line for line in (" ".join(b.split()) for b in text.split("\n")) if line)


def _split(token: str) -> tuple[str, str]:
    element, _, names = token.partition(" ")
    return element, names


def _extract(batches):
    for batch in batches:
        known = [[[] if x is None else x for x in batch[c]] for c in ("article", "template", "fixed")]
        texts = [
            main_text(page, set(article), template if len(fixed) else (), set(fixed))
            for page, article, template, fixed in zip(batch["html"], *known)
        ]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts}).astype({"page_id": "Int64"})


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks are
    lines; white space inside a block becomes one space, character references are
    decoded. Null or empty html gives an empty text. Pages without a valid URL count as
    one host. Repeated pages each get a row.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    space = Workspace(pages.sparkSession)
    deduce_templates(pages).write.parquet(space.path("templates"))
    templates = pages.sparkSession.read.parquet(space.path("templates"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.withColumn("host", host)
    template_slots(pages, templates).write.parquet(space.path("slots"))
    templates = templates.join(pages.sparkSession.read.parquet(space.path("slots")), "host", "left")
    joined = pages.join(if_small(templates, 50_000), "host", "left")
    texts = joined.select("page_id", "url", "html", "article", "template", "fixed").mapInPandas(
        _extract, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract(spark.read.parquet(table_path(root, "pages")))
