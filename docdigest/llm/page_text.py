"""Main text of web pages by wrapper induction.

The pages of a host come from one program, so most of their markup is alike.
The commonest outline of a host is aligned with those of all its pages by simple
tree matching.  Texts that stay the same in a slot are the host's template; those
that vary are content.  Menus, adverts, notices, forms, comments and the like,
which may vary too, are told by their element or class.  Where a host has too few
pages for a wrapper, or its pages are copies of one article, ``article`` and
``main`` elements tell what is content.
"""

from __future__ import annotations

import html
import re
import sys
from zlib import crc32

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import arrow_column, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A text belongs to the template if at least this share of the host's pages with that slot has it there ...
CONSTANT_SHARE = 0.9
#: ... and this many different pages do.
MIN_PAGES = 3
# Largest number of hosts whose wrappers are broadcast; each takes a few hundred bytes.
MAX_BROADCAST_HOSTS = 20_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset("article main".split())
# Articles inside these are teasers.  Forms aren't among them, since some sites wrap the whole page in one.
FIRM_ASIDE = frozenset("nav header footer aside button select dialog menu".split())
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark an element as something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav "
    "navbar navigation breadcrumb breadcrumbs pagination cookie cookies consent gdpr notice popup modal newsletter subscribe "
    "signup login search header masthead footer contentinfo complementary comment comments disqus replies respond related "
    "recommended share sharing social widget".split())
#: Words that go with those above in names such as "related-posts" and "article-comments".
FURNITURE_NAMES = frozenset(
    "area article articles bar block bottom box button buttons container content form icons inner item items left link links "
    "list page panel post posts reader right section site slot stories top unit user wrap wrapper zone".split())


def attributes(tag: str) -> dict[str, str]:
    """The attributes of a tag by their names in lower case; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(tag):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def names_aside(names: list[list[str]], content: bool) -> bool:
    """Whether a class, id or role, cut into words, marks something other than the article.

    Outside articles one telling word is enough.  Inside, all words of the name
    must fit: "related-posts" is an aside there, "related-work" is not.
    """
    if not content:
        return any(not ASIDE_NAMES.isdisjoint(words) for words in names)
    # An article's own headline may be called its header.
    telling = ASIDE_NAMES - {"header", "masthead"}
    return any(not telling.isdisjoint(words) and telling | FURNITURE_NAMES >= set(words) for words in names)


def blocks(page: str) -> list[tuple[int, str, bool, str]]:
    """The blocks of a page outside asides: depth, path of elements, whether in an article, and text."""
    out: list[tuple[int, str, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # element, label, aside, content
    text: list[str] = []

    def close_block() -> None:
        if text:
            words = " ".join("".join(text).split())
            text.clear()
            if words and not stack[-1][2]:
                out.append((len(stack), "/".join(s[1] for s in stack[1:]), stack[-1][3], words))

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at and not stack[-1][2]:
            piece = page[at:token.start()]
            text.append(html.unescape(piece) if "&" in piece else piece)
        at = token.end()
        element = token[3]
        if element is None:
            continue
        element = element.lower()
        if element in INLINE:
            continue
        close_block()
        if token[2]:
            if any(s[0] == element for s in stack):
                while stack.pop()[0] != element:
                    pass
        elif element not in VOID:
            for single in ("p", "li") if element == "li" else ("p",):
                if stack[-1][0] == single:  # its end tag may be left out
                    stack.pop()
            own = attributes(token[4])
            names = [re.findall(r"[a-z0-9]+", name) for a in ("class", "id", "role") for name in own.get(a, "").lower().split()]
            _, _, aside, content = stack[-1]
            if element in CONTENT:
                teaser = element == "article" and any(s[0] in FIRM_ASIDE for s in stack)
                aside, content = aside and (content or teaser), True
            aside = (aside or (element in ASIDE and not (element == "header" and content))
                     or element not in ("body", "html") and names_aside(names, content)
                     or "hidden" in own or bool(HIDDEN_STYLE.search(own.get("style", ""))))
            name = next((words[0].rstrip("0123456789") for words in names if words), "")
            stack.append((element, f"{element}.{name}" if name else element, aside, content))
    if at < len(page) and not stack[-1][2]:
        text.append(html.unescape(page[at:]))
    close_block()
    return out


def outline(found: list[tuple[int, str, bool, str]]) -> dict[str, list[int]]:
    """The slots of a page in order: each path with the hashes of its different texts.

    Repeated siblings share a slot, so the outline stays small however long the
    page is, and lists and texts of different length can be aligned.
    """
    slots: dict[str, dict[int, None]] = {}
    for _, path, _, text in found:
        slots.setdefault(path, {})[_text_hash(text)] = None
    return {path: list(texts) for path, texts in slots.items()}


def _text_hash(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def _tree(paths: list[str]) -> list:
    """Nested lists ``[label, number or None, children]`` from paths."""
    root: list = ["", None, []]
    for number, path in enumerate(paths):
        at = root
        for label in path.split("/"):
            child = next((c for c in at[2] if c[0] == label), None)
            if child is None:
                child = [label, None, []]
                at[2].append(child)
            at = child
        at[1] = number
    return root


def match_trees(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that can be matched in order and level by level, and the numbered pairs."""
    if a[0] != b[0]:
        return 0, []
    width = len(b[2])
    row: list[tuple[int, tuple]] = [(0, ())] * (width + 1)
    for x in a[2]:
        new = [(0, ())]
        for j, y in enumerate(b[2]):
            best = max(row[j + 1], new[j], key=lambda r: r[0])
            if x[0] == y[0]:
                n, pairs = match_trees(x, y)
                if row[j][0] + n > best[0]:
                    best = row[j][0] + n, (row[j][1], pairs)
            new.append(best)
        row = new
    pairs = [(a[1], b[1])] if a[1] is not None and b[1] is not None else []
    chain = row[width][1]
    while chain:
        chain, more = chain
        pairs += more
    return row[width][0] + 1, pairs


def aligned(paths: list[str], reference: list[str]) -> dict[int, int]:
    """For each slot that has a counterpart in ``reference``, the number of that slot."""
    if paths == reference:
        return {i: i for i in range(len(paths))}
    depth = max((p.count("/") for p in (*paths, *reference)), default=0)
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * depth + 1000))
    return dict(match_trees(_tree(paths), _tree(reference))[1])


def main_text(page: str | None, reference: list[str], template: set[tuple[int, int]]) -> str:
    """The text of one page; ``template`` has the constant texts of the reference's slots, as hashes."""
    found = blocks(page or "")
    inside = sum(len(text) for _, _, content, text in found if content)
    if not template:
        return "\n".join(text for _, _, content, text in found if content or not inside)
    paths = list(dict.fromkeys(path for _, path, _, _ in found))
    slots = {paths[i]: j for i, j in aligned(paths, reference).items()}
    constant = [(slots.get(path), _text_hash(text)) in template for _, path, _, text in found]
    # An article that is mostly the same on all pages is the content of copies, not template.
    copied = 2 * sum(len(b[3]) for b, same in zip(found, constant) if same and b[2]) > inside
    return "\n".join(b[3] for b, same in zip(found, constant) if not same or copied and b[2])


NODES = "array<struct<path: string, texts: array<bigint>>>"


@arrow_column(NODES)
def outline_column(pages: pa.Array) -> pa.Array:
    found = [[{"path": p, "texts": t} for p, t in outline(blocks(x.as_py() or "")).items()] for x in pages]
    return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("texts", pa.list_(pa.int64()))])))


@arrow_column("array<struct<node: int, text: bigint>>")
def aligned_column(nodes: pa.Array, references: pa.Array) -> pa.Array:
    """The texts in each slot of the reference, and a null for the slot itself."""
    out = []
    for x, y in zip(nodes, references):
        own = x.as_py()
        out.append([{"node": j, "text": text} for i, j in aligned([n["path"] for n in own], y.as_py()).items()
                    for text in (None, *own[i]["texts"])])
    return pa.array(out, pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64())])))


@arrow_column("string")
def main_text_column(pages: pa.Array, references: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(x.as_py(), y.as_py() or [], {(n["node"], n["text"]) for n in z.as_py() or ()})
                     for x, y, z in zip(pages, references, templates)], pa.string())


def induce_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One wrapper per host: the slots of a ``reference`` outline and their constant texts as ``template``.

    All pages of a host count, equal outlines once.  Hosts with fewer than
    three different pages, and those whose texts all vary, have no wrapper.
    """
    outlines = stage(pages.select(host_of(url).alias("host"), outline_column(F.col(page)).alias("nodes"))
                     .filter("host is not null and size(nodes) > 0").distinct(), "outlines")
    layouts = outlines.groupBy("host", F.col("nodes.path").alias("paths")).agg(F.count(F.lit(1)).alias("n"))
    references = stage(layouts.groupBy("host").agg(
        F.sum("n").alias("n_pages"), F.max(F.struct("n", "paths"))["paths"].alias("reference")
    ).filter(F.col("n_pages") >= MIN_PAGES), "references")
    votes = stage(outlines.join(_small(references), "host")
                  .select("host", F.explode(aligned_column("nodes", "reference")).alias("v"))
                  .groupBy("host", "v.node", "v.text").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_PAGES), "votes")
    slots = votes.filter("text is null").select("host", "node", F.col("n").alias("n_slot"))
    template = (votes.filter("text is not null").join(slots, ["host", "node"]).filter(F.col("n") >= CONSTANT_SHARE * F.col("n_slot"))
                .groupBy("host").agg(F.collect_list(F.struct("node", "text")).alias("template")))  # no more than a page has blocks
    return stage(references.join(template, "host").select("host", "reference", "template"), "wrappers")


def host_of(url: str):
    """The host in a URL, in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(F.col(url), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return F.when(host != "", host)


def _small(wrappers: DataFrame) -> DataFrame:
    return F.broadcast(wrappers) if wrappers.count() <= MAX_BROADCAST_HOSTS else wrappers


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: ``key``, ``url`` and ``text``, one row per input row.

    Character references are decoded and white space inside a block becomes
    one space; blocks are joined by line feeds.  A page without content, an
    empty or a null one gives an empty text.  A page without a host has no
    template.
    """
    wrappers = induce_wrappers(pages, url, page)
    rows = pages.select(F.col(key), F.col(url), F.col(page).alias("page"), host_of(url).alias("host"))
    return rows.join(_small(wrappers), "host", "left").select(
        key, url, main_text_column("page", "reference", "template").alias("text"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of the table ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
