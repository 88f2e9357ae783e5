"""Extracting the main text of web pages with wrappers inferred per host.

Pages of one host come from one template.  Each page becomes a tree of its
block elements in which neighbours of equal shape are one repeated group, and
the shapes of a host are aligned one after the other: children that match are
merged, those that only one side has become optional, and texts become slots.
The result is a regular expression without alternatives, the wrapper.  Its text
slots tell which element holds the article on that host; what stands in it,
without menus, notices, adverts, forms and comments, is the main text.  Where no
element holds the article, texts that most pages of the host repeat belong to
the template, and the slots whose text varies are the main text.
"""

from __future__ import annotations

import json
import re
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerframe.llm.frames import map_batches, staged

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|template|noscript|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_ASIDE = frozenset("nav header footer aside form script style head button select menu dialog iframe object".split())
_ASIDE_NAME = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter|"
               r"notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)")
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_NAME}(?:$|[\s_-])", re.I)
# Within the article a name counts only as a whole: "comments" stands aside there, "menu-planning" does not.
_WHOLE_NAMES = re.compile(rf"(?:^|\s){_ASIDE_NAME}(?:$|\s)", re.I)
_MAIN = ("article", "main")
_DEEPEST = 60


def _events(html: str):
    """Opened elements as ("<", tag, names), closed ones as (">", tag, ""), texts as ("#", text, "")."""
    end = 0
    for token in _TOKENS.finditer(html):
        if token.start() > end:
            yield "#", html[end:token.start()], ""
        end = token.end()
        if tag := (token[3] or "").lower():
            if token[2]:
                yield ">", tag, ""
            else:
                yield "<", tag, " ".join("".join(found) for found in _NAMES.findall(token[4])) if token[4] else ""
    if end < len(html):
        yield "#", html[end:], ""


def _is_aside(tag: str, names: str, in_article: bool = False) -> bool:
    return tag in _ASIDE or bool(names and tag not in ("body", *_MAIN) and (_WHOLE_NAMES if in_article else _ASIDE_NAMES).search(names))


def page_shape(html: str) -> list:
    """The tree of block elements as [name, mark, children]; marks: "" once, "+" repeated, "?" optional."""
    root = ["", "", []]
    open_elements = [root]  # elements nested deeper than 60 levels count as part of the one around them
    for kind, tag, names in _events(html):
        if kind == "#":
            if tag.strip() and ["#", "", []] not in open_elements[-1][2][-1:]:
                open_elements[-1][2].append(["#", "", []])
        elif tag in _INLINE or tag in _VOID:
            continue
        elif kind == "<":
            if tag in _CLOSED_BY_NEXT and open_elements[-1][0].partition(" ")[0] == tag:
                _collapse(open_elements.pop()[2])
            if len(open_elements) > _DEEPEST:
                continue
            element = [f"{tag} {names}".strip(), "", []]
            open_elements[-1][2].append(element)
            open_elements.append(element)
        elif any(element[0].partition(" ")[0] == tag for element in open_elements[1:]):
            while _collapse((closed := open_elements.pop())[2]) or closed[0].partition(" ")[0] != tag:
                pass
    while open_elements:
        _collapse(open_elements.pop()[2])
    return root


def _collapse(children: list) -> None:
    """Turn runs of elements with the same name into one repeated group."""
    kept: list = []
    for child in children:
        if kept and kept[-1][0] == child[0]:
            kept[-1] = [child[0], "+", align(kept[-1][2], child[2])]
        else:
            kept.append(child)
    children[:] = kept


def align(left: list, right: list) -> list:
    """Merge two lists of children; what only one of them has is optional."""
    if left == right:
        return left
    merged: list = []
    matcher = SequenceMatcher(None, [child[0] for child in left], [child[0] for child in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [[x[0], max(x[1], y[1]), align(x[2], y[2])] for x, y in zip(left[a:b], right[c:d])]
        else:
            merged += [[name, mark if mark == "+" else "?", inside] for name, mark, inside in left[a:b] + right[c:d]]
    _collapse(merged)
    return merged


def main_element(wrapper: list) -> str:
    """The tag that holds the article on pages of this wrapper; empty if neither ``article`` nor ``main`` does.

    An article that has all text slots of the ``main`` around it is the closer
    fit; where ``main`` holds text beside articles, they are only parts or teasers.
    """
    found, beside = set(), False
    waiting = [(wrapper, False)]
    while waiting:
        (name, _, inside), in_main = waiting.pop()
        tag, _, names = name.partition(" ")
        if _is_aside(tag, names, in_main):
            continue
        beside |= in_main and tag == "#"
        found.add(tag)
        # Articles are not searched on: slots in them are not beside them.
        waiting += [(child, False if tag == "article" else in_main or tag == "main") for child in inside]
        if tag == "article" and not in_main:
            found.add("article outside")
    if "main" in found and (beside or "article outside" in found):
        return "main"
    return next((tag for tag in _MAIN if tag in found), "")


def page_blocks(html: str | None, element: str) -> tuple[list[str], bool]:
    """The text blocks inside the element, or of the whole page if it lacks that element, and whether it has it."""
    blocks, parts, fallback = [], [], []
    open_elements: list[tuple[str, bool, bool]] = []

    def end_block() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                (blocks if inside else fallback).append(text)
            parts.clear()

    aside, inside, seen = False, False, False
    for kind, tag, names in _events(html or ""):
        if kind == "#":
            if not aside:
                parts.append(tag)
        elif tag in _INLINE:
            continue
        else:
            end_block()
            if tag in _VOID:
                continue
            if kind == "<":
                if tag in _CLOSED_BY_NEXT and open_elements and open_elements[-1][0] == tag:
                    _, aside, inside = open_elements.pop()
                open_elements.append((tag, aside, inside))
                aside, inside = aside or _is_aside(tag, names, inside), inside or tag == element
                seen |= inside and not aside
            elif any(opened[0] == tag for opened in open_elements):
                while (closed := open_elements.pop())[0] != tag:
                    pass
                _, aside, inside = closed
    end_block()
    return (blocks, True) if seen else (fallback, False)


def main_text(html: str | None, element: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page: what its host's element holds, or all but the texts of the template if it has no such element."""
    blocks, found = page_blocks(html, element)
    return " ".join(blocks if found else [block for block in blocks if _print(block) not in template])


def _print(block: str) -> int:
    return int.from_bytes(blake2b(block.encode(), digest_size=8).digest(), "little", signed=True)


def _aligned(shapes: list[str]) -> str:
    """One wrapper for all shapes, each given as text."""
    first, *others = sorted(shapes)
    wrapper = json.loads(first)
    for shape in others:
        wrapper = align(wrapper, json.loads(shape))
    return json.dumps(wrapper)


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html", task_shapes: int = 500) -> DataFrame:
    """``host``, ``wrapper`` (as text) and ``element`` for every host, from the shapes of all its pages.

    Pages of a host mostly share a few shapes, so equal ones are counted where
    they are read and a host with very many pages sends only its different
    shapes.  A host with more than ``task_shapes`` of them is aligned in parts
    of about that size, and the parts' wrappers in further rounds.  Pages without an address belong to the host "".
    """
    def shapes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [json.dumps(page_shape(value or "")[2]) for value in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "shape"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"host": table.column("host")[:1], "shape": pa.array([_aligned(table.column("shape").to_pylist())], pa.string())})

    def name_element(batch: pa.RecordBatch) -> pa.RecordBatch:
        elements = [main_element(["", "", json.loads(wrapper)]) for wrapper in batch.column("shape").to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(elements, pa.string())], ["host", "wrapper", "element"])

    rows = pages.select(host_of(url).alias("host"), F.col(html).alias("html"))
    found, parts = map_batches(rows, shapes, "host string, shape string").distinct(), 0
    while parts != 1:
        found = staged(found)
        most = found.groupBy("host").count().agg(F.max("count")).first()[0] or 1
        parts = -(-most // task_shapes)
        found = found.withColumn("part", F.pmod(F.xxhash64("shape"), F.lit(parts))).groupBy("host", "part").applyInArrow(
            merge, "host string, shape string")
    return map_batches(found, name_element, "host string, wrapper string, element string")


def host_of(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def template_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: fingerprints of the blocks that over half of a host's pages repeat, of three pages or more.

    ``pages`` has ``host`` and ``html``.  A host can have no more such blocks than twice its mean number of blocks a page.
    """
    def blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for row, html in enumerate(batch.column("html").to_pylist()):
            prints = {None, *map(_print, page_blocks(html, "")[0])}  # None counts the page itself
            rows += [row] * len(prints)
            found += prints
        return pa.RecordBatch.from_arrays([batch.column("host").take(pa.array(rows, pa.int64())), pa.array(found, pa.int64())], ["host", "block"])

    counts = staged(map_batches(pages, blocks, "host string, block long").groupBy("host", "block").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.where("block is null and n >= 3").select("host", F.col("n").alias("pages"))
    return counts.where("block is not null").join(totals, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("block").alias("template"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", broadcast_hosts: int = 1_000_000) -> DataFrame:
    """Every page with ``main_text``; an input column of that name is replaced.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined in page order by one space.  A page without the
    element its host uses is taken whole, without what stands aside; so are the
    pages of hosts without such an element, and there the texts that most pages
    repeat are left out too.  Null pages have empty texts, and repeated rows have
    equal ones.  The table of hosts is broadcast up to a number of rows and
    joined by a shuffle beyond it.
    """
    columns = [c for c in pages.columns if c != "main_text"]
    hosts = staged(infer_wrappers(pages, url, html).select("host", "element"))
    small = hosts.limit(broadcast_hosts + 1).count() <= broadcast_hosts
    sized = F.broadcast if small else (lambda table: table)
    plain = hosts.where("element = ''")
    if not plain.isEmpty():
        unmarked = pages.select(host_of(url).alias("host"), F.col(html).alias("html")).join(sized(plain.select("host")), "host", "left_semi")
        hosts = staged(hosts.join(template_texts(unmarked), "host", "left"))
    else:
        hosts = hosts.withColumn("template", F.lit(None).cast("array<bigint>"))
    joined = pages.select(F.struct(*columns).alias("row"), host_of(url).alias("host")).join(sized(hosts), "host").select("row", "element", "template")

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch.column("row").field(html).to_pylist(), batch.column("element").to_pylist(), batch.column("template").to_pylist())
        texts = [main_text(page, element, frozenset(template or ())) for page, element, template in rows]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])

    found = map_batches(joined, extract, StructType([joined.schema["row"], StructField("main_text", StringType())]))
    return found.select(*(F.col("row")[c].alias(c) for c in columns), "main_text")
