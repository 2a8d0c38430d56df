"""Main text of web pages, by wrappers inferred for each host.

Pages of a host come from templates.  A page is read as a stream of structural
tags and text slots, and the streams of a host are aligned one after the other:
what all have in common stays, a group that only some have becomes optional, and
neighbouring copies of a group become one repeated group.  The result is a
regular expression without alternatives, the host's *wrapper*.  It tells where
the article is: below an article or main element or, where a page has none, in
the smallest element that covers all slots whose text differs between the host's
pages.  Text that all pages have in the same slot is the template's.  Of a single
page, or of copies of one, no text is known to be the template's, so all of it counts.

Streams of one shape are merged where they are read.  A host's shapes are merged
in rounds of groups of bounded size, so a host with a third of all pages is no
larger a group than others.

Menus, headers, footers, side bars, notices, adverts, forms and comments are told
by their elements and by their classes and ids, also within an article.  An element
that holds the page's main element or its only articles is none of these, nor is a
form that holds half of the page's text.  Where such a word only helps to name an
element ("share-price"), its texts are left out only if they are the template's.
The headings in an article's own header are part of the article.  A block ends where a block element begins or
ends; its white space becomes single spaces.  Null and empty pages have an empty
text; pages without a readable host are treated as one host.
"""

from __future__ import annotations

import json
import re
from base64 import b64encode
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlane.llm.textspans import slices
from ledgerlane.session import materialize

#: So many shapes of a host's pages are merged by one task at a time, on average.
GROUP = 64

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q s samp small source"
    " span strike strong sub sup svg time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("aside button dialog footer form head header menu nav select".split())
#: Words in classes and ids of elements beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header menu nav navbar navigation newsletter notice notices popup promo related replies reply respond share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of what an element holds: "share-buttons" are named for sharing.
HOLDER_WORDS = frozenset(
    "area bar block box button buttons container form group holder inner item items label link links list outer panel posts"
    " section signup slot unit wrap wrapper zone".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: Words of names that say what an element has or lacks ("has-sidebar"), and of names of layouts ("content-sidebar").
HAVING = frozenset("has have no with without".split())
LAYOUT_WORDS = frozenset("article body content layout main page post".split())
#: Elements whose begin tag ends open elements, up to the element that holds them all.
IMPLIED_ENDS = (
    {"li": (("li",), ("ul", "ol", "menu", "td", "th")), "option": (("option",), ("select",))}
    | dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "td", "th")))
    | dict.fromkeys(("td", "th"), (("td", "th"), ("table", "tr")))
    | {"tr": (("tr", "td", "th"), ("table",))}
    | dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr"), ("table",)))
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold one piece of a text, which goes on in those beside them.
TEXT_ELEMENTS = HEADINGS | frozenset("blockquote dd dt figcaption li p pre td th".split())
_RAW = "script|style|noscript|template|iframe|object|textarea|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


def _beside(name: str, rest: str) -> int:
    """How sure an element is beside the article: 0 not at all, 1 by a part of a name, 2 a form, 3 by a whole name, 4 a comment."""
    sure = 0 if name not in ASIDE else 2 if name == "form" else 3
    if name in ("html", "body"):
        return sure
    for m in _NAMED.finditer(rest):
        for token in (m[1] or m[2] or m[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z0-9]+", token) if w]
            if ASIDE_WORDS.isdisjoint(words) or not HAVING.isdisjoint(words):
                continue
            telling = [w for w in words if w not in HOLDER_WORDS and not w.isdigit()][-1]
            whole = telling in ASIDE_WORDS and LAYOUT_WORDS.isdisjoint(words)
            sure = max(sure, 1 if not whole else 4 if telling in COMMENT_WORDS else 3)
    return sure


def _skipped(names: list[str], parents: list[int], sure: list[int], sizes: list[int]) -> list[bool]:
    """Which elements are beside the article; ``sizes`` is the text outside links directly in each."""
    def within(values: list[int]) -> list[int]:  # sums over all that an element holds; parents come before children
        sums = list(values)
        for e in range(len(sums) - 1, 0, -1):
            sums[parents[e]] += sums[e]
        return sums

    # Headers of an article and the groups in them, whose headings belong to it.
    inside, heads = [False] * len(names), [False] * len(names)
    for e in range(1, len(names)):
        inside[e] = inside[parents[e]] or names[e] in ("article", "main")
        heads[e] = (names[e] == "header" and inside[e]) or (heads[parents[e]] and names[e] in ("div", "hgroup") and sure[e] < 2)

    def below(marked: list[bool]) -> list[bool]:
        hidden = list(marked)  # also hides headings
        for e in range(1, len(marked)):
            hidden[e] = hidden[parents[e]] or (marked[e] and not heads[e])
            marked[e] = hidden[e] or marked[e] or (marked[parents[e]] and names[e] not in HEADINGS)
        return marked

    mains = within([int(n == "main") for n in names])
    sure = [0 if m else s for m, s in zip(mains, sure)]
    total = sum(sizes)
    if not any(n in ("article", "main") and not gone for n, gone in zip(names, below([s > 1 for s in sure]))):
        comments = below([s == 4 for s in sure])
        articles = within([int(n == "article" and not c) for n, c in zip(names, comments)])
        held = within(sizes)
        sure = [0 if a and 2 * h >= total else s for a, h, s in zip(articles, held, sure)]
    surely = below([s > 2 for s in sure])
    left = within([0 if gone else size for gone, size in zip(surely, sizes)])
    return below([s > 2 or (s == 2 and (2 * held < left[0] or not held)) for s, held in zip(sure, left)])


def read_page(html: str) -> Iterator[tuple[str, str, tuple[int, ...], str]]:
    """(kind, path, place, text) of a page outside the elements beside the article.

    Kinds are ``open`` and ``close`` for block elements, ``text`` and ``link``
    for text outside and inside links.  ``path`` names the open block elements,
    with a question mark after those whose names make them doubtful, and
    ``place`` has their numbers on the page.  An element without an end tag ends where the next of its kind begins or its
    parent ends.
    """
    names, parents, paths, places, sure, sizes = [""], [0], [""], [()], [0], [0]  # by element; 0 is the page
    events: list[tuple[str, int, str]] = []
    at, now, link = 0, 0, -1  # link: the element in which the open link began
    for m in [*_MARKUP.finditer(html), None]:
        until = m.start() if m else len(html)
        if until > at:
            events.append(("text" if link < 0 else "link", now, html[at:until]))
            if link < 0:
                sizes[now] += len(html[at:until].strip())
        if not m:
            break
        at, name = m.end(), (m["name"] or "").lower()
        if m["raw"] or name == "br":
            events.append(("text" if link < 0 else "link", now, " "))
        elif name == "a":
            link = -1 if m["end"] else now
        elif name and name not in INLINE:
            if m["end"]:
                ended = now
                while ended and names[ended] != name:
                    ended = parents[ended]
                now = parents[ended] if ended else now
            else:
                if names[now] == "p":
                    now = parents[now]
                ends, holders = IMPLIED_ENDS.get(name, ((), ()))
                above = now if ends else 0
                while above and names[above] not in holders:
                    now = parents[above] if names[above] in ends else now
                    above = parents[above]
                if name not in VOID:
                    names.append(name)
                    parents.append(now)
                    places.append((*places[now], len(places)))
                    sure.append(_beside(name, m["rest"]))
                    doubtful = "?" if sure[-1] == 1 and name not in TEXT_ELEMENTS | {"article", "main"} else ""
                    paths.append(f"{paths[now]}/{name}{doubtful}" if now else name + doubtful)
                    sizes.append(0)
                    now = len(names) - 1
            link = -1 if link > now else link
            events.append(("close" if m["end"] else "open", now, name))
    skipped = _skipped(names, parents, sure, sizes)
    for kind, element, text in events:
        if not skipped[element]:
            yield kind, paths[element], places[element], text
        elif kind == "open":
            yield "close", paths[parents[element]], places[parents[element]], text


def read_blocks(html: str) -> Iterator[tuple[str, str, tuple[int, ...], str]]:
    """As ``read_page``, with the parts of each block as one text, a ``link`` if nothing is outside links; no ends."""
    parts, plain, where = [], False, ("", ())
    for kind, path, place, text in [*read_page(html), ("close", "", (), "")]:
        if kind in ("text", "link"):
            parts.append(text)
            plain = plain or (kind == "text" and not text.isspace())
            where = path, place
            continue
        block = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if block:
            yield "text" if plain else "link", *where, block
        parts, plain = [], False
        if kind == "open":
            yield kind, path, place, ""


def text_mark(path: str, text: str) -> str:
    """A short hash of a block's text and the names of the elements around it."""
    return b64encode(blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=9).digest()).decode()


def page_stream(html: str) -> list:
    """The page's tags (``<path``) and text slots (``#path=`` and the marks of the texts in it)."""
    stream: list = []
    for kind, path, _, text in read_blocks(html):
        if kind == "open":
            stream.append(f"<{path}")
        else:
            slot = f"#{path}={text_mark(path, text)}"
            if stream and shape(stream[-1]) == f"#{path}":
                stream[-1] = _together(stream[-1], slot)
            else:
                stream.append(slot)
    return fold(stream)


def shape(node: str | list) -> str | list:
    """A node without the marks of its texts: ``#path`` is a slot whose text differs between pages."""
    if isinstance(node, list):
        return [shape(n) for n in node]
    return node.partition("=")[0] if node[0] == "#" else node


def _together(first: str | list, second: str | list) -> str | list:
    """One node for two of one shape that follow each other on a page."""
    if isinstance(first, list):
        return [_together(a, b) for a, b in zip(first, second)]
    if first[0] != "#" or "=" not in first or "=" not in second:
        return shape(first)
    return f"{first},{second.partition('=')[2]}"


def agree(one: str | list, other: str | list) -> str | list:
    """What two nodes of one shape have in common: a slot keeps its texts only where both have the same."""
    if one == other:
        return one
    return [agree(a, b) for a, b in zip(one, other)] if isinstance(one, list) else shape(one)


def fold(nodes: list, longest: int = 8) -> list:
    """``nodes`` with neighbouring copies of a group (of up to ``longest`` nodes) as one repeated group ``["+", ...]``."""
    out: list = []
    shapes: list = []  # of the nodes in out
    for node in nodes:
        out.append(node)
        shapes.append(shape(node))
        again = True
        while again:
            again = False
            for n in range(1, min(longest, len(out) - 1) + 1):
                group, before = shapes[-n:], shapes[-n - 1]
                if isinstance(before, list) and before == ["+", *group]:
                    joined = _together(out[-n - 1], ["+", *out[-n:]])
                    size = n + 1
                elif len(out) >= 2 * n and shapes[-2 * n : -n] == group and not (n == 1 and isinstance(group[0], list)):
                    joined = ["+", *_together(out[-2 * n : -n], out[-n:])]
                    size = 2 * n
                elif n == 1 and isinstance(group[0], list) and before == group[0]:
                    joined = _together(out[-2], out[-1])
                    size = 2
                else:
                    continue
                out[-size:], shapes[-size:] = [joined], [shape(joined)]
                again = True
                break
    return out


def _repeat_alike(nodes: list, other: list) -> list:
    """``nodes`` with single groups that ``other`` repeats as repeated groups too."""
    for group in [shape(n) for n in other if isinstance(n, list) and n[0] == "+"]:
        size, shapes = len(group) - 1, shape(nodes)
        for k in range(len(nodes) - size, -1, -1):
            if shapes[k : k + size] == group[1:]:
                nodes = [*nodes[:k], ["+", *nodes[k : k + size]], *nodes[k + size :]]
                shapes = [*shapes[:k], group, *shapes[k + size :]]
    return nodes


def align(wrapper: list, other: list) -> list:
    """One wrapper for what both match.

    Nodes that only one has become optional groups ``["?", ...]``, and slots whose
    texts differ, or that are optional, lose the marks of their texts.
    """
    if shape(wrapper) == shape(other):
        return agree(wrapper, other)
    wrapper, other = _repeat_alike(wrapper, other), _repeat_alike(other, wrapper)

    def bare(nodes: list) -> list:  # an optional group also aligns with its nodes
        return [json.dumps(n[1:] if isinstance(n, list) and n[0] == "?" else [n]) for n in shape(nodes)]

    def optional(nodes: list) -> list:
        return [n if isinstance(n, list) and n[0] == "?" else ["?", n] for n in shape(nodes)]

    merged: list = []
    for kind, a, b, c, d in SequenceMatcher(None, bare(wrapper), bare(other), autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], other[c:d]):
                either = [n for n in (x, y) if isinstance(n, list) and n[0] == "?"]
                merged.append(either[0] if either else agree(x, y))
        else:
            merged += optional(wrapper[a:b])
            known = shape(merged)
            merged += optional([n for n in shape(other[c:d]) if ["?", n] not in known and n not in known])
    return fold(merged)


def _slots(nodes: list) -> Iterator[str]:
    for node in nodes:
        if isinstance(node, list):
            yield from _slots(node[1:])
        elif node[0] == "#":
            yield node[1:]


def template_texts(wrapper: list) -> list[str]:
    """The marks of the texts that all pages have; none where no text differs, as with a single page."""
    slots = [slot.partition("=") for slot in _slots(wrapper)]
    return sorted({m for _, _, marks in slots for m in marks.split(",") if m}) if any(not same for _, same, _ in slots) else []


def article_root(wrapper: list) -> str | None:
    """The path below which the wrapper's slots hold the article; None if no element says so."""
    paths = {slot.partition("=")[0] for slot in _slots(wrapper)}
    for wanted in ("article", "main"):
        roots = {path[: path.find(wanted) + len(wanted)] for path in paths if wanted in path.split("/")}
        if roots:
            return min(roots, key=lambda r: (r.count("/"), r))
    return None


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    wrapper: list = []
    for k, stream in enumerate(frame.sort_values(["shape", "wrapper"])["wrapper"]):
        wrapper = align(wrapper, json.loads(stream)) if k else json.loads(stream)
    return pd.DataFrame({"host": frame["host"].iloc[:1], "shape": [json.dumps(shape(wrapper))], "wrapper": [json.dumps(wrapper)]})


def _conclude(frame: pd.DataFrame) -> pd.DataFrame:
    merged = _merge(frame)
    wrapper = json.loads(merged["wrapper"].iloc[0])
    return merged.drop(columns="shape").assign(root=[article_root(wrapper)], template=[",".join(template_texts(wrapper))])


def _by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all wrappers (host, shape, wrapper) of one host and shape."""
    found: dict[tuple[str, str], str] = {}
    for batch in batches:
        for host, form, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "shape", "wrapper"))):
            known = found.setdefault((host, form), wrapper)
            if known != wrapper:
                found[host, form] = json.dumps(agree(json.loads(known), json.loads(wrapper)))
    columns = [*zip(*found), tuple(found.values())] if found else [(), (), ()]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "shape", "wrapper"])


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The streams of pages (host, html) with text, one row for each host and shape in a batch."""
    for batch in batches:
        streams = [page_stream(html or "") for html in batch.column("html").to_pylist()]
        rows = [(host, json.dumps(shape(s)), json.dumps(s)) for host, s in zip(batch.column("host").to_pylist(), streams) if any(_slots(s))]
        columns = [pa.array([r[k] for r in rows], pa.string()) for k in range(3)]
        yield from _by_shape(iter([pa.RecordBatch.from_arrays(columns, ["host", "shape", "wrapper"])]))


def deal(wrappers: DataFrame, group: int) -> DataFrame | None:
    """``wrappers`` with a ``share`` that has about ``group`` rows of a host; None if no host has more rows than that."""
    counts = wrappers.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") > group)
    if counts.isEmpty():
        return None
    shares = F.ceil(F.coalesce("n", F.lit(1)) / group)
    return wrappers.join(counts, "host", "left").select(*wrappers.columns, F.pmod(F.xxhash64("shape"), shares).alias("share"))


def infer_wrappers(pages: DataFrame, group: int = GROUP) -> DataFrame:
    """Of all hosts in ``pages`` (host, html) with text: the wrapper as JSON, the ``root`` below which it has the article
    where an element says so, and the marks of the ``template``'s own texts.

    Hosts with more than ``group`` shapes are merged in several rounds of groups of about that size.
    """
    schema = "host string, shape string, wrapper string"
    found = pages.select("host", "html").mapInArrow(_streams, schema)
    wrappers = materialize(found.repartition("host", "shape").mapInArrow(_by_shape, schema))
    while (dealt := deal(wrappers, group)) is not None:
        wrappers = materialize(dealt.groupBy("host", "share").applyInPandas(lambda key, frame: _merge(frame), schema))
    return wrappers.groupBy("host").applyInPandas(_conclude, "host string, wrapper string, root string, template string")


def main_text(html: str, root: str | None, template: str = "") -> str:
    """The blocks of the article, one per line; ``root`` is where the host's wrapper has it, ``template`` its own texts."""
    parts = list(read_blocks(html))
    blocks = [p for p in parts if p[0] != "open"]
    if root is None or not any(p == root or p.startswith(f"{root}/") for _, p, _, _ in parts):
        root = article_root([f"#{p}" for _, p, _, _ in blocks])
    if root is None:
        return "\n".join(_differing(blocks, frozenset(template.split(","))))
    known = frozenset(template.split(","))
    own = [(p, text) for _, p, _, text in blocks if p == root or p.startswith(f"{root}/")]
    return "\n".join(text for p, text in own if "?" not in p[len(root) :] or text_mark(p, text) not in known)


def _differing(blocks: list[tuple[str, str, tuple[int, ...], str]], template: frozenset[str]) -> list[str]:
    """The texts in the smallest element that covers all text that is not the template's.

    Elements in it that hold nothing but the template's texts are left out.
    Links alone do not widen it, unless they are headings.  Where a page shares most
    of its text with all others, they are copies of one article, and all text counts.
    """
    def holder(path: str, place: tuple[int, ...]) -> tuple[int, ...]:
        return place[:-1] if path.rpartition("/")[2] in TEXT_ELEMENTS else place

    shared = [text_mark(path, text) in template for _, path, _, text in blocks]
    sizes = [len(text) if kind == "text" else 0 for kind, _, _, text in blocks]
    if 2 * sum(size for size, same in zip(sizes, shared) if same) > sum(sizes):
        shared = [False] * len(blocks)
    own = [(kind, path, holder(path, place)) for (kind, path, place, _), same in zip(blocks, shared) if not same]
    covered = [h for kind, path, h in own if kind == "text" or path.rpartition("/")[2] in HEADINGS] or [h for _, _, h in own]
    if not covered:
        return []
    first, last = min(covered), max(covered)
    cover = first[: next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))]
    holding = {element for _, _, h in own for element in h}
    held = [(holder(path, place), text) for _, path, place, text in blocks]
    return [text for h, text in held if h[: len(cover)] == cover and (not h or h[-1] in holding)]


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with the article's ``text``, in place of html and of a column of that name."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    given = pages.drop("text")
    wrappers = materialize(infer_wrappers(given.select(host.alias("host"), "html")).select("host", "root", "template"))
    kept = [c for c in given.columns if c != "html"]
    # All columns travel as one, and the wrapper's get names that are longer than any in use.
    found = [name + "_" * max(map(len, given.columns)) for name in ("root", "template")]
    joined = given.select(F.struct("*").alias("given"), host.alias("host")).join(wrappers, "host", "left")
    joined = joined.select("given.*", *(F.col(c).alias(name) for c, name in zip(("root", "template"), found)))
    schema = T.StructType([*given.select(*kept).schema, T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 8 << 20):
                rows = zip(*(part.column(c).to_pylist() for c in ("html", *found)))
                texts = [main_text(html or "", root, template or "") for html, root, template in rows]
                columns = [*(part.column(c) for c in kept), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its address, its main text and the number of characters in it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
