"""The main text of web pages, found with a wrapper that each host's pages have in common.

Pages of a host come from a few templates.  Each page is read as a stream of
text blocks, named by the elements around them.  Aligning the streams of a host
one after another gives its wrapper, a regular expression without unions: what
some pages lack becomes optional, what follows itself becomes a repeated group,
and each text becomes a slot.  Sums over all pages tell what a slot holds, and
with that which slots are the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import add_columns, quoted, slices, stage
from tessera.operators.joins import broadcast_if_small

# Comments, elements whose content is no text, tags, other marks, text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
# Elements around menus, notices, adverts and the like, and the words that name them in class, id and role.
ASIDE = set("head nav footer aside form dialog".split())
ASIDE_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related reply
    replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
HEAD_WORDS = {"header", "masthead"}
ARTICLE_WORDS = set("articlebody main".split())
# Elements nested deeper than this count as part of the one above; their text is read all the same.
DEEPEST = 48
LONGEST_GROUP = 8
# Wrappers of a host are first made from parts of its page shapes.
PARTS = 32
KNOWN_SHAPES = 20_000
SUMS = "n bigint, chars bigint, linked bigint, low bigint, high bigint"
TIERS = (ARTICLE, REGION) = (1, 2)


def _label(name: str, rest: str, inside: str) -> str:
    """How an element is named in a path: ``!`` marks one that holds no article text, ``*`` an article."""
    given = ["".join(x) for x in NAMES.findall(rest)] if rest else []
    words = set(re.findall(r"[a-z]+", " ".join(given).lower()))
    label = re.sub(r"[^a-z-]+", "#", ".".join([name, *given]).lower())[:60] if given else name
    if name in ("html", "body"):
        return name
    if name in ASIDE or words & ASIDE_WORDS and name != "main" or rest and HIDDEN.search(rest):
        return label + "!"
    if name == "header" or words & HEAD_WORDS:
        return label if "*" in inside else label + "!"
    return label + "*" if name in ("article", "main") or words & ARTICLE_WORDS else label


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """Path, text and characters inside links of every block of text, in page order."""
    blocks: list[tuple[str, str, int]] = []
    stack = [("", "")]
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((stack[-1][1], text, linked))
        parts.clear()
        linked = 0

    def end(*names: str) -> None:
        at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in names), 0)
        if at:
            if any(name not in INLINE for name, _ in stack[at:]) or stack[at - 1][1] != stack[-1][1]:
                close()
            del stack[at:]

    links = 0
    for m in MARKUP.finditer(html):
        if (text := m["text"]) is not None:
            parts.append(text)
            linked += len(text) if links else 0
            continue
        if not m["name"]:
            continue
        name = m["name"].lower()
        if name in VOID:
            if name == "hr":
                close()
            elif name == "br":
                parts.append("\n")
        elif m["end"]:
            links = max(0, links - 1) if name == "a" else links
            end(name)
        else:
            path = stack[-1][1]
            if name in INLINE:
                links += name == "a"
                label = _label(name, m["rest"], path) if m["rest"] else name
                if label[-1] == "!":
                    close()
                    path += "/" + label
            else:
                links = 0
                if name in ENDS:
                    end(*ENDS[name])
                elif any(n == "p" for n, _ in stack[-4:]):
                    end("p")
                close()
                path = stack[-1][1]
                if len(stack) < DEEPEST:
                    path += "/" + _label(name, m["rest"], path)
            stack.append((name, path))
    close()
    return blocks


class Part:
    """A slot (``parts`` is None) or a group of a wrapper; ``info`` is what is known of a slot."""

    __slots__ = ("key", "parts", "optional", "repeated", "info")

    def __init__(self, key, parts: list[Part] | None, optional: bool, repeated: bool, info: list):
        self.key, self.parts, self.optional, self.repeated, self.info = key, parts, optional, repeated, info

    def join(self, other: Part) -> Part:
        parts = self.parts and [a.join(b) for a, b in zip(self.parts, other.parts)]
        return Part(self.key, parts, self.optional or other.optional, self.repeated or other.repeated, self.info + other.info)


def fold(parts: list[Part], groups: set[tuple] = frozenset()) -> list[Part]:
    """Turn what follows itself into repeated groups; one round of a group in ``groups`` is one, too."""
    for size in range(1, LONGEST_GROUP + 1):
        out, at = [], 0
        keys = [p.key for p in parts]
        while at < len(parts):
            unit, until = keys[at:at + size], at + size
            while keys[until:until + size] == unit and len(unit) == size:
                until += size
            again = until > at + size
            if not again and (size == 1 or tuple(unit) not in groups):
                out.append(parts[at])
                at += 1
                continue
            body = parts[at:at + size]
            for later in range(at + size, until, size):
                body = [a.join(b) for a, b in zip(body, parts[later:later + size])]
            if size == 1:
                body[0].repeated = True
                out += body
            else:
                out.append(Part(tuple(unit), body, False, again, []))
            at = until
        parts = out
    return parts


def align(one: list[Part], other: list[Part]) -> list[Part]:
    """The wrapper of everything that either wrapper matches."""
    groups = {p.key for p in [*one, *other] if p.parts}
    if groups:
        one, other = fold(one, groups), fold(other, groups)
    out: list[Part] = []
    for same, a, b, c, d in SequenceMatcher(None, [p.key for p in one], [p.key for p in other], autojunk=False).get_opcodes():
        if same == "equal":
            out += [x.join(y) for x, y in zip(one[a:b], other[c:d])]
        else:
            for part in (*one[a:b], *other[c:d]):
                part.optional = True
                out.append(part)
    return fold(out)


def slots(parts: list[Part]) -> Iterator[Part]:
    for part in parts:
        if part.parts:
            yield from slots(part.parts)
        else:
            yield part


def written(parts: list[Part]) -> list:
    return [[written(p.parts) if p.parts else p.key, int(p.optional), int(p.repeated)] for p in parts]


def read_wrapper(shape: list, info: Iterator[list]) -> list[Part]:
    """The wrapper that ``written`` gave, with the next of ``info`` for each slot."""
    out = []
    for body, optional, repeated in shape:
        parts = None if isinstance(body, str) else read_wrapper(body, info)
        key = tuple(p.key for p in parts) if parts else body
        out.append(Part(key, parts, bool(optional), bool(repeated), [] if parts else next(info)))
    return out


def as_expression(shape: list) -> str:
    """A wrapper in the usual notation."""
    return " ".join((f"({as_expression(body)})" if not isinstance(body, str) else body) + "+" * repeated + "?" * optional
                    for body, optional, repeated in shape)


def page_shape(blocks: list[tuple[str, str, int]]) -> list[Part]:
    """The wrapper of a single page; each slot knows its blocks."""
    return fold([Part(path, None, False, False, [i]) for i, (path, _, _) in enumerate(blocks)])


def _sum(rows: list) -> tuple[int, ...]:
    n, chars, linked, low, high = zip(*rows)
    return sum(n), sum(chars), sum(linked), min(low), max(high)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the slots of each page shape hold, summed over the pages of a batch."""
    for batch in slices(batches):
        found: dict[tuple, tuple] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = read_blocks(html)
            parts = page_shape(blocks)
            shape = json.dumps(written(parts))
            for i, slot in enumerate(slots(parts)):
                text = "\n".join(blocks[b][1] for b in slot.info)
                mark = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                own = (1, len(text), min(len(text), sum(blocks[b][2] for b in slot.info)), mark, mark)
                found[host, shape, i] = _sum([own, known]) if (known := found.get((host, shape, i))) else own
        yield _rows(found)


def _rows(found: dict[tuple, tuple]) -> pa.RecordBatch:
    columns = list(zip(*((*key, *sums) for key, sums in found.items()))) or [[]] * 8
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                      names=["host", "shape", "slot", "n", "chars", "linked", "low", "high"])


def choose(found: list[tuple[str, tuple[int, ...]]]) -> list[int]:
    """Which slots (path, sums) are article text: 1 inside an article element, 2 in the region with most prose.

    The region is the smallest element with four fifths of the host's prose
    outside links.  A text that is the same on all of ten pages or more, while
    others change, belongs to the template.
    """
    changing = any(low != high for _, (_, _, _, low, high) in found)
    prose: dict[str, int] = {}
    open_slots = {}
    for i, (path, (n, chars, linked, low, high)) in enumerate(found):
        if "!" not in path and "*" not in path and 2 * linked < chars and not (changing and n >= 10 and low == high):
            open_slots[i] = path
            labels = path.split("/")
            for depth in range(1, len(labels)):
                above = "/".join(labels[:depth])
                prose[above] = prose.get(above, 0) + chars - linked
    region = max((p for p in prose if 5 * prose[p] >= 4 * max(prose.values())), key=lambda p: (p.count("/"), prose[p], p), default=None)
    return [ARTICLE if "*" in path and "!" not in path else
            REGION if i in open_slots and f"{path}/".startswith(f"{region}/") else 0 for i, (path, _) in enumerate(found)]


def _merge(last: bool):
    """Align all wrappers of a host that follow each other, with one wrapper in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (host, _), own in groupby(rows, key=lambda r: r[:2]):
            wrapper = None
            for shape, sums in groupby(own, key=lambda r: r[2]):
                parts = read_wrapper(json.loads(shape), iter([[r[4:]] for r in sums]))
                wrapper = parts if wrapper is None else align(wrapper, parts)
                for slot in slots(wrapper):
                    slot.info = [_sum(slot.info)]
            shape = json.dumps(written(wrapper))
            if last:
                kinds = choose([(s.key, s.info[0]) for s in slots(wrapper)])
                yield pa.RecordBatch.from_pylist([{"host": host, "shape": shape, "kinds": kinds}], schema=pa.schema(
                    [("host", pa.string()), ("shape", pa.string()), ("kinds", pa.list_(pa.int32()))]))
            else:
                yield _rows({(host, shape, i): s.info[0] for i, s in enumerate(slots(wrapper))})

    return run


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host`` of ``pages`` (``host``, ``html``): its wrapper (``shape``) and the ``kinds`` of its slots.

    Pages of one shape are summed up first, and shapes are aligned in a fixed
    order, so the result does not depend on how the pages are stored.  A host
    with very many shapes is handled in parts whose wrappers are then aligned.
    """
    found = (pages.select("host", "html").mapInArrow(_shapes, f"host string, shape string, slot int, {SUMS}")
             .groupBy("host", "shape", "slot").agg(*(F.sum(c).alias(c) for c in ("n", "chars", "linked")), F.min("low").alias("low"), F.max("high").alias("high")))

    def aligned(rows: DataFrame, part: Column, last: bool) -> DataFrame:
        schema = "host string, shape string, kinds array<int>" if last else f"host string, shape string, slot int, {SUMS}"
        return (rows.withColumn("part", part).select("host", "part", "shape", "slot", "n", "chars", "linked", "low", "high")
                .repartition("host", "part").sortWithinPartitions("host", "part", "shape", "slot").mapInArrow(_merge(last), schema))

    by_part = aligned(found, F.pmod(F.xxhash64("shape"), F.lit(PARTS)), last=False)
    return aligned(by_part, F.lit(0), last=True)


def _kinds_of_slots(shape: list[Part], wrapper: str, kinds: list[int]) -> dict[int, int]:
    """The kind of each slot of a page, from the slots of its host's wrapper it is aligned with.

    A slot that the alignment leaves over counts as those with the same path.
    """
    own = read_wrapper(written(shape), iter([[("page", i)] for i in range(sum(1 for _ in slots(shape)))]))
    host = read_wrapper(json.loads(wrapper), iter([[("host", k)] for k in kinds]))
    of_path: dict[str, set[int]] = {}
    for slot in slots(host):
        of_path.setdefault(slot.key, set()).update(k for _, k in slot.info)
    found = {}
    for slot in slots(align(host, own)):
        of_slot = {k for side, k in slot.info if side == "host"} or of_path.get(slot.key, set())
        found |= {i: min(of_slot - {0}, default=0) for side, i in slot.info if side == "page"}
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``, the article text of each page's ``html``.

    Hosts are told apart by the column ``url``.  Menus, headers, footers,
    sidebars, notices, adverts, forms, comments, scripts and markup are left
    out.  Character references are decoded, white space inside a block becomes
    one space and blocks are joined by line feeds.  Text inside an article
    element is taken as it stands; a page without one gives the slots that hold
    the prose of its host.  Null or empty HTML gives empty text.  A column
    called ``main_text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    read = pages.select(host.alias("host"), "html").filter("html is not null")
    wrappers = stage(infer_wrappers(read), "wrappers")
    # By position, so that no column of the pages can be taken for one of the wrappers.
    names = [f"c{i}" for i in range(len(pages.columns))]
    html_column = names[pages.columns.index("html")]
    joined = pages.select(*map(quoted, pages.columns), host).toDF(*names, "host").join(broadcast_if_small(wrappers), "host", "left")

    def start():
        known: dict[tuple, dict[int, int]] = {}

        def text_of(html: str | None, host: str, wrapper: str | None, kinds: list[int] | None) -> str:
            blocks = read_blocks(html or "")
            if not blocks:
                return ""
            shape = page_shape(blocks)
            key = host, json.dumps(written(shape))
            if key not in known:
                if len(known) > KNOWN_SHAPES:
                    known.clear()
                known[key] = _kinds_of_slots(shape, wrapper, kinds)
            of_slot = known[key]
            kind = np.zeros(len(blocks), int)
            for i, slot in enumerate(slots(shape)):
                kind[slot.info] = of_slot.get(i, 0)
            least = min(kind[kind > 0], default=0)
            return "\n".join(blocks[i][1] for i in np.flatnonzero(kind == least)) if least else ""

        return lambda batch: [pa.array(list(map(text_of, *(batch.column(c).to_pylist() for c in (html_column, "host", "shape", "kinds")))), pa.string())]

    return add_columns(joined, "main_text string", start).select(
        *(F.col(n).alias(c) for n, c in zip(names, pages.columns) if c.lower() != "main_text"), "main_text")
