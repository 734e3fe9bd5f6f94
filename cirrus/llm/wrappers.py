"""Main text of web pages by wrappers inferred from the pages of each host.

A page is a stream of block tags and texts. The streams of a host are aligned one after another
with the pattern found so far, its wrapper: tags that some pages lack become optional, tags or
runs of tags that recur become repeated groups, and texts that differ become slots. The result is a regular
expression without unions, such as ``body((nav)? article(h1(#text) (p(#text))+) footer)``. Its size
depends on the kinds of elements, not on the number or length of pages.

A wrapper then tells which texts of a page are its content. Elements that name themselves as
menus, sidebars, notices, adverts, forms, comments and the like are left out with all they hold, unless that is
the page's article. On
pages with an article or main element the rest of that element is the content. On others, it is what stands in slots:
texts that are the same on all pages of a host belong to its template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import append_columns, parts, set_aside, settle

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
#: Elements left out with all they hold, and those whose content isn't markup.
LEFT_OUT = frozenset("""aside button dialog datalist footer form head iframe menu nav noscript object script select
style svg template textarea title video audio canvas""".split())
RAW = frozenset("iframe noscript script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A class, id or role made of these words alone marks an element as no part of the content: ``cookie-notice`` does,
#: ``has-sidebar`` doesn't.
MARKS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disqus footer gdpr masthead menu modal nav navbar navigation newsletter
notice notices notification pagination popup promo promoted promotion related replies search share sharing sidebar
skip social sponsor sponsored subscribe toolbar widget""".split())
#: An open element of the key is closed by a new one of the value, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table body article main section div blockquote".split())
#: Pages of a host on which a text must be the same to belong to its template.
TEMPLATE_PAGES = 3

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


def _left_out(tag: str, attributes: str, inside_content: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_content:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    named = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m)))
    return any(words and MARKS.issuperset(words) for words in map(_WORDS.findall, named.lower().split()))


def _article_places(page: str) -> set[int]:
    """Where the elements begin that are or hold the first main element and its first article, or else the first article.

    Later articles are often comments or teasers, so they don't count.
    """
    found: dict[str, set[int]] = {}
    stack: list[tuple[str, int]] = []
    open_: Counter[str] = Counter()
    at = 0
    while m := _TAG.search(page, at):
        at, tag = m.end(), (m[2] or "").lower()
        if m[1]:
            while open_[tag]:
                last = stack.pop()[0]
                open_[last] -= 1
                if last == tag:
                    break
            if "main" in found and not open_["main"]:
                break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag and tag != "p" and tag not in VOID and not m[3].endswith("/"):
            stack.append((tag, m.start()))
            open_[tag] += 1
            if tag in ("article", "main") and tag not in found and not any(open_[t] for t in LEFT_OUT if t != "form"):
                if tag == "main":
                    found.clear()
                found[tag] = {start for _, start in stack}
    return set().union(*found.values())


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str | None]]:
    """The page as a stream: (path, None) where a block element opens, (path, text) for each text.

    A path names the open block elements. An element within one of the same name shares its place,
    so paths stay short; elements below ``article`` and ``main`` are told from those outside.
    """
    out: list[tuple[tuple[str, ...], str | None]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open tags with the path that holds inside each
    path: tuple[str, ...] = ()
    held: list[str] = []
    at, skipped, depth = 0, "", 0
    kept: set[int] | None = None

    def holds_article(tag: str, start: int) -> bool:
        nonlocal kept
        if tag in LEFT_OUT and tag != "form":
            return False
        if kept is None:
            kept = _article_places(page)
        return start in kept

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((path, text))

    while at < len(page):
        m = _TAG.search(page, at)
        if not skipped:
            held.append(page[at:m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        closing = bool(m[1])
        if not closing and tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped == "p" and tag in BLOCKS and not (closing and tag == "p"):
            skipped = ""  # a paragraph also ends where another block begins or an outer one ends
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if closing:
            if tag in BLOCKS:
                flush()
                i = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if i is not None:
                    del stack[i:]
                    path = stack[-1][1] if stack else ()
            continue
        if (tag not in VOID and not m[3].endswith("/") and _left_out(tag, m[3], "article" in path or "main" in path)
                and not holds_article(tag, m.start())):
            if tag in BLOCKS or tag in LEFT_OUT:
                flush()
            skipped, depth = tag, 1
            continue
        if tag in BLOCKS:
            flush()
            ends = CLOSES.get(tag, {"p"})
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS:
                    break
            outer = stack[-1][1] if stack else ()
            if tag == "hr":
                path = outer
                continue
            landmark = max((i for i, t in enumerate(outer) if t in ("article", "main")), default=-1)
            if tag in outer[landmark + 1:]:
                path = outer[:outer.index(tag, landmark + 1) + 1]
            elif tag in ("article", "main") and landmark >= 0:
                path = outer[:landmark + 1]
            else:
                path = (*outer, tag)
            stack.append((tag, path))
            out.append((path, None))
        elif tag == "br":
            held.append(" ")
    flush()
    return out


# A wrapper element: name, pages that have it, repeated, member of a repeated run, text, children.
# The text is None (none so far), a list with one hash (the same on all pages) or "#" (a slot).
Element = list


def wrap_page(blocks: list[tuple[tuple[str, ...], str | None]]) -> Element:
    """The wrapper of a single page: recurring tags of a level are folded into one."""
    root: Element = ["", 1, False, False, None, []]
    open_: dict[tuple[str, ...], Element] = {(): root}
    for path, text in blocks:
        if text is not None:
            element = open_[path]
            own = [hash_text(text)]
            element[4] = own if element[4] in (None, own) else "#"
            continue
        children = open_[path[:-1]][5]
        i = next((i for i, c in enumerate(children) if c[0] == path[-1]), None)
        if i is None:
            children.append([path[-1], 1, False, False, None, []])
            open_[path] = children[-1]
        else:
            children[i][2] = True
            if i < len(children) - 1:  # others came between: the run repeats as a whole
                for c in children[i:]:
                    c[3] = True
            open_[path] = children[i]
    return root


def hash_text(text: str) -> int:
    """A value that stands for a text in wrappers, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


def align(a: Element, b: Element) -> Element:
    """The wrapper of all pages of ``a`` and ``b``; mismatches become options, groups and slots."""
    text = a[4] if b[4] in (None, a[4]) else b[4] if a[4] is None else "#"
    later = {c[0]: i for i, c in enumerate(b[5])}
    own = {c[0] for c in a[5]}
    children, j = [], 0
    for c in a[5]:
        i = later.get(c[0])
        if i is None:
            children.append(c)
            continue
        children += [x for x in b[5][j:i] if x[0] not in own]
        both = align(c, b[5][i])
        both[3] |= i < j  # the pages disagree about the order
        children.append(both)
        j = max(j, i + 1)
    children += [x for x in b[5][j:] if x[0] not in own]
    return [a[0], a[1] + b[1], a[2] or b[2], a[3] or b[3], text, children]


def expression(element: Element) -> str:
    """The wrapper as a regular expression over tags and texts."""
    inner, run = ["#text" if element[4] == "#" else "text"] if element[4] is not None else [], []
    for c in [*element[5], None]:
        if run and (c is None or not c[3]):
            inner.append(f"({' '.join(f'({x})?' for x in run)})+")
            run = []
        if c is not None:
            one = expression(c)
            one = f"({one})+" if c[2] else one
            if c[3]:
                run.append(one)
            else:
                inner.append(f"({one})?" if c[1] < element[1] else one)
    return f"{element[0]}({' '.join(inner)})" if element[0] else " ".join(inner)


def template_paths(element: Element, path: str = "") -> list[str]:
    """Paths whose text is the same on all of at least TEMPLATE_PAGES pages."""
    found = [path] if isinstance(element[4], list) and element[1] >= TEMPLATE_PAGES else []
    return found + [p for c in element[5] for p in template_paths(c, f"{path}/{c[0]}")]


def _has_slot(element: Element) -> bool:
    return element[4] == "#" or any(map(_has_slot, element[5]))


def infer_wrappers(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """(host, pages, wrapper, template): one row for each host, inferred from all of its pages.

    Tasks align the pages they hold and pass on one wrapper per host; those of one host are then aligned in
    passing, so a host of any size needs no more memory than one wrapper.
    """
    def combined(found: dict[str, Element]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(json.dumps, found.values()), pa.string())],
                                          names=["host", "wrapper"])

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Element] = {}
        for batch in batches:
            for part in parts(batch):
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = wrap_page(read_blocks(text or ""))
                    found[name] = align(found[name], own) if name in found else own
            if len(found) > 10_000:
                yield combined(found)
                found = {}
        yield combined(found)

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = json.loads(text)
                if wrapper is not None and name != last:
                    yield finished(last, wrapper)
                    wrapper = None
                last, wrapper = name, own if wrapper is None else align(wrapper, own)
        if wrapper is not None:
            yield finished(last, wrapper)

    def finished(name: str, wrapper: Element) -> pa.RecordBatch:
        fixed = template_paths(wrapper) if _has_slot(wrapper) else []
        columns = pa.array([name]), pa.array([wrapper[1]]), pa.array([expression(wrapper)]), pa.array([fixed], pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays(list(columns), names=["host", "pages", "wrapper", "template"])

    return (pages.select(F.col(host).alias("host"), F.col(page).alias("page"))
            .mapInArrow(from_pages, "host string, wrapper string")
            .repartition("host").sortWithinPartitions("host")
            .mapInArrow(from_wrappers, "host string, pages bigint, wrapper string, template array<string>"))


def main_text(page: str, template: list[str]) -> str:
    """The content of a page, its blocks joined by an empty line."""
    texts = [(path, text) for path, text in read_blocks(page) if text is not None]
    content = [text for path, text in texts if "article" in path or "main" in path]
    if not content:
        fixed = set(template)
        content = [text for path, text in texts if "/" + "/".join(path) not in fixed]
    return "\n\n".join(content)


def extract_text(df: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``df`` with ``main_text``, the content of each whole page without its surroundings.

    A null or empty page has an empty text, and so has one without content. Pages without an
    address form a host of their own. Character references are decoded, white space within a
    block becomes one space. Repeated rows are extracted alike; a column ``main_text`` is replaced.
    """
    given, names = set_aside(df)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(names[url]), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = given.withColumn("host_key", host)
    wrappers = settle(infer_wrappers(rows, "host_key", names[page]), "wrappers").select(
        F.col("host").alias("host_key"), F.col("template").alias("host_template"))

    def build():
        def extract(pages: pa.Array, templates: pa.Array) -> list:
            return [pa.array([main_text(p or "", t or []) for p, t in
                              zip(pages.to_pylist(), templates.to_pylist(), strict=True)], pa.string())]
        return extract

    made = append_columns(rows.join(wrappers, "host_key", "left"), [names[page], "host_template"], "main_text string", build)
    return made.select(*[F.col(n).alias(c) for c, n in names.items() if c.lower() != "main_text"], "main_text")
