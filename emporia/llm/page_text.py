"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree: missing end tags are implied as browsers imply them, and
elements that don't show (scripts, the head, hidden ones) are left out with all
they hold. Rendering walks the tree: blocks stand on lines of their own with the
blank lines of their margins, list items get their marks, preformatted text
keeps its spaces, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.words import pieces

#: A quote opens a value only right after "="; elsewhere, or if it is never closed, it is a character like any other.
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+)|(?=>|\Z)))?+", re.A)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + re.sub(r"\((?!\?)", "(?:", ATTRIBUTE.pattern) + r")*+)(?:>|\Z)|([^<]+|<)", re.S | re.A)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset("script style head title template noscript iframe noembed noframes object audio video canvas datalist".split())
#: Parts of drawings and formulas that don't show.
UNSEEN = frozenset("annotation annotation-xml desc metadata mphantom".split())
#: Those that stand apart from the text around them.
APART = frozenset("text mtd".split())
#: What a head may hold; other tags and text end it, as its end tag may be missing.
HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Blocks with a blank line around them, and those without.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
PLAIN = frozenset("address article aside body caption center dd details dialog div dt figcaption footer form header html legend li main nav section summary tr thead tbody tfoot".split())
BLOCKS = SPACED | PLAIN
#: A start tag ends the open elements named first, but none outside the nearest of those named second.
IMPLIED = {
    **{tag: (frozenset({"p"}), frozenset({"button", "td", "th", "table", "foreignobject", "annotation-xml"})) for tag in (BLOCKS - {"html", "body", "caption", "tr", "thead", "tbody", "tfoot"})},
    "li": (frozenset({"li", "p"}), frozenset({"ul", "ol", "table"})),
    **dict.fromkeys(("dd", "dt"), (frozenset({"dd", "dt", "p"}), frozenset({"dl", "table"}))),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th", "caption"}), frozenset({"tr", "table"}))),
    "tr": (frozenset({"tr", "caption"}), frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset({"thead", "tbody", "tfoot", "caption"}), frozenset({"table"}))),
    "option": (frozenset({"option"}), frozenset({"select"})),
    "body": (frozenset({"head"}), frozenset()),
}
#: Deeper elements are treated as if they were their ancestor at this depth.
DEPTH = 400


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        own = self.attributes
        return self.tag in INVISIBLE or "hidden" in own or (self.tag == "input" and own.get("type") == "hidden") or bool(HIDDEN_STYLE.search(own.get("style", "")))


def build_tree(html: str) -> Element:
    root = Element("html", {})
    stack, at = [root], 0
    while at < len(html) and (found := TOKEN.match(html, at)):
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if stack[-1].tag == "head" and not closing and (text.strip() if text else tag and tag.lower() not in HEAD):
            stack.pop()
        if text:
            stack[-1].children.append(unescape(text))
        elif tag:
            tag = tag.lower()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth and (tag in ("table", "body") or not any(x.tag in ("td", "th") for x in stack[depth + 1 :])):
                    del stack[depth:]
                continue
            ends, fence = IMPLIED.get(tag, (frozenset(), frozenset()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in fence:
                    break
                if stack[i].tag in ends:
                    del stack[i:]
            own = Element(tag, {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes.strip("/ ") else {})
            # KaTeX writes a formula as MathML, in reading order, and again as laid out glyphs.
            if own.attributes.get("class") != "katex-html" or not any(isinstance(x, Element) and x.attributes.get("class") == "katex-mathml" for x in stack[-1].children):
                stack[-1].children.append(own)
            if (attributes.endswith("/") or tag in UNSEEN) and any(x.tag in ("svg", "math") for x in (*stack, own)):
                if tag in UNSEEN:
                    own.attributes["hidden"] = ""
                if attributes.endswith("/"):
                    continue
            if tag in RAW:
                ending = re.compile(f"</{tag}(?=[\\s/>]|$)", re.I).search(html, at)
                end = ending.start() if ending else len(html)
                own.children.append(html[at:end] if tag in ("script", "style") else unescape(html[at:end]))
                at = end
                stack.append(own)
            elif tag not in VOID and len(stack) < DEPTH:
                stack.append(own)
    return root


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum((unicodedata.east_asian_width(c) in "WF") + (not unicodedata.combining(c)) for c in text)


class Renderer:
    """Collects lines; ``gap`` is how many line breaks the next text needs before it."""

    def __init__(self):
        self.parts, self.gap, self.space = [], 0, False

    def text(self, text: str, keep: bool) -> None:
        if keep:
            self.write(text)
            return
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        self.space |= text[0].isspace()
        self.write(" ".join(words))
        self.space = text[-1].isspace()

    def write(self, text: str) -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        elif self.parts and self.space and not self.parts[-1].endswith("\n"):
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.space = 0, False

    def block(self, breaks: int) -> None:
        self.gap, self.space = max(self.gap, breaks), False

    def element(self, own: Element, keep: bool = False, mark: str = "") -> None:
        if own.hidden():
            return
        breaks = 2 if own.tag in SPACED else 1 if own.tag in BLOCKS else 0
        if own.tag == "br":
            self.gap, self.space = self.gap + 1, False
            return
        if own.tag == "img":
            self.text(own.attributes.get("alt", ""), keep)
            return
        self.block(breaks) if breaks else None
        apart = own.tag in APART or (own.tag == "tspan" and "x" in own.attributes)
        self.space |= apart
        if own.tag == "table":
            self.table(own)
        elif own.tag in ("ul", "ol", "li", "blockquote", "dd"):
            inner = Renderer()
            number = int(own.attributes["start"]) if re.fullmatch("-?[0-9]{1,9}", own.attributes.get("start", "")) else 1
            for child in own.children:
                if isinstance(child, str):
                    inner.text(child, keep)
                else:
                    item = child.tag == "li" and own.tag in ("ul", "ol")
                    inner.element(child, keep, f"{number}. " if own.tag == "ol" and item else "- " if item else "")
                    number += item
            if lines := inner.result():
                indent = " " * len(mark) if own.tag == "li" else "  " if own.tag in ("blockquote", "dd") else ""
                self.write((mark or indent) + re.sub(r"\n(?!\n)", "\n" + indent, lines))
        else:
            bar = ""
            for child in own.children:
                if isinstance(child, str):
                    self.text(child, keep or own.tag == "pre")
                    continue
                if bar:
                    self.space = False
                    self.write(bar)
                self.element(child, keep or own.tag == "pre")
                if own.tag == "mfrac":
                    bar = " " if re.fullmatch("0[a-z]*", own.attributes.get("linethickness", "")) else "/"
        self.block(breaks) if breaks else None
        self.space |= apart

    def table(self, own: Element) -> None:
        rows, captions, todo = [], [], [own]
        while todo:
            part = todo.pop()
            if part.hidden():
                continue
            if part.tag in ("table", "thead", "tbody", "tfoot", "tr"):
                captions.extend(x for x in part.children if isinstance(x, str) and x.strip())
            if part.tag == "tr":
                cells = []
                for child in part.children:
                    if isinstance(child, Element) and not child.hidden():
                        inner = Renderer()
                        inner.element(child)
                        cells.append(inner.result().split("\n"))
                rows.append(cells)
            elif part.tag in ("table", "thead", "tbody", "tfoot"):
                todo.extend(x for x in reversed(part.children) if isinstance(x, Element))
            else:
                inner = Renderer()
                inner.element(part)
                captions.append(inner.result())
        widths: list[int] = []
        for cells in rows:
            for i, cell in enumerate(cells):
                widths[i:] = [max([*widths[i : i + 1], *map(_width, cell)]), *widths[i + 1 :]]
        lines = [" ".join(x.split()) for x in captions if x.strip()]
        for cells in rows:
            for i in range(max(map(len, cells), default=0)):
                line = [cell[i] if i < len(cell) else "" for cell in cells]
                lines.append("  ".join(x + " " * (w - _width(x)) for x, w in zip(line, widths, strict=False)).rstrip())
        if any(lines):
            self.write("\n".join(lines))

    def result(self) -> str:
        return "".join(self.parts).strip("\n")


def page_text(html: str | None) -> str:
    out = Renderer()
    out.element(build_tree(html or ""))
    return out.result()


def _render(batches: Iterator[pa.RecordBatch], column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column):
        columns = {name: batch.column(name) for name in batch.schema.names} | {"text": pa.array([page_text(x) for x in batch.column(column).to_pylist()], pa.string())}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, all that a reader of the page would see.

    Null and empty pages have an empty text. All rows stay, repeated ones too; a
    column named ``text`` is replaced unless it is ``html`` itself.
    """
    own = pages.drop("text") if html != "text" else pages.withColumnRenamed("text", "html")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in own.schema]).add("text", "string")
    arrow, column = to_arrow_schema(schema), html if html != "text" else "html"
    return own.mapInArrow(lambda batches: _render(batches, column, arrow), schema)
