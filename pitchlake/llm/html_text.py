"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder supplies the end tags that HTML lets authors leave out. The renderer then walks
the tree: hidden parts go, inline text flows together, blocks stand on lines of their own with a blank
line around paragraphs and headings, list items get a marker and an indent, and table cells line up.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.llm.words import utf8

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"audio", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "style", "svg", "template",
          "title", "video"}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "hr", "html", "legend", "li", "main", "menu", "nav",
                   "option", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: An opening tag ends these open elements, searched up to the nearest of the given boundaries.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set()),
}
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"body", "caption", "html", "option", "tbody", "td", "tfoot", "th", "thead", "tr"}
_PARAGRAPH_SCOPE = {"button", "td", "th", "caption", "table"}
MAX_DEPTH = 200  # what deeper elements hold is laid out as part of the one at this depth
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_UNFINISHED = re.compile(r"<[a-zA-Z/][^<>]*\Z")  # a tag that the page's end cuts off
_GAP = re.compile(r"[ \t\n\r\f\v]+")


class _Node:
    __slots__ = ("tag", "parts", "hidden")

    def __init__(self, tag: str, hidden: bool = False):
        self.tag, self.parts, self.hidden = tag, [], hidden


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("html")
        self.open = [self.root]
        self.n_open = Counter()

    def _close(self, tags: set[str], scope: set[str]) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.n_open.subtract(node.tag for node in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, _PARAGRAPH_SCOPE)
        if tag in BLOCKS and self.open[-1].tag == "head":
            self.n_open[self.open.pop().tag] -= 1
        attrs = dict(attrs)
        node = _Node(tag, tag in HIDDEN or "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style") or "")))
        around = self.open[-1].parts
        if len(self.open) < MAX_DEPTH or node.hidden or tag in VOID:
            around.append(node)
        else:
            if tag in BLOCKS:
                around.append(_Node("br"))
            node.parts = around
        if tag not in VOID:
            self.open.append(node)
            self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        self._close({tag}, {"table"} if tag in {"p", "li", "div"} else set())

    def handle_data(self, data):
        self.open[-1].parts.append(data)


class _Page:
    """Lines of text; ``gap`` says what the next text must be parted by: 0 nothing, 1 a new line, 2 a blank line."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", 0

    def text(self, data: str, indent: str) -> None:
        data = _GAP.sub(" ", data)
        if not self.line:
            data = data.lstrip(" ")
            if data:
                if self.gap == 2 and self.lines:
                    self.lines.append("")
                self.gap, self.line = 0, indent
        elif self.line[-1] == " ":
            data = data.lstrip(" ")
        self.line += data

    def end(self, gap: int) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip(" "))
        self.line = ""
        self.gap = max(self.gap, gap)


def _rows(node: _Node):
    for part in node.parts:
        if isinstance(part, _Node) and not part.hidden:
            if part.tag == "tr":
                yield part
            elif part.tag in {"thead", "tbody", "tfoot"}:
                yield from _rows(part)


def _table(node: _Node, page: _Page, indent: str) -> None:
    for part in node.parts:  # what is not in a cell stands above the rows, as browsers do
        if isinstance(part, str) or part.tag not in {"thead", "tbody", "tfoot", "tr"}:
            _render(part, page, indent)
    page.end(1)
    rows = [[" ".join(_lines(cell)) for cell in row.parts if isinstance(cell, _Node) and not cell.hidden]
            for row in _rows(node)]
    widths = [max((len(row[k]) for row in rows if k < len(row)), default=0) for k in range(max(map(len, rows), default=0))]
    for row in rows:
        line = "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
        if line:
            page.text("-", indent)  # opens the line, then gives way to the padded cells
            page.line = indent + line
            page.end(1)


def _render(part: _Node | str, page: _Page, indent: str = "", marker: str = "- ") -> None:
    if isinstance(part, str):
        page.text(part, indent)
        return
    if part.hidden:
        return
    tag = part.tag
    if tag == "br":
        page.end(1)
        return
    around = 2 if tag in SPACED and not (tag in {"ul", "ol"} and indent) else 1 if tag in BLOCKS else 0
    if around:
        page.end(around)
    if tag == "table":
        _table(part, page, indent)
    elif tag == "pre":
        for line in _plain(part).strip("\n").split("\n"):
            page.text(line.strip() and ".", indent)
            page.line = indent + line if line.strip() else ""
            page.end(1)
    elif tag == "li":
        for line_no, line in enumerate(_lines(part)):
            page.text(".", indent)
            page.line = indent + (marker if not line_no else " " * len(marker)) + line
            page.end(1)
    else:
        number = 0
        for child in part.parts:
            if tag == "ol" and isinstance(child, _Node) and child.tag == "li":
                number += 1
                _render(child, page, indent, f"{number}. ")
            else:
                _render(child, page, indent + "  " if tag in {"blockquote", "dd"} else indent)
    if around:
        page.end(around)


def _plain(node: _Node) -> str:
    return "".join(p if isinstance(p, str) else "" if p.hidden else "\n" if p.tag == "br" else _plain(p) for p in node.parts)


def _lines(node: _Node) -> list[str]:
    """A list item's or cell's content on its own, without blank lines."""
    page = _Page()
    for child in node.parts:
        _render(child, page)
    page.end(0)
    return [line for line in page.lines if line]


def page_text(html: str) -> str:
    tree = _Tree()
    tree.feed(_UNFINISHED.sub("", html))
    tree.close()
    page = _Page()
    _render(tree.root, page)
    page.end(0)
    return "\n".join(page.lines)


def visible_text(html: Column) -> Column:
    """The laid-out text of a page; NULL and empty pages give an empty text, plain text comes back as it reads."""

    @F.arrow_udf("string")
    def rendered(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(h.decode()) if h else "" for h in utf8(pages)], pa.string())

    return rendered(html)
