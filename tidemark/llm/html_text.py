"""Visible text of web pages, laid out as a browser would separate it.

A tolerant tree builder supplies the end tags that HTML lets authors leave
out.  The renderer walks the tree, skips what a browser does not show, and
keeps paragraphs, line breaks, list markers, preformatted text and table columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from tidemark.llm.arrow import add_columns
from tidemark.workers import ship_by_value

ship_by_value(__name__)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title script style template noscript noframes iframe object audio video canvas datalist rp".split())
DRAWING_UNSEEN = frozenset("title desc defs metadata symbol clippath mask marker pattern".split())  # inside svg
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form li dt dd tr td th "
                            "thead tbody tfoot caption figcaption details summary legend dialog".split()) | {"svg text"}
# Start tags that end an open element of the given kinds, and the elements that this never reaches beyond.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
        "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
        "select": ({"select"}, set()), "input": ({"select"}, set()), "textarea": ({"select"}, set())}
ENDS |= {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
HEAD_ONLY = frozenset("title meta link base style script template noscript".split())
MAX_DEPTH = 200  # what deeper elements show goes to their ancestor at this depth
WIDE_CELL = 60  # tables with longer cells are used for layout and are not padded
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_FIELD = re.compile(r"(<textarea(?=[\s/>])[^>]*>)(.*?)(</textarea(?=[\s/>])|\Z)", re.I | re.S)
_GAPS = re.compile(r"[ \t\n\r\f]+")
_NUMBER = re.compile(r"\s*[+-]?[0-9]{1,9}")
_SEVERAL = re.compile(r"\s*\+?0*(?:[2-9]|1[0-9])")


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def shown(self) -> bool:
        return not (self.tag in UNSEEN or self.tag == "dialog" and "open" not in self.attrs or "hidden" in self.attrs
                    or _HIDDEN.search(self.attrs.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page; ``root`` holds it after ``close``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.count = Counter()  # open elements by tag

    def feed(self, data: str) -> None:
        """What stands between textarea tags is text, even if it looks like markup."""
        super().feed(_FIELD.sub(lambda m: m[1] + m[2].replace("<", "&lt;") + m[3], data))

    def _close(self, depth: int) -> None:
        self.count.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def _name(self, tag: str) -> str:
        return "svg text" if tag == "text" and self.count["svg"] else tag

    def _end(self, kinds: set[str], limits: set[str]) -> None:
        if not any(self.count[kind] for kind in kinds):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in kinds:
                end = depth
                while end > 1 and self.open[end - 1].tag in kinds and self.open[end - 1].tag not in limits:
                    end -= 1
                self._close(end)
                return
            if self.open[depth].tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in HEAD_ONLY:
            self._close(-1)
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "div", "table", "blockquote"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        element = Element(self._name(tag), dict(attrs))
        if self.count["svg"] and (tag in DRAWING_UNSEEN or element.attrs.get("display") == "none"
                                  or element.attrs.get("visibility") == "hidden"):
            element.attrs["hidden"] = None
        parent = self.open[-1]
        if tag not in VOID and len(self.open) >= MAX_DEPTH and tag not in ("select", "optgroup", "option"):
            self._flatten(element, parent)
        else:
            parent.children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[element.tag] += 1

    def _flatten(self, element: Element, parent: Element) -> None:
        """Let a deep element write into its parent, unless it is not shown: then its content is dropped."""
        if element.tag == "summary" and parent.tag == "details" and "open" not in parent.attrs:
            parent = self.open[-2]
        if element.shown() and (element.tag != "details" or "open" in element.attrs):
            parent.children.append(Element("br" if element.tag in BLOCKS else "wbr", {}))
            element.children = parent.children

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawing = tag == "svg" or self.count["svg"]
        self.handle_starttag(tag, attrs)
        if drawing:  # elsewhere the slash has no meaning in HTML
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        tag = self._name(tag)
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return
            if self.open[depth].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(-1)
        self.open[-1].children.append(data)


def _options(select: Element) -> list[Element]:
    """What a selection shows: a list its group labels and options, a closed menu the chosen option."""
    is_list = "multiple" in select.attrs or _SEVERAL.match(select.attrs.get("size") or "")
    found: list[tuple[Element, bool]] = []

    def gather(node: Element, disabled: bool) -> None:
        for child in node.children:
            if isinstance(child, Element) and (child.shown() or not is_list):
                off = disabled or "disabled" in child.attrs
                if child.tag == "option" or child.tag == "optgroup" and is_list:
                    found.append((child, off))
                if child.tag != "option":
                    gather(child, off)

    gather(select, False)
    if is_list:
        return [option for option, _ in found]
    return [o for o, _ in found if "selected" in o.attrs][-1:] or [o for o, off in found if not off][:1]


def _lines(element: Element, pre: bool = False) -> list[str]:
    """The element's text as lines; an empty line stands for the space around paragraphs."""
    out: list[str] = []
    inline: list[str] = []

    def flush() -> None:
        text = "".join(inline)
        inline.clear()
        if pre:
            out.extend(text.strip("\n").split("\n") if text.strip("\n") else [])
        elif text.strip(" \x00"):
            out.extend(line.strip(" ") for line in _GAPS.sub(" ", text).strip(" ").split("\x00"))

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                inline.append(child.replace("\x00", ""))
            elif child.tag == "br":
                inline.append("\n" if pre else "\x00")
            elif not child.shown():
                continue
            elif child.tag == "select":
                inline.append(" ")
                for i, option in enumerate(_options(child)):
                    inline.append(("\n" if pre else "\x00") if i else "")
                    if option.tag == "optgroup" or option.attrs.get("label"):
                        inline.append((option.attrs.get("label") or "").replace("\x00", ""))
                    else:
                        walk(option)
                inline.append(" ")
            elif child.tag in BLOCKS:
                flush()
                block = _block(child, pre)
                if block and child.tag in SPACED:
                    block = ["", *block, ""]
                out.extend(block)
            else:
                walk(child)

    walk(element)
    flush()
    tidy: list[str] = []
    for line in out:
        if line or pre or (tidy and tidy[-1]):
            tidy.append(line)
    while tidy and not tidy[-1]:
        tidy.pop()
    return tidy


def _block(element: Element, pre: bool) -> list[str]:
    if element.tag == "table":
        return _table(element)
    if element.tag in ("ul", "ol"):
        return _list(element, pre)
    if element.tag == "details" and "open" not in element.attrs:
        closed = Element("div", {})
        closed.children = [c for c in element.children if isinstance(c, Element) and c.tag == "summary"]
        return _lines(closed, pre)
    return _lines(element, pre or element.tag == "pre")


def _number(text: str | None, default: int, least: int | None = None, most: int | None = None) -> int:
    """The whole number that an attribute starts with, kept within limits; ``default`` if there is none."""
    found = _NUMBER.match(text or "")
    value = int(found[0]) if found else default
    value = value if least is None else max(value, least)
    return value if most is None else min(value, most)


def _list(element: Element, pre: bool) -> list[str]:
    out, number = [], _number(element.attrs.get("start"), 1)
    step = -1 if "reversed" in element.attrs else 1
    if step < 0 and "start" not in element.attrs:
        number = sum(isinstance(c, Element) and c.tag == "li" for c in element.children)
    for child in element.children:
        if isinstance(child, str):
            out += [line for line in [_GAPS.sub(" ", child).strip(" ")] if line]
        elif child.shown():
            loose = Element("div", {})
            loose.children = [child]
            lines = _lines(child if child.tag == "li" else loose, pre)
            if child.tag == "li":
                number = _number(child.attrs.get("value"), number)
            mark = (f"{number}. " if element.tag == "ol" else "- ") if child.tag == "li" else "  "
            number += step * (child.tag == "li")
            out += [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)]
    return out


SPANNED: list[str] = []  # stands in the columns that a cell to the left runs on into


def _row(cells: list[Element], below: dict[int, int]) -> list[list[str]]:
    """The lines of each column's cell; columns covered from above or by a wide cell stay empty."""
    row: list[list[str]] = []

    def covered() -> bool:
        """Whether a cell from an earlier row fills the next column; counts that row off."""
        if below.get(len(row), 0) < 1:
            return False
        below[len(row)] -= 1
        return True

    for cell in cells:
        while covered():
            row.append([])
        deep = _number(cell.attrs.get("rowspan"), 1, 0, 65534)
        wide = _number(cell.attrs.get("colspan"), 1, 1, 1000)
        lines = _lines(cell)
        for i in range(wide):
            below[len(row)] = (deep or 65534) - 1  # 0: to the end of the section
            row.append(SPANNED if i else lines)
    for column in below:
        below[column] -= column >= len(row)
    return row


def _table(element: Element) -> list[str]:
    rows: list[list[list[str]]] = []
    loose: list[str] = []
    below: dict[int, int] = {}  # for each column, how many more rows a cell from above covers

    def gather(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                loose.extend(line for line in [_GAPS.sub(" ", child).strip(" ")] if line)
            elif not child.shown():
                continue
            elif child.tag == "tr":
                rows.append(_row([c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th") and c.shown()], below))
                others = Element("div", {})
                others.children = [c for c in child.children if isinstance(c, str) or c.tag not in ("td", "th")]
                loose.extend(_lines(others))
            elif child.tag in ("thead", "tbody", "tfoot"):
                below.clear()
                gather(child)
                below.clear()
            elif child.tag in ("td", "th"):
                rows.append(_row([child], below))
            else:
                other = Element("div", {})
                other.children = [child]
                loose.extend(_lines(other))

    gather(element)
    if any(len(line) > WIDE_CELL for row in rows for cell in row for line in cell):
        return loose + [line for row in rows for cell in row for line in cell]
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            spread = i + 1 < len(row) and row[i + 1] is SPANNED  # a wide cell runs on into the columns it spans
            widths[i:i + 1] = [max([*widths[i:i + 1], *([] if spread else map(len, cell))], default=0)]
    lines = []
    for row in rows:
        for level in range(max(map(len, row), default=0)):
            line, end = "", 0
            for cell, width in zip(row, widths):
                if cell is not SPANNED:
                    line = line.ljust(end) + ("  " if len(line) > end else "") + (cell[level] if level < len(cell) else "")
                end += width + 2
            lines.append(line.rstrip())
    return loose + lines


def visible_text(html: str | None) -> str | None:
    """Everything a reader of the page would see, as plain text; null stays null."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.root))


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the visible text of each page, replacing a column of that name."""
    def prepare() -> Callable[[list], list[pa.Array]]:
        return lambda rows: [pa.array(map(visible_text, rows), pa.string())]
    return add_columns(pages, html, [T.StructField(out, T.StringType())], prepare)
