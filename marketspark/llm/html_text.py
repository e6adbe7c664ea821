"""The visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree in which missing end tags are implied; then the tree is walked once.
Hidden elements are skipped, blocks start new lines, list items get their marks, and the cells of a
table stand in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from marketspark.llm.batches import with_columns

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown. That of `object` is: it stands in for what can't be loaded.
UNSEEN = set("script style head title template noscript iframe canvas audio video datalist".split())
#: Parts of drawings and formulas that are not shown where they stand.
UNDRAWN = {
    "svg": set("defs desc metadata symbol clippath mask pattern marker".split()),
    "math": {"annotation", "annotation-xml"},
}
#: Elements that can stand in a head; any other, and any text, begins the body.
HEADED = set("base basefont bgsound link meta noframes noscript script style template title head html".split())
#: Blocks that have a blank line around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
PLAIN = set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header"
    " html legend li main menu nav option section summary tr".split()
)
#: An element ends the open ones named here, unless one of the elements after them stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS |= {tag: ({"p"}, {"td", "th", "button", "object"}) for tag in SPACED | PLAIN if tag not in ENDS}
SPACE = re.compile(r"[ \t\n\f\r]+")
COMMENT = re.compile(r"/\*.*?\*/", re.S)
#: The widest that a column gets. After a longer cell the row goes on below it, in the next column.
WIDEST = 40


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def style(self, name: str) -> str | None:
        """The value that the element's own style gives a property; the last one counts."""
        value = None
        for declaration in COMMENT.sub("", self.attributes.get("style") or "").split(";"):
            key, _, given = declaration.partition(":")
            if key.strip().lower() == name:
                value = given.lower().replace("!important", "").strip()
        return value

    def hidden(self) -> bool:
        """Whether the element and all within it take no part in the page."""
        return self.tag in UNSEEN or "hidden" in self.attributes or self.style("display") == "none"

    def visible(self, outer: bool) -> bool:
        """Whether its text is seen; what is within an unseen element can be made visible again."""
        own = self.style("visibility")
        return own == "visible" if own in ("visible", "hidden", "collapse") else outer

    def span(self, name: str, most: int) -> int:
        """The number of columns or rows that a cell takes up."""
        given = (self.attributes.get(name) or "").strip()
        return min(int(given), most) if re.fullmatch(r"[0-9]{1,9}", given) else 1


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.counts = Counter()  # of open elements, so that deep pages aren't searched in vain

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.counts.subtract(element.tag for element in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEADED:
            self._end({"head"}, set())  # the body may begin without its tag
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.handle_starttag("tr", [])
        element = Element(tag, dict(attrs))
        if any(self.counts[outer] and tag in tags for outer, tags in UNDRAWN.items()):
            element.attributes["hidden"] = None
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawn = tag in UNDRAWN or (any(self.counts[outer] for outer in UNDRAWN) and not self.counts["foreignobject"])
        self.handle_starttag(tag, attrs)
        if drawn and tag not in VOID:  # elsewhere a slash closes only void elements
            self._end({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            self._end({tag}, set() if tag in ("table", "body", "html") else {"table", "td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._end({"head"}, set())
        self.open[-1].children.append(data)


class Flow:
    """Text under way: collapses white space and knows where lines begin."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.marks: list[list] = []  # of open list items: [mark, whether it has been written]

    def start_line(self, blank: int = 0) -> None:
        self.breaks, self.space = max(self.breaks, 1 + blank), False

    def put(self, text: str) -> None:
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks if self.parts else "")
            for mark in self.marks:
                self.parts.append(" " * len(mark[0]) if mark[1] else mark[0])
                mark[1] = True
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def write(self, data: str, kept: bool) -> None:
        if kept:
            for i, line in enumerate(data.split("\n")):
                self.breaks += i > 0
                if line:
                    self.put(line)
            return
        text = SPACE.sub(" ", data)
        if text.startswith(" ") and not self.breaks:
            self.space = True
        if text.strip(" "):
            self.put(text.strip(" "))
            self.space = text.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Cell:
    text: str
    columns: int = 1
    rows: int = 1
    column: int = 0  # where it begins


def _place_cells(rows: list[list[Cell]]) -> int:
    """Give every cell its column, beside cells that reach down from rows above; the number of columns.

    Columns in which no cell begins are left out.
    """
    taken: dict[int, int] = {}  # column: rows that a cell from above still takes up
    for row in rows:
        column, reaching = 0, {}
        for cell in row:
            while taken.get(column):
                column += 1
            cell.column = column
            if cell.rows > 1:
                reaching |= dict.fromkeys(range(column, column + cell.columns), cell.rows)
            column += cell.columns
        taken = {c: n - 1 for c, n in (taken | reaching).items() if n > 1}
    begun = sorted({cell.column for row in rows for cell in row})
    for row in rows:
        for cell in row:
            end = bisect_left(begun, cell.column + cell.columns)
            cell.column = bisect_left(begun, cell.column)
            cell.columns = end - cell.column
    return len(begun)


def _table_lines(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines with aligned columns; a cell may have several lines."""
    widths = [0] * _place_cells(rows)
    for row in rows:
        for cell in row:
            if cell.columns == 1:
                longest = max(map(len, cell.text.split("\n")))
                widths[cell.column] = max(widths[cell.column], min(longest, WIDEST))
    starts = [0, *accumulate(width + 2 for width in widths)]
    lines = []
    for row in rows:
        cells = [(starts[cell.column], cell.text.split("\n")) for cell in row]
        for k in range(max((len(text) for _, text in cells), default=0)):
            line = ""
            for start, text in cells:
                if k < len(text) and text[k]:
                    if line and len(line) + 2 > start:
                        lines.append(line)
                        line = ""
                    line = line.ljust(start) + text[k]
            lines.append(line.rstrip(" "))
    return [line for line in lines if line]


def page_text(html: str | None) -> str:
    """The visible text of a page; NULL gives an empty text.

    Pages of any length and depth are laid out whole.
    """
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    flow, outer = Flow(), []  # outer: the flows around open cells
    tables: list[list[list[Cell]]] = []
    lists: list[int | None] = []
    kept = 0
    steps: list[tuple[Element | str, bool, bool]] = [(builder.root, False, True)]
    while steps:
        node, done, seen = steps.pop()
        if isinstance(node, str):
            if seen:
                flow.write(node, kept > 0)
            continue
        tag = node.tag
        if not done:
            if node.hidden():
                continue
            seen = node.visible(seen)
            if tag in SPACED or tag in PLAIN:
                # Lists within an item follow it without a blank line.
                flow.start_line(tag in SPACED and not (tag in ("ul", "ol") and lists))
            if tag == "br":
                flow.breaks, flow.space = flow.breaks + 1, False
            elif tag in ("ul", "ol", "menu"):
                first = node.attributes.get("start") or "1"
                lists.append((int(first) if re.fullmatch(r"-?\d{1,9}", first) else 1) if tag == "ol" else None)
            elif tag == "li":
                number = lists[-1] if lists else None
                flow.marks.append(["- " if number is None else f"{number}. ", not seen])
                if number is not None:
                    lists[-1] = number + 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables and tables[-1]:
                outer.append(flow)
                flow = Flow()
            elif tag == "pre":
                kept += 1
            elif tag == "text":  # labels of a drawing stand apart
                flow.space = True
            steps.append((node, True, seen))
            steps += [(child, False, seen) for child in reversed(node.children)]
            continue
        if tag in ("td", "th") and tables and tables[-1]:
            # The most that browsers let a cell span; no rows means all that follow.
            across, down = node.span("colspan", 1000) or 1, node.span("rowspan", 65534) or 65534
            tables[-1][-1].append(Cell(flow.text(), across, down))
            flow = outer.pop()
        elif tag == "table":
            for line in _table_lines(tables.pop()):
                flow.start_line()
                flow.put(line)
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            flow.marks.pop()
        elif tag == "pre":
            kept -= 1
        elif tag == "text":
            flow.space = True
        if tag in SPACED or tag in PLAIN:
            flow.start_line(tag in SPACED and not (tag in ("ul", "ol") and lists))
    return flow.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the visible text of each page's `html`, replacing a column of that name.

    Each row is laid out by itself, so repeated rows get equal texts.
    """

    def extract(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([page_text(html) for html in pages.to_pylist()], pa.string())]

    return with_columns(pages, "html", "text string", lambda: extract)
