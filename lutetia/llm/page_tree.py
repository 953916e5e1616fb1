"""A light tree of the elements of a web page, with what is needed to judge and print its text."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that do not start a new line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text.
SILENT = frozenset("""audio button canvas datalist head iframe math noembed noframes noscript object script select style
    svg template textarea title video""".split())
CELL = frozenset("td th table caption button object template".split())
# A start tag ends the open elements named first, unless one of those named second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
MARKS = ".,;:!?"
NAMED = ("class", "id", "role")


class PageTree(HTMLParser):
    """Numbers the elements of a page in document order.

    Broken markup is read as browsers do in the common cases: missing end tags are added, stray ones are ignored.
    Inline elements count as elements only if they are named. ``pieces`` holds the text with the element that
    it lies in, and None where a line ends.
    """

    def __init__(self, html: str, marked: str | None = None):
        super().__init__(convert_charrefs=True)
        self.names: list[list[str]] = [[]]
        self.parent, self.order, self.depth, self.last = [0], [0], [0], [0]
        self.letters, self.linked, self.stops, self.fields, self.labels = [0], [0], [0], [0], [False]
        self.children = [0]
        self.pieces: list[tuple[int, str] | None] = []
        self.open: list[tuple[str, int]] = []
        self.count: dict[str, int] = {}
        self.at, self.silent, self.marked = 0, 0, marked
        self.feed(html)
        self.close()
        while self.open:
            self._pop()
        self.last[0] = len(self.names)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _pop(self) -> str:
        tag, up = self.open.pop()
        self.count[tag] -= 1
        self.silent -= tag in SILENT
        if up != self.at:
            self.last[self.at] = len(self.names)
            self.at = up
        if tag not in INLINE:
            self.pieces.append(None)
        return tag

    def _end(self, tags: set[str], bounds: frozenset[str] | set[str]) -> None:
        if any(self.count.get(tag) for tag in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in tags:
                    while len(self.open) > i:
                        self._pop()
                    return
                if self.open[i][0] in bounds:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if tag in ("br", "hr"):
            self.pieces.append((self.at, " ") if inline else None)
        if tag == "input":
            self.fields[self.at] += 1
        if tag in VOID:
            return
        if not inline:
            self._end({"p"}, CELL)
            if tag in ENDS:
                self._end(*ENDS[tag])
            self.pieces.append(None)
        up = self.at
        names = [part.lower() for key, value in attrs if key in NAMED and value for part in NAME_PART.findall(value)]
        if not inline or names:
            self.at = len(self.names)
            self.names.append(["<" + tag, *names])
            self.parent.append(up)
            self.order.append(self.children[up])
            self.children[up] += 1
            self.depth.append(self.depth[up] + 1)
            for column in (self.letters, self.linked, self.stops, self.fields, self.children):
                column.append(0)
            self.labels.append(self.marked is not None and any(key == self.marked for key, _ in attrs))
            self.last.append(0)
        self.open.append((tag, up))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count.get(tag):
            return
        if tag in INLINE:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    break
                if self.open[i][0] not in INLINE:
                    return
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        self.pieces.append((self.at, data))
        letters = sum(map(len, data.split()))
        if letters:
            self.letters[self.at] += letters
            self.stops[self.at] += sum(map(data.count, MARKS))
            if self.count.get("a"):
                self.linked[self.at] += letters

    def text(self, kept: list[bool]) -> str:
        """The text of the kept elements: one line for each block, white space turned into single spaces."""
        lines, line = [], []
        for piece in [*self.pieces, None]:
            if piece is None:
                if line and (found := " ".join("".join(line).split())):
                    lines.append(found)
                line = []
            elif kept[piece[0]]:
                line.append(piece[1])
        return "\n".join(lines)
