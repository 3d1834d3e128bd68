"""Extract table rows and pager text from an HTML page using `html.parser`.

The standard library tokenises the markup. This parser adds the rules browsers use to ignore
misplaced tags and infer omitted end tags.
"""

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

CELL_TAGS = ("td", "th")
SECTION_TAGS = ("thead", "tbody", "tfoot")
TABLE_PART_TAGS = {*CELL_TAGS, "tr", *SECTION_TAGS, "caption", "colgroup", "col"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = set(
    "p div table ul ol li dl form nav section footer h1 h2 h3 h4 h5 h6 hr pre".split()
)

# Elements whose content is not parsed as markup, mapped to whether it counts as page text.
RAW_TEXT_TAGS = {"textarea": True, "title": True}
RAW_TEXT_TAGS |= dict.fromkeys(
    ["script", "style", "iframe", "noembed", "noframes"], False
)

COMMENT_PATTERN = re.compile("<!--(?:-?>|.*?--!?>)", re.DOTALL)
LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")
# Matches a well-formed lowercase tag. Groups: closing slash, name, attributes, trailing text.
SIMPLE_TAG_PATTERN = re.compile(
    '<(/?)([a-z][a-z0-9]*)((?: [a-z-]+=(?:"[^"<>&]*"|[a-z0-9-]+))*)>([^<]*)'
)


class _StopParsing(Exception):
    """Raised to stop parsing early once all requested content has been extracted."""


class _PageParser(HTMLParser):
    """Track a stack of open elements, each with a span: the slice of `texts` that it contains."""

    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, pager_class: str | None, include_rows: bool):
        super().__init__()
        self.pager_class = pager_class
        self.wants_rows = include_rows
        self.texts, self.rows, self.pager = [], [], None
        self.stack = []
        self.depths = defaultdict(lambda: [-1])

    def innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or -1."""
        return max([self.depths[tag][-1] for tag in tags])

    def enter(self, tag: str) -> None:
        self.depths[tag].append(len(self.stack))
        self.stack.append((tag, [len(self.texts), None], []))
        if tag == "tr":
            self.rows.append(self.stack[-1][2])
        elif tag in CELL_TAGS:
            self.stack[-2][2].append(self.stack[-1][1])

    def leave(self, depth: int) -> None:
        """Close the element at `depth` and all of its open descendants."""
        while len(self.stack) > depth:
            tag, span, _ = self.stack.pop()
            self.depths[tag].pop()
            span[1] = len(self.texts)
            if span is self.pager and not self.wants_rows:
                raise _StopParsing

    def make_room(self, tag: str) -> None:
        """Unwind the stack to a table element's required parent, inserting it if it was omitted."""
        parent_tags = (
            ("tr",) if tag in CELL_TAGS else SECTION_TAGS if tag == "tr" else ("table",)
        )
        if (parent_depth := self.innermost(*parent_tags)) >= self.depths["table"][-1]:
            self.leave(parent_depth + 1)
        else:
            implied_tag = "tr" if tag in CELL_TAGS else "tbody"
            self.make_room(implied_tag)
            self.enter(implied_tag)

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_PART_TAGS:
            if self.depths["table"][-1] < 0:
                return
            self.make_room(tag)
        elif tag in BLOCK_TAGS:
            self.handle_endtag("p")
            container_tags = {"table": (*CELL_TAGS, "caption"), "li": ("ul", "ol")}.get(
                tag
            )
            if container_tags and self.innermost(tag) > self.innermost(*container_tags):
                self.handle_endtag(tag)
        self.enter(tag)
        if attrs and self.pager_class and self.pager is None:
            classes = dict(reversed(attrs)).get("class") or ""
            if self.pager_class in re.split("[ \t\n\f\r]", classes):
                self.pager = self.stack[-1][1]
        if tag in VOID_TAGS:
            self.leave(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        """Treat a tag as self-closing only in SVG or MathML content."""
        self.handle_starttag(tag, attrs)
        if self.innermost("svg", "math") >= 0:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        """Close the matching element if in scope: the current table, or block for inline tags."""
        depth = self.depths[tag][-1]
        scope_tags = (
            ("table",) if tag in TABLE_PART_TAGS or tag in BLOCK_TAGS else BLOCK_TAGS
        )
        if depth >= 0 and (
            depth == len(self.stack) - 1 or depth >= self.innermost(*scope_tags)
        ):
            self.leave(depth)

    def handle_data(self, data):
        self.texts.append(data)

    def read_plain_tags(self, i: int) -> int:
        """Handle consecutive simple tags without the slower stdlib parser. Return the end offset."""
        while tag_match := SIMPLE_TAG_PATTERN.match(self.rawdata, i):
            closing_slash, tag, attributes, text = tag_match.groups()
            if tag in RAW_TEXT_TAGS or (
                self.pager_class and self.pager_class in attributes
            ):
                break
            if closing_slash:
                self.handle_endtag(tag)
            else:
                self.handle_starttag(tag, ())
            if text:
                self.texts.append(unescape(text))
            i = tag_match.end()
        return i

    def parse_starttag(self, i):
        if (end := self.read_plain_tags(i)) > i:
            return end
        end = super().parse_starttag(i)
        if end < 0 or not self.stack or (tag := self.stack[-1][0]) not in RAW_TEXT_TAGS:
            return end
        content_end = (
            re.compile(rf"<(?i:/{tag}[\s/>]|a\Z)").search(self.rawdata, end).start()
        )
        if RAW_TEXT_TAGS[tag]:
            self.texts.append(unescape(self.rawdata[end:content_end]))
        return content_end

    def updatepos(self, i, j):
        """Skip line number tracking, which is unused and takes a significant share of parse time."""
        return j

    def parse_comment(self, i, report=True):
        comment = COMMENT_PATTERN.match(self.rawdata, i)
        return comment.end() if comment else len(self.rawdata)

    def parse_marked_section(self, i, report=True):
        return self.parse_bogus_comment(i)


def read_page(
    html: str | None, pager_class: str | None = None, rows: bool = True
) -> tuple[str | None, list[list[str]]]:
    """Return the text of the first `pager_class` element and the cell texts of every table row.

    Accepts malformed input and runs in linear time. A truncated tag is dropped.
    """
    parser = _PageParser(pager_class, rows)
    # Truncate long character references: eight digits already exceed the Unicode range, and Python
    # rejects integer strings with thousands of digits.
    html = LONG_CHAR_REF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html or ""
    )
    try:
        # Flush trailing text with an incomplete tag. `close` would rescan a truncated tag at each '<'.
        parser.feed(html + "<a")
    except _StopParsing:
        pass

    def get_text(span: list) -> str:
        return "".join(parser.texts[slice(*span)])

    cells = [list(map(get_text, row)) for row in parser.rows] if rows else []
    return parser.pager and get_text(parser.pager), cells
