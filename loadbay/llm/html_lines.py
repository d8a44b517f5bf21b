"""Extraction of visible text from HTML, as one line per block with flags derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Bit flags for a line; several can be set at once.
IN_MAIN, IN_ARTICLE, IN_PROSE, IN_CHROME, _IN_LINK, _HIDDEN = (
    1 << bit for bit in range(6)
)

# HTML elements and ARIA roles, grouped by how their text is treated.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure header hgroup hr html main ol section summary"
    " table tr ul".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_LAYOUT_TAGS = set("article div form section table td".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Words commonly used in the class names and ids of boilerplate elements.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def text_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the lines of ``html`` and their flags, decoding character references and collapsing whitespace.

    A form, or a container with a name like "sidebar-left", that holds an ``h1`` and most of the page's
    text is treated as a layout wrapper and is not flagged as boilerplate.
    """
    parser = _HtmlLineParser(html, wrappers=set())
    if wrappers := {
        element.position
        for element in parser.around_heading
        if parser.holds_most_text(element)
    }:
        parser = _HtmlLineParser(html, wrappers)
    return parser.lines, parser.marks


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    marks: int
    innermost_block: str
    position: tuple[int, int]
    first_line: int
    end_line: int | None = None


class _HtmlLineParser(HTMLParser):
    def __init__(self, html: str, wrappers: set[tuple[int, int]]):
        super().__init__()
        self.lines = []
        self.marks = []
        self.around_heading = set()
        self._wrappers, self._parts = wrappers, []
        self._open = [_Element("", 0, "", (0, 0), 0)]
        self._open_count = Counter()
        self._open_boxes = set()
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
        # Browsers drop an unterminated tag or comment; the base class would retry it in quadratic time.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_line()
        self._offsets = list(accumulate(map(len, self.lines), initial=0))

    def holds_most_text(self, element: _Element) -> bool:
        end = self._offsets[-1 if element.end_line is None else element.end_line]
        return 2 * (end - self._offsets[element.first_line]) > self._offsets[-1]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].innermost_block, ()):
                self.handle_endtag(self._open[-1].innermost_block)
        if tag == "h1":
            self.around_heading |= self._open_boxes
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def _enter(self, tag: str, attributes: dict) -> None:
        parent, position = self._open[-1], self.getpos()
        block = tag if tag in _BLOCK_TAGS else parent.innermost_block
        element = _Element(
            tag,
            _element_flags(tag, attributes, parent.marks),
            block,
            position,
            len(self.lines),
        )
        if position not in self._wrappers and _is_boilerplate(
            tag, attributes, parent.marks
        ):
            element.marks |= IN_CHROME
            if tag in _LAYOUT_TAGS:
                self._open_boxes.add(element)
        self._open.append(element)
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_count[tag]:
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._open_count[element.tag] -= 1
            self._open_boxes.discard(element)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (flags := self._open[-1].marks) & _HIDDEN:
            self._parts.append((data, flags))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class fails on most of them."""
        return self.parse_bogus_comment(start)

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        visible_flags = [flags for data, flags in parts if data and not data.isspace()]
        if not visible_flags:
            return
        if content_flags := [flags for flags in visible_flags if not flags & IN_CHROME]:
            parts, visible_flags = [
                part for part in parts if not part[1] & IN_CHROME
            ], content_flags
        is_menu = all(
            flags & _IN_LINK for flags in visible_flags
        ) and not is_declared_prose(visible_flags[0])
        self.lines.append(" ".join("".join(data for data, _ in parts).split()))
        self.marks.append(visible_flags[0] | IN_CHROME if is_menu else visible_flags[0])


def is_declared_prose(flags: int) -> bool:
    """Return whether a line is a non-boilerplate paragraph, heading, item or cell in main or article content."""
    return bool(
        flags & IN_PROSE and flags & (IN_ARTICLE | IN_MAIN) and not flags & IN_CHROME
    )


def _element_flags(tag: str, attributes: dict, parent_flags: int) -> int:
    role = attributes.get("role")
    if tag in ("html", "body"):
        return parent_flags
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        return _HIDDEN
    if "main" in (tag, role):
        return parent_flags & ~(IN_CHROME | IN_PROSE) | IN_MAIN
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return parent_flags & ~IN_PROSE | IN_ARTICLE
    if tag in _PROSE_TAGS:
        return parent_flags | IN_PROSE
    return (
        parent_flags | _IN_LINK if tag == "a" and "href" in attributes else parent_flags
    )


def _is_boilerplate(tag: str, attributes: dict, parent_flags: int) -> bool:
    role = attributes.get("role")
    tokens = _extract_name_tokens(attributes)
    if tag in ("html", "body", "main") or role == "main":
        return False
    is_page_header = (tag == "header" or "header" in tokens) and not parent_flags & (
        IN_ARTICLE | IN_MAIN
    )
    return (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_page_header
        or not tokens.isdisjoint(_BOILERPLATE_WORDS)
    )


def _extract_name_tokens(attributes: dict) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id"))))
    return (
        set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
            )
        )
        if names
        else set()
    )
