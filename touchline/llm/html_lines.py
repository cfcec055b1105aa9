"""Converts events from the standard library's HTML parser into lines: one per text block, with its tag count."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by function.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article center details div fieldset main section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"br", "hr"}

# Words in a class, id or role that indicate boilerplate, and stems that also match inside longer words.
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot alert alertdialog byline complementary consent contentinfo copyright cta dialog
    disclaimer discussion disqus feedback foot gdpr header legal login masthead modal nav navbar navigation notice
    overlay pager pagination popup rail recommended related replies reply respond search share sharing side signup
    social subscribe toolbar topbar topnav widget""".split()
)
BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|promo|sidebar|sponsor"
    "|anuncio|anzeige|comentario|kommentar|publicidad|publicite|werbung"
)

# Words that only describe an element's position or layout, as in "comments-area" or "ad-top".
QUALIFIERS = frozenset(
    """area articles bar block body bottom box btn button buttons col column container content form holder icons inner
    item items left link links list main message outer page panel posts primary right secondary section site slot
    stories text thread top unit wrap wrapper""".split()
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    tag: group for group in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in group
} | {"tr": {"td", "th", "tr"}}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element, with the index of its ``parent`` and the range of lines it spans. Index 0 is the document root.

    ``doubted`` is the index of the innermost enclosing block with an ambiguous boilerplate name, or 0 if there is none.
    """

    tag: str
    role: str
    classes: str
    parent: int
    block: int
    furniture: bool
    doubted: int
    unseen: bool
    linked: bool
    first_line: int
    end_line: int = 0


@dataclass(frozen=True, slots=True)
class Line:
    """A text block in an ``element``, with its tag count and the number of characters inside links."""

    text: str
    element: int
    tags: int
    link_chars: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and elements, both in document order. Malformed markup is tolerated."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html.removeprefix("﻿")))
    parser.close()
    return parser.lines, parser.elements


def _classify_names(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return whether an element's names mark it as boilerplate, and whether they contain any boilerplate word.

    A name is classified by its last non-qualifier word: "cookie-notice" is a notice, and "cookie-recipe" a recipe.
    The id of a section or paragraph is often its title, so it counts only if all such words indicate boilerplate.
    """
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "role", "itemprop")
    ).split()
    names += [name for name in attributes if name.startswith("data-ad")]
    # A label of one or two words names a page region. A longer label is a title and may contain any word.
    if (
        tag in CONTAINER_TAGS
        and len(label := (attributes.get("aria-label") or "").split()) <= 2
    ):
        names += label
    if (element_id := attributes.get("id")) and (
        tag == "div" or all(_flag_boilerplate_words(element_id))
    ):
        names.append(element_id)
    name_flags = [
        flags
        for name in names
        if not _STATE_CLASS.search(name) and (flags := _flag_boilerplate_words(name))
    ]
    return tag in BOILERPLATE_TAGS or any(flags[-1] for flags in name_flags), any(
        map(any, name_flags)
    )


@lru_cache(maxsize=4_096)
def _flag_boilerplate_words(name: str) -> tuple[bool, ...]:
    """Return whether each non-qualifier word in ``name`` indicates boilerplate."""
    words = (
        word
        for word in map(str.lower, _NAME_WORD.findall(name))
        if word not in QUALIFIERS
    )
    return tuple(
        word in BOILERPLATE_WORDS or bool(BOILERPLATE_STEMS.search(word))
        for word in words
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines = []
        self.elements = [Element("", "", "", 0, 0, False, 0, False, False, 0)]
        self._current, self._open_tags = 0, Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self.elements[self._current].unseen:
            self._end_line()
            while tag != "br" and self._ends_open_block(tag):
                self._close_through(
                    self.elements[self.elements[self._current].block].tag
                )
        elif tag == "a" and self.elements[self._current].tag == "a":
            self._close_through(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag in ("p", "br") and not self.elements[self._current].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self.elements[self._current]
        if not element.unseen and not (
            element.furniture and element.block != self._current
        ):
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._close_through("")

    def _ends_open_block(self, tag: str) -> bool:
        open_tag = self.elements[self.elements[self._current].block].tag
        return (
            open_tag == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            or (open_tag in HEADING_TAGS and tag in PROSE_TAGS)
        )

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.elements[self._current]
        index = len(self.elements)
        hidden = bool(attributes) and (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        # On headings and highlighted code, classes such as "section-header" or "comment" do not indicate boilerplate.
        check_names = (
            attributes
            and tag not in HEADING_TAGS
            and not (self._open_tags["pre"] or self._open_tags["code"])
        )
        is_boilerplate, has_hint = (
            _classify_names(tag, attributes)
            if check_names
            else (tag in BOILERPLATE_TAGS, False)
        )
        self.elements.append(
            Element(
                tag=tag,
                role=attributes.get("role") or "",
                classes=attributes.get("class") or "",
                parent=self._current,
                block=index if tag in BLOCK_TAGS else parent.block,
                furniture=is_boilerplate
                or (parent.furniture and parent.block != self._current),
                doubted=(
                    index
                    if has_hint and not is_boilerplate and tag in BLOCK_TAGS
                    else parent.doubted
                ),
                unseen=parent.unseen or tag in NON_TEXT_TAGS or bool(hidden),
                linked=parent.linked or (tag == "a" and "href" in attributes),
                first_line=len(self.lines),
            )
        )
        self._current = index
        self._open_tags[tag] += 1

    def _close_through(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self.elements[self._current]
            if element.block == self._current and not element.unseen:
                self._end_line()
            element.end_line, self._current = len(self.lines), element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self.elements[self._current].block
            self.lines.append(
                Line(text, block, self._tags, min(self._link_chars, len(text)))
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0
