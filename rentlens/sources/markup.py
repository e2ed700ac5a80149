"""Extract listing cards and price markers from an HTML page.

Stored pages are not well-formed, which rules out Spark's XPath functions. An end tag closes the nearest matching open
element and its descendants. Any remaining open elements are closed at the end of the page.
"""

from __future__ import annotations

import re
from html import unescape

# Every character with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)    # a script or style with its content
      | /([a-z][^\s/>]*+)[^>]*+>                                    # an end tag
      | ([a-z][^\s/>]*+)({_ATTRIBUTES})>                            # a start tag
      | !--.*?(?:-->|\Z)                                            # a comment
      | [!?][^>]*+>?                                                # a doctype or instruction
      | /?[a-z].*                                                   # a tag that the end of the page cut off
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENDS_IN_BARE_VALUE = re.compile(r"""=\s*[^\s"']+\Z""", re.ASCII)
_ENTITY = re.compile(r"&#?\w+;")


class _Element:
    """An HTML element and the index range of the text nodes it contains."""

    __slots__ = ("tag", "source", "parent", "start", "end", "_attributes")

    def __init__(
        self, tag: str, source: str, parent: _Element | None, start: int
    ) -> None:
        self.tag = tag
        self.source = source
        self.parent = parent
        self.start = start
        self.end = None
        self._attributes = None

    def get(self, attribute: str, required_substring: str = "") -> str:
        """Return the decoded attribute value, or '' if it is missing or the tag cannot contain ``required_substring``.

        Only semicolon-terminated entities are decoded, which preserves URLs like ``?a=1&region=2``.
        """
        if required_substring not in self.source and "&" not in self.source:
            return ""
        if self._attributes is None:
            matches = reversed(_ATTRIBUTE.findall(self.source))
            self._attributes = {
                name.lower(): double or single or unquoted
                for name, double, single, unquoted in matches
            }
        value = self._attributes.get(attribute, "")
        return (
            _ENTITY.sub(lambda entity: unescape(entity[0]), value)
            if "&" in value
            else value
        )

    def has_class(self, class_name: str) -> bool:
        return class_name in self.get("class", class_name).split()

    def has_id_from(self, prefix: str) -> bool:
        return self.get("id", prefix).startswith(prefix)

    def nearest(self, tag: str) -> _Element | None:
        ancestor = self.parent
        while ancestor and ancestor.tag != tag:
            ancestor = ancestor.parent
        return ancestor


def _outline(html: str, tags: set[str]) -> tuple[list[_Element], list[str]]:
    """Return the elements matching ``tags`` and the page's non-empty text nodes, both in document order."""
    elements, text_nodes = [], []
    open_tags, open_elements, parent = [], [], None
    tokens = iter(_MARKUP.split(html))
    next(tokens)  # Skip text before the first tag, which belongs to no element.
    for _, end_tag, tag, raw_attrs, text in zip(*[tokens] * 5):
        if end_tag and (end_tag := end_tag.lower()) in reversed(open_tags):
            while tag != end_tag:
                tag = open_tags.pop()
                element = open_elements.pop()
                if element:
                    element.end, parent = len(text_nodes), element.parent
        elif tag and (tag := tag.lower()) not in _VOID_TAGS:
            element = (
                _Element(tag, raw_attrs, parent, len(text_nodes))
                if tag in tags
                else None
            )
            if element:
                elements.append(element)
            if raw_attrs[-1:] != "/" or _ENDS_IN_BARE_VALUE.search(raw_attrs):
                open_tags.append(tag)
                open_elements.append(element)
                parent = element or parent
            elif element:
                element.end = element.start
        if text and (
            text := (unescape(text) if "&" in text else text).strip(_WHITE_SPACE)
        ):
            text_nodes.append(text)
    return elements, text_nodes


def find_cards(
    html: str, card_class: str, card_id: str, link_id: str
) -> list[tuple[int, str, str | None]]:
    """Return ``(position, text, href)`` for each ``div`` with class ``card_class`` and id prefix ``card_id``.

    The href comes from the card's first anchor whose id starts with ``link_id``.
    """
    elements, text_nodes = _outline(html, {"div", "a"})
    hrefs: dict[_Element, str | None] = {}
    for element in elements:
        if element.tag == "div":
            if element.has_id_from(card_id) and element.has_class(card_class):
                hrefs[element] = None
        elif element.has_id_from(link_id):
            ancestor = element
            while ancestor := ancestor.parent:
                if ancestor in hrefs and hrefs[ancestor] is None:
                    hrefs[ancestor] = element.get("href")
    return [
        (pos, " ".join(text_nodes[card.start : card.end]), href)
        for pos, (card, href) in enumerate(hrefs.items(), 1)
    ]


def find_markers(
    html: str, tag: str, marker_class: str
) -> list[tuple[int, str, str | None]]:
    """Return the position, enclosing ``div`` text and enclosing anchor href of each ``tag`` with ``marker_class``."""
    elements, text_nodes = _outline(html, {"div", "a", tag})
    records = []
    for marker in elements:
        if marker.tag == tag and marker.has_class(marker_class):
            block = marker.nearest("div") or marker
            anchor = marker.nearest("a")
            records.append(
                (
                    len(records) + 1,
                    " ".join(text_nodes[block.start : block.end]),
                    anchor and anchor.get("href"),
                )
            )
    return records
