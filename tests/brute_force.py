"""Brute-force reference implementations of rules that SQL cannot express. They share no code with the library."""

import csv
import math
import string
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from itertools import groupby, takewhile
from types import SimpleNamespace
from xml.dom import minidom

from tests.support import read_rows

DIGITS = frozenset(string.digits)
PLACE_LETTERS = frozenset(
    string.ascii_letters + "".join(map(chr, range(0xC0, 0x100))) + "'’- "
)
BASIC_PLACE_LETTERS = frozenset(string.ascii_letters + "ÄÖÜäöü- ")


def _skip_while(text, pos, predicate):
    while pos < len(text) and predicate(text[pos]):
        pos += 1
    return pos


def _is_word_char(text, pos):
    return 0 <= pos < len(text) and (text[pos].isalnum() or text[pos] == "_")


def _number_candidates_at(text, start):
    """Return ``(value, end)`` for each number that can be parsed at ``start``, longest match first."""
    int_end = _skip_while(text, start, DIGITS.__contains__)
    max_end = (
        _skip_while(text, int_end + 1, DIGITS.__contains__)
        if text[int_end : int_end + 1] in (".", ",")
        else int_end
    )
    ends = range(max_end, start, -1) if int_end > start else ()
    return [
        (float(text[start:end].replace(",", ".")), end)
        for end in ends
        if text[end - 1] in DIGITS
    ]


def _match_spelling_ends(text, pos, patterns):
    """Yield the end offset of each pattern that matches at ``pos``. A space matches optional whitespace."""
    for pattern in patterns:
        end = pos
        for char in pattern:
            if char != " " and text[end : end + 1] != char:
                break
            end = _skip_while(text, end, str.isspace) if char == " " else end + 1
        else:
            yield end


def _find_number_before(text, suffixes, starts_word=False, ends_word=False):
    for start in range(len(text)):
        if text[start] in DIGITS and not (
            starts_word and _is_word_char(text, start - 1)
        ):
            for value, end in _number_candidates_at(text, start):
                if any(
                    not (ends_word and _is_word_char(text, pos))
                    for pos in _match_spelling_ends(text, end, suffixes)
                ):
                    return value
    return None


def _find_postcode_and_place(text, alphabet):
    for start in range(len(text)):
        if text[start : start + 4].isdecimal() and not _is_word_char(text, start - 1):
            name_starts = range(
                start + 5, _skip_while(text, start + 4, str.isspace) + 1
            )
            ends = [
                end
                for pos in name_starts
                for end in range(
                    pos + 1, _skip_while(text, pos, alphabet.__contains__) + 1
                )
            ]
            if word_boundaries := [
                end
                for end in ends
                if _is_word_char(text, end - 1) != _is_word_char(text, end)
            ]:
                return text[start : max(word_boundaries)].strip()
    return None


def _collapse_whitespace(text):
    runs = ["".join(run) for _, run in groupby(text.strip(), str.isspace)]
    return "".join(" " if run.isspace() and len(run) > 1 else run for run in runs)


def price(text):
    for segment in text.split("CHF")[1:]:
        for start in range(_skip_while(segment, 0, str.isspace), -1, -1):
            if amount_chars := list(
                takewhile((DIGITS | set("'., ")).__contains__, segment[start:])
            ):
                digits = "".join(filter(str.isdigit, amount_chars))
                return int(digits) if digits and int(digits) < 2**63 else None
    return None


def area(text):
    return _find_number_before(text.lower(), [" m²", " m 2", " sq m"], ends_word=True)


def rooms(text):
    text = text.lower()
    explicit_count = _find_number_before(
        text, [" room", " rooms"], starts_word=True, ends_word=True
    )
    starts = (
        end
        for pos in range(len(text))
        for end in _match_spelling_ends(text, pos, ["m² ", "m 2 "])
    )
    fallbacks = (
        value
        for start in starts
        for value, end in _number_candidates_at(text, start)
        if not _is_word_char(text, end)
    )
    return next(fallbacks, None) if explicit_count is None else explicit_count


def location(text):
    if place := _find_postcode_and_place(text, PLACE_LETTERS):
        return _collapse_whitespace(place)
    for pos in range(len(text) - 1):
        if (
            text[pos].isspace()
            and text[pos + 1] != ","
            and text[:pos][-5:].lower().endswith(("room", "rooms"))
        ):
            return _collapse_whitespace(text[pos:].partition(",")[0])[:40].strip()
    return None


def current_fields(text):
    return area(text), rooms(text), location(text)


def basic_fields(text):
    place = _find_postcode_and_place(text, BASIC_PLACE_LETTERS)
    return (
        _find_number_before(text, [" m²"]),
        _find_number_before(text.lower(), [" room"]),
        place,
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.document = minidom.Document()
        self.root = self.node = self.document.createElement("#page")

    def handle_starttag(self, tag, attrs):
        element = self.node.appendChild(self.document.createElement(tag))
        for name, value in reversed(attrs):
            element.setAttribute(name, value or "")
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.node = element

    def handle_endtag(self, tag):
        if element := _find_enclosing_element(self.node, tag):
            self.node = element.parentNode

    def handle_data(self, data):
        if self.node.tagName not in ("script", "style"):
            self.node.appendChild(self.document.createTextNode(data))


def _find_enclosing_element(node, tag):
    return (
        node
        if node is None or node.tagName == tag
        else _find_enclosing_element(node.parentNode, tag)
    )


def _find_elements(html, tag, class_token):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return [
        e
        for e in builder.root.getElementsByTagName(tag)
        if class_token in e.getAttribute("class").split()
    ]


def _extract_text(node):
    if node.nodeType == node.TEXT_NODE:
        return node.data.strip()
    return " ".join(filter(None, map(_extract_text, node.childNodes)))


def cards_in(html):
    for element in _find_elements(html, "div", "filter-item"):
        if element.getAttribute("id").startswith("filter-item-"):
            anchors = element.getElementsByTagName("a")
            hrefs = (
                a.getAttribute("href")
                for a in anchors
                if a.getAttribute("id").startswith("link-result-item-")
            )
            yield _extract_text(element), next(hrefs, None)


def markers_in(html):
    for marker in _find_elements(html, "strong", "title"):
        anchor = _find_enclosing_element(marker, "a")
        yield _extract_text(
            _find_enclosing_element(marker, "div") or marker
        ), anchor and anchor.getAttribute("href")


class Crawl:
    """Simulate the crawl runs in a data directory. A record is ``(run_id, canton, page, position, text, link)``."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.runs = {run.run_id: run for run in read_rows(data_dir, "crawl_runs")}
        sorted_cantons = sorted(
            (row.region_order, row.canton) for row in read_rows(data_dir, "cantons")
        )
        self.cantons = [code for _, code in sorted_cantons]

    def _link(self, run_id, href):
        return (
            (self.runs[run_id].origin if href[0] == "/" else "") + href
            if href
            else None
        )

    def records_on_pages(self, extractor):
        pages = {
            (p.run_id, p.canton, p.page): p.html
            for p in read_rows(self.data_dir, "search_pages")
        }
        return [
            (*key, position, text, self._link(key[0], href))
            for key, html in pages.items()
            if html and key[0] in self.runs
            for position, (text, href) in enumerate(extractor(html), 1)
        ]

    def stored_cards(self):
        cards = [
            c
            for c in read_rows(self.data_dir, "listing_cards")
            if c.run_id in self.runs
        ]
        return {
            (
                c.run_id,
                c.canton,
                c.page,
                c.card_pos,
                c.card_text,
                self._link(c.run_id, c.href),
            ): c.card_id
            for c in cards
        }

    def walk(self, records, max_pages=20):
        """Visit pages sequentially and return the stop points, per-page counts and each link's first record per run."""
        records_by_page = defaultdict(list)
        for record in sorted(records, key=lambda record: -record[3]):
            records_by_page[record[:3]].append(record)
        first_seen, stops, page_counts = {}, {}, []
        for run_id in {record[0] for record in records}:
            for canton, page in (
                (canton, page)
                for canton in self.cantons
                for page in range(1, max_pages + 2)
            ):
                cards = records_by_page[run_id, canton, page]
                linked = [record for record in cards if record[5]]
                unseen = {
                    (run_id, record[5]): record
                    for record in linked
                    if (run_id, record[5]) not in first_seen
                }
                checks = {
                    "page_limit": page <= max_pages,
                    "no_cards": cards,
                    "no_links": linked,
                    "repeated": unseen,
                }
                if stop_reasons := [
                    reason for reason, passed in checks.items() if not passed
                ]:
                    stops.setdefault(
                        (run_id, canton), (run_id, canton, page - 1, stop_reasons[0])
                    )
                elif (run_id, canton) not in stops:
                    first_seen |= unseen
                    page_counts.append(
                        (run_id, canton, page, len(cards), len(linked), len(unseen))
                    )
        return SimpleNamespace(
            stops=list(stops.values()),
            yields=page_counts,
            first=list(first_seen.values()),
        )

    def listing(self, record, extractor=current_fields):
        run_id, canton, _, _, text, link = record
        return (
            canton,
            self.runs[run_id].run_date,
            float(price(text)),
            *extractor(text),
            link,
            self.runs[run_id].source,
        )

    def snapshots(self, max_pages=20):
        first_records = self.walk(self.records_on_pages(cards_in), max_pages).first
        return [
            (record[0], *self.listing(record))
            for record in first_records
            if price(record[4]) is not None
        ]


def _is_plain_number(text):
    parts = text.removeprefix("-").split(".")
    return len(parts) <= 2 and all(part and set(part) <= DIGITS for part in parts)


def _is_iso_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def parse_snapshot_line(line):
    """Parse a CSV line into its rejection reason (None if valid) and eight field values."""
    try:
        fields = [field or None for field in next(csv.reader([line], strict=True))]
    except csv.Error:
        fields = []
    if len(fields) != 8:
        reason = "shape"
    elif None in (*fields[:3], fields[7]):
        reason = "missing"
    elif not _is_iso_date(fields[1]):
        reason = "date"
    elif not all(_is_plain_number(field) for field in fields[2:5] if field):
        reason = "number"
    else:
        return (
            None,
            fields[0],
            date.fromisoformat(fields[1]),
            *(f and float(f) for f in fields[2:5]),
            *fields[5:],
        )
    return reason, *[None] * 8


def parse_loaded_lines(data_dir):
    lines = {
        (row.file_name, row.line_no): row.line
        for row in read_rows(data_dir, "snapshot_lines")
    }
    return [
        (*key, *parse_snapshot_line(line))
        for key, line in lines.items()
        if line and key[1] != 1
    ]


def nullify_non_finite(row):
    return tuple(
        None if isinstance(value, float) and not math.isfinite(value) else value
        for value in row
    )
