"""Read selected columns from the first worksheet of an xlsx file."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

Cell = str | float | bool | None

_ROW_NUMBERS = range(1, 2**31)


def read_columns(content: bytes, label_header: str, number_headers: str) -> list[tuple]:
    """Unpivot the columns matching the ``number_headers`` regex into ``(problem, header, sheet_row, label, number)``.

    Emits one record per matching column and data row, unless both the value and the label are empty. For duplicate
    headers, the leftmost column is used. An invalid workbook produces a single record describing the error.
    """
    try:
        return _extract_records(
            _read_first_sheet(zipfile.ZipFile(io.BytesIO(content))),
            label_header,
            number_headers,
        )
    except Exception:
        # The zip, compression and XML libraries raise many unrelated exception types on corrupt input.
        return [("unreadable", None, None, None, None)]


def _extract_records(
    rows: Iterator[tuple[int, dict[int, Cell]]], label_header: str, number_headers: str
) -> list[tuple]:
    first_row, header = next(rows, (0, {}))
    cols_by_name = {
        _to_text(header[column]): column
        for column in sorted(header, reverse=True)
        if first_row == 1
    }
    value_cols = {
        name: column
        for name, column in cols_by_name.items()
        if name and re.fullmatch(number_headers, name)
    }
    if label_header not in cols_by_name or not value_cols:
        return [
            (
                f"no column {number_headers if label_header in cols_by_name else label_header}",
                None,
                None,
                None,
                None,
            )
        ]
    records = []
    for row_number, cells in rows:
        label = _to_text(cells.get(cols_by_name[label_header]))
        for name, column in value_cols.items():
            value = cells.get(column)
            if label is not None or value is not None:
                records.append(
                    (
                        None,
                        name,
                        row_number,
                        label,
                        value if isinstance(value, float) else None,
                    )
                )
    return records


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield ``(row_number, cells)`` from the first worksheet in tab order, which may differ from file order."""
    workbook_path = _related_parts(archive, "")["officeDocument"]
    part_paths = _related_parts(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_path = part_paths[
        {name.rpartition("}")[2]: value for name, value in first_sheet.items()}["id"]
    ]
    string_items = (
        _iter_elements(archive, part_paths["sharedStrings"], "si")
        if "sharedStrings" in part_paths
        else []
    )
    shared_strings = [_rich_text(item) for item in string_items]

    row_number = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        if row_number not in _ROW_NUMBERS:
            raise ValueError(f"there is no row {row_number}")
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _parse_cell_value(cell, shared_strings)
        yield row_number, cells


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's XML elements by local name, decompressing incrementally and clearing each element after use."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _related_parts(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall("{*}is"))) or None
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None
    if cell_type == "b":
        return raw_value == "1"
    return float(raw_value) if cell_type == "n" else raw_value


def _to_text(value: Cell) -> str | None:
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return None if value is None else str(value)
