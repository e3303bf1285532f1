"""Read the cell values of one .xlsx sheet as strings. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

# Exceptions raised by corrupt archives, missing members, and malformed XML or numbers.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class SheetNotFoundError(Exception):
    """Raised when a readable workbook has no sheet with the requested name."""


def iter_sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield `(row_number, {column_number: text})` for each non-empty row. Both numbers are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise zipfile.BadZipFile(corrupt_member)
        sheet_member, strings_member = _find_sheet_members(archive, sheet)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_member, "si")
            ]
            if strings_member
            else []
        )
        column_cache: dict[str, int] = {}
        row_number = 0
        for row in _iter_elements(archive, sheet_member, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_number = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_cache:
                    column_cache[letters] = sum(
                        26**power * (ord(char) - 64)
                        for power, char in enumerate(letters[::-1])
                    )
                column_number = column_cache[letters] or column_number + 1
                if value := _read_cell_text(cell, shared_strings):
                    cells[column_number] = value
            if cells:
                yield row_number, cells


def _find_sheet_members(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Resolve the archive paths of the sheet and the shared strings table from the workbook's relationships."""
    workbook_member = _read_relationships(archive, "")["officeDocument"]
    targets = _read_relationships(archive, workbook_member)
    for entry in ElementTree.fromstring(archive.read(workbook_member)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if entry.get("name") == sheet:
            attributes = {
                name.rpartition("}")[2]: value for name, value in entry.items()
            }
            return targets[attributes["id"]], targets.get("sharedStrings")
    raise SheetNotFoundError(sheet)


def _read_relationships(archive: zipfile.ZipFile, member: str) -> dict[str, str]:
    """Return an archive member's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(member)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Return an element's plain text or concatenated rich text runs, excluding phonetic runs."""
    parts = []
    for child in element:
        if child.tag.endswith("}t"):
            parts.append(child.text or "")
        elif child.tag.endswith("}r"):
            parts.append(child.findtext("{*}t", ""))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), "".join(parts))


def _read_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            match cell.get("t", "n"):
                case "s":
                    return shared_strings[int(child.text)]
                case "n":
                    return _format_number(child.text)
                case "b":
                    return "true" if child.text == "1" else "false"
                case _:
                    return child.text
    return None


def _format_number(raw_value: str) -> str:
    """Format whole numbers without a fraction or exponent (2021, not 2021.0); return other values unchanged."""
    if raw_value.isdigit():
        return raw_value
    number = Decimal(raw_value)
    is_integer = (
        number.is_finite()
        and number.adjusted() < 30
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else raw_value
