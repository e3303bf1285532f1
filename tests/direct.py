"""Pure Python reference implementations of the library's Spark operations."""

import csv
import io
import re
from datetime import datetime

from almoner.schema import AMOUNT

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_record(record):
    """Parse the ID, amount and timestamp of a record of strings, using None for missing or malformed values."""
    parsers = {
        "row_id": (r"-?\d+", int),
        AMOUNT: (NUMBER, float),
        "reported_at": (r"[\d-]{10} [\d:.]{8,}", datetime.fromisoformat),
    }
    values = {name: record.get(name, "").strip() for name in parsers}
    return record | {
        name: parse(values[name]) if re.fullmatch(pattern, values[name]) else None
        for name, (pattern, parse) in parsers.items()
    }


def read_exported_records(folder):
    """Read the header and records of each exported CSV file, in file name order."""
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in sorted(folder.glob("*.csv"))
    ]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
