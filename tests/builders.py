"""Builders for small test inputs. All names, amounts and data quality issues are synthetic."""

import csv
import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from almoner.operators.cleaning import clean_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.schema import (
    AMOUNT,
    GRANT_COLUMNS,
    GRANT_SCHEMA,
    LOOKUP_SCHEMAS,
    MARKERS,
    REVISION_SCHEMA,
)
from almoner.sources.workbooks import DEFAULT_SHEET_LAYOUT

_DELIVERY_FIELDS = {
    "file_id": pa.int64(),
    "file_name": pa.string(),
    "received_at": pa.timestamp("us"),
}

SCHEMAS = {
    "grants_raw": to_arrow_schema(GRANT_SCHEMA),
    "grant_revisions": to_arrow_schema(REVISION_SCHEMA),
    "grant_workbooks": pa.schema(_DELIVERY_FIELDS | {"content": pa.binary()}),
    "grant_csv_files": pa.schema(_DELIVERY_FIELDS | {"content": pa.string()}),
    **{name: to_arrow_schema(schema) for name, schema in LOOKUP_SCHEMAS.items()},
}

LOOKUPS = {
    "subsector_goals": [
        (11250, [4, 2]),
        (12262, [3]),
        (13020, [5, 3, 3]),
        (99810, []),
        (40000, [0, 18, None, 7]),
    ],
    "sector_goals": [
        (110, [4]),
        (120, [3]),
        (130, [3, 5]),
        (430, [17, 1, 10]),
        (720, [1, 13]),
        (998, []),
    ],
    "goal_names": [(goal, f"Goal {goal}") for goal in range(1, 17)],
    "country_codes": [
        ("Ardia", "ARD"),
        ("Borea", "BOR"),
        ("Corva", "COR"),
        ("Dünmark", "DUN"),
        ("Dünmark", "DUN"),
        ("D?nmark", "DUN"),
        ("Globalia", "GLO"),
        ("North, regional", None),
        ("Disputed Isles", None),
    ],
    "timeline_events": [
        (2001, "Long ago", "Treaty"),
        (2021, "Flood", "Weather"),
        (2021, 'Big "Drought", II', "Weather"),
    ],
}

# This local time does not exist in New York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)

_EDGE_CASE_VALUES = {
    "year": [
        "2020",
        "2021",
        "2021",
        "2022",
        "2023",
        "2023",
        "2021.0",
        " 2022\xa0",
        "2.019e3",
        "2020-2023",
    ]
    + [" 2020-2023\n", "2020–2023", "FY2021", "", "3e9", "2147483647", None],
    "organization_name": ["Big Fund"] * 5
    + [
        "big  FUND",
        "Big Fnd",
        "Fundación Sol",
        "\u2003FUNDACIÓN LUNA ",
        "Fundacion Mar",
        "Zeta",
        "😀 Trust",
        "￮ Trust",
    ]
    + ["nan", " ", "NA", None],
    "donor_country": ["Ardia", "Borea", " Borea\t", "nan", None],
    "region_macro": ["Kessamar", "Thalune", " Veldara\n", "", None],
    "region": ["Upper", "Lower", " nan ", None],
    "country": ["Ardia", "Borea", "Corva", "Dünmark"] * 3
    + [
        "D?nmark",
        "Du\u0308nmark",
        " Ardia\x85",
        "ardia",
        "Atlantis",
        "Globalia",
        "North, regional",
        "Disputed Isles",
    ]
    + [
        "Ardia; Borea",
        "Ardia;Ardia ; ",
        "Corva;Atlantis;D?nmark;Dünmark",
        ";",
        "",
        None,
    ],
    "sector": [
        "110",
        "120",
        "430.0",
        " 720 ",
        "998",
        "555",
        "110;120",
        "1e30",
        "x",
        None,
    ],
    "sector_description": [
        "Clinics and Care",
        "Clinics and Care",
        "Schooling",
        " Schooling ",
        "SCHOOLING",
        "Water",
        None,
    ],
    "subsector": [
        "11250",
        "11250.9",
        "12262",
        "1.302e4",
        "99810",
        "40000",
        "55555",
        "-0.5",
        "9223372036854775808",
        None,
    ],
    "subsector_description": ["Clinics", "Books", "Wells\u3000", "nan", None],
    "sdg_focus": [
        "4.2;13.1;6.4",
        "3.1; 3.9;;",
        "0.9;18;17.19;-1",
        "3.a;3.d;5;3.a",
        "3.1,5.6",
        "1e1;.5;5.",
        "３;17.f",
    ]
    + ["inf;nan;1e999", "3;5;10;1", "3.3;5.1", "  ", "", None, None, None],
    AMOUNT: [
        0.1,
        0.2,
        0.25,
        0.25,
        0.3,
        0.5,
        1.5,
        2.0,
        0.0,
        -0.0,
        -0.3,
        1e-6,
        12345.678901,
        math.nan,
        math.inf,
        None,
    ],
    "usd_commitment_defl": [
        "0.25",
        " 1.5\xa0",
        "1500e-6",
        "+.5",
        "2.",
        "-1",
        "0,25",
        "pending",
        "3d",
        "0x1p3",
        "NaN",
        None,
    ],
    "expected_duration": [
        "2020-2025",
        " 2019\xa0– 2022 ",
        "2021-2021",
        "2024-2021",
        "2021-20245 x",
        "4 YEARS",
        "1year",
    ]
    + [
        "2021",
        "2021-24",
        "1.5 years",
        "99999999999 years",
        "about 3 years",
        "2021\n",
        None,
    ],
    "type_of_flow": ["Abroad", "abroad ", None],
    "channel_code": ["81300", None],
    "channel_name": [
        "Aid One",
        "Aid One",
        "Aid Two",
        " Aid Three",
        "Big Fund",
        "Zeta",
        "nan",
        None,
    ],
    "additional_info": [
        'say "hi", twice',
        "back\\slash\\",
        "two\r\nlines\r",
        "NA",
        "",
        " ",
        None,
        None,
    ],
    **dict.fromkeys(
        MARKERS,
        ["0", "0", "1", "2", "1.0", " 2 ", "9", "-1", "yes", "", None, None, None],
    ),
    "project_title": ["Clinic for mothers", "School books", "#1 well", "N/A", None],
    "project_description": [
        "nurses and vaccine",
        "teachers\nand books",
        "水源 مدرسة",
        "wells " * 2000,
        "",
        None,
    ],
    "instrument": ["Gift", None],
    "support_kind": ["Earmarked", None],
    "currency": ["crown", None],
    "reported_at": [
        datetime(2021, 1, 31, 23, 59, 59),
        datetime(2022, 7, 1),
        DST_GAP_TIMESTAMP,
        None,
    ],
}


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build the named input table from tuples or mappings. Columns missing from a mapping are null."""
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence] | None = None
) -> DataFrame:
    """Build the named input table as a DataFrame. Lookup tables default to their rows in `LOOKUPS`."""
    table = make_arrow_table(name, LOOKUPS[name] if rows is None else rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_prepared_grants(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build cleaned grants with country codes from raw values for a subset of the columns."""
    raw_df = make_df(
        spark, "grants_raw", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    return map_country_iso3(clean_grants(raw_df), make_df(spark, "country_codes"))


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write the given tables as Parquet, along with any default lookup tables they do not override."""
    folder.mkdir(exist_ok=True)
    for name, rows in (LOOKUPS | tables).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def generate_edge_case_grants(count: int, seed: int) -> list[dict]:
    """Generate grants from random combinations of edge case values, including duplicate and null IDs."""
    choose = random.Random(seed).choice
    ids = [None, *range(count)]
    return [
        {"row_id": choose(ids)}
        | {name: choose(values) for name, values in _EDGE_CASE_VALUES.items()}
        for _ in range(count)
    ]


def generate_edge_case_revisions(count: int, seed: int) -> list[dict]:
    """Generate revisions with timestamp ties, duplicates, conflicting changes and invalid records."""
    choose = random.Random(seed).choice
    change_types = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(microseconds=offset) for offset in range(3)
    ]
    ids = [None, -1, -2, *range(count // 3)]
    revisions = [
        row
        | {
            "revision_id": revision_id,
            "change_type": choose(change_types),
            "revised_at": choose(timestamps),
            "row_id": choose(ids),
        }
        for revision_id, row in enumerate(generate_edge_case_grants(count, seed))
    ]
    return revisions + revisions[:5]


def build_edge_case_tables() -> dict[str, list]:
    grants = generate_edge_case_grants(600, seed=1)
    one_microsecond_later = grants[0] | {
        "reported_at": DST_GAP_TIMESTAMP + timedelta(microseconds=1)
    }
    sheets = [
        [GRANT_COLUMNS, *map(as_cells, generate_edge_case_grants(30, seed))]
        for seed in (2, 3, 4)
    ]
    workbooks = [
        build_workbook({DEFAULT_SHEET_LAYOUT.sheet: sheet}) for sheet in sheets
    ]
    missing_columns_workbook = build_workbook(
        {DEFAULT_SHEET_LAYOUT.sheet: [["country", "sdg_focus"], ["Ardia", 3]]}
    )
    csv_texts = [build_csv_text(sheet) for sheet in sheets]
    return {
        "grants_raw": [
            *grants,
            *grants[:40],
            *grants[:3],
            grants[0] | {"reported_at": DST_GAP_TIMESTAMP},
            one_microsecond_later,
            {},
            {},
        ],
        "grant_revisions": generate_edge_case_revisions(90, seed=5),
        "grant_workbooks": deliveries(
            [
                *workbooks,
                workbooks[0],
                workbooks[0],
                workbooks[1][:-40],
                b"",
                build_workbook({"Notes": []}),
                missing_columns_workbook,
            ]
        ),
        "grant_csv_files": deliveries(
            [
                *csv_texts,
                csv_texts[0],
                "",
                "year\n",
                "\ufeffyear,checked\r\n2021,TRUE\r\n\r\n1,2,3\r\n7",
            ]
        ),
    }


def deliveries(contents: Iterable[bytes | str]) -> list[tuple]:
    """Build delivery rows that share one file name and are received in reverse `file_id` order."""
    return [
        (
            file_id,
            "année 1.dat",
            DST_GAP_TIMESTAMP - timedelta(seconds=file_id),
            content,
        )
        for file_id, content in enumerate(contents, start=1)
    ]


def as_cells(grant: Mapping) -> list:
    """Convert a grant to source file cells: finite numbers and nulls are unchanged, other values become strings."""
    values = (grant.get(name) for name in GRANT_COLUMNS)
    text_types = (str, datetime)
    return [
        (
            str(value)
            if isinstance(value, text_types) or not math.isfinite(value or 0)
            else value
        )
        for value in values
    ]


def build_csv_text(rows: Iterable[Sequence], **dialect: object) -> str:
    stream = io.StringIO(newline="")
    csv.writer(stream, **dialect).writerows(rows)
    return stream.getvalue()


class RawCell(str):
    """Raw XML that follows a cell's address attribute, for cells that `build_workbook` cannot otherwise produce."""


def build_workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build an .xlsx file. Text uses shared strings, None is skipped, and sheet files are numbered in reverse."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: dict[str, int] = {}

    def render_cell(row: int, column: int, value: object) -> str:
        address = f"{'A' * (column // 26)}{chr(ord('A') + column % 26)}{row}"
        if isinstance(value, RawCell):
            return f'<c r="{address}"{value}'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml"))
    }
    for path, rows in zip(sheet_paths, sheets.values(), strict=True):
        rows_xml = "".join(
            f'<row r="{row_number}">{"".join(render_cell(row_number, *cell) for cell in enumerate(row))}</row>'
            for row_number, row in enumerate(rows, start=1)
        )
        members[f"xl/{path}"] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = render_relationships(
        *(("worksheet", path) for path in sheet_paths),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, {"\r": "_x000D_"})}</t></si>'
        for text in shared_strings
    )
    members["xl/sharedStrings.xml"] = f'<sst xmlns="{main_ns}">{strings_xml}</sst>'

    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for path, text in members.items():
            archive.writestr(zipfile.ZipInfo(path), text, zipfile.ZIP_DEFLATED)
    return stream.getvalue()
