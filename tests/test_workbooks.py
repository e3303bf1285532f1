"""Tests for workbook validation and loading. The corrupt files are synthetic test data."""

import html
import io
import random
import re
import zipfile

import pyarrow as pa
import pytest
from almoner.functions.fields import NULL_TOKENS
from almoner.plans.landing import ingest_workbooks
from almoner.queries import files, stages
from almoner.schema import GRANT_COLUMNS, LOOKUP_SCHEMAS, REQUIRED_COLUMNS
from almoner.sources import xlsx
from almoner.sources.deliveries import read_deliveries
from almoner.sources.workbooks import DEFAULT_SHEET_LAYOUT, SheetLayout, read_workbooks
from tests.builders import (
    RawCell,
    as_cells,
    generate_edge_case_grants,
    read_rows,
    build_workbook,
    write_tables,
)
from tests.comparing import assert_tables_equal, expected
from tests.direct import parse_record


def test_parses_all_cell_types():
    row = [
        " padded ",
        RawCell(
            ' t="inlineStr"><is><r><t>bo</t></r><r><t xml:space="preserve">ld </t></r><rPh><t>x</t></rPh></is></c>'
        ),
        None,
        2021.0,
        RawCell("><v>1.0000000001E10</v></c>"),
        RawCell("><v>4.10</v></c>"),
        RawCell(' t="str"><f>A1</f><v>result</v></c>'),
        RawCell(' t="b"><v>1</v></c>'),
        RawCell(' s="3"/>'),
        "a\r\nb & <c>",
    ]
    content = build_workbook(
        {"Notes": [["ignored"]], "Grants": [[], row, [None, ""], [None] * 27 + [5]]}
    )
    expected_cells = {
        1: " padded ",
        2: "bold ",
        4: "2021",
        5: "10000000001",
        6: "4.10",
        7: "result",
        8: "true",
        10: "a\r\nb & <c>",
    }
    assert list(xlsx.iter_sheet_rows(content, "Grants")) == [
        (2, expected_cells),
        (4, {28: "5"}),
    ]


def test_corrupt_workbook_raises_known_error_or_parses_correctly():
    content = build_workbook({"Grants": [["year"], [2021]]})
    rng = random.Random(0)
    corrupt_files = [content[:length] for length in range(len(content))]
    corrupt_files += [
        content[:i] + bytes([rng.randrange(256)]) + content[i + 1 :]
        for i in range(len(content))
    ]
    for corrupt_content in corrupt_files:
        try:
            rows = list(xlsx.iter_sheet_rows(corrupt_content, "Grants"))
        except xlsx.CORRUPT_FILE_ERRORS:
            continue
        assert rows == [(1, {1: "year"}), (2, {1: "2021"})]


def test_validation_reports_status_and_quarantines_invalid_workbooks(
    spark, odd_folder, tmp_path
):
    missing_cols = "expected_duration,region_macro,sector_description,usd_commitment_defl,usd_disbursements_defl,year"
    assert sorted(
        map(tuple, files.validate_workbooks(spark, odd_folder, str(tmp_path)).collect())
    ) == [
        (1, "ok", None, 30, None),
        (2, "ok", None, 30, None),
        (3, "ok", None, 30, None),
        (4, "ok", None, 30, 1),
        (5, "ok", None, 30, 1),
        (6, "unreadable", None, None, None),
        (7, "unreadable", None, None, None),
        (8, "no_sheet", None, None, None),
        (9, "missing_columns", missing_cols, 1, None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/workbooks")
    content_by_id = {
        file["file_id"]: file["content"]
        for file in read_rows(odd_folder, "grant_workbooks")
    }
    assert sorted((row.file_id, row.content) for row in quarantine_df.collect()) == [
        (n, content_by_id[n]) for n in (6, 7, 8, 9)
    ]


def test_edge_case_grants_round_trip(spark, odd_folder, tmp_path):
    expected_rows = []
    for file_id, seed in enumerate((2, 3, 4, 2, 2), start=1):
        for row_number, grant in enumerate(
            generate_edge_case_grants(30, seed), start=2
        ):
            cells = zip(GRANT_COLUMNS, as_cells(grant), strict=True)
            record = {
                name: str(cell)
                for name, cell in cells
                if cell not in (None, "", *NULL_TOKENS)
            }
            expected_rows.append(
                parse_record(record) | {"file_id": file_id, "sheet_row": row_number}
            )
    actual = files.read_workbooks(spark, odd_folder, str(tmp_path)).toArrow()
    assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))
    assert spark.read.parquet(f"{tmp_path}/quarantine/workbooks").count() == 4


def parse_records_with_regex(content):
    """Parse records with regexes as an independent reference. Supports only the generated workbooks."""

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {name: archive.read(name).decode() for name in archive.namelist()}
    if not (
        rel_match := re.search(
            rf'name="{DEFAULT_SHEET_LAYOUT.sheet}"[^>]*r:id="(\w+)"',
            members["xl/workbook.xml"],
        )
    ):
        return {}
    sheet_path = re.search(
        rf'Id="{rel_match[1]}"[^>]*Target="([^"]+)"',
        members["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall(r"(?s)<si>.*?</si>", members["xl/sharedStrings.xml"])
    ]
    rows = {}
    for column, row_number, attrs, xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', members[f"xl/{sheet_path}"]
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if '"s"' in attrs
            else extract_text(xml)
        )
        rows.setdefault(int(row_number), {})[column] = (
            value if attrs else value.removesuffix(".0")
        )
    header = rows.pop(1)
    if not set(REQUIRED_COLUMNS) <= set(header.values()):
        return {}
    return {
        row_number: {
            header[column]: cell
            for column, cell in cells.items()
            if cell not in ("", *NULL_TOKENS)
        }
        for row_number, cells in rows.items()
    }


def test_generated_workbooks_match_reference_end_to_end(spark, sample_folder, tmp_path):
    expected_rows = [
        parse_record(record) | {"file_id": file["file_id"], "sheet_row": row_number}
        for file in read_rows(sample_folder, "grant_workbooks")
        for row_number, record in parse_records_with_regex(file["content"]).items()
    ]
    tagged_df = stages.tag_workbooks(spark, sample_folder)
    actual = tagged_df.select("file_id", "sheet_row", *GRANT_COLUMNS).toArrow()
    assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))

    reference_dir = write_tables(
        tmp_path,
        grants_raw=expected_rows,
        **{name: read_rows(sample_folder, name) for name in LOOKUP_SCHEMAS},
    )
    assert_tables_equal(
        tagged_df.drop("file_id", "sheet_row"), expected(reference_dir, "tag_grants")
    )
    assert_tables_equal(
        stages.workbooks_to_index(spark, sample_folder),
        expected(reference_dir, "build_adequacy_index"),
    )


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox" / "march"
    folder.mkdir(parents=True)
    (folder / "Grant list é.XLSX").write_bytes(
        build_workbook({"Data": [["Sector", *REQUIRED_COLUMNS], [120, "Ardia"]]})
    )
    (folder / "header only.xlsx").write_bytes(
        build_workbook({"Data": [REQUIRED_COLUMNS]})
    )
    (folder / "notes.txt").write_text("not a workbook")
    return str(folder.parent)


def test_supports_arbitrary_file_names_and_custom_sheet_layout(spark, workspace, inbox):
    layout = SheetLayout("Data", aliases={"Sector": "sector"})
    ingested_df = ingest_workbooks(
        workspace, read_deliveries(spark, inbox, "xlsx"), layout
    )
    for df in (read_workbooks(spark, inbox, layout), ingested_df):
        assert [(row.sector, row.country, row.row_id) for row in df.collect()] == [
            ("120", "Ardia", None)
        ]
    assert spark.read.parquet(workspace.path("quarantine", "workbooks")).isEmpty()
