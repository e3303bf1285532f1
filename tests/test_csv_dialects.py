"""Tests for locale-specific spreadsheet CSV dialects and strict ingestion. All malformed data is synthetic."""

import csv
import random

import pytest
from almoner.plans.landing import CsvLayout, ingest_csv_files
from almoner.schema import AMOUNT, COMMITMENT, GRANT_COLUMNS, InputError
from almoner.sources.csv_deliveries import Dialect
from tests.builders import build_csv_text


def save(folder, file_id, rows, separator=",", encoding="utf-8", **options):
    content = build_csv_text(rows, delimiter=separator, **options)
    (folder / f"{file_id}@20240101T000000.000000.csv").write_bytes(
        content.encode(encoding)
    )


def sheet(*grants):
    return [
        GRANT_COLUMNS,
        *([grant.get(name, "") for name in GRANT_COLUMNS] for grant in grants),
    ]


def collect_rejections(workspace):
    quarantined_df = workspace.spark.read.parquet(
        workspace.path("quarantine", "csv_records")
    )
    return sorted(tuple(row[:3]) for row in quarantined_df.collect())


@pytest.mark.parametrize(
    ("separator", "encoding", "letters"),
    [
        (";", "windows-1252", "é€“"),
        ("\t", "utf-16", "é水😀ਊ"),
        ("|", "iso-8859-1", "éß"),
        (",", "utf-16le", "水"),
    ],
)
def test_text_is_preserved_in_every_dialect(
    workspace, tmp_path, separator, encoding, letters
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(f'a",;|\t\r\n \\{letters}', k=rng.randint(1, 9)))
        for _ in range(600)
    ]
    rows = [(row_id, text, text[::-1]) for row_id, text in enumerate(texts)]
    header = ("row_id", "project_title", "country")
    save(tmp_path, 1, [header, *rows[:300]], separator, encoding, lineterminator="\r\n")
    reversed_column_rows = [row[::-1] for row in (header, *rows[300:], range(4))]
    save(
        tmp_path,
        2,
        reversed_column_rows,
        separator,
        encoding,
        lineterminator="\n",
        quoting=csv.QUOTE_ALL,
    )
    ingested_df = ingest_csv_files(
        workspace, str(tmp_path), CsvLayout(dialect=Dialect(separator, encoding))
    )
    assert sorted(ingested_df.select(*header).collect()) == rows
    assert collect_rejections(workspace) == [(2, 301, "too_many_fields")]


def test_decimal_comma_applies_only_to_amount_columns(workspace, tmp_path):
    rows = [
        ["row_id", AMOUNT, COMMITMENT, "sdg_focus"],
        [1, "0,25", "-1,5", "4.2, 3.1"],
        [2, "1.500", "7", ""],
    ]
    save(tmp_path, 1, rows, ";")
    ingested_df = ingest_csv_files(
        workspace, str(tmp_path), CsvLayout(dialect=Dialect(";", decimal=","))
    )
    assert sorted(ingested_df.select(*rows[0]).collect()) == [
        (1, 0.25, "-1.5", "4.2, 3.1"),
        (2, None, "7", None),
    ]


def test_strict_mode_quarantines_records_to_prevent_silent_data_loss(
    workspace, tmp_path
):
    valid_grants = [
        {"row_id": 1, AMOUNT: "2.5"},
        {"row_id": 2, AMOUNT: "NA", "reported_at": " ", COMMITMENT: "pending"},
    ]
    save(
        tmp_path,
        1,
        sheet(*valid_grants, {AMOUNT: "0,25"}, {"row_id": "x"}, {"reported_at": "May"}),
    )
    save(tmp_path, 2, sheet({"row_id": 9, "project_title": "a, b"}), ";")
    save(
        tmp_path,
        3,
        sheet({"row_id": 3}, {"row_id": 4, "country": "Dünmark"}),
        encoding="windows-1252",
    )

    assert ingest_csv_files(workspace, str(tmp_path)).count() == 7
    ingested_df = ingest_csv_files(workspace, str(tmp_path), CsvLayout(strict=True))
    assert sorted(ingested_df.select("row_id", AMOUNT).collect()) == [
        (1, 2.5),
        (2, None),
        (3, None),
    ]
    parse_failures = [
        (1, record_number, "unreadable_value") for record_number in (3, 4, 5)
    ]
    assert collect_rejections(workspace) == [
        *parse_failures,
        (2, 1, "missing_columns"),
        (3, 2, "garbled_text"),
    ]


@pytest.mark.parametrize(
    "choice",
    [{"separator": '"'}, {"separator": ""}, {"encoding": "morse"}, {"decimal": "'"}],
)
def test_rejects_unsupported_dialect(choice):
    with pytest.raises(InputError, match="choose one of"):
        Dialect(**choice)
