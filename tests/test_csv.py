"""Tests for CSV export and ingestion, using Python's csv module as the reference parser."""

import csv
import io
import math
import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.fields import NULL_TOKENS
from almoner.plans.landing import MAX_HEADER_NAMES, CsvLayout, ingest_csv_files
from almoner.queries import files
from almoner.schema import GRANT_COLUMNS, InputError
from almoner.session import temporary_settings
from almoner.sources.csv_deliveries import (
    get_accepted_records,
    split_csv_files,
    parse_records,
)
from almoner.sources.csv_tables import read_csv, write_csv
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import ScratchSpace
from tests.builders import build_csv_text, read_rows
from tests.comparing import assert_tables_equal
from tests.direct import NUMBER, parse_record, read_exported_records

SPECIAL_CHARACTERS = 'a"\\,\n\r \x00#\ufeff'


def write_source_files(folder, contents):
    """Write each string to a CSV file, with file IDs starting at 1, and return the directory path."""
    for file_id, content in enumerate(contents, 1):
        (folder / f"{file_id}@20240101T000000.000000.csv").write_bytes(content.encode())
    return str(folder)


def parse_valid_records(content):
    """Return the CSV header and the records as dicts of non-null fields, skipping records with too many fields."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    valid_records = [
        zip(header, record) for record in records if len(record) <= len(header)
    ]
    return header, [
        {name: text for name, text in record if text not in ("", *NULL_TOKENS)}
        for record in valid_records
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_read_grant_csv_matches_python_reader(request, spark, tables):
    folder = request.getfixturevalue(tables)
    actual = files.read_grant_csv(spark, folder).toArrow()
    expected_rows = [
        parse_record(record) | {"file_id": file["file_id"]}
        for file in read_rows(folder, "grant_csv_files")
        for record in parse_valid_records(file["content"])[1]
    ]
    assert actual.column_names == ["file_id", *GRANT_COLUMNS]
    assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_inferred_type_counts_match_reference(request, spark, tables):
    folder = request.getfixturevalue(tables)
    type_patterns = {
        "empty": "(?!)",
        "bigint": r"\s*[+-]?[0-9]{1,18}\s*",
        "double": rf"\s*{NUMBER}\s*",
        "boolean": "(?i)true|false",
    }
    file_counts, value_counts = Counter(), Counter()
    for file in read_rows(folder, "grant_csv_files"):
        header, records = parse_valid_records(file["content"])
        for name in header:
            values = [record[name] for record in records if name in record]
            dtype = next(
                (
                    dtype
                    for dtype, pattern in type_patterns.items()
                    if all(re.fullmatch(pattern, v) for v in values)
                ),
                "string",
            )
            file_counts[name, dtype] += 1
            value_counts[name, dtype] += len(values)
    actual = sorted(map(tuple, files.infer_csv_types(spark, folder).collect()))
    assert actual == sorted(
        (*key, count, value_counts[key]) for key, count in file_counts.items()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    tables=st.lists(
        st.tuples(
            st.lists(
                st.lists(st.text(SPECIAL_CHARACTERS + "é水", max_size=6), max_size=4),
                max_size=6,
            ),
            st.permutations(["x", "y", "z"]),
            st.sampled_from(["\n", "\r\n"]),
            st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ),
        min_size=15,
        max_size=20,
    )
)
def test_parsing_well_formed_files_matches_python_reader(
    spark, tmp_path_factory, tables
):
    contents = [
        build_csv_text([header, *rows], lineterminator=ending, quoting=quoting)
        for rows, header, ending, quoting in tables
    ]
    schema = StructType.fromDDL("x string, y string, absent string")
    with ScratchSpace() as scratch:
        split_files = split_csv_files(
            spark,
            write_source_files(tmp_path_factory.mktemp("inbox"), contents),
            scratch,
        )
        actual = get_accepted_records(
            parse_records(split_files, split_files.layouts(), schema)
        ).toArrow()
    expected_rows = [
        record | {"file_id": file_id}
        for file_id, content in enumerate(contents, 1)
        for record in parse_valid_records(content)[1]
    ]
    assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def ingest_csv(workspace, folder, **options):
    ingested_df = ingest_csv_files(workspace, str(folder), **options)
    return (
        ingested_df.toArrow(),
        workspace.spark.read.parquet(
            workspace.path("quarantine", "csv_records")
        ).toArrow(),
    )


def test_17_mb_field_with_quotes_and_newlines_stays_in_one_record(workspace, tmp_path):
    titles = ['a "b",\n' * (17 * 2**20 // 7), "short"]
    ingested, quarantined = ingest_csv(
        workspace,
        write_source_files(
            tmp_path,
            [build_csv_text([["row_id", "project_title"], *enumerate(titles)])],
        ),
    )
    assert ingested.sort_by("row_id")[
        "project_title"
    ].to_pylist() == titles and not len(quarantined)


def test_ingestion_is_independent_of_partitioning_and_join_strategy(
    spark, odd, workspace, many_tasks
):
    folder = odd.csv_folder()
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, spark_conf):
        partitioned_results = ingest_csv(workspace, folder)
    for table_pair in zip(
        partitioned_results, ingest_csv(workspace, folder), strict=True
    ):
        assert_tables_equal(*table_pair)


def test_record_splitting_matches_python_reader_with_mixed_line_endings(
    spark, tmp_path
):
    # The file contents are random. The first file is large enough for records to cross read buffer boundaries.
    rng = random.Random(0)

    def generate_line():
        row = [
            "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(99)))
            for _ in range(rng.randrange(4))
        ]
        return build_csv_text([row], lineterminator=rng.choice(["\n", "\r\n"]))

    contents = [
        f'\ufeff\r\n\n"x\ny",z\n{"".join(generate_line() for _ in range(line_count))}'
        for line_count in (30_000, *range(40))
    ]
    with ScratchSpace() as scratch:
        split_files = split_csv_files(
            spark, write_source_files(tmp_path, contents), scratch
        )
        assert [row[1:] for row in split_files.layouts().collect()] == [
            (len(contents), ["x\ny", "z"])
        ]
        records = split_files.records.orderBy("file_id", "place").collect()
    assert [(row.file_id, *csv.reader([row.record])) for row in records] == [
        (file_id, record)
        for file_id, content in enumerate(contents, 1)
        for record in filter(None, csv.reader(io.StringIO(content[1:], newline="")))
    ]


def test_accepts_records_up_to_header_width(workspace, tmp_path):
    rows = [["row_id", *range(299)], *([width] * width for width in range(1, 303))]
    ingested, quarantined = ingest_csv(
        workspace, write_source_files(tmp_path, [build_csv_text(rows)])
    )
    assert sorted(ingested["row_id"].to_pylist()) == list(range(1, 301))
    assert sorted(quarantined["record_number"].to_pylist()) == [301, 302]


def test_quote_in_unquoted_field_does_not_drop_rows(workspace, tmp_path):
    titles = ["plain", 'a 5" pipe', *["plain"] * 98]
    lines = [f"{row_id},{title}" for row_id, title in enumerate(titles)]
    ingested, quarantined = ingest_csv(
        workspace,
        write_source_files(tmp_path, ["\n".join(["row_id,project_title", *lines])]),
    )
    assert ingested.sort_by("row_id")[
        "project_title"
    ].to_pylist() == titles and not len(quarantined)


def test_unclosed_quote_quarantines_rest_of_file(workspace, tmp_path):
    malformed_tail = '2,"never closed\n3,plain'
    ingested, quarantined = ingest_csv(
        workspace,
        write_source_files(
            tmp_path, [f"row_id,project_title\n1,plain\n{malformed_tail}", "row_id\n4"]
        ),
    )
    assert sorted(ingested["row_id"].to_pylist()) == [1, 4]
    assert [tuple(row.values()) for row in quarantined.to_pylist()] == [
        (1, 2, "unclosed_quote", malformed_tail)
    ]


def test_files_with_duplicate_ids_keep_their_own_headers(workspace, tmp_path):
    for name, content in (
        ("first", "year,country\n2021,Ardia\nyear,country\n"),
        ("second", "country,year\nBorea,2022\n"),
    ):
        (tmp_path / name).mkdir()
        write_source_files(tmp_path / name, [content])
    ingested_df = ingest_csv_files(workspace, str(tmp_path)).select("year", "country")
    assert sorted(ingested_df.collect()) == [
        ("2021", "Ardia"),
        ("2022", "Borea"),
        ("year", "country"),
    ]


def test_rejects_too_many_extra_columns(workspace, tmp_path):
    folder = write_source_files(
        tmp_path, [build_csv_text([range(MAX_HEADER_NAMES + 1)])]
    )
    with pytest.raises(InputError, match="different names"):
        ingest_csv_files(workspace, folder, CsvLayout(keep_extras=True))


def test_applies_aliases_keeps_extras_and_warns_on_missing_columns(
    workspace, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text(
        "row_id,Sector,note.1,Year\n1,110, kept ,x\n2,120,NA\n"
    )
    (tmp_path / "b 100%.csv").write_text("row_id,sector,by\n3,130,me\n")
    ingested, _ = ingest_csv(
        workspace,
        tmp_path,
        layout=CsvLayout({"Sector": "sector", "by": "reviewer"}, keep_extras=True),
    )
    assert ingested.column_names == [
        "file_id",
        *GRANT_COLUMNS,
        "extra_Year",
        "note.1",
        "reviewer",
    ]
    assert ingested.sort_by("row_id").select(
        ["sector", "note.1", "reviewer"]
    ).to_pydict() == {
        "sector": ["110", "120", "130"],
        "note.1": [" kept ", None, None],
        "reviewer": [None, None, "me"],
    }
    assert "year (2)" in caplog.text and " sector (" not in caplog.text


def test_nested_columns_are_exported_as_json(spark, tmp_path):
    nested_df = spark.range(0, 1, 1, 1).select(
        F.lit([1, 2]).alias("list"), F.struct(F.lit("b").alias("a")).alias("pair")
    )
    write_csv(nested_df, str(tmp_path / "out"))
    assert read_exported_records(tmp_path / "out") == [
        [["list", "pair"], ["[1,2]", '{"a":"b"}']]
    ]


def test_quarantines_records_with_too_many_fields(spark, workspace, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "données 1.csv").write_text(
        'year,country\n2021,Ardia\n2022,Borea,\n2023,5" pipe\n'
    )
    (input_dir / "empty.csv").touch()
    ingested = ingest_csv_files(workspace, str(input_dir)).collect()
    quarantined = spark.read.parquet(
        workspace.path("quarantine", "csv_records")
    ).collect()
    assert sorted((row.year, row.country) for row in ingested) == [
        ("2021", "Ardia"),
        ("2023", '5" pipe'),
    ]
    assert quarantined == [(ingested[0].file_id, 2, "too_many_fields", "2022,Borea,")]


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_round_trip_only_nulls_values_csv_cannot_represent(request, spark, tables):
    def get_expected_value(value):
        return (
            None
            if value in ("", *NULL_TOKENS)
            or (isinstance(value, float) and not math.isfinite(value))
            else value
        )

    folder = request.getfixturevalue(tables)
    actual = files.csv_round_trip(spark, folder).toArrow()
    expected_rows = [
        {name: get_expected_value(value) for name, value in row.items()}
        for row in read_rows(folder, "grants_raw")
    ]
    assert_tables_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    df = spark.createDataFrame(
        pa.table(
            {"first": texts, "gap": pa.nulls(len(texts), pa.string()), "a.b": texts}
        )
    )
    write_csv(df, str(tmp_path / "out"))
    parts = read_exported_records(tmp_path / "out")
    assert all(part[0] == df.columns for part in parts)
    assert sorted(record for part in parts for record in part[1:]) == sorted(
        [text, "", text] for text in texts
    )
    assert_tables_equal(read_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_sorted_export_puts_nulls_last(spark, tmp_path):
    sort_key = F.when(F.col("id") % 10 > 0, F.col("id") % 3)
    write_csv(
        spark.range(0, 500, 1, 5).select(sort_key.alias("key"), "id"),
        str(tmp_path / "out"),
        ["key"],
    )
    keys = [
        record[0]
        for part in read_exported_records(tmp_path / "out")
        for record in part[1:]
    ]
    assert len(keys) == 500
    assert keys == sorted(keys, key=lambda text: text or "last")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_types_are_inferred_without_a_schema(spark, tmp_path, ending):
    rows = [
        ["count", "amount", "flag", "note"],
        ["1", "2", "True", "a\r\nb"],
        ["NA", "2.5", "false", "3d"],
    ]
    Path(tmp_path / "one.csv").write_bytes(
        build_csv_text(rows, lineterminator=ending).encode()
    )
    df = read_csv(spark, str(tmp_path / "one.csv"))
    assert df.dtypes == [
        ("count", "bigint"),
        ("amount", "double"),
        ("flag", "boolean"),
        ("note", "string"),
    ]
    assert [tuple(row) for row in df.collect()] == [
        (1, 2.0, True, "a\r\nb"),
        (None, 2.5, False, "3d"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_fails_on_mismatched_headers(spark, tmp_path, multi_line):
    contents = [
        "year,country\n2021,Ardia\n",
        "\ufeffyear,country\n2022,Borea\n",
        "year,country\n",
    ]
    same_header_df = read_csv(
        spark, write_source_files(tmp_path, contents), multi_line=multi_line
    )
    assert same_header_df.count() == 2 and sorted(
        same_header_df.select("country").collect()
    ) == [("Ardia",), ("Borea",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark,
            write_source_files(tmp_path, [*contents, "country,year\nCoria,2023\n"]),
            multi_line=multi_line,
        ).collect()


def test_lookup_rejects_unquoted_comma(spark, tmp_path):
    lookup_path = tmp_path / "country_codes.csv"
    lookup_path.write_text(
        'country,country_iso3\n"Ardia, North",ARN\nGlobal\nBorea,BOR,\n'
    )
    codes = dict(read_lookup(spark, str(tmp_path), "country_codes").collect())
    assert codes == {"Ardia, North": "ARN", "Global": None, "Borea": "BOR"}
    lookup_path.write_text("country,country_iso3\nBorea,BOR\nArdia, North,ARN\n")
    with pytest.raises(InputError, match="Ardia, North,ARN"):
        read_lookup(spark, str(tmp_path), "country_codes")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("line", ["Thalune, regional,", "Ardia,North,,ARN"])
def test_lookup_rejects_unquoted_comma_before_empty_value(
    spark, tmp_path, line, ending
):
    lookup_path = tmp_path / "country_codes.csv"
    valid_lines = [
        "country,country_iso3",
        '"Ardia, North",ARN,,',
        '"Thalune, all","",""',
        "Borea, BOR",
        "",
    ]
    lookup_path.write_bytes(ending.join(valid_lines).encode())
    assert read_lookup(spark, str(tmp_path), "country_codes").count() == 3
    lookup_path.write_bytes(ending.join([*valid_lines, line, ""]).encode())
    with pytest.raises(InputError, match=line):
        read_lookup(spark, str(tmp_path), "country_codes")
