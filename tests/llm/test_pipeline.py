"""End-to-end tests for the five-stage corpus pipeline. The email address is synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almoner.llm.tokens import WORD_BPE
from almoner.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    apply_random_edits,
    generate_gibberish_texts,
    get_reference_token_ids,
    generate_words,
)

BENCHMARK_ITEM = " ".join(generate_words(9, 30))


def write_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 200, lang))
        for doc_id, lang in ((1, "en"), (2, "de"), (3, "en"))
    }
    rows = [
        (1, clean_texts[1], "en"),
        (2, clean_texts[2], "de"),
        (3, f"{clean_texts[3]} ann@example.org", None),
    ]
    rows += [
        (4, None, "en"),
        (5, "12 34", "en"),
        (6, clean_texts[1], "en"),
        (1, clean_texts[1], "en"),
    ]
    rows += [
        (7, " ".join(apply_random_edits(clean_texts[2].split(), 2, 0)), "de"),
        (8, f"{' '.join(generate_words(8, 99))} {BENCHMARK_ITEM}", "en"),
    ]
    rows += [
        (doc_id, text, None)
        for doc_id, text in enumerate(generate_gibberish_texts(), 20)
    ]
    folder = write_corpus(spark, tmp_path, rows)
    docs, doc_ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 6, 7, 8],
        [1, 2, 3, 8],
        [1, 2, 3],
        [1, 2, 3],
    ]

    clean_texts[3] += " [EMAIL]"
    assert counted(docs.select("text", "n_chars")) == {
        (text, len(text)): 1 for text in clean_texts.values()
    }
    packed = b"".join(
        piece.token_ids
        for piece in sorted(corpus_pipeline.run(spark, folder).collect())
    )
    expected = [
        token
        for ids in get_reference_token_ids(WORD_BPE, clean_texts.values())
        for token in (*ids, 1)
    ]
    assert np.frombuffer(packed, "<u4").tolist() == expected


LONG_TEXT = " ".join(generate_words(2, 250_000))
PIPELINE_EDGE_CASE_ROWS = [
    *EDGE_CASE_ROWS[:6],
    *EDGE_CASE_ROWS[12:],
    *[(20, f"{LONG_TEXT} {BENCHMARK_ITEM} ann@example.org")] * 2,
]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [row for row in PIPELINE_EDGE_CASE_ROWS[5:] if row[1]]),
        (
            "near_dedup",
            [
                PIPELINE_EDGE_CASE_ROWS[0],
                *PIPELINE_EDGE_CASE_ROWS[2:6],
                *PIPELINE_EDGE_CASE_ROWS[7:9],
                *PIPELINE_EDGE_CASE_ROWS[10:13],
            ],
        ),
        ("decontamination", PIPELINE_EDGE_CASE_ROWS[:-2]),
        (
            "pii",
            [
                *PIPELINE_EDGE_CASE_ROWS[:-2],
                *[(20, f"{LONG_TEXT} {BENCHMARK_ITEM} [EMAIL]")] * 2,
            ],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_stage_handles_nulls_duplicate_rows_duplicate_ids_and_long_text(
    spark, tmp_path, name, kept
):
    folder = write_corpus(spark, tmp_path, PIPELINE_EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes and counted(
        result.select("doc_id", "text")
    ) == Counter(kept)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, 11), ([], 0)],
    ids=["odd and unlabelled", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows, kept):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert pieces.filter(F.col("start") == 0).count() == kept
