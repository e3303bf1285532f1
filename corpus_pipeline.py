"""Five-stage pipeline that builds packed training sequences from a folder with `documents` and `benchmark`.

Each stage takes a session, the output of the previous stage, and the folder. All but the last preserve every
input column, regardless of its name. All process texts of any length without truncation, and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.contamination import drop_contaminated
from almoner.llm.language import filter_by_language, train_language_model
from almoner.llm.near_duplicates import drop_near_duplicates
from almoner.llm.packing import pack_documents, with_checksums
from almoner.llm.personal_data import redact_personal_data, train_span_model
from almoner.llm.tokens import MULTILINGUAL_RANKS, WORD_BPE, vocabulary_path
from almoner.sources.scratch import ScratchSpace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `lang` labels and keep documents that are over 50% likely to be in a known language.

    This drops junk, other languages, and texts that are null or have no letters. A text tied between two languages
    is kept only if all its words are known to the model. Long texts are scored on all their words. A null `lang`
    does not exclude a document; if no document is labeled, there is no training data and every text containing
    a letter is kept. Duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs, vocabulary_path(MULTILINGUAL_RANKS))
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of duplicate rows and exact or near-duplicate texts.

    A hash of the text breaks ties between IDs. Null and empty texts form one cluster. Long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    A single match anywhere drops a text, regardless of its length. Duplicate rows are all kept or all dropped.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark_df)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` (null for a null text). No rows are dropped.

    Overlapping or tied spans become one placeholder. Duplicate rows are redacted identically, and long texts in full.
    """
    redacted_df = redact_personal_data(docs, train_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack their chunks into 2,048-token sequences, returned with their IDs.

    A null or empty text yields only the EOS token. Long texts are split across as many sequences as needed,
    duplicate rows are each packed, and chunks of equal length keep their input order.
    """
    return with_checksums(pack_documents(docs, vocabulary_path(WORD_BPE), end_id=1))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ScratchSpace() as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir), replacing=docs)
        return scratch.keep(docs)
