"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Per-language piece probabilities are learned by expectation-maximisation (EM). The likelihood of a text is the
sum over all its segmentations. Pieces never cross word boundaries, so the sum factorises over words
and the forward algorithm runs once per distinct word in each task.

Some language always ranks first, even for gibberish, so each word is also scored by a uniform background model.
A word counts as recognised if its likelihood under some trained language exceeds its background likelihood.
"""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from almoner.llm.blocks import Blocks, transform_blocks, map_blocks, to_strings
from almoner.llm.tokens import MULTILINGUAL_RANKS, vocabulary_path
from almoner.llm.words import WordCache, split_words
from almoner.sources.scratch import ScratchSpace

UNDETERMINED = "und"

# The model has one column per language and is copied to every task, so training rejects more labels than this.
MAX_LANGUAGES = 1000

_LATTICE_CELLS = 1 << 18


def language_predictions(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training for evaluating accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(
        docs.where(~held_out), vocabulary_path(MULTILINGUAL_RANKS, tokenizers)
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "posterior"
    )


class LanguageModel(NamedTuple):
    """Language log priors and a matrix of log-probabilities by piece (row) and language (column)."""

    vocabulary: "PieceTrie"
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    ranks_path: str,
    documents_per_language: int | None = 20_000,
    iterations: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModel:
    """Train a model on `text` and `lang`, using the vocabulary in the tiktoken rank file at `ranks_path`.

    Rows with a null `lang` or no letters contribute no word counts, and rows are not deduplicated. Languages
    with more than `documents_per_language` rows are downsampled to about that many by row hash;
    None disables sampling. The texts are aggregated into word counts once, and the EM iterations run on those.
    `smoothing` is the fraction of each language's probability mass distributed uniformly over all pieces.
    Only the model (languages x pieces) is collected to the driver.
    """
    vocabulary = PieceTrie.from_ranks(ranks_path)
    labelled = labelled.select(
        "doc_id", "text", F.col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    docs_by_lang = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(docs_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"There are over {MAX_LANGUAGES} different values of lang")
    if documents_per_language is not None and docs_by_lang:
        doc_count = F.create_map(
            *(F.lit(value) for entry in docs_by_lang.items() for value in entry)
        )[F.col("lang")]
        labelled = labelled.where(
            F.pmod(F.xxhash64("doc_id", "text"), doc_count) < documents_per_language
        )

    with ScratchSpace() as scratch:
        partial_counts = map_blocks(
            labelled, _count_words, "lang string, word binary, n long"
        )
        word_counts = scratch.store(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        languages = sorted(
            row.lang for row in word_counts.select("lang").distinct().collect()
        )
        doc_counts = np.array([docs_by_lang[language] for language in languages], float)
        uniform_prob = 1 / len(vocabulary.pieces)
        initial_log_probs = np.full(
            (len(vocabulary.pieces), len(languages)), np.log(uniform_prob), np.float32
        )
        model = LanguageModel(
            vocabulary,
            languages,
            np.log(doc_counts / doc_counts.sum()),
            initial_log_probs,
        )
        for _ in range(iterations if languages else 0):
            piece_counts = _compute_expected_counts(word_counts, model)
            probabilities = (1 - smoothing) * piece_counts / piece_counts.sum(
                axis=0
            ) + smoothing * uniform_prob
            model = model._replace(
                log_probabilities=np.log(probabilities).astype(np.float32)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred`, its `score` and its `posterior`, without a shuffle.

    The score is the posterior probability multiplied by the fraction of letters in recognised words. It is low
    for gibberish and unknown languages, but not for a mix of known languages.

    Predictions use only the text. A text that is null or has no letters gets `und` with a score of 0, as does
    every text if the model has no languages. Ties are broken alphabetically by language. Duplicate rows
    and null `doc_id` values are preserved. Texts are not truncated, and each run of letters is processed
    byte by byte, so a single run of a million letters takes about 30 seconds.
    """

    def predict(blocks: Blocks) -> Iterator[list]:
        for block, *columns in _predict_blocks(blocks, model):
            yield [block["doc_id"], *columns]

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(
        docs, predict, "doc_id long, lang_pred string, score double, posterior double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted as one of `languages` (default: any) with a score of at least `min_score`.

    Texts that are null or have no letters have no language and are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )

    def filter_blocks(blocks: Blocks) -> Blocks:
        for block, predicted, scores, _ in _predict_blocks(blocks, model):
            yield block.filter(
                np.isin(predicted, allowed_languages) & (scores >= min_score)
            )

    return transform_blocks(docs, filter_blocks)


class _DistinctWords:
    """Case-insensitive dictionary encoding of the words (runs of letters) in a batch of texts."""

    def __init__(self, texts: list[str]):
        self._texts = texts
        self.words = split_words(texts, categories="LM")
        self.codes, self.hashes = pd.factorize(self.words.hashes)
        self._example = np.empty(len(self.hashes), int)
        self._example[self.codes] = np.arange(len(self.codes))

    def spell(self, codes: np.ndarray) -> list[bytes]:
        """Return the words for `codes` as lowercase UTF-8 with a leading space, the vocabulary's word-start marker."""
        indices = self._example[codes]
        spans = (
            column[indices].tolist()
            for column in (self.words.owners, self.words.starts, self.words.ends)
        )
        joined = "".join(
            f" {self._texts[text_idx][start:end]}\n"
            for text_idx, start, end in zip(*spans, strict=True)
        )
        # `lower` special-cases these two capitals, so replace them first to match the codes' per-character mapping.
        return joined.replace("İ", "i").replace("Σ", "σ").lower().encode().splitlines()


def _count_words(blocks: Blocks) -> Iterator[list]:
    for block in blocks:
        distinct = _DistinctWords(to_strings(block["text"]))
        word_bytes = pa.array(
            distinct.spell(np.arange(len(distinct.hashes))), pa.binary()
        )
        labels = block["lang"].dictionary_encode()
        keys = (
            distinct.codes * len(labels.dictionary)
            + labels.indices.to_numpy()[distinct.words.owners]
        )
        keys, counts = np.unique(keys, return_counts=True)
        word_codes, lang_codes = np.divmod(keys, len(labels.dictionary))
        yield [labels.dictionary.take(lang_codes), word_bytes.take(word_codes), counts]


def _compute_expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step: compute expected piece counts by language, pre-aggregated per task and then summed by Spark."""
    vocabulary, languages, _, log_probabilities = model

    def compute_partial_counts(blocks: Blocks) -> Iterator[list]:
        counts = np.zeros(log_probabilities.shape)
        for block in blocks:
            for language, rows in block.to_pandas().groupby("lang"):
                lang_idx = languages.index(language)
                lattice = Lattice(rows["word"].tolist(), vocabulary)
                counts[:, lang_idx] += lattice.expected_counts(
                    log_probabilities[:, lang_idx], rows["n"].to_numpy()
                )
        nonzero_idx = np.nonzero(counts)
        yield [*nonzero_idx, counts[nonzero_idx]]

    partial_counts = map_blocks(
        words,
        compute_partial_counts,
        "piece long, language long, uses double",
        4 << 20,
        measured=["word"],
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _predict_blocks(blocks: Blocks, model: LanguageModel) -> Iterator[tuple]:
    """Yield each block with the predicted language, score and posterior for each of its texts."""
    cache = WordCache(pa.uint64(), pa.list_(pa.float64()))
    uniform_log_prob = -np.log(len(model.vocabulary.pieces))
    with_background = np.pad(
        model.log_probabilities, ((0, 0), (0, 1)), constant_values=uniform_log_prob
    )
    for block in blocks:
        texts = to_strings(block["text"])
        languages, (coverage, posteriors) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        alpha_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if alpha_rows and model.languages:
            distinct = _DistinctWords([texts[row] for row in alpha_rows])
            *per_language, background = _word_log_likelihoods(
                distinct, model.vocabulary, with_background, cache
            ).T
            text_idx, word_lengths = (
                distinct.words.owners,
                distinct.words.ends - distinct.words.starts,
            )
            log_joint = model.log_priors + np.column_stack(
                [
                    np.bincount(text_idx, log_lik[distinct.codes])
                    for log_lik in per_language
                ]
            )
            is_recognised = (np.max(per_language, axis=0) > background)[distinct.codes]
            languages[alpha_rows] = np.array(model.languages, object)[
                log_joint.argmax(axis=1)
            ]
            posteriors[alpha_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            coverage[alpha_rows] = np.bincount(
                text_idx, word_lengths * is_recognised
            ) / np.bincount(text_idx, word_lengths)
        yield block, languages, posteriors * coverage, posteriors


def _word_log_likelihoods(
    distinct: _DistinctWords,
    vocabulary: "PieceTrie",
    log_probabilities: np.ndarray,
    cache: WordCache,
) -> np.ndarray:
    """Return the log-likelihood of each distinct word (row) under each model (column)."""
    n_models = log_probabilities.shape[1]

    def compute(codes: np.ndarray) -> pa.Array:
        word_bytes = distinct.spell(codes)
        cell_offsets = (
            lengths_to_offsets([len(word) for word in word_bytes])[:-1] * n_models
        )
        chunks = [
            word_bytes[start:end]
            for start, end in pairwise(run_offsets(cell_offsets // _LATTICE_CELLS))
        ]
        rows = [
            Lattice(chunk, vocabulary).log_likelihoods(log_probabilities)
            for chunk in chunks
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * n_models, np.concatenate(rows).ravel()
        )

    return (
        cache.values(pa.array(distinct.hashes), compute)
        .flatten()
        .to_numpy()
        .reshape(-1, n_models)
    )


class PieceTrie:
    """A trie of byte-string pieces. All 256 single bytes are always included, so any input can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions), -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_ranks(cls, path: str) -> "PieceTrie":
        """Build a trie from the pieces in a tiktoken rank file."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of each match in `data`. A match starting at i must end by `limits[i]`."""
        starts = np.arange(len(data))
        ends = starts
        nodes = np.full(len(data), -1)
        matches = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[ends])
            ends = ends + 1
            piece_ids = np.where(nodes >= 0, self._piece_at[nodes], -1)
            matched = np.flatnonzero(piece_ids >= 0)
            active = np.flatnonzero((nodes >= 0) & (ends < limits[starts]))
            matches.append((starts[matched], ends[matched], piece_ids[matched]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """A segmentation lattice with a node at each byte boundary of each word and an edge for each matching piece."""

    def __init__(self, words: Sequence[bytes], vocabulary: PieceTrie):
        offsets = lengths_to_offsets([len(word) for word in words])
        word_idx = parent_indices(offsets)
        data = np.frombuffer(b"".join(words), np.uint8)
        starts, ends, self._pieces = vocabulary.occurrences(data, offsets[word_idx + 1])
        self._words = word_idx[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over its segmentations. Each column is a separate model."""
        return self._forward(log_probabilities)[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, using the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        depths_from_end = self._last[self._words] - self._sources
        backward = self._sum_paths(
            self._targets, self._sources, depths_from_end, log_probabilities
        )
        edge_log_probs = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        edge_posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces,
            edge_posteriors * word_counts[self._words],
            len(log_probabilities),
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        depths_from_start = self._targets - self._first[self._words]
        return self._sum_paths(
            self._sources, self._targets, depths_from_start, log_probabilities
        )

    def _sum_paths(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, vectorised across words one byte at a time."""
        n_nodes = self._last[-1] + 1
        order = np.argsort(depths * n_nodes + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        log_sums = np.zeros((n_nodes, *weights.shape[1:]))
        for start, end in pairwise(run_offsets(depths[order]).tolist()):
            group_starts = run_offsets(targets[start:end])[:-1]
            incoming = log_sums.take(sources[start:end], axis=0) + weights.take(
                piece_ids[start:end], axis=0
            )
            log_sums[targets[start + group_starts]] = np.logaddexp.reduceat(
                incoming, group_starts
            )
        return log_sums
