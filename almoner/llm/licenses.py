"""Detect licence texts and notices in documents.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints from each template for an inverted
index. Each hit identifies a candidate template segment and a diagonal, and a banded local alignment around
that diagonal finds the matching words. The aligned runs are then chained across diagonals, so a licence is
detected as one passage even if paragraphs were inserted or deleted. The template index is shipped to the
executors, so the documents are never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.arrays import InvertedIndex, lengths_to_offsets, run_offsets
from almoner.llm.blocks import Blocks, map_blocks, to_strings
from almoner.llm.license_templates import TEMPLATES
from almoner.llm.words import Words, split_words

_MATCHES_SCHEMA = (
    "doc_id long, license string, coverage double, matched_words int, start long, end long, "
    "spans array<struct<start: long, end: long>>"
)

# Alignment score for a matching word. Each substitution, insertion or deletion costs 1.
_MATCH_SCORE = 2

# Long templates are aligned in segments of this many words, with 50% overlap.
_SEGMENT_WORDS = 64
_MAX_CELLS_PER_BATCH = 1 << 22


def license_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find common licence texts and notices in the documents table, with their coverage and spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.6,
    gram: int = 3,
    window: int = 4,
    band: int = 16,
    max_gap: int = 500,
) -> DataFrame:
    """Return one row per passage that matches at least `min_coverage` of a template's words, in order.

    `templates` holds (licence name, text) pairs and defaults to common licences. Phrases in braces must
    match contiguously. The output columns are `doc_id`, `license`, `coverage`, `matched_words`, the
    passage's `start` and `end` in code points, and `spans`, its contiguous runs of matched words.

    Any `gram` + `window` - 1 consecutive template words (fewer for a short notice) contain a fingerprint.
    A template is aligned against a text that contains at least half the fingerprints expected to survive
    random edits down to `min_coverage`. The gap penalty is capped at that of a gap of `band` words, and a
    gap may span at most `max_gap` words of the text. When passages overlap, the highest alignment score
    wins; ties are broken by higher coverage, then licence name, then earlier position.

    Documents with no match, including null or empty ones, produce no rows. Duplicate input rows are each
    reported. A null `doc_id` is preserved, and other columns are ignored.
    """
    index = _TemplateIndex(templates, gram, window)

    def scan_blocks(blocks: Blocks) -> Iterator[zip]:
        for block in blocks:
            doc_ids, words = block["doc_id"].to_pylist(), split_words(
                to_strings(block["text"])
            )
            passages = index.passages(words, min_coverage, band, max_gap)
            yield zip(
                *(
                    _passage_to_row(passage, words, doc_ids)
                    for passage in _remove_overlaps(passages, words)
                ),
                strict=True,
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(docs, scan_blocks, _MATCHES_SCHEMA)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def banded_smith_waterman(segments: np.ndarray, text_windows: np.ndarray) -> np.ndarray:
    """Compute banded Smith-Waterman scores for a batch of template segments, each against its text window.

    Cell [i + 1, s, d] holds the best score of alignments ending at word i of segment s and word i + d of
    its text window. The first row and the last column are zero padding.
    """
    width = text_windows.shape[1] - segments.shape[1] + 1
    band_offsets = np.arange(width, dtype=np.int32)
    scores = np.zeros((segments.shape[1] + 1, len(text_windows), width + 1), np.int32)
    for row, words in enumerate(segments.T):
        diagonal_scores = scores[row, :, :-1] + np.where(
            text_windows[:, row : row + width] == words[:, None], _MATCH_SCORE, -1
        )
        best_scores = np.maximum(diagonal_scores, scores[row, :, 1:] - 1).clip(min=0)
        scores[row + 1, :, :-1] = (
            np.maximum.accumulate(best_scores + band_offsets, axis=1) - band_offsets
        )
    return scores


def traceback_alignments(
    scores: np.ndarray,
    segments: np.ndarray,
    text_windows: np.ndarray,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Trace back each segment's best alignment, skipping those that score below `min_scores`.

    Returns one column per matched word: segment index, position in the segment and position in the text window.
    """
    rows, band_offsets = np.divmod(
        scores.swapaxes(0, 1).reshape(len(segments), -1).argmax(axis=1), scores.shape[2]
    )
    segment_ids = np.arange(len(segments))
    matches = [np.empty((3, 0), int)]
    active = scores[rows, segment_ids, band_offsets] >= min_scores
    while active.any():
        rows = rows[active] - 1
        segment_ids = segment_ids[active]
        band_offsets = band_offsets[active]
        score = scores[rows + 1, segment_ids, band_offsets]
        is_match = (
            segments[segment_ids, rows]
            == text_windows[segment_ids, rows + band_offsets]
        )
        is_diagonal = score == scores[rows, segment_ids, band_offsets] + np.where(
            is_match, _MATCH_SCORE, -1
        )
        is_deletion = ~is_diagonal & (
            score == scores[rows, segment_ids, band_offsets + 1] - 1
        )
        is_insertion = ~is_diagonal & ~is_deletion
        matches.append(
            np.array([segment_ids, rows, rows + band_offsets])[
                :, is_diagonal & is_match
            ]
        )
        rows = rows + is_insertion
        band_offsets = band_offsets + is_deletion - is_insertion
        active = scores[rows, segment_ids, band_offsets] > 0
    return np.concatenate(matches, axis=1)


def find_best_chains(
    template_positions: np.ndarray,
    text_positions: np.ndarray,
    max_gap_penalty: int,
    max_gap: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the best chains of matched positions as (score, position pairs). No two chains share a run.

    A run is a sequence of consecutive matches on one diagonal. Chaining two runs costs the longer of the
    template gap and the text gap, capped at `max_gap_penalty`. If the runs overlap, the later one is trimmed.
    """
    diagonals, positions = np.unique(
        [text_positions - template_positions, text_positions], axis=1
    )
    run_bounds = run_offsets(diagonals, positions - np.arange(len(positions)))
    order = np.argsort(positions[run_bounds[1:] - 1], kind="stable")
    starts = positions[run_bounds[:-1]][order]
    ends = positions[run_bounds[1:] - 1][order] + 1
    diagonals = diagonals[run_bounds[:-1]][order]
    scores = _MATCH_SCORE * (ends - starts)
    predecessors = np.full(len(ends), -1)
    for run, first in enumerate(np.searchsorted(ends, starts - max_gap).tolist()):
        if first < run:
            shifts = diagonals[run] - diagonals[first:run]
            trimmed_starts = np.maximum(
                starts[run], ends[first:run] + shifts.clip(min=0)
            )
            penalties = np.minimum(
                trimmed_starts - ends[first:run] - shifts.clip(max=0), max_gap_penalty
            )
            chain_scores = np.where(
                trimmed_starts < ends[run],
                scores[first:run]
                - penalties
                + _MATCH_SCORE * (ends[run] - trimmed_starts),
                0,
            )
            if chain_scores[best := chain_scores.argmax()] > scores[run]:
                scores[run], predecessors[run], starts[run] = (
                    chain_scores[best],
                    first + best,
                    trimmed_starts[best],
                )

    visited = {-1}
    for last_run in np.argsort(-scores, kind="stable").tolist():
        run, parts = last_run, []
        while run not in visited:
            visited.add(run)
            parts.append(np.arange(starts[run], ends[run]) - [[diagonals[run]], [0]])
            run = predecessors[run]
        if parts:
            yield scores[last_run] - (scores[run] if run >= 0 else 0), np.concatenate(
                parts[::-1], axis=1
            )


class _Passage(NamedTuple):
    score: int
    coverage: float
    license: str
    places: np.ndarray


class _TemplateIndex:
    """Inverted index of template fingerprints. Texts are not winnowed, since looking up every n-gram is cheaper."""

    def __init__(self, templates: Sequence[tuple[str, str]], gram: int, window: int):
        self._names = []
        self._phrases = []
        hashes_by_template = [np.empty(0, np.uint64)]
        fingerprint_counts = []
        fingerprints: dict[int, list] = {}
        for name, text in templates:
            words = split_words([text])
            if ngram_size := min(gram, len(words.hashes)):
                hashes, _ = words.ngrams(ngram_size)
                # Use a narrower window for short notices; otherwise one edit could remove their only fingerprint.
                positions = winnow(hashes, max(1, min(window, len(hashes) // 4)))
                template_ids = np.full(len(positions), len(self._names))
                fingerprints.setdefault(ngram_size, []).append(
                    (hashes[positions], template_ids, positions)
                )
                brace_spans = [
                    match.span() for match in re.finditer(r"\{[^{}]*\}", text)
                ]
                self._phrases.append(
                    np.searchsorted(words.starts, brace_spans).reshape(-1, 2)
                )
                self._names.append(name)
                hashes_by_template.append(words.hashes)
                fingerprint_counts.append(len(positions))
        self._words = np.concatenate(hashes_by_template)
        self._fingerprint_counts = np.array(fingerprint_counts, int)
        self._lengths = np.array(
            [len(hashes) for hashes in hashes_by_template[1:]], int
        )
        self._by_length = {}
        for ngram_size, parts in fingerprints.items():
            hashes, template_ids, positions = map(
                np.concatenate, zip(*parts, strict=True)
            )
            self._by_length[ngram_size] = InvertedIndex(hashes), template_ids, positions

    def passages(
        self, words: Words, min_coverage: float, band: int, max_gap: int
    ) -> Iterator[_Passage]:
        alignments = self._aligned(
            words, self._candidates(words, min_coverage, band), band
        )
        matches = np.concatenate([np.empty((3, 0), int), *alignments], axis=1)
        template_ids, text_positions, template_positions = matches[
            :, np.lexsort(matches[1::-1])
        ]
        for start, end in pairwise(
            run_offsets(template_ids, words.owners[text_positions]).tolist()
        ):
            template_id = template_ids[start]
            length = self._lengths[template_ids[start]]
            if len(np.unique(template_positions[start:end])) / length < min_coverage:
                continue
            for score, (matched, positions) in find_best_chains(
                template_positions[start:end], text_positions[start:end], band, max_gap
            ):
                if len(
                    matched
                ) / length >= min_coverage and _phrases_match_contiguously(
                    self._phrases[template_id], matched, positions
                ):
                    yield _Passage(
                        score,
                        len(matched) / length,
                        self._names[template_id],
                        positions,
                    )

    def _candidates(self, words: Words, min_coverage: float, band: int) -> np.ndarray:
        """Return one column per candidate alignment: template index, segment start, text index and diagonal.

        The diagonal is the position where the template would start, rounded down to a multiple of `band`
        words from the start of the text.
        """
        candidates = [np.empty((4, 0), int)]
        stride = _SEGMENT_WORDS // 2
        for ngram_size, (
            index,
            entry_template_ids,
            template_positions,
        ) in self._by_length.items():
            hashes, positions = words.ngrams(ngram_size)
            probe_idx, entry_idx = index.find(hashes)
            text_ids = words.owners[positions[probe_idx]]
            template_ids = entry_template_ids[entry_idx]
            pair_ids = np.unique(text_ids << 32 | template_ids, return_inverse=True)[1]
            distinct_hits = np.bincount(
                pair_ids[np.unique(text_ids << 32 | entry_idx, return_index=True)[1]]
            )
            has_enough_hits = (
                2 * distinct_hits[pair_ids]
                >= min_coverage**ngram_size * self._fingerprint_counts[template_ids]
            )
            diagonals = positions[probe_idx] - template_positions[entry_idx]
            diagonals -= (diagonals - words.offsets[text_ids]) % band
            for lookback in (0, 1):
                segment_starts = (
                    template_positions[entry_idx] // stride - lookback
                ) * stride
                segment_starts = np.minimum(
                    segment_starts, self._lengths[template_ids] - _SEGMENT_WORDS
                ).clip(min=0)
                candidates.append(
                    np.array([template_ids, segment_starts, text_ids, diagonals])[
                        :, has_enough_hits
                    ]
                )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _aligned(
        self, words: Words, candidates: np.ndarray, band: int
    ) -> Iterator[list[np.ndarray]]:
        """Align candidates in batches, yielding each matched word's template index, block position and template position."""
        sizes = np.minimum(self._lengths[candidates[0]], _SEGMENT_WORDS)
        template_starts = lengths_to_offsets(self._lengths)
        for size in np.unique(sizes).tolist():
            same_size = candidates[:, sizes == size]
            batch_size = max(1, _MAX_CELLS_PER_BATCH // (3 * band * size))
            for template_ids, segment_starts, text_ids, diagonals in np.split(
                same_size, range(batch_size, same_size.shape[1], batch_size), axis=1
            ):
                segments = self._words[
                    (template_starts[template_ids] + segment_starts)[:, None]
                    + np.arange(size)
                ]
                positions = (diagonals + segment_starts)[:, None] + np.arange(
                    -band, size + 2 * band
                )
                in_bounds = (words.offsets[text_ids, None] <= positions) & (
                    positions < words.offsets[text_ids + 1, None]
                )
                text_windows = np.where(
                    in_bounds, words.hashes.take(positions, mode="clip"), 0
                )
                # Common phrases in a long template match on many diagonals, but score too little to offset the gap penalty.
                min_scores = np.where(
                    self._lengths[template_ids] > size, min(band, size // 2), 1
                )
                segment_ids, row, column = traceback_alignments(
                    banded_smith_waterman(segments, text_windows),
                    segments,
                    text_windows,
                    min_scores,
                )
                yield [
                    template_ids[segment_ids],
                    positions[segment_ids, column],
                    segment_starts[segment_ids] + row,
                ]


def _phrases_match_contiguously(
    phrases: np.ndarray, template_positions: np.ndarray, text_positions: np.ndarray
) -> bool:
    """Check that every required phrase (a template word range) is fully matched and contiguous in the text."""
    phrase_matches = (
        text_positions[slice(*np.searchsorted(template_positions, phrase))]
        for phrase in phrases
    )
    return all(
        len(positions) == end - start and (np.diff(positions) == 1).all()
        for positions, (start, end) in zip(phrase_matches, phrases)
    )


def _remove_overlaps(passages: Iterator[_Passage], words: Words) -> Iterator[_Passage]:
    """Greedily select non-overlapping passages, highest score first.

    Long gaps within a passage do not count as covered, since an inserted paragraph may be a separate notice.
    """
    covered = np.zeros(len(words.hashes), bool)
    for passage in sorted(
        passages, key=lambda p: (-p.score, -p.coverage, p.license, p.places[0])
    ):
        parts = np.split(
            passage.places,
            np.flatnonzero(np.diff(passage.places) > _SEGMENT_WORDS // 2) + 1,
        )
        extent = np.concatenate([np.arange(part[0], part[-1] + 1) for part in parts])
        if not covered[extent].any():
            covered[extent] = True
            yield passage


def _passage_to_row(
    passage: _Passage, words: Words, doc_ids: list[int | None]
) -> tuple:
    positions = passage.places
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    starts = words.starts[positions[run_bounds[:-1]]].tolist()
    ends = words.ends[positions[run_bounds[1:] - 1]].tolist()
    spans = list(zip(starts, ends, strict=True))
    return (
        doc_ids[words.owners[positions[0]]],
        passage.license,
        passage.coverage,
        len(positions),
        starts[0],
        ends[-1],
        spans,
    )
