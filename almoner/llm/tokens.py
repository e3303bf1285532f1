"""Tokenization with the `tokenizers` library, cached so that each worker encodes each distinct word only once."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from almoner.llm.arrays import lengths_to_offsets
from almoner.llm.blocks import to_strings, to_utf8_bytes
from almoner.llm.words import WordCache

TOKEN_BLOCK_BYTES = 4 << 20

# Public vocabulary files used by the built-in jobs.
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_CHUNKS_PER_CALL = 512
_IS_PUNCTUATION = bytes(value in b"!#$%&)*,.:;?" for value in range(256))
_PLAIN_WORD_PATTERN = r"^[ \n]\p{L}+$"

# How byte-level vocabularies represent a space and a newline.
_WORD_START_MARKERS = ("Ġ", "Ċ")

# Synthetic text covering every kind of `split_chunks` boundary, next to characters that may be sensitive to a split.
_PROBE_TEXT = (
    "It's one, Two.\n\nThree  \n four...\u00a0 five,six 1,200.5 "
    "e\u0301. \u0301x 'll (a.b)! c%d ΟΔΟΣ. 日本 語\r\n end. "
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_with_worker_cache[T](
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer's JSON file and return a getter for the object that `factory` builds from it.

    The broadcast size is bounded by the vocabulary. Python workers reuse broadcast values across a job's tasks,
    so the object is cached inside that value to avoid tokenizing previously seen words again.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, since each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(
    texts: Sequence[bytes], split_on_words: bool = True
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split UTF-8 texts losslessly, returning the dictionary-encoded chunks and each text's offset into them.

    Splits occur before a space or newline that follows a visible character, and before common
    punctuation that follows a Latin-1 letter. If `split_on_words` is false, each text is a single chunk.
    """
    joined = b"".join([b"   ", *texts, b" "])
    data = np.frombuffer(joined, np.uint8)
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    is_boundary = np.zeros(len(current), bool)
    if split_on_words:
        # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
        after_visible = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        # All characters with lead byte C3 are letters, except the multiplication (C3 97) and division (C3 B7) signs.
        after_accented = (prev2 == 0xC3) & (prev1 >= 0x80) & ((prev1 | 0x20) != 0xB7)
        after_letter = ((prev1 | 0x20) - np.uint8(ord("a")) < 26) | after_accented
        is_boundary |= ((current == ord(" ")) | (current == ord("\n"))) & after_visible
        is_boundary |= (
            np.frombuffer(joined.translate(_IS_PUNCTUATION), bool)[3:] & after_letter
        )
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(current)],
    )
    return chunks.dictionary_encode(), np.searchsorted(starts, text_starts)


def supports_word_chunking(tokenizer: Tokenizer) -> bool:
    """Check that encoding a probe text chunk by chunk yields the same token IDs as encoding it whole."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = _PROBE_TEXT + "".join(f"a{token} b  {token}.\n" for token in added_tokens)
    chunks = to_strings(split_chunks([text.encode()])[0].dictionary_decode())
    full_encoding, *chunk_encodings = tokenizer.encode_batch_fast(
        [text, *chunks], add_special_tokens=False
    )
    return full_encoding.ids == [
        token_id for encoding in chunk_encodings for token_id in encoding.ids
    ]


class Encoder:
    """Encodes texts as `tokenizers` does with `add_special_tokens=False`, appending `end_id` to each."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = load_tokenizer(definition)
        self._at_words = supports_word_chunking(self._tokenizer)
        self._memo = WordCache(pa.large_binary(), _ID_LIST_TYPE)
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(end_id, max(vocabulary.values()))
        self._begins_word, self._ends_word = np.zeros((2, self.largest_id + 1), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        else:
            self._begins_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.startswith(_WORD_START_MARKERS)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        chunks, offsets = split_chunks(to_utf8_bytes(texts), self._at_words)
        distinct_chunk_ids = self._memo.values(
            chunks.dictionary, lambda misses: self._ids(chunks.dictionary.take(misses))
        )
        token_ids = distinct_chunk_ids.take(chunks.indices)
        text_ends = token_ids.offsets.to_numpy()[offsets[1:]]
        terminated_ids = np.insert(token_ids.values.to_numpy(), text_ends, self._end_id)
        return np.split(terminated_ids, text_ends + np.arange(1, len(text_ends) + 1))[
            :-1
        ]

    def _ids(self, chunks: pa.Array) -> pa.Array:
        is_plain_word = np.asarray(
            pc.match_substring_regex(
                chunks.view(pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )
        word_indices = np.flatnonzero(is_plain_word)
        other_indices = np.flatnonzero(~is_plain_word)
        batch_indices = []
        encoded_batches = []
        for indices, encode in (
            (word_indices, self._encode_joined),
            (other_indices, self._encode_each),
        ):
            # Encoding objects are large, so work in small batches to limit memory use.
            for start in range(0, len(indices), _CHUNKS_PER_CALL):
                batch_indices.append(indices[start : start + _CHUNKS_PER_CALL])
                encoded_batches.append(encode(chunks.take(batch_indices[-1])))
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.concatenate(batch_indices))
        )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            to_strings(chunks), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode the words as one string, which halves the cost, then split the IDs at word-start or word-end markers."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [b"".join(to_utf8_bytes(words)).decode()], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.uint32)
        offsets = np.flatnonzero(
            np.append(self._begins_word[token_ids], True)
            | np.append(True, self._ends_word[token_ids])
        )
        if len(offsets) != len(words) + 1:
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(offsets, token_ids)
