"""Small test corpora. All texts, including any corruption and personal data in them, are synthetic."""

import random
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almoner.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' intermediate and output columns, plus one that looks like a nested field path.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "start",
    "n_tokens",
    "row",
    "key",
    "digest",
    "node",
    "position",
    "part",
    "task",
    "block",
    "a.b",
)

SYLLABLES = {
    "en": "th he in er an ing wh ly ed sh".split(),
    "de": "sch ung ein ver keit ü ä ß pf zu".split(),
    "es": "ción ñ os ar ue ll ía do mente ez".split(),
    "ru": "ст но ли ре ко ть ов щ ый же".split(),
}


def generate_words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words from the syllables of the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [f"x{rng.randrange(10**6)}"]
        words[index : index + 1] = rng.choice(
            [new_words, [], [*new_words, words[index]]]
        )
    return words


def generate_gibberish_texts() -> list[str]:
    """Generate texts of random letters, random hex digits, and two synthetic languages not in `SYLLABLES`."""
    rng = random.Random(0)
    alphabets = (
        "abcdefghijklmnopqrstuvwxyz",
        "0123456789abcdef",
        "ka kku ja lai vi pu".split(),
        "τα κο λι νε".split(),
    )
    return [
        " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(99))
        for alphabet in alphabets
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ???",
    "12345",
    "one",
    "It's <|endoftext|> here,  <|endoftext|>\n\n<|startoftext|>and   there . We'll see\r\n",
    "tab\tnbsp\xa0 em\u2003 next\x85 \u3000 ideographic \x1c \x00 zero",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301 日本語のテキスト。 😀😀 \ufeff",
    "a" * 30_000,
    "the " * 5_000,
    " ".join(generate_words(1, 30_000)),
]

# Every edge-case text, a duplicate row, two texts sharing an ID, null IDs, and the minimum and maximum 64-bit IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, "one"),
    (5, "another text under the same id"),
    (None, "a text that has no id"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (ID, text[, language]) rows, with extra columns to expose name collisions."""
    records = [
        (doc_id, text, *(lang or [None]), None, len(text) if text else None)
        for doc_id, text, *lang in rows
    ]
    df = spark.createDataFrame(records, SCHEMA).coalesce(partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def words_of(text: str | None) -> list[str]:
    """Tokenize the text into lowercase runs of Unicode letters, marks and digits."""
    runs = groupby(
        text or "", lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return [
        "".join(character.lower()[0] for character in run)
        for is_word, run in runs
        if is_word
    ]


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and return its token IDs."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def counted(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
