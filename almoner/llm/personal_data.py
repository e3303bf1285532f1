"""Personal data (PII) detection with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Regex detectors generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Spark counts the corpus's candidates by profile, a discrete feature vector with a fixed number of possible
values. Expectation-maximisation estimates each labeler's reliability from those counts, and the resulting
soft labels train the classifier that makes the final prediction. No labelled data is needed.
"""

import ipaddress
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.blocks import Blocks, transform_blocks, map_blocks, to_strings

_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"
_TEXT_BLOCK_BYTES = 4 << 20

# Prior on labeler reliability, its strength as a pseudo-count of votes, and the range estimates are clipped to:
# better than chance, but never certain.
_ASSUMED_RELIABILITY = 0.9
_ASSUMED_VOTES = 20
_RELIABILITY_RANGE = (0.6, 0.99)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "birth_date", "address", "name")

# Kinds with no distinctive format: a birth date looks like any date, and a name like any two capitalised words.
_FREE_FORM_KINDS = ("birth_date", "name")

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3

# Gazetteers: common English, German, French and Spanish names, and stopwords that rule out a person's name.
_GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily emma
    francisco françois hans helen isabel jacques james jane javier jean jennifer jessica john jorge josé joseph juan
    julia jürgen karen klaus laura linda lucía luis manuel margaret maria maría marie mary matthew michael michel
    miguel monika nathalie nicolas olivia patricia paul pedro peter petra philippe pierre richard robert sabine sarah
    sophie stefan susan sylvie thomas ursula william wolfgang""".split()
)
_FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gómez gonzález
    hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moore moreau müller
    pérez petit rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson""".split()
)
_TITLES = frozenset(
    "dr frau herr madame mme monsieur mr mrs ms prof señor señora sr sra".split()
)
_NAME_STOPWORDS = _TITLES | frozenset(
    """agency airport and apache avenue bank city college commons company contact corporation council dear der die el
    festival foundation fund general gmbh group hospital hotel inc institute international la le les library license
    limited ltd ministry museum national new north of opera public republic road saint san school software south
    station street the theatre trust united university version""".split()
)


class Gazetteers(NamedTuple):
    """Lower-case lookup sets of given names, family names and name stopwords. Serialised with every task."""

    given_names: frozenset[str] = _GIVEN_NAMES
    family_names: frozenset[str] = _FAMILY_NAMES
    not_names: frozenset[str] = _NAME_STOPWORDS


DEFAULT_GAZETTEERS = Gazetteers()

# Gazetteers: common top-level domains, role-based mailboxes, and well-known API key prefixes.
_TOP_LEVEL_DOMAINS = frozenset(
    "at be ca ch co com de edu es eu fr gov info io it net nl org uk us".split()
)
_ROLE_MAILBOXES = frozenset(
    "admin contact help info noreply office postmaster sales support webmaster".split()
)
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context keywords that precede each kind, and negative keywords that precede non-personal numbers or codes.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte credit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax handy mobile móvil phone tel telefon teléfono téléphone",
    "iban": "account bank compte cuenta iban konto",
    "national_id": "security social ssn taxpayer",
    "secret": "apikey bearer contraseña key passe passwd password passwort secret token",
    "birth_date": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    "address": "address adresse dirección home lives resides ship",
    "name": " ".join(_TITLES) + " dear name named patient regards signed sincerely",
}
_NEGATIVE_KEYWORDS = frozenset(
    "build checksum commit digest doi hash invoice isbn md order part release revision serial sha sku version".split()
)

# Regexes for the conventional format of each kind.
_STANDARD_FORMATS = {
    "email": r"[\w.+-]+ ?(@|[\[(](?i:at)[\])]).*[A-Za-z]{2}",
    "ip": r"(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}|[0-9a-f:]{12,}",
    "card": r"[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "phone": r"(\+[0-9]{1,3} )?(\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})|\+[0-9 ]{9,18}",
    "iban": r"[A-Z]{2}[0-9]{2}( [A-Z0-9]{4}){3,7}( [0-9]{1,3})?",
    "address": r"[1-9][0-9]{0,3} .+|.+ [1-9][0-9]{0,2}[a-z]?",
}


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(docs, train_span_model(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


class SpanModel(NamedTuple):
    """Span classifier weights and, by labeler name, each labeler's estimated accuracy when it does not abstain."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    gazetteers: Gazetteers = DEFAULT_GAZETTEERS

    def probabilities(self, profiles: list[tuple[int, ...]]) -> np.ndarray:
        """Return the predicted probability of personal data for each candidate profile."""
        return _sigmoid(_build_features(profiles) @ self.weights)


def train_span_model(
    docs: DataFrame, prior: float = 0.3, gazetteers: Gazetteers = DEFAULT_GAZETTEERS
) -> SpanModel:
    """Train on all candidate spans in `docs`. `prior` is the probability of personal data if all labelers abstain.

    Duplicate rows are counted each time. If there are no candidates, all labelers get the same reliability.
    The model stores the `gazetteers`, since its weights are only valid for them.
    """

    def count_profiles(blocks: Blocks) -> Iterator[list]:
        counts: Counter = Counter()
        for block in blocks:
            texts = to_strings(block["text"])
            for text, candidates in zip(texts, find_candidates(texts), strict=True):
                counts.update(
                    build_candidate_profile(text, candidate, gazetteers)
                    for candidate in candidates
                )
        yield [list(counts), list(counts.values())]

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    partial_counts = map_blocks(
        docs, count_profiles, "profile array<tinyint>, n long", _TEXT_BLOCK_BYTES
    )
    rows = sorted(
        partial_counts.groupBy("profile").agg(F.sum("n").alias("n")).collect()
    )
    model = fit_span_model(
        [row.profile for row in rows], np.array([row.n for row in rows], float), prior
    )
    return model._replace(gazetteers=gazetteers)


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return the `doc_id` and detected `spans` of each document, without a shuffle.

    A span has a `kind`, `start` and `end` offsets in code points, and the classifier's `probability`. It is
    `base` if it is a well-formed e-mail address, IPv4 address, card number or international phone number.
    Base spans are always included; others need a probability of at least `threshold`. Spans may overlap, and
    are sorted by start, kind and end. Null or empty text yields an empty list. Duplicate rows and null
    `doc_id` values are preserved, and other columns are ignored.
    """

    def detect_in_blocks(blocks: Blocks) -> Iterator[list]:
        for block in blocks:
            yield [
                block["doc_id"],
                _detect_spans(to_strings(block["text"]), model, threshold),
            ]

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_blocks(docs, detect_in_blocks, _SPANS_SCHEMA, _TEXT_BLOCK_BYTES)


def redact_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's placeholder.
    Texts with no spans, including nulls, are unchanged.
    """

    def redact_blocks(blocks: Blocks) -> Blocks:
        for block in blocks:
            texts = to_strings(block["text"])
            text_idx = block.schema.get_field_index("text")
            detections = zip(texts, _detect_spans(texts, model, threshold), strict=True)
            redacted = pa.array(
                [
                    _redact_text(text, spans) if spans else None
                    for text, spans in detections
                ],
                block["text"].type,
            )
            yield block.set_column(
                text_idx, block.field(text_idx), pc.coalesce(redacted, block["text"])
            )

    return transform_blocks(docs, redact_blocks, _TEXT_BLOCK_BYTES)


def fit_span_model(
    profiles: list[tuple[int, ...]], counts: np.ndarray, prior: float
) -> SpanModel:
    """Estimate labeler reliabilities and fit a logistic regression to the resulting soft labels.

    The training set is augmented with copies of each span that mask one vote at a time. This lets the
    classifier learn the shape of personal data in the corpus and detect it when the labelers abstain. Birth
    dates and names are not augmented, since their shape is uninformative.
    """
    features = _build_features(profiles)
    vote_features = features[:, : 2 * len(LABELERS)]
    reliabilities = estimate_reliabilities(
        np.subtract(*np.hsplit(vote_features, 2)), counts, prior
    )
    shape_weights = np.zeros(len(KINDS) * sum(FEATURE_CARDINALITIES))
    label_model = np.concatenate(
        [_logit(reliabilities), -_logit(reliabilities), shape_weights, [_logit(prior)]]
    )

    is_structured = np.array(
        [KINDS[profile[len(LABELERS)]] not in _FREE_FORM_KINDS for profile in profiles],
        bool,
    )
    masked_rows, masked_cols = np.nonzero(vote_features * is_structured[:, None])
    train_rows = np.concatenate([masked_rows, np.arange(len(features))])
    examples = features[train_rows]
    labels = _sigmoid(features @ label_model)[train_rows]
    examples[np.arange(len(masked_rows)), masked_cols] = 0
    weights = _fit_logistic(examples, labels, counts[train_rows], label_model)
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist(), strict=True)), weights
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over rows of `votes` weighted by `counts`.

    A single vote carries no information about its labeler, so only spans with at least two votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
    for _ in range(500):
        posterior = _sigmoid(_logit(prior) + votes @ _logit(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (expected_correct + _ASSUMED_RELIABILITY * _ASSUMED_VOTES) / (
            counts @ (votes != 0) + _ASSUMED_VOTES
        )
        previous = reliabilities
        reliabilities = accuracies.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _fit_logistic(
    examples: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Minimise cross-entropy with an L2 penalty centred on `prior_weights`, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = examples @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum((weights - prior_weights) ** 2) / 2
        )

    weights = prior_weights
    for _ in range(30):
        probs = _sigmoid(examples @ weights)
        hessian = (examples.T * (counts * probs * (1 - probs))) @ examples + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian,
            examples.T @ (counts * (labels - probs)) - (weights - prior_weights),
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def _build_features(profiles: list[tuple[int, ...]]) -> np.ndarray:
    """Build the feature matrix: positive votes, negative votes, one-hot shape features per kind, and an intercept.

    Negative votes have separate weights, so they stay effective when shape features make positive votes redundant.
    """
    matrix = np.array(profiles, int).reshape(
        -1, len(LABELERS) + 1 + len(FEATURE_CARDINALITIES)
    )
    votes, (kinds, *shape_features) = (
        matrix[:, : len(LABELERS)],
        matrix.T[len(LABELERS) :],
    )
    one_hot = [
        np.eye(size * len(KINDS))[size * kinds + feature]
        for size, feature in zip(FEATURE_CARDINALITIES, shape_features, strict=True)
    ]
    return np.column_stack([votes > 0, votes < 0, *one_hot, np.ones(len(matrix))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _detect_spans(
    texts: list[str], model: SpanModel, threshold: float
) -> list[list[tuple]]:
    candidates = [
        (row, span)
        for row, spans in enumerate(find_candidates(texts))
        for span in spans
    ]
    candidates.sort(
        key=lambda entry: (entry[1].start, KINDS.index(entry[1].kind), entry[1].end)
    )
    probabilities = model.probabilities(
        [
            build_candidate_profile(texts[row], span, model.gazetteers)
            for row, span in candidates
        ]
    )
    spans_by_row: list[list[tuple]] = [[] for _ in texts]
    for (row, span), probability in zip(
        candidates, probabilities.tolist(), strict=True
    ):
        if span.base or probability >= threshold:
            spans_by_row[row].append((*span, probability))
    return spans_by_row


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class Candidate(NamedTuple):
    """A candidate span with code point offsets. A `base` candidate is personal data regardless of the votes."""

    kind: str
    start: int
    end: int
    base: bool


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return re.sub(r"[^0-9]+", "", value)


def is_ip(value: str) -> bool:
    """Return whether every dot-separated octet is at most 255. Any number of leading zeros is allowed."""
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in value.split(".")
    )


def is_card(value: str) -> bool:
    """Return whether `value` has 14 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_phone(value: str) -> bool:
    """Return whether `value` has 10 to 15 digits."""
    return 10 <= len(extract_digits(value)) <= 15


class _RegexDetector(NamedTuple):
    """Group 1 of `pattern` captures a candidate. Only texts matching `clue`, a fast RE2 prefilter, are searched."""

    kind: str
    clue: str
    pattern: str
    is_base: Callable[[str], bool] | None = None


_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_STREET = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way)"
)
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_STREET_SUFFIX = r"(?:straße|strasse|str\.|gasse|weg|platz|allee)"
_FULL_NAME = rf"{_CAPITALISED}(?: [A-Z]\.)? {_CAPITALISED}"
_DATE = r"[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WRITTEN_DATE = (
    r"(?:[0-9]{1,2}\.? [^\W\d]{3,10}|[^\W\d]{3,10} [0-9]{1,2},) (?:19|20)[0-9]{2}"
)
_NATIONAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
_PASSWORD_PREFIX = r"(?i:password|passwd|passwort|mot de passe|contraseña) ?[:=] ?"

# In the first two patterns, the second alternative consumes a run in which no match can start. It does not
# change the matches, but avoids the quadratic cost of retrying a long run from every character.
DETECTORS = (
    _RegexDetector(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    _RegexDetector(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", is_ip
    ),
    _RegexDetector(
        "card", r"[0-9](?:[ -]?[0-9]){12}", r"([0-9](?:[ -]?[0-9]){12,}+)", is_card
    ),
    _RegexDetector("phone", r"\+[0-9]", r"(\+[0-9][ ().0-9-]+[0-9])", is_phone),
    _RegexDetector(
        "email", _AT, rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)+)"
    ),
    _RegexDetector(
        "ip",
        r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
        r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
    ),
    _RegexDetector(
        "phone", r"[0-9]{3}[ .-][0-9]{4}", rf"(?<![\w+])({_NATIONAL_PHONE})\b"
    ),
    _RegexDetector(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    ),
    _RegexDetector(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b",
    ),
    _RegexDetector(
        "secret",
        r"[0-9][A-Za-z]|[A-Za-z][0-9]",
        r"(?a)(?<![\w-])(?=[A-Za-z_-]*+[0-9])([\w-]{20,})",
    ),
    _RegexDetector(
        "secret", _PASSWORD_PREFIX, rf"""{_PASSWORD_PREFIX}["']?([^\s"']{{6,}})"""
    ),
    _RegexDetector("birth_date", _DATE, rf"\b({_DATE})\b"),
    _RegexDetector("birth_date", " (?:19|20)[0-9]{2}", rf"\b({_WRITTEN_DATE})\b"),
    _RegexDetector(
        "address",
        rf"[0-9] {_CAPITALISED} ",
        rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_STREET})\b",
    ),
    _RegexDetector(
        "address",
        f"{_STREET_SUFFIX} [0-9]",
        rf"\b({_CAPITALISED}{_STREET_SUFFIX} [0-9]{{1,4}}[a-z]?)\b",
    ),
    _RegexDetector("name", _FULL_NAME, rf"\b(?=({_FULL_NAME})\b)"),
)


def find_candidates(texts: list[str]) -> list[list[Candidate]]:
    """Return each text's deduplicated candidates. Non-base ones that overlap a base span are dropped as redundant."""
    candidates: list[list[Candidate]] = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    matched_rows = np.flatnonzero(
        pc.match_substring_regex(
            text_array, "|".join(detector.clue for detector in DETECTORS)
        )
    )
    text_array = text_array.take(matched_rows)
    for kind, prefilter, pattern, is_base in DETECTORS:
        for row in matched_rows[
            np.flatnonzero(pc.match_substring_regex(text_array, prefilter))
        ].tolist():
            matches = (
                match for match in re.finditer(pattern, texts[row]) if match.lastindex
            )
            candidates[row] += [
                Candidate(kind, *match.span(1), bool(is_base and is_base(match[1])))
                for match in matches
            ]
    for row in matched_rows.tolist():
        base_mask = bytearray(len(texts[row]))
        for _, start, end, base in candidates[row]:
            if base:
                base_mask[start:end] = b"\1" * (end - start)
        unique_spans = dict.fromkeys(candidates[row])
        candidates[row] = [
            span
            for span in unique_spans
            if span.base or 1 not in base_mask[span.start : span.end]
        ]
    return candidates


class Span(NamedTuple):
    """Labeler input: a candidate's `value`, a short context window on either side, and the gazetteers."""

    kind: str
    value: str
    before: str
    after: str
    gazetteers: Gazetteers


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _to_vote(condition: object) -> int:
    return 1 if condition else -1


# Labeling functions. Each returns 1 (personal data), -1 (not personal data) or 0 (abstain).


def usual_form(span: Span) -> int:
    """Vote for values that match the standard format of their kind."""
    return int(
        span.kind in _STANDARD_FORMATS
        and bool(re.fullmatch(_STANDARD_FORMATS[span.kind], span.value))
    )


def valid_number(span: Span) -> int:
    """Vote for numbers that pass checksum or range validation, and against those that fail it or have a bad length."""
    match span.kind:
        case "card":
            return _to_vote(is_card(span.value))
        case "phone":
            return 0 if is_phone(span.value) else -1
        case "ip" if ":" not in span.value:
            return _to_vote(is_ip(span.value))
        case "iban":
            compact = span.value.replace(" ", "")
            return _to_vote(
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case "national_id":
            return _to_vote(
                re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", span.value)
            )
    return 0


def part_of_a_code(span: Span) -> int:
    """Vote against values embedded in a longer token, such as part of a hash or the decimals of a number."""
    return -bool(
        re.search(r"(\w|[0-9][.,/-])\Z", span.before)
        or re.match(r"\w|[.,/-][0-9]", span.after)
    )


def filler(span: Span) -> int:
    """Vote against placeholders: names that repeat one word, and values with at most two distinct alphanumerics."""
    if span.kind == "name":
        return -(len(set(_words(span.value))) == 1)
    return -(len(set(filter(str.isalnum, span.value))) <= 2)


def listed_beginning(span: Span) -> int:
    """Vote for known given names and API key prefixes, and against card numbers with an invalid issuer prefix."""
    match span.kind:
        case "name":
            return int(_words(span.value)[0] in span.gazetteers.given_names)
        case "secret":
            return int(span.value.startswith(_KEY_PREFIXES))
        case "card":
            return -(extract_digits(span.value)[0] not in "23456")
    return 0


def listed_ending(span: Span) -> int:
    """Vote for values that end in a known family name or top-level domain."""
    known_suffixes = {
        "name": span.gazetteers.family_names,
        "email": _TOP_LEVEL_DOMAINS,
    }.get(span.kind, frozenset())
    return int(not known_suffixes.isdisjoint(_words(span.value)[-1:]))


def listed_as_impersonal(span: Span) -> int:
    """Vote against organisation and place names, role-based mailboxes, and non-public or invalid IP addresses."""
    match span.kind:
        case "name":
            return -(not span.gazetteers.not_names.isdisjoint(_words(span.value)))
        case "email":
            return -(not _ROLE_MAILBOXES.isdisjoint(_words(span.value)[:1]))
        case "ip":
            try:
                return -(not ipaddress.ip_address(span.value).is_global)
            except ValueError:
                return -1
    return 0


def announced(span: Span) -> int:
    """Vote for values preceded by a context keyword for their kind. For names, it must be the previous word."""
    window_size = 1 if span.kind == "name" else _CONTEXT_WORDS
    return int(
        not set(_CONTEXT_KEYWORDS[span.kind].split()).isdisjoint(
            _words(span.before)[-window_size:]
        )
    )


def announced_otherwise(span: Span) -> int:
    """Vote against values, other than names, preceded by a negative keyword such as "version" or "invoice"."""
    return -(
        span.kind != "name"
        and not _NEGATIVE_KEYWORDS.isdisjoint(_words(span.before)[-2:])
    )


LABELERS = (
    usual_form,
    valid_number,
    part_of_a_code,
    filler,
    listed_beginning,
    listed_ending,
    listed_as_impersonal,
    announced,
    announced_otherwise,
)

# Cardinalities of the shape features, the last three values returned by `build_candidate_profile`.
FEATURE_CARDINALITIES = (3, 3, 2)


def build_candidate_profile(
    text: str, candidate: Candidate, gazetteers: Gazetteers = DEFAULT_GAZETTEERS
) -> tuple[int, ...]:
    """Return a candidate's votes, kind index, length bucket, digit ratio bucket, and whether it follows `:` or `=`."""
    kind, start, end, _ = candidate
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + 2]
    span = Span(kind, text[start:end], before, after, gazetteers)
    digit_ratio = len(extract_digits(span.value)) / len(span.value)
    length_bucket = min(2, len(span.value) // 16)
    is_assigned = span.before.rstrip("\"' ").endswith((":", "="))
    votes = [labeler(span) for labeler in LABELERS]
    return (
        *votes,
        KINDS.index(kind),
        length_bucket,
        (digit_ratio > 0) + (digit_ratio > 0.6),
        int(is_assigned),
    )
