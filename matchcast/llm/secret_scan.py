"""Detect credentials with regex patterns and a character-level randomness model."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from matchcast.llm import arrays
from matchcast.llm.batches import sample_passages, sample_training_rows
from matchcast.llm.spans import Span, with_spans
from matchcast.operators.frames import create_local_dataframe

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
# Both patterns always match within a single token, so only tokens need to be searched.
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_TOKEN = re.compile("[A-Za-z0-9+/_-]{16,}=*")
_PLAIN_TOKEN = re.compile("[A-Z]?[a-z+/_=-]+")

_ALPHABET = string.ascii_letters + string.digits + "+/_-="
# Code 0 represents start-of-string padding and any character outside the token alphabet.
_BYTE_TO_CODE = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_NUM_CODES = len(_ALPHABET) + 1

# Common alphabets for random keys: hex, Base32, Base36, Base62 and Base64.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common source code terms, so the model learns identifiers even from a prose-only corpus.
_CODE_VOCABULARY = """
    abstract account adapter address application array async authentication backup buffer builder
    cache callback character check class client column component configuration connection content
    context controller count create customer database default delete description directory document
    download element environment event exception executor export factory field file filter format
    function get group handler header helper http image implementation index initialize input
    instance interface international item java json key layout length library listener load manager
    mapping maximum message method minimum model module name network number object option output
    package parameter parse partition path process production project property provider public query
    queue read reference request resource response result retry schedule service session set shuffle
    size source static status stream string system table test thread timeout type update user
    validation value version view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Second-order character Markov models of random strings and of ordinary identifiers."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, max_rows: int = 100_000) -> RandomnessModel:
        """Fit on up to ``max_rows`` rows with non-null ``sample`` and ``is_random`` columns."""
        valid_df = samples.select("sample", "is_random").dropna()
        training_table = sample_training_rows(
            valid_df, valid_df.count(), max_rows
        ).toArrow()
        texts = training_table["sample"].to_pylist()
        labels = training_table["is_random"].to_pylist()
        ordinary_log_probs, random_log_probs = (
            _estimate_log_probabilities(
                [text for text, label in zip(texts, labels) if label == target_label]
            )
            for target_label in (False, True)
        )
        return cls((random_log_probs - ordinary_log_probs).astype(np.float32).ravel())

    def score(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats; positive means more likely random."""
        trigrams, offsets = _encode_trigrams(tokens)
        return np.bincount(
            arrays.owners(offsets), self.log_ratios[trigrams], len(tokens)
        )


def generate_labelled_samples(
    documents: DataFrame,
    per_label: int = 20_000,
    max_passages: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Generate training data for ``RandomnessModel.fit`` when no labelled data is available.

    Positive samples are random strings drawn from common key alphabets. Negative samples are
    identifiers in common naming styles, built from source code terms and the words of up to
    ``max_passages`` corpus passages. Long corpus tokens without mixed case or digits are also
    negatives, as is formatting text: horizontal rules, form blanks, table borders and dates.
    """
    rng = random.Random(seed)
    text = " ".join(sample_passages(documents, max_passages))
    corpus_words = re.findall(
        r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,30}(?![A-Za-z0-9])", text
    )
    plain_tokens = sorted(set(filter(_PLAIN_TOKEN.fullmatch, _TOKEN.findall(text))))
    rows = [
        (token, False)
        for token in (
            *plain_tokens,
            *(_generate_filler_text(rng) for _ in range(per_label // 5)),
        )
    ]
    for _ in range(per_label):
        vocabulary = (
            corpus_words if corpus_words and rng.random() < 0.7 else _CODE_VOCABULARY
        )
        rows.append((_generate_identifier(rng, vocabulary), False))
        rows.append(
            (
                "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48))),
                True,
            )
        )
    return create_local_dataframe(
        documents.sparkSession, rows, "sample string, is_random boolean"
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_ratio: float = 10.0,
    min_ratio_per_character: float = 0.5,
) -> DataFrame:
    """Add the ``spans`` of likely secrets in each text, and a ``redacted_text`` that masks them.

    Three kinds are detected by regex, each as leftmost non-overlapping matches: ``assign``, a name
    such as password or token assigned a value of 12 or more characters; ``access``, a cloud access
    key id; and ``hex``, 16 or more hexadecimal digits. A token of 16 or more characters that no
    regex match fully covers is ``random`` if its log-likelihood ratio meets both thresholds.

    Rows are scanned independently and in full, without a shuffle, so duplicate rows and null ids
    need no special handling. Null or empty text has no spans and is left unchanged.
    Empty input gives empty output. Other columns are preserved unless an added column replaces one.
    """
    scan_fn = partial(_scan, model, min_ratio, min_ratio_per_character)
    return with_spans(documents, scan_fn, KINDS)


def _scan(
    model: RandomnessModel,
    min_ratio: float,
    min_ratio_per_character: float,
    texts: list[str],
) -> list[list[Span]]:
    tokens_per_text = [list(_TOKEN.finditer(text)) for text in texts]
    ratios = iter(
        model.score(
            [token[0] for tokens in tokens_per_text for token in tokens]
        ).tolist()
    )
    spans_per_text = []
    for text, tokens in zip(texts, tokens_per_text):
        spans = sorted(_find_pattern_spans(text, tokens), key=lambda span: span.start)
        running_max_ends = [0, *accumulate((span.end for span in spans), max)]
        starts = [span.start for span in spans]
        for token, ratio in zip(tokens, ratios):
            is_random = ratio >= max(min_ratio, min_ratio_per_character * len(token[0]))
            if (
                is_random
                and running_max_ends[bisect_right(starts, token.start())] < token.end()
            ):
                spans.append(Span("random", *token.span(), by_pattern=False))
        spans_per_text.append(spans)
    return spans_per_text


def _find_pattern_spans(text: str, tokens: list[re.Match]) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for token in tokens
        for kind, pattern in _TOKEN_PATTERNS.items()
        for match in pattern.finditer(text, *token.span())
    ]
    if ":" in text or "=" in text:
        assignments = _ASSIGNMENT.finditer(text)
        spans += [
            Span("assign", *m.span())
            for m in assignments
            if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        ]
    return spans


def _generate_identifier(rng: random.Random, vocabulary: Sequence[str]) -> str:
    case_fn = rng.choice(
        [str.lower, str.lower, str.lower, str.title, str.title, str.upper]
    )
    words = [case_fn(word) for word in rng.choices(vocabulary, k=rng.randint(2, 4))]
    words[0] = rng.choice([case_fn, case_fn, str.lower, str.title])(words[0])
    if rng.random() < 0.2:
        number = rng.choice(
            [rng.randrange(10), rng.randrange(1000), rng.randint(1990, 2030)]
        )
        words.insert(rng.randint(1, len(words)), str(number))
    return rng.choice(["", "", "", "_", "_", "-", "/"]).join(words)


def _generate_filler_text(rng: random.Random) -> str:
    """Generate a horizontal rule, table border, form blank, repeated character or date pair."""
    fill_char = rng.choice("--__+/=")
    separator = rng.choice("++/_-")
    word = rng.choice(_CODE_VOCABULARY)
    runs = [fill_char * rng.randint(1, 12) for _ in range(rng.randint(2, 5))]
    word = rng.choice([str.lower, str.title, str.upper])(word)
    dates = (date(2000, 1, 1) + timedelta(rng.randrange(11_000)) for _ in range(2))
    candidates = (
        separator + separator.join(runs) + separator,
        separator.join(runs),
        (fill_char + separator) * rng.randint(4, 12),
        rng.choice([word + runs[0], runs[0] + word, word.join(runs[:2])]),
        rng.choice(_ALPHABET) * rng.randint(4, 24),
        separator.join(map(str, dates)),
    )
    return rng.choice(candidates)


def _encode_trigrams(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each character, and the offsets of the strings."""
    padded = "".join(f"\0\0{text}" for text in strings).encode("ascii", "replace")
    codes = np.frombuffer(padded.translate(_BYTE_TO_CODE), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    positions = arrays.expand_ranges(
        arrays.counts_to_offsets(lengths + 2)[:-1], lengths
    )
    trigrams = (
        codes[positions] * _NUM_CODES + codes[positions + 1]
    ) * _NUM_CODES + codes[positions + 2]
    return trigrams, arrays.counts_to_offsets(lengths)


def _estimate_log_probabilities(strings: Sequence[str]) -> np.ndarray:
    """Estimate log P(character | previous two), interpolating each order with the next lower one.

    The lower order always keeps some weight, because the sampled identifiers reuse a limited
    vocabulary and their counts overstate how well they cover the language.
    """
    counts = np.bincount(
        _encode_trigrams(strings)[0], minlength=_NUM_CODES**3
    ).reshape(_NUM_CODES, _NUM_CODES, _NUM_CODES)
    probabilities = np.full(_NUM_CODES, 1 / _NUM_CODES)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(-1, keepdims=True)
        prior_weight = 30 + total / 4
        probabilities = (ngram_counts + prior_weight * probabilities) / (
            total + prior_weight
        )
    return np.log(probabilities)
