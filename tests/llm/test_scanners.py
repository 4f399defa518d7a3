"""Secrets and personal data. Every credential, name and number here is made up for the test."""

import math
import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import product
from pydoc_data.topics import topics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import personal_data, queries
from matchcast.llm.batches import sample_passages
from matchcast.llm.personal_data import PersonalDataTagger, find_personal_data
from matchcast.llm.personal_examples import generate_labelled_examples
from matchcast.llm.personal_patterns import find_pattern_spans
from matchcast.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_samples,
    scan_secrets,
)
from matchcast.llm.skip_chain import SkipChainCRF, TokenGraph
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    digest,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import collect_by_key


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(d := extract_digits(m)) <= 19 and passes_luhn(d),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def reference_spans(rules: dict, text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def get_non_pattern_spans(row) -> list[tuple[str, str]]:
    return [(s.kind, row.text[s.start : s.end]) for s in row.spans if not s.by_pattern]


@pytest.fixture(scope="module")
def corpus(spark, sample_tables):
    return queries.read_corpus_table(spark, sample_tables, "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return PersonalDataTagger.fit(generate_labelled_examples(corpus))


@pytest.fixture(scope="module")
def randomness(corpus):
    return RandomnessModel.fit(generate_labelled_samples(corpus))


@pytest.mark.parametrize(
    "query, rules",
    [(queries.personal_data_spans, PII_RULES), (queries.secret_spans, SECRET_RULES)],
)
def test_queries_report_all_pattern_spans_with_few_false_positives(
    spark, sample_tables, query, rules
):
    rows_by_id = collect_by_key(query(spark, sample_tables), "doc_id")
    false_positives = 0
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        spans, row = reference_spans(rules, text), rows_by_id[doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in rules] == [
            [s[0] for s in spans].count(k) for k in rules
        ]
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += row.spans != ",".join(serialized_spans)
    assert false_positives <= len(rows_by_id) / 200


TEXT_FRAGMENTS = [
    *"a@._-+( é",
    "1",
    "255",
    "256",
    "0",
    "b.c",
    "1.2.",
    "4111 1111",
    "11111111",
    "+1 555",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pii_patterns_match_reference_regexes(text):
    actual = sorted(
        (span[:3] for span in find_pattern_spans(text)), key=lambda span: span[1]
    )
    assert actual == reference_spans(PII_RULES, text)


def test_secret_patterns_match_reference_regexes(spark, randomness):
    rng = random.Random(1)
    fragments = [
        "token=",
        "API_key",
        "ſecret",
        "AKIA",
        "0123456789",
        "abcdef",
        "WXYZ",
        *"'\":= .😀/",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    for row in scan_secrets(
        create_documents_df(spark, enumerate(texts)), randomness
    ).collect():
        assert [s[:3] for s in row.spans if s.by_pattern] == reference_spans(
            SECRET_RULES, row.text
        )


def test_flags_unseen_random_keys_but_not_identifiers(spark, randomness):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 40)))
        for _ in range(300)
    ]
    identifiers = [
        name for module in (np, pytest, spark, spark.range(1)) for name in dir(module)
    ]
    identifiers = [name for name in identifiers if len(name) >= 16]
    rows = scan_secrets(
        create_documents_df(spark, enumerate(keys + identifiers)), randomness
    ).collect()
    flagged = {
        row.text for row in rows if get_non_pattern_spans(row) == [("random", row.text)]
    }
    assert len(flagged & set(keys)) >= 0.98 * len(keys)
    assert len(identifiers) > 30 and len(flagged & set(identifiers)) <= 0.03 * len(
        identifiers
    )


def test_separators_form_blanks_and_help_pages_are_not_flagged_as_random(
    spark, randomness
):
    separators = [
        "-",
        "_",
        "+",
        "/",
        "x",
        "X",
        "-+",
        "_-",
        "-=",
        "+-----",
        "___/",
        "=====+",
    ]
    texts = [
        f"Sign here: {separator * length}"
        for separator in separators
        for length in (16, 20, 45, 200)
    ]
    texts += [
        "Name____________________Date",
        "-----BEGIN-----notes",
        "2019-03-14/2021-11-30",
    ]
    result_df = scan_secrets(
        create_documents_df(spark, enumerate([*texts, *topics.values()])), randomness
    )
    assert [
        span for row in result_df.collect() for span in get_non_pattern_spans(row)
    ] == []


def test_likelihood_ratio_matches_reference_ngram_model(spark):
    samples = {False: ["user_name", "get_user", "name" * 400], True: ["x9Kq2", "Zq9x_"]}

    def log_likelihood(token, training_texts):
        ngram_counts = Counter(
            f"^^{text}"[i + 2 - order : i + 3]
            for text in training_texts
            for i, order in product(range(len(text)), range(3))
        )
        total = 0
        for i in range(len(token)):
            probability = 1 / 68
            for ngram in (f"^^{token}"[i + 2 - order : i + 3] for order in range(3)):
                context_count = sum(
                    count
                    for other, count in ngram_counts.items()
                    if other[:-1] == ngram[:-1]
                )
                probability = (
                    ngram_counts[ngram] + (30 + context_count / 4) * probability
                ) / (context_count + 30 + context_count / 4)
            total += math.log(probability)
        return total

    rows = [(text, label) for label, texts in samples.items() for text in texts]
    model = RandomnessModel.fit(
        create_local_dataframe(spark, rows, "sample string, is_random boolean")
    )
    tokens = ["user_user", "q9x9Kq", "n", "+/="]
    ratios = [
        log_likelihood(t, samples[True]) - log_likelihood(t, samples[False])
        for t in tokens
    ]
    assert model.score(tokens) == pytest.approx(ratios, abs=1e-4)


def test_passage_sampling_can_cover_entire_long_text(spark):
    text = " ".join(map(str, range(40_000)))
    corpus = create_documents_df(spark, [(1, text), (2, None), (3, "")])
    assert sum(map(len, sample_passages(corpus, 1000))) == len(text)
    assert len(sample_passages(corpus, 7)) == 7


def test_duplicate_rows_get_identical_results(spark, randomness, tagger):
    documents_df = create_documents_df(
        spark, 3 * [(1, "secret: abcdefghijklm from 10.0.0.1")]
    )
    for result_df in (
        scan_secrets(documents_df, randomness),
        find_personal_data(documents_df, tagger),
    ):
        first, *others = result_df.collect()
        assert others == [first, first] and len(first.spans) == 1


def test_redaction_handles_long_null_and_empty_texts(spark, randomness, tagger):
    rows = [
        (1, "é token='0123456789abcdef0' to a@b.example"),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    rows += [
        (5, "a" * 300_000 + " @ " + "1" * 300_000 + " 10.0.0.1"),
        (None, "10.0.0.1"),
    ]
    secret_rows = collect_by_key(
        scan_secrets(create_documents_df(spark, rows), randomness), "doc_id"
    )
    pii_rows = collect_by_key(
        find_personal_data(create_documents_df(spark, rows, 6), tagger), "doc_id"
    )
    assert secret_rows[1].redacted_text == "é [ASSIGN]' to a@b.example"
    assert pii_rows[1].redacted_text == "é token='0123456789abcdef0' to [EMAIL]"
    assert secret_rows[5].redacted_text == "[HEX] @ [HEX] 10.0.0.1"
    assert (
        pii_rows[5].redacted_text.endswith("1 [IP]")
        and pii_rows[None].redacted_text == "[IP]"
    )
    for rows_by_id in (secret_rows, pii_rows):
        assert [rows_by_id[doc_id][2:] for doc_id in (2, 3, 4)] == [
            ([], None),
            ([], ""),
            ([], "x"),
        ]


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    sentences = {
        "My name is Ngozi Okonkwo.": ("name", "Ngozi Okonkwo"),
        "Send it to 48 Larkspur Avenue soon.": ("address", "48 Larkspur Avenue"),
        "Phone: (212) 555-0147": ("phone", "(212) 555-0147"),
        "SSN: 900-12-3456": ("id", "900-12-3456"),
    }
    texts = [
        f"{generate_text(1, 30)}. {sentence}\n{generate_text(2, 30)}"
        for sentence in sentences
    ]
    rows_by_id = collect_by_key(
        find_personal_data(create_documents_df(spark, enumerate(texts)), tagger),
        "doc_id",
    )
    assert [get_non_pattern_spans(rows_by_id[n]) for n in range(len(texts))] == [
        [span] for span in sentences.values()
    ]


def test_skip_edges_detect_distant_name_mentions(tagger):
    names = [f"{generate_text(seed, 1).title()}kwo" for seed in range(100)]
    texts_without_intro = [
        f"{generate_text(n, 300)} {name} {generate_text(200 + n, 9)}"
        for n, name in enumerate(names)
    ]
    texts_with_intro = [
        f"My name is Ngozi {name}. {text}"
        for name, text in zip(names, texts_without_intro)
    ]
    linear_chain_crf = replace(tagger.field, skip_weights=0 * tagger.field.skip_weights)

    def count_distant_mentions(model: PersonalDataTagger, texts: list[str]) -> int:
        return sum(
            span.start > 100 for spans in model.tag(texts, 0.8) for span in spans
        )

    assert count_distant_mentions(tagger, texts_with_intro) >= 95
    assert count_distant_mentions(tagger, texts_without_intro) == 0
    assert (
        count_distant_mentions(
            replace(tagger, field=linear_chain_crf), texts_with_intro
        )
        == 0
    )


def test_segmentation_does_not_change_tags(tagger, monkeypatch):
    parts = [
        "Dear Ngozi Okonkwo,",
        "Okonkwo",
        "Phone: (212) 555-0147",
        "Laura Chen",
        "Okonkwo",
    ]
    text = " ".join(
        f"{generate_text(n, 150)} {part}" for n, part in enumerate(parts[::-1] + parts)
    )
    expected = tagger.tag([text, "x"], 0.8)
    monkeypatch.setattr(personal_data, "SEGMENT_CHARACTERS", 997)
    assert tagger.tag([text, "x"], 0.8) == expected and len(expected[0]) >= 9


# Sentence templates that do not appear in the training examples.
UNSEEN_TEMPLATES = """
    From: %s|The report was reviewed by %s last week.|Yesterday I met %s at the conference.
    %s has approved the budget.|Thanks to %s for the patch.|Our new manager, %s, starts on Monday.
    According to %s, sales fell.|Can you forward this to %s?|The award goes to %s!|Reported-by: %s
    If %s calls, take a message.|We interviewed %s about the accident.
"""
PERSON_NAMES = "Laura Chen|Michael Oyelaran|Sarah Whitfield|Tendai Johnson|Priya Raman|David Kowalczyk"


def test_detects_names_in_unseen_templates_with_few_false_positives(tagger):
    templates = [
        template.strip() for template in re.split(r"[|\n]", UNSEEN_TEMPLATES.strip())
    ]
    cases = [
        (template % name, name)
        for template in templates
        for name in PERSON_NAMES.split("|")
    ]
    texts = [*(text for text, _ in cases), *topics.values()]
    predicted = {
        (text, text[span.start : span.end])
        for text, spans in zip(texts, tagger.tag(texts, 0.8))
        for span in spans
    }
    true_positives = len(predicted & set(cases))
    assert true_positives >= 0.9 * len(cases) and true_positives >= 0.9 * len(predicted)


def test_tagger_precision_and_recall_on_held_out_examples(corpus, tagger):
    examples = generate_labelled_examples(corpus, count=300, seed=1).collect()
    tagged = tagger.tag([row.text for row in examples], 0.8)
    predicted = {
        (n, span.kind, span.end) for n, spans in enumerate(tagged) for span in spans
    }
    expected = {
        (n, span.kind, span.end) for n, row in enumerate(examples) for span in row.spans
    }
    assert len(predicted & expected) >= max(0.95 * len(predicted), 0.8 * len(expected))


@pytest.mark.parametrize("skips, tolerance", [([[], []], 1e-5), ([[0], [3]], 0.03)])
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    weights = np.random.default_rng(1).normal(0, 0.7, (3, 6, 3)).astype(np.float32)
    crf = SkipChainCRF(weights[0], weights[1, :3], weights[2, :3])
    graph = TokenGraph(np.arange(6)[None], 6, np.array([0, 4, 6]), np.array(skips, int))
    exact = np.zeros((3, 6))
    for labels in product(range(3), repeat=6):
        score = crf.feature_weights[range(6), labels].sum()
        score += sum(crf.chain_weights[labels[i], labels[i + 1]] for i in (0, 1, 2, 4))
        score += sum(crf.skip_weights[labels[a], labels[b]] for a, b in zip(*skips))
        exact[labels, range(6)] += np.exp(score)
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )
