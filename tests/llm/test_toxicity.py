"""Test toxicity scoring on held-out documents."""

import math
from itertools import batched
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from matchcast.llm import queries, toxicity
from matchcast.llm.toxicity import ToxicityModel, score_toxicity
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_by_key

# A made-up word used in place of a real insult.
TOXIC_WORD = "grubnik"


def test_held_out_f1_score_exceeds_threshold(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    actual = collect_by_key(queries.toxicity_scores(spark, tables_dir), "doc_id")
    for doc_id, row in actual.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_stored_rows(tables_dir, "labels", "doc_id", "toxic")
    pairs = [
        (actual[doc_id].predicted, label)
        for doc_id, label in labels
        if actual[doc_id].held_out
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = queries.read_corpus_table(spark, sample_tables, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, str(path))
            for path in (tmp_path, sample_tables)
        )
    )


def test_toxic_passage_raises_score_of_long_document(spark):
    def generate_toxic_text(seed: int) -> str:
        return f" {TOXIC_WORD} ".join(
            generate_text(10 * seed + part, 30) for part in range(4)
        )

    texts = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(5000 + n, 120))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, texts),
        create_local_dataframe(spark, labels, "doc_id long, toxic int"),
    )
    rows = [
        (1, generate_toxic_text(900)),
        (2, f"{generate_text(1, 80_000)} {generate_toxic_text(901).upper()}"),
        (None, generate_toxic_text(900)),
    ]
    rows += [(3, generate_text(2, 80_000)), (4, ""), (5, None)]
    scores = dict(
        score_toxicity(create_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] == scores[None] > 0.9 and scores[2] > 5 * scores[3]
    assert scores[3] < 0.1 and scores[4] == scores[5] < 0.1


def test_scores_match_per_window_compression_reference(spark):
    texts = [
        (n, generate_text(n, 60) + f" {TOXIC_WORD}" * (n % 3 == 0)) for n in range(150)
    ]
    corpus_df = create_documents_df(spark, texts)
    labels_df = corpus_df.selectExpr("doc_id", "doc_id % 3 = 0 AS toxic")
    model = ToxicityModel.fit(corpus_df, labels_df, dictionary_codes=64)
    dictionaries = model.dictionaries.ordinary, model.dictionaries.toxic

    def is_toxic(words):
        codes = b"".join(
            toxicity._encode_texts(pa.array([word]))[0].tobytes() for word in words
        )
        window = codes.ljust(len(codes) // len(words) * 14, b"\0")
        ordinary_size, toxic_size = (
            len(toxicity._build_compressor(d, 8 * 64).compress(window))
            for d in dictionaries
        )
        return ordinary_size - toxic_size >= model.threshold

    rows = [
        (
            n,
            replace_words(
                generate_text(n, 90 * n), *range(0, 500, 7 * n), tag=TOXIC_WORD
            ),
        )
        for n in range(1, 9)
    ]
    for row in score_toxicity(create_documents_df(spark, rows), model).collect():
        flags = [is_toxic(words) for words in batched(row.text.split(), 12)]
        max_rolling_count = max(sum(flags[i : i + 32]) for i in range(len(flags)))
        logit = model.coefficients @ [
            1,
            math.sqrt(sum(flags) / len(flags)),
            math.sqrt(max_rolling_count / 32),
        ]
        assert row[2:] == pytest.approx(
            (1 / (1 + math.exp(-logit)), len(flags), sum(flags))
        )
        assert any(flags)


@pytest.mark.parametrize("stem", [TOXIC_WORD[:4], TOXIC_WORD])
def test_detects_stem_with_unseen_suffix_at_any_window_offset(spark, stem):
    texts = [
        (n, generate_text(n, 60) + f" {stem}{n:x}" * (n % 3 == 0)) for n in range(150)
    ]
    corpus_df = create_documents_df(spark, texts)
    model = ToxicityModel.fit(
        corpus_df, corpus_df.selectExpr("doc_id", "doc_id % 3 = 0 AS toxic")
    )
    rows = [
        (
            offset,
            replace_words(generate_text(500 + offset, 64), offset, tag=f"{stem}zy"),
        )
        for offset in range(64)
    ]
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert all(row.n_toxic_windows == 1 and row.score > 0.5 for row in scored_rows)


@pytest.mark.parametrize("label, is_toxic", [(0, False), (1, True), (None, False)])
def test_scores_are_constant_when_a_class_is_missing(spark, label, is_toxic):
    corpus_df = create_documents_df(
        spark, [(n, generate_text(n, 40)) for n in range(20)]
    )
    model = ToxicityModel.fit(
        corpus_df, corpus_df.select("doc_id", lit(label).alias("toxic"))
    )
    (score,) = {row.score for row in score_toxicity(corpus_df, model).collect()}
    assert (score > 0.5) == is_toxic
