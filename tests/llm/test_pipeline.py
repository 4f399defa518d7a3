"""Tests for the pipeline on synthetic cases and for operators on empty tables and extra columns."""

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from matchcast.llm.batches import checkpoint_stage
from matchcast.llm.decontamination import find_contamination
from matchcast.llm.html_text import extract_text
from matchcast.llm.mixing import MixtureConfig, mix_sources
from matchcast.llm.near_duplicates import group_near_duplicates
from matchcast.llm.personal_data import PersonalDataTagger, find_personal_data
from matchcast.llm.personal_examples import generate_labelled_examples
from matchcast.llm.repetition import check_quality
from matchcast.llm.rlz_dedup import remove_repeated_words
from matchcast.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_samples,
    scan_secrets,
)
from matchcast.llm.suffix_dedup import remove_repeated_bytes
from matchcast.llm.toxicity import ToxicityModel, score_toxicity
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import replace_words, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(99, 30)

OPERATORS = {
    "repeated bytes": remove_repeated_bytes,
    "toxicity": lambda df: score_toxicity(
        df, ToxicityModel.fit(df, df.withColumn("toxic", lit(0)))
    ),
    "quality": check_quality,
    "html": lambda df: extract_text(df.withColumn("html", col("source"))),
    "personal data": lambda df: find_personal_data(
        df, PersonalDataTagger.fit(generate_labelled_examples(df, 40))
    ),
    "near duplicates": group_near_duplicates,
    "repeated words": remove_repeated_words,
    "contamination": lambda df: find_contamination(
        df, df.withColumn("item_id", col("doc_id"))
    ),
    "secrets": lambda df: scan_secrets(
        df, RandomnessModel.fit(generate_labelled_samples(df, 500))
    ),
    "mixing": lambda df: mix_sources(df, MixtureConfig()),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    variant document finding spans start end home body routes path identity epoch domain n_tokens
    kept KEPT_TEXT n_words n_bytes n_removed n_shingles component component_id matches score title
    redacted_text fold a.b
""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_empty_tables_extra_columns_and_invalid_utf8(spark, name):
    empty_df = OPERATORS[name](create_local_dataframe(spark, [], DOCUMENT_SCHEMA))
    assert empty_df.collect() == []

    rows = [
        (1, generate_text(1, 60), "en", "x", 5),
        (2, generate_text(1, 60), None, None, None),
    ]
    # Append synthetic bytes that are not valid UTF-8.
    invalid_text = expr("string(concat(binary(text), x'20ff20c3'))")
    extra_columns = {column: lit("extra") for column in CONFLICTING_COLUMNS}
    result_df = OPERATORS[name](
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
            {**extra_columns, "text": invalid_text}
        )
    )
    result_rows = result_df.drop("text", "kept_text", "redacted_text").collect()
    assert sorted(row.doc_id for row in result_rows) == [1, 2]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert set(empty_df.dtypes) <= set(result_df.dtypes)
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in empty_df.columns
    ]
    assert set(
        result_df.select(*(f"`{column}`" for column in passthrough_columns)).first()
    ) == {"extra"}


def write_tables(spark, data_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, "en", "src1", text and len(text))
        for doc_id, text in texts.items()
    ]
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "kept", lit(False)
    ).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_or_redacts_expected_documents(spark, tmp_path):
    texts = {
        1: generate_text(1, 200),
        2: "too short",
        3: "spam and eggs " * 50,
        4: None,
        5: replace_words(generate_text(1, 200), 77),
        6: f"{generate_text(2, 100)} {BENCHMARK_ITEM} {generate_text(3, 100)}",
        # Fake credential.
        7: f"{generate_text(4, 100)} password: hunter2hunter2 {generate_text(5, 10)}",
        None: generate_text(6, 30_000),
    }
    data_dir = write_tables(spark, tmp_path, texts)
    documents_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = checkpoint_stage(stage(spark, documents_df, data_dir))
        assert (
            documents_df.schema.simpleString()
            == create_local_dataframe(spark, [], DOCUMENT_SCHEMA).schema.simpleString()
        )
        ids_by_stage.append({row.doc_id for row in documents_df.collect()})
    assert ids_by_stage == [
        {1, 5, 6, 7, None},
        {1, 6, 7, None},
        {1, 7, None},
        {1, 7, None},
    ]

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.text for row in mixed_rows} == {
        texts[1],
        texts[None],
        f"{generate_text(4, 100)} [ASSIGN] {generate_text(5, 10)}",
    }
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_markdown_page_passes_through_unchanged(spark, tmp_path):
    markdown_lines = [
        "-" * 40,
        "|" + "-" * 20 + "|:" + "-" * 18 + "|",
        "Sign here: " + "_" * 20,
    ]
    page = "\n".join(
        [
            generate_text(1, 40),
            *markdown_lines,
            "+--------+----------+",
            generate_text(2, 40),
        ]
    )
    mixed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {1: page}))
    assert [row.text for row in mixed_df.collect()] == [page]


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_rules", [3, 3, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("secret_scan", [1, 2, 3, 3, 4]),
        ("source_mixing", [3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_long_texts(
    spark, tmp_path, name, survivors
):
    texts = {1: None, 2: "", 3: generate_text(1, 80), 4: generate_text(2, 100_000)}
    documents_df = create_local_dataframe(
        spark,
        [(n, texts[n], None, None, None) for n in (1, 2, 3, 3, 4)],
        DOCUMENT_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents_df, write_tables(spark, tmp_path, {})
    )
    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (n, texts[n]) for n in survivors
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).count() == 0
