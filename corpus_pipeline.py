"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and weight.

Each stage takes the Spark session, the previous stage's output and the table directory. All but
the last return exactly the columns of the ``documents`` table. Empty input produces empty output;
other edge cases are documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from matchcast.llm.decontamination import find_contamination
from matchcast.llm.mixing import mix_sources
from matchcast.llm.near_duplicates import drop_near_duplicates
from matchcast.llm.queries import TRAINING_MIXTURE, read_corpus_table
from matchcast.llm.repetition import check_quality
from matchcast.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_samples,
    scan_secrets,
)
from matchcast.operators.frames import repartition_if_small
from matchcast.sources.workspace import new_output_folder, scratch_scope, write_and_read

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive, including null and empty texts.

    Each row is evaluated independently on its full text, regardless of length or duplicates.
    """
    return (
        check_quality(repartition_if_small(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    One row is retained per group. Long texts are compared in full. Null and empty texts never
    match another document and are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item, whether or not it has an id.

    Long texts are searched in full. Null and empty texts are retained, and duplicate rows are
    either all dropped or all retained.
    """
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with their secret type and recompute ``n_chars`` for redacted rows.

    Other rows are unchanged, and no row is dropped or added. Long texts are scanned in full; null
    and empty texts produce no matches.
    """
    scanned_df = scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )
    n_chars = when(size("spans") > 0, length("redacted_text")).otherwise(col("n_chars"))
    redacted_df = scanned_df.withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to the target mixture weights, returning one row per document and epoch.

    A null language or source gets the default weight. Null and empty texts are excluded, long
    texts are not truncated, and duplicate rows are sampled together.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIXTURE)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_output_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
