"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    try_add,
    try_multiply,
    zip_with,
)

from matchcast.llm import personal_patterns, secret_scan
from matchcast.llm.decontamination import find_contamination
from matchcast.llm.exact_dedup import group_exact_duplicates
from matchcast.llm.html_text import extract_text
from matchcast.llm.lsh_forest import SimilarityConfig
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
from matchcast.llm.vector_codes import ProductQuantizer
from matchcast.llm.vectors import to_fixed_point
from matchcast.llm.whitening import Whitening
from matchcast.operators.frames import repartition_if_small
from matchcast.operators.joins import skew_aware_join
from matchcast.sources.workspace import materialize

TOXICITY_THRESHOLD = 0.3

# Training mixture: the sources in each domain, and the weights of the domains and languages.
_DOMAIN_SOURCES = {"web": range(10), "news": range(10, 17), "books": range(17, 20)}
TRAINING_MIXTURE = MixtureConfig(
    domain_of_source={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for source_id in source_ids
    },
    domains={"web": 5, "news": 3, "books": 2},
    languages={"en": 5, "de": 2, "fr": 2, "es": 1},
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarise what remains."""
    return remove_repeated_bytes(_read_documents(spark, sf_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the filter."""
    return check_quality(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_fraction",
        "longest_repeat",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier and summarise what remains of each document."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_words(_read_documents(spark, sf_dir), min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding a fixed 25% out of training labels."""
    documents = _read_documents(spark, sf_dir).select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    return score_toxicity(documents, ToxicityModel.fit(documents, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = repartition_if_small(read_corpus_table(spark, sf_dir, "pages"))
    return extract_text(pages).select("page_id", "url", "title", "text")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    examples = generate_labelled_examples(read_corpus_table(spark, sf_dir, "documents"))
    spans_df = find_personal_data(
        _read_documents(spark, sf_dir), PersonalDataTagger.fit(examples)
    )
    return _summarize_spans(spans_df, personal_patterns.PATTERN_KINDS)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of credentials in each document."""
    samples = generate_labelled_samples(read_corpus_table(spark, sf_dir, "documents"))
    spans_df = scan_secrets(
        _read_documents(spark, sf_dir), RandomnessModel.fit(samples)
    )
    return _summarize_spans(spans_df, secret_scan.PATTERN_KINDS)


def _summarize_spans(spans_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a hash of pattern-matched spans, and all spans as ``kind:start:end``."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pattern_kinds),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of their three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    grouped_df = group_near_duplicates(_read_documents(spark, sf_dir), config)
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the highest match similarity."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus, weighted by ``TRAINING_MIXTURE``."""
    return mix_sources(_read_documents(spark, sf_dir), TRAINING_MIXTURE)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    return group_exact_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), carry=["doc_id"]
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each embedding to 16 components, fitting on distinct vectors quantised to 1/64.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null if that
    overflows 64 bits.
    """
    embeddings = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    fixed_point_df = materialize(to_fixed_point(embeddings, scale=64, offset=1_000_000))
    distinct_df = materialize(fixed_point_df.select("embedding").distinct())
    whitening = Whitening.fit(distinct_df, components=16)

    n = lit(whitening.moments.count).cast("long")
    sums = lit([int(total) for total in whitening.moments.total]).cast("array<long>")
    deviation = aggregate(
        zip_with("embedding", sums, lambda x, total: n * x - total),
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    explained_variance = lit(whitening.explained.tolist()).cast("array<double>")
    return (
        whitening.transform(fixed_point_df)
        .select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained_variance, "place").alias("explained"),
            lit(whitening.identity_error(distinct_df)).alias("identity_error"),
        )
    )


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-quantise embeddings (8 codebooks of 16), with per-vector and per-label errors."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")[
        "vec_id", "label", "embedding"
    ]
    fixed_point_df = materialize(to_fixed_point(embeddings, scale=4096))
    quantizer = ProductQuantizer.fit(fixed_point_df, parts=8, entries=16, rounds=6)
    serialized_codebooks = ",".join(map(str, quantizer.codebooks.ravel().tolist()))

    hex_codes = transform("codes", lambda code: lpad(lower(F.hex(code)), 2, "0"))
    # Wrap the label in a struct to make the join key null-safe: structs of nulls compare equal.
    encoded_df = quantizer.encode(fixed_point_df).select(
        "vec_id",
        array_join(hex_codes, "").alias("code"),
        "error",
        struct("label").alias("group"),
    )
    valid_df = materialize(encoded_df.dropna(subset="code"))
    label_errors = materialize(
        valid_df.groupBy("group").agg(F.sum("error").alias("label_error"))
    )
    return skew_aware_join(
        valid_df, label_errors, ["group"], spread_by="vec_id"
    ).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
