"""Score toxicity by comparing compressed sizes under toxic and non-toxic zstandard dictionaries.

Toxic text consists mostly of ordinary words, so dictionaries of each class's *most frequent* strings
would differ mainly by noise. Each dictionary is instead trained on its class's discriminative terms.
Before compression, each word is encoded as fixed-length hash codes for the word and its stems. This
prevents accidental matches on word fragments and lets short words contribute to the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
)

from matchcast.llm import arrays
from matchcast.llm.batches import (
    with_computed_columns,
    computed_columns,
    select_keyed_texts,
    to_list_array,
    checkpoint_stage,
    sample_training_rows,
)
from matchcast.llm.texts import ALPHANUMERIC, TextBatch
from matchcast.operators.frames import union_sources
from matchcast.session import map_concurrently

# Prefix lengths used as word stems. No single length suits all languages.
STEM_BYTES = (4, 5, 6, 7)
# Keeps a window's codes under 512 bytes; zstandard starts skipping input after that many unmatched.
WINDOW_WORDS = 12
# Toxic windows are counted over the whole text and over its most toxic passage of this many windows.
PASSAGE_WINDOWS = 32
# Candidates for the minimum byte saving that marks a window as toxic; calibration selects one.
THRESHOLDS = (2, 4, 7, 11)
NUM_FOLDS = 5

# A code enters a class's dictionary if it meets both a minimum rate ratio against the other class
# and a minimum G statistic. Larger training sets support stricter cutoffs, so cross-validation
# selects from this parameter grid.
RATE_RATIOS = (8, 32)
SIGNIFICANCE_THRESHOLDS = (12, 24, 48)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries and their padded size in bytes."""

    ordinary: bytes
    toxic: bytes
    size: int

    def savings(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content, self.size).compress, windows)),
                np.int64,
            )
            for content in (self.ordinary, self.toxic)
        )
        return ordinary_sizes - toxic_sizes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and logistic calibration coefficients."""

    dictionaries: CompressionDictionaries
    threshold: int
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 5000,
        dictionary_codes: int = 4096,
    ) -> ToxicityModel:
        """Train on up to ``max_rows_per_class`` labels with ``doc_id`` and ``toxic`` (0 or 1).

        The dictionary hyperparameters, threshold and calibration are fitted on out-of-fold savings,
        weighted to preserve the true class proportions. Labels with any other value or no matching
        document are ignored. If either class is missing, every text gets the same score. Ties in
        loss go to the first candidate, which is the least strict. Each dictionary holds up to
        ``dictionary_codes`` words and stems.
        """
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        counts_by_label = dict(valid_labels.groupBy("toxic").count().collect())
        class_counts = [counts_by_label.get(label, 0) for label in (0, 1)]
        sampled_labels = union_sources(
            sample_training_rows(
                valid_labels.filter(f"toxic = {label}"), row_count, max_rows_per_class
            )
            for label, row_count in enumerate(class_counts)
        )
        sample_df = checkpoint_stage(
            select_keyed_texts(documents)
            .join(broadcast(sampled_labels), "doc_id")
            .distinct()
            .select("text", "toxic", pmod("variant", lit(NUM_FOLDS)).alias("fold"))
        )

        *fold_dictionaries, full_dictionaries = _train_dictionaries(
            sample_df, dictionary_codes
        )
        candidates = list(product(full_dictionaries, THRESHOLDS))
        compute_features = partial(_compute_out_of_fold_features, fold_dictionaries)
        features_col = computed_columns(
            compute_features, "evidence array<double>", col("text"), col("fold")
        )
        feature_table = sample_df.select("toxic", features_col).toArrow()
        targets = feature_table["toxic"].to_numpy()
        oof_features = feature_table["evidence"].combine_chunks().flatten().to_numpy()
        oof_features = oof_features.reshape(len(targets), len(candidates), 3)

        weights = np.take(class_counts, targets) / np.bincount(targets)[targets]
        weights *= len(targets) / max(sum(class_counts), 1)
        fits = [
            _fit_logistic_regression(features, targets, weights)
            for features in oof_features.swapaxes(0, 1)
        ]
        best_index = int(np.argmin([loss for _, loss in fits]))
        return cls(*candidates[best_index], fits[best_index][0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that a text is toxic), ``n_windows`` and ``n_toxic_windows``.

    The score depends only on the text. Rows are scored independently, without a shuffle, so duplicate
    rows and null IDs need no special handling. A null or empty text scores like one with no toxic
    windows, and empty input gives empty output. Existing columns pass through unless they share a
    name with an output column.
    """
    score_fn = partial(
        _score_batch, model.dictionaries, model.threshold, model.coefficients
    )
    return with_computed_columns(
        documents, score_fn, "score double, n_windows long, n_toxic_windows long"
    )


def _score_batch(
    dictionaries: CompressionDictionaries,
    threshold: int,
    coefficients: np.ndarray,
    column: pa.Array,
) -> dict:
    windows, offsets = _split_into_windows(column)
    is_toxic = dictionaries.savings(windows) >= threshold
    return {
        "score": _sigmoid(
            _compute_calibration_features(is_toxic, offsets) @ coefficients
        ),
        "n_windows": np.diff(offsets),
        "n_toxic_windows": arrays.row_sums(is_toxic, offsets),
    }


def _encode_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash codes of each word and its stems, and the per-text word offsets."""
    words = TextBatch.folded(column).split(ALPHANUMERIC)
    prefixes = arrays.sliding_uint64(words.texts.data)[words.starts]
    lengths = words.ends - words.starts
    stem_hashes = (
        arrays.splitmix64(
            prefixes << (64 - 8 * np.minimum(lengths, size)).astype(np.uint64) | size
        )
        for size in STEM_BYTES
    )
    codes = np.column_stack([words.hashes(), *stem_hashes])
    return codes.view(np.int64), words.offsets


def _split_into_windows(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Encode the texts and return their fixed-size windows and the per-text window offsets."""
    codes, word_offsets = _encode_texts(column)
    word_counts = np.diff(word_offsets)
    offsets = arrays.counts_to_offsets(-(-word_counts // WINDOW_WORDS))
    # Zero padding makes every window compressible; one stored uncompressed would hide a small saving.
    windows = np.zeros((offsets[-1], WINDOW_WORDS + 2, codes.shape[1]), np.int64)
    windows[
        np.divmod(
            arrays.expand_ranges(offsets[:-1] * WINDOW_WORDS, word_counts), WINDOW_WORDS
        )
    ] = codes
    return [window.tobytes() for window in windows], offsets


def _build_compressor(content: bytes, size: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=max(17, size.bit_length() + 1),
        hash_log=17,
        chain_log=6,
        search_log=1,
        min_match=5,
        target_length=1,
    )
    # Pad to a common length so both dictionaries get equally sized tables and differ only in content.
    padded = content.rjust(size, b"\xff") + 16 * b"\xff"
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _extract_distinct_codes(column: pa.Array) -> dict:
    codes, offsets = _encode_texts(column)
    return {
        "codes": [
            np.unique(text_codes) for text_codes in np.split(codes, offsets[1:-1])
        ]
    }


def _train_dictionaries(
    sample_df: DataFrame, max_codes: int
) -> list[list[CompressionDictionaries]]:
    """Train dictionaries over the parameter grid for each held-out fold, then on the full sample."""

    def count_excluding_fold(label: int, fold: int) -> Column:
        is_training_row = (col("toxic") == label) & (col("fold") != fold)
        return count_if(is_training_row).alias(f"n{label}_{fold}")

    label_folds = [(label, fold) for fold in range(NUM_FOLDS + 1) for label in (0, 1)]
    codes_col = computed_columns(
        _extract_distinct_codes, "codes array<long>", col("text")
    )
    counts_df = checkpoint_stage(
        sample_df.select("toxic", "fold", codes_col)
        .select("toxic", "fold", explode("codes").alias("code"))
        .groupBy("code")
        .agg(*(count_excluding_fold(*label_fold) for label_fold in label_folds))
    )
    totals = counts_df.agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    ).first()

    def rank_codes(params: tuple[tuple[int, int], int]) -> list[tuple[int, float]]:
        """Return a class's most discriminative codes with their G statistics, in ascending order."""
        (label, fold), ratio = params
        class_col = f"n{label}_{fold}"
        other_col = f"n{1 - label}_{fold}"
        if not (totals[class_col] and totals[other_col]):
            return []
        class_share = totals[class_col] / (totals[class_col] + totals[other_col])
        significance = _g_statistic(col(class_col), col(other_col), class_share)
        meets_ratio = col(class_col) / class_share >= ratio * col(other_col) / (
            1 - class_share
        )
        significant_df = counts_df.filter(
            meets_ratio & (significance >= min(SIGNIFICANCE_THRESHOLDS))
        )
        top_codes_df = significant_df.orderBy(significance.desc(), "code").limit(
            max_codes
        )
        return top_codes_df.select("code", significance).collect()[::-1]

    rankings = map_concurrently(
        sample_df.sparkSession, rank_codes, product(label_folds, RATE_RATIOS)
    )

    def build_dictionaries(
        fold: int, ratio: int, min_significance: int
    ) -> CompressionDictionaries:
        codes_by_class = (
            [
                code
                for code, significance in rankings[(label, fold), ratio]
                if significance >= min_significance
            ]
            for label in (0, 1)
        )
        return CompressionDictionaries(
            *(np.array(codes, np.int64).tobytes() for codes in codes_by_class),
            8 * max_codes,
        )

    return [
        [
            build_dictionaries(fold, *params)
            for params in product(RATE_RATIOS, SIGNIFICANCE_THRESHOLDS)
        ]
        for fold in range(NUM_FOLDS + 1)
    ]


def _g_statistic(
    class_count: Column, other_count: Column, class_share: float
) -> Column:
    """Compute the G statistic of two counts against an expected proportion of ``class_share``."""
    terms = (
        observed
        * log(
            greatest(observed, lit(1))
            / (greatest(class_count + other_count, lit(1)) * expected_share)
        )
        for observed, expected_share in (
            (class_count, class_share),
            (other_count, 1 - class_share),
        )
    )
    return 2 * sum(terms)


def _compute_calibration_features(
    is_toxic: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's intercept and square-rooted overall and worst-passage toxic window rates."""
    text_indices = arrays.owners(offsets)
    prefix_counts = arrays.counts_to_offsets(is_toxic)
    passage_ends = np.minimum(
        np.arange(len(text_indices)) + PASSAGE_WINDOWS, offsets[text_indices + 1]
    )
    max_passage_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_passage_counts,
        text_indices,
        prefix_counts[passage_ends] - prefix_counts[:-1],
    )
    toxic_rates = np.diff(prefix_counts[offsets]) / np.maximum(np.diff(offsets), 1)
    return np.sqrt(
        np.column_stack(
            [
                np.ones(len(toxic_rates)),
                toxic_rates,
                max_passage_counts / PASSAGE_WINDOWS,
            ]
        )
    )


def _compute_out_of_fold_features(
    without_fold: Sequence[Sequence[CompressionDictionaries]],
    column: pa.Array,
    folds: pa.Array,
) -> dict:
    """Compute each text's out-of-fold features for every dictionary setting and threshold."""
    features = np.zeros((len(column), 3 * len(without_fold[0]) * len(THRESHOLDS)))
    for fold, row_indices in arrays.group_indices_by_key(folds.to_numpy()):
        windows, offsets = _split_into_windows(column.take(row_indices))
        savings = [dictionaries.savings(windows) for dictionaries in without_fold[fold]]
        features[row_indices] = np.hstack(
            [
                _compute_calibration_features(bytes_saved >= threshold, offsets)
                for bytes_saved, threshold in product(savings, THRESHOLDS)
            ]
        )
    return {
        "evidence": to_list_array(
            np.arange(len(column) + 1) * features.shape[1], features.ravel()
        )
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.02
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by Newton's method and return the coefficients and log loss."""
    # Without training data, the prior classifies a text as non-toxic.
    prior = np.array([-3.0, 0.0, 0.0])
    coefficients = np.zeros(len(prior))
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probabilities - labels)) + penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        coefficients -= np.linalg.solve(
            hessian + penalty * np.eye(len(prior)), gradient
        )
    logits = features @ coefficients
    return coefficients.round(9), float(
        weights @ (np.logaddexp(0, logits) - labels * logits)
    )
