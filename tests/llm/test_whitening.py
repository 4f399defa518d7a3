"""Test whitening and FEAST contour integration against a dense eigensolver."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import array, lit, transform

from matchcast.llm import feast, queries, vectors
from matchcast.llm.whitening import Whitening
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import read_stored_rows
from tests.llm.embeddings import write_embeddings_table, make_invalid_rows
from tests.support import count_jobs


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_leading_eigenpairs(matrix, spectrum, count, projector=feast.project):
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, count, projector)
    expected = sorted(filter(None, spectrum), reverse=True)[:count]
    tolerance = 1e-12 * max(spectrum)
    assert eigenvalues == pytest.approx(expected, abs=tolerance, rel=0)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=tolerance, rel=0
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-6
    )


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1, 1.2, 64),
        np.logspace(0, -10, 20),
        [3.0] * 40,
        [5.0] * 15 + [2.0] * 15 + [0.0] * 10,
        1 + 1e-13 * np.arange(30),
        1 / np.arange(1, 201),
        [7.0, 0.0, 0.0],
        [2.0],
        [0.0, 0.0],
    ],
)
def test_finds_leading_eigenpairs_of_clustered_decaying_and_degenerate_spectra(
    spark, spectrum
):
    assert_leading_eigenpairs(
        make_matrix_with_spectrum(spectrum),
        spectrum,
        16,
        feast.make_spark_projector(spark),
    )
    assert_leading_eigenpairs(make_matrix_with_spectrum(spectrum), spectrum, 16)
    assert_leading_eigenpairs(np.diag(spectrum), spectrum, 16)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(0, 6) | st.floats(1e-6, 10), min_size=1, max_size=30),
    st.integers(0),
)
def test_finds_leading_eigenpairs_of_random_spectra(spectrum, seed):
    assert_leading_eigenpairs(make_matrix_with_spectrum(spectrum, seed), spectrum, 12)


def test_inertia_counts_eigenvalues_and_contour_projects_onto_eigenspace():
    matrix = make_matrix_with_spectrum(np.arange(10.0))
    assert [feast.InertiaCounter(matrix).above(shift - 0.5) for shift in range(11)] == [
        *range(11)
    ][::-1]
    enclosed_eigenvectors = np.linalg.eigh(matrix).eigenvectors[:, 4:6]
    (projected,) = feast.project(matrix, [feast.Contour(4.5, 0.9, np.eye(10))])
    assert projected == pytest.approx(
        enclosed_eigenvectors @ enclosed_eigenvectors.T, abs=1e-6
    )


def test_intervals_share_spark_jobs_and_solves_run_on_executors(spark, monkeypatch):
    spectrum = np.linspace(1, 2, 128)
    matrix = make_matrix_with_spectrum(spectrum)
    projector = feast.make_spark_projector(spark)
    monkeypatch.delattr(np.linalg, "solve")
    job_count = count_jobs(
        spark, lambda: assert_leading_eigenpairs(matrix, spectrum, 128, projector)
    )
    assert 1 <= job_count <= 4 < len(spectrum) / feast.INTERVAL_SIZE


def test_raises_on_missing_eigenvalue():
    matrix = make_matrix_with_spectrum([0.1, 0.4, 0.9])
    with pytest.raises(ArithmeticError, match="found 2"):
        feast.eigenpairs_in_intervals(
            matrix, [feast.Interval(0.2, 1.0, 3)], feast.InertiaCounter(matrix)
        )


def assert_matches_reference_whitening(result_df, rows, components):
    ids, embeddings = zip(*sorted(rows))
    x = np.floor(64 * np.float32(embeddings).astype(float)).astype(np.int64) + 1_000_000
    distinct_vectors = np.unique(x, axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (n * distinct_vectors - sums) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    top_indices = np.argsort(-eigenvalues)[:components]
    expected = (
        (n * x - sums)
        / n
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )

    pdf = result_df.toPandas().sort_values(["vec_id", "component"])
    actual = {
        name: pdf[name].to_numpy().reshape(len(ids), components) for name in pdf.columns
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(components) + 1
    ).all()
    assert (actual["n"] == n).all() and (
        actual["deviation"].T == ((n * x - sums) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-8)
    assert np.allclose(
        actual["explained"],
        eigenvalues[top_indices] / eigenvalues.sum(),
        rtol=1e-10,
        atol=0,
    )
    assert pdf.identity_error.nunique() == 1 and 0 <= pdf.identity_error.max() < 1e-9


def test_whitened_embeddings_query_matches_reference(spark, sample_tables):
    result_df = queries.whitened_embeddings(spark, sample_tables)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    rows = read_stored_rows(sample_tables, "embeddings", "vec_id", "embedding")
    assert_matches_reference_whitening(result_df, rows, 16)


def test_query_fits_on_deduplicated_vectors_and_drops_invalid_rows(spark, tmp_path):
    distinct_vectors = np.random.default_rng(1).normal(size=(6, 20)).tolist()
    rows = [
        (i, vector, None)
        for i, vector in enumerate(distinct_vectors + 40 * distinct_vectors[:1])
    ]
    tables_dir = write_embeddings_table(spark, tmp_path, rows + make_invalid_rows(20))
    assert_matches_reference_whitening(
        queries.whitened_embeddings(spark, tables_dir), [r[:2] for r in rows], 5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, [0.5, 1], 0), (2, [0.5, 1], 0)]]
)
def test_returns_empty_result_without_variance(spark, tmp_path, rows):
    assert (
        queries.whitened_embeddings(
            spark, write_embeddings_table(spark, tmp_path, rows)
        ).collect()
        == []
    )


def test_transform_preserves_rows_and_columns_and_identity_error_detects_drift(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "FAN_IN", 3)
    matrix = 1e9 + np.random.default_rng(2).normal(size=(300, 4)) @ np.triu(
        np.ones((4, 4))
    )
    rows = [(vector, "old", "mine") for vector in [None, [1.0], *matrix.tolist()]]
    df = create_local_dataframe(
        spark, rows, "`a.b` array<double>, whitened string, vector string"
    )
    whitening = Whitening.fit(df.repartition(7), components=9, of="a.b")
    result = whitening.transform(df, of="a.b").collect()
    assert [row.whitened for row in result[:2]] == [None, None] and result[
        5
    ].vector == "mine"
    whitened = np.array([row.whitened for row in result[2:]])
    assert np.cov(whitened.T, ddof=0) == pytest.approx(np.eye(4), abs=1e-5)

    scaled_df = df.select(transform("`a.b`", lambda x: x * 2).alias("embedding"))
    assert whitening.identity_error(scaled_df) == pytest.approx(3, abs=1e-4)


def test_identical_vectors_yield_no_components_despite_rounding_error(spark):
    df = spark.range(1000).select(array(lit(0.1), lit(0.7)).alias("embedding"))
    assert len(Whitening.fit(df, components=2).variances) == 0


@pytest.mark.parametrize("earlier", [0, 1, 40, 60])
def test_saved_model_updates_incrementally_without_original_vectors(
    spark, tmp_path, earlier
):
    matrix = np.random.default_rng(4).normal(size=(60, 5)) * np.arange(1, 6)
    old_df, new_df = (
        create_local_dataframe(spark, zip(part.tolist()), "embedding array<double>")
        for part in np.split(matrix, [earlier])
    )
    fitted = Whitening.fit(old_df, components=3)
    fitted.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded), vars(fitted))

    updated = loaded.extended(new_df, components=3)
    assert updated.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, ddof=0))[:1:-1]
    )
    assert (
        updated.moments.count == 60
        and updated.identity_error(old_df.union(new_df)) < 1e-9
    )


@pytest.mark.parametrize("size", [31, 32, 33, 150])
def test_inertia_is_correct_in_every_spectral_gap_across_panels(size):
    inertia = feast.InertiaCounter(make_matrix_with_spectrum(np.arange(float(size))))
    assert [inertia.above(shift - 0.5) for shift in range(size + 1)] == [
        *range(size + 1)
    ][::-1]


@pytest.mark.parametrize(("share", "at_once"), [(0, 16), (1 / 3, 3), (2, 2)])
def test_tree_aggregate_reduces_fan_in_for_large_partial_aggregates(
    spark, share, at_once
):
    def merge(left, right):
        task_context = TaskContext.get()
        return left[0] + right[0], [
            *left[1],
            *right[1],
            task_context and task_context.taskAttemptId(),
        ]

    df = spark.range(0, 180, 1, 18)
    aggregate_bytes = int(share * vectors.MERGED_BYTES)
    count, merge_task_ids = vectors.tree_aggregate_batches(
        df, lambda batch: (len(batch), []), merge, aggregate_bytes
    )
    assert count == 180 and max(map(merge_task_ids.count, merge_task_ids)) < at_once
    assert (None in merge_task_ids) == (share < 1)
