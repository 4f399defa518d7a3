"""Test product quantization and dual-tree traversal against brute-force nearest-centroid search."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from matchcast.llm import queries
from matchcast.llm.dual_tree import KDTree, assign, codebook_tree
from matchcast.llm.vector_codes import ProductQuantizer
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import digest, read_stored_rows
from tests.llm.embeddings import write_embeddings_table, make_invalid_rows
from tests.support import count_jobs


def squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def reference_quantization(rows):
    ids, embeddings, labels = zip(*sorted(rows, key=lambda row: row[0]))
    x = np.floor(4096 * np.float32(embeddings).astype(float)).astype(np.int64)
    codes, errors, codebook_values = [], 0, []
    for points in np.split(x, 8, axis=1):
        codebook = points[:16].copy()
        for _ in range(6):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(
            [
                f"{code:02x}"
                for code in squared_distances(points, codebook).argmin(axis=1)
            ]
        )
        errors += squared_distances(points, codebook).min(axis=1)
        codebook_values += map(str, codebook.ravel())
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    return [
        (
            vec_id,
            "".join(code),
            error,
            error_by_label[label],
            digest(",".join(codebook_values)),
        )
        for vec_id, code, error, label in zip(ids, zip(*codes), errors, labels)
    ]


@settings(max_examples=200, deadline=None)
@given(
    count=st.integers(1, 400),
    entries=st.integers(1, 40),
    width=st.integers(1, 6),
    reach=st.sampled_from([1, 4, 2**27]),
    seed=st.integers(0),
)
def test_assigns_nearest_centroid_with_lowest_index_on_ties(
    count, entries, width, reach, seed
):
    rng = np.random.default_rng(seed)
    points, codebook = (
        rng.integers(-reach, reach + 1, (n, width)) for n in (count, entries)
    )
    tree = KDTree.from_bytes(KDTree.build(points).to_bytes())
    assignment = assign(tree, codebook_tree(codebook))
    nearest = squared_distances(points, codebook).argmin(axis=1)
    clusters = [points[nearest == i] for i in range(entries)]
    assert assignment.entries().tolist() == nearest.tolist()
    assert assignment.totals(entries).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


def test_clustered_and_duplicate_points_are_assigned_at_node_level():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-5000, 5000, (16, 8))
    points = codebook.repeat(500, axis=0) + rng.integers(-200, 200, (8000, 8))
    clustered = assign(KDTree.build(points), codebook_tree(codebook))
    assert len(clustered.places) < 400 and len(clustered.nodes) < 400
    duplicates = assign(
        KDTree.build(points[:1].repeat(8000, axis=0)), codebook_tree(codebook)
    )
    assert (duplicates.nodes.tolist(), len(duplicates.places)) == ([0], 0)


def test_compressed_embeddings_query_matches_reference(spark, sample_tables):
    result_df = queries.compressed_embeddings(spark, sample_tables)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,code:string,error:bigint,label_error:bigint,codebooks_sha256:string>"
    )
    rows = read_stored_rows(sample_tables, "embeddings", "vec_id", "embedding", "label")
    assert sorted(result_df.collect()) == reference_quantization(rows)


@pytest.mark.parametrize("count", [5, 300])
def test_handles_ties_duplicates_null_labels_and_invalid_vectors(
    spark, tmp_path, configure, count
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    grid_points = (
        np.random.default_rng(4).integers(-2, 2, (count, 16)) / 4096
    ).tolist()
    rows = [
        (i, grid_points[i if i % 3 else 0], [None, 0, 7, 7][i % 4])
        for i in range(count)
    ]
    tables_dir = write_embeddings_table(spark, tmp_path, rows + make_invalid_rows(16))
    result_df = queries.compressed_embeddings(spark, tables_dir)
    assert sorted(result_df.collect()) == reference_quantization(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    assert (
        queries.compressed_embeddings(
            spark, write_embeddings_table(spark, tmp_path, rows)
        ).collect()
        == []
    )


def test_encode_reports_reconstruction_error_and_preserves_other_columns(spark):
    matrix = np.random.default_rng(5).integers(-99, 99, (60, 7)).tolist()
    rows = [
        (None if i % 9 == 0 else i // 2, x, "old", "mine") for i, x in enumerate(matrix)
    ]
    rows += [(-1, None, "old", "mine"), (-2, [1, None, 3, 4, 5, 6, 7], "old", "mine")]
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<long>, Error string, key string"
    )
    quantizer = ProductQuantizer.fit(df, parts=3, entries=5, rounds=2)
    refitted = ProductQuantizer.fit(df.repartition(5), parts=3, entries=5, rounds=2)
    assert quantizer.codebooks.tolist() == refitted.codebooks.tolist()

    encoded_df = quantizer.encode(df)
    assert encoded_df.columns == ["vec_id", "embedding", "key", "codes", "error"]
    decoded_df = encoded_df.withColumn("back", quantizer.decoded(col("codes")))
    *valid_rows, null_vector_row, null_element_row = decoded_df.collect()
    assert null_vector_row[3:] == null_element_row[3:] == (None, None, None)
    for row in valid_rows:
        assert row.error == (np.subtract(row.embedding, row.back) ** 2).sum()


def test_fit_rejects_values_that_would_overflow_distances(spark):
    df = create_local_dataframe(
        spark, [(1, [2**40, 0])], "vec_id long, embedding array<long>"
    )
    with pytest.raises(ValueError, match="64 bits"):
        ProductQuantizer.fit(df, parts=2)


@pytest.mark.parametrize("count", [0, 50])
def test_save_load_round_trip_preserves_encoding_and_decoding(spark, tmp_path, count):
    elements = (F.hash("id", lit(dim)).cast("long") % 1000 for dim in range(7))
    df = spark.range(count).select(
        col("id").alias("vec_id"), array(*elements).alias("v")
    )
    fitted = ProductQuantizer.fit(df, parts=2, entries=4, rounds=1, of="v")
    fitted.save(spark, f"{tmp_path}/codebooks.json")
    loaded = ProductQuantizer.load(spark, f"{tmp_path}/codebooks.json")
    np.testing.assert_array_equal(loaded.codebooks, fitted.codebooks, strict=True)
    fitted_rows, loaded_rows = (
        quantizer.encode(df, of="v")
        .withColumn("decoded", quantizer.decoded(col("codes")))
        .collect()
        for quantizer in (fitted, loaded)
    )
    assert fitted_rows == loaded_rows and len(fitted_rows) == count


def create_integer_embeddings_df(spark, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<long>"
    )


def test_refinement_matches_fit_with_more_iterations(spark):
    df = create_integer_embeddings_df(
        spark, np.random.default_rng(1).integers(-99, 99, (300, 4)).tolist()
    )
    short_fit, long_fit = (
        ProductQuantizer.fit(df, 2, 5, iterations) for iterations in (1, 3)
    )
    assert short_fit.codebooks.tolist() != long_fit.codebooks.tolist()
    assert short_fit.refined(df, 2).codebooks.tolist() == long_fit.codebooks.tolist()
    for invalid_vectors in ([], [None, [1, 2], [1, 2, 3, None]]):
        refined = short_fit.refined(
            create_integer_embeddings_df(spark, invalid_vectors), 2
        )
        assert refined.codebooks.tolist() == short_fit.codebooks.tolist()


def test_refinement_tracks_drift_and_stops_on_convergence(spark):
    quantizer = ProductQuantizer(1, np.array([[[0], [100], [900]]]))
    drifted_df = create_integer_embeddings_df(spark, [[-10], [-13], [120], [123]])
    assert quantizer.refined(drifted_df, 50).codebooks.ravel().tolist() == [
        -12,
        121,
        900,
    ]
    jobs_to_converge = count_jobs(spark, lambda: quantizer.refined(drifted_df, 2))
    assert (
        count_jobs(spark, lambda: quantizer.refined(drifted_df, 50)) == jobs_to_converge
    )
