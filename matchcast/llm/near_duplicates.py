"""Cluster near-duplicate documents with an LSH forest, verifying matches on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchcast.llm import arrays, lsh_forest
from matchcast.llm.batches import select_keyed_texts, checkpoint_stage, join_findings
from matchcast.llm.components import connected_components, local_connected_components
from matchcast.llm.lsh_forest import SimilarityConfig
from matchcast.operators.joins import skew_aware_join

# Number of nearest neighbours that a document in a dense region is compared with first.
FIRST_TRIES = 3
# Target shingle count and document limit per block when comparing the remaining documents.
BLOCK_SHINGLES = 2**18
BLOCK_DOCUMENTS = 2**10
# Approximate cost of shuffling a block to a task, relative to comparing two full blocks.
SENDING_COST = 0.2

_COLUMNS_PER_CHUNK = 2**12


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    1. Documents with identical shingle sets are linked, and one is chosen as their representative.
    2. The forest (see ``lsh_forest``) generates candidate pairs, which are verified on full sets.
    3. In a dense region, such as thousands of near duplicates, this connects most documents with a
       few comparisons each. The rest are then compared exactly, so no edge is lost. In a large
       candidate cluster, only documents that share one of their rarest shingles are compared.

    Shingles are 64-bit hashes. A null text or one with no words has no shingles and never matches.
    Long texts are not truncated. Rows that share an id are one document with several texts. A row
    with a null id never matches, has a null ``component_id`` and is kept.
    Empty input gives empty output. Other columns pass through unless an added column replaces them.
    """
    signatures, components = _cluster_documents(documents, similarity)
    assignments = (
        signatures.select("doc_id", "variant", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .distinct()
    )
    component_id = coalesce("finding.component", "finding.doc_id")
    return join_findings(
        documents.drop("n_shingles", "component_id", "kept"),
        assignments,
        col("finding.n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("finding.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, deduplicated by id and text."""
    _, components = _cluster_documents(documents, similarity)
    duplicate_ids = components.filter("node != component").select(
        col("node").alias("doc_id")
    )
    retained_docs = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's signature and the connected components of the matched documents."""
    texts = select_keyed_texts(documents)
    signatures = checkpoint_stage(
        texts.select(
            "doc_id", "variant", lsh_forest.signature_columns(col("text"), similarity)
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_signatures.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("rows"),
        first("labels").alias("labels"),
    )
    representatives = checkpoint_stage(
        distinct_sets.filter("rows > 1").selectExpr("digest", "doc_id AS left")
    )
    exact_edges = _salted_join(
        valid_signatures["digest", "doc_id"], representatives, "digest"
    )["left", "doc_id"]

    candidates = checkpoint_stage(
        lsh_forest.find_candidate_pairs(distinct_sets, similarity)
    )
    candidate_ids = candidates.select(
        explode(array("doc_id", "other")).alias("doc_id")
    ).distinct()
    sets = checkpoint_stage(
        texts.join(candidate_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "variant"])
        .select("doc_id", "variant", lsh_forest.shingle_column(col("text"), similarity))
    )
    groups = checkpoint_stage(
        connected_components(_verify_pairs(_candidates(candidates), sets, similarity))
    )
    dense_regions = candidates.filter("other IS NULL").select("region", "doc_id")
    edges = groups.toDF("left", "right").union(
        _find_remaining_edges(dense_regions, groups, sets, similarity)
    )
    return signatures, connected_components(edges.union(exact_edges))


def _candidates(lsh_pairs: DataFrame) -> DataFrame:
    """Select distinct pairs to verify: all from sparse regions and the nearest from dense ones."""
    id_columns = "doc_id", "other"
    pairs = (
        lsh_pairs.filter("other != doc_id")
        .groupBy(least(*id_columns).alias("left"), greatest(*id_columns).alias("right"))
        .agg(F.sum("depth").alias("closeness"), bool_and("crowded").alias("crowded"))
    )
    rank = row_number().over(
        Window.partitionBy("right").orderBy(desc("closeness"), "left")
    )
    return pairs.withColumn("rank", rank).filter(
        f"NOT crowded OR rank <= {FIRST_TRIES}"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    for side in ("right", "left"):
        pairs = pairs.join(
            sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set"), side
        )
    overlap = F.size(array_intersect("left_set", "right_set")).cast("long")
    return pairs.filter(
        similarity.is_reached(
            overlap, F.size("left_set") + F.size("right_set") - overlap
        )
    )


def _find_remaining_edges(
    dense_regions: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find the edges between different groups that share a dense region.

    A document can only have such an edge if it shares enough shingles with other groups, which
    prunes those that only share boilerplate. The remaining documents' regions are merged into
    candidate clusters (``crowd``), so a pair is compared once rather than once per tree.
    """
    with_groups = dense_regions.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    members = checkpoint_stage(
        with_groups.withColumn("group", coalesce("group", "doc_id"))
    )
    unresolved_docs = (
        _filter_cross_group_rows(members, "region").select("doc_id", "group").distinct()
    )
    candidate_sets = checkpoint_stage(
        sets.join(unresolved_docs, "doc_id").withColumn("size", F.size("shingles"))
    )

    shingles = candidate_sets.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = _find_cross_group_keys(shingles, "shingle")
    overlaps = (
        _salted_join(shingles, shared_shingles, "shingle")
        .groupBy("doc_id", "variant", "size")
        .count()
    )
    eligible_docs = overlaps.filter(
        similarity.is_reached(col("count"), col("size").cast("long"))
    )
    remaining = _filter_cross_group_rows(
        checkpoint_stage(members.join(eligible_docs, "doc_id", "semi")), "region"
    )
    clusters = connected_components(
        remaining.selectExpr("doc_id AS left", "first_id AS right")
    )
    cluster_members = checkpoint_stage(
        candidate_sets.join(clusters.toDF("doc_id", "crowd"), "doc_id")
    )
    return (
        _tiles(_split_by_prefix_filter(cluster_members, shared_shingles, similarity))
        .groupBy("crowd", "first_block", "second_block")
        .applyInArrow(_make_tile_comparator(similarity), "left long, right long")
    )


def _filter_cross_group_rows(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple groups, adding its smallest id as ``first_id``."""
    return _salted_join(rows, _find_cross_group_keys(rows, key).drop("holders"), key)


def _find_cross_group_keys(rows: DataFrame, key: str) -> DataFrame:
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("holders"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    return checkpoint_stage(key_stats.filter("mixed").drop("mixed"))


def _salted_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting hot keys by ``doc_id``."""
    return skew_aware_join(rows, table, [key], spread_by="doc_id", how="inner")


def _block_fraction() -> Column:
    return greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))


def _split_by_prefix_filter(
    members: DataFrame, shared: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split multi-block clusters into posting lists (``_build_prefix_index``) where that is cheaper.

    It is not cheaper for long documents, which would each be replicated to hundreds of lists.
    """
    large_clusters = checkpoint_stage(
        _estimate_comparison_cost(members, "crowd")
        .filter("blocks > 1")
        .select("crowd", "work")
    )
    if large_clusters.isEmpty():
        return members
    postings = _build_prefix_index(
        _salted_join(members, large_clusters.select("crowd"), "crowd"),
        shared,
        similarity,
    )
    split_costs = (
        _estimate_comparison_cost(postings, "crowd", "list")
        .groupBy("crowd")
        .agg(F.sum("work").alias("in_lists"))
    )
    is_cheaper = zeroifnull("in_lists") < col("work")
    clusters_to_split = checkpoint_stage(
        large_clusters.join(split_costs, "crowd", "left").filter(is_cheaper)[
            "crowd", "work"
        ]
    )

    unsplit_members = skew_aware_join(
        members, clusters_to_split, ["crowd"], spread_by="doc_id"
    ).filter("work IS NULL")
    assignments = _salted_join(postings, clusters_to_split, "crowd").selectExpr(
        "doc_id", "variant", "list AS crowd"
    )
    split_members = members.drop("crowd").join(assignments, ["doc_id", "variant"])
    return checkpoint_stage(unsplit_members.drop("work").unionByName(split_members))


def _estimate_comparison_cost(members: DataFrame, *key: str) -> DataFrame:
    """Estimate the cost of each key's ``_tiles``, measured in comparisons of two full blocks."""
    group_sizes = members.groupBy(*key, "group").agg(
        F.sum(_block_fraction()).alias("share")
    )
    total_blocks = F.sum("share")
    non_core_blocks = F.sum("share") - F.max("share")
    cost = total_blocks * (non_core_blocks + SENDING_COST)
    return group_sizes.groupBy(*key).agg(
        total_blocks.alias("blocks"), cost.alias("work")
    )


def _build_prefix_index(
    members: DataFrame, shared: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build posting lists of a cluster's members such that every matching pair shares a list.

    Shingles are ordered rarest first. Two sets have no overlap before their first common shingle,
    so it must come early enough in both for the rest to reach the threshold. A shingle's posting
    list holds the members that meet this bound. This is the prefix filter with the size and position
    filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
    """
    size = col("size").cast("long")
    position = col("before")
    shingles = members.withColumn("shingle", explode("shingles")).drop("shingles")
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("holders"), "shingle"
    )
    prefixes = checkpoint_stage(
        _salted_join(shingles, shared, "shingle")
        .withColumn("before", size - row_number().over(frequency_window))
        .filter(similarity.is_reached(size - position, size))
        .withColumn("list", xxhash64("crowd", "shingle"))
        .drop(*shared.columns)
    )
    can_be_smaller_set = similarity.is_reached(size - position, size + position)
    min_sizes = (
        prefixes.filter(can_be_smaller_set)
        .groupBy("list")
        .agg(F.min(size).alias("least"))
    )
    postings = _salted_join(prefixes, checkpoint_stage(min_sizes), "list").filter(
        similarity.is_reached(size - position, col("least") + position)
    )
    return _filter_cross_group_rows(postings, "list")


def _tiles(members: DataFrame) -> DataFrame:
    """Split each cluster into block pairs, skipping pairs within its largest (``core``) group."""
    block_counts = (
        members.groupBy("crowd", "group")
        .agg(F.sum(_block_fraction()).alias("blocks"))
        .groupBy("crowd")
        .agg(
            max_by("group", struct("blocks", "group")).alias("core"),
            ceil(F.max("blocks")).alias("core_blocks"),
            ceil(F.sum("blocks") - F.max("blocks")).alias("rim_blocks"),
        )
    )
    in_core = col("group") == col("core")
    non_core_blocks = col("rim_blocks")
    doc_hash = xxhash64("doc_id")
    core_block = non_core_blocks + pmod(doc_hash, "core_blocks")
    block = when(in_core, core_block).otherwise(pmod(doc_hash, non_core_blocks))
    n_partners = non_core_blocks + when(in_core, 0).otherwise(col("core_blocks"))
    return (
        _salted_join(members, checkpoint_stage(block_counts), "crowd")
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), n_partners - 1))}
        )
        .select(
            "crowd",
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
            "block",
            "group",
            "shingles",
        )
    )


def _make_tile_comparator(similarity: SimilarityConfig) -> Callable:
    def compare_tile(tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the groups connected by matches between two blocks."""
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        left_rows, right_rows = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("first_block", "second_block")
        )
        overlaps = _intersection_sizes(
            sets.flatten().to_numpy(), sizes, left_rows, right_rows
        )
        matches = np.nonzero(
            similarity.is_reached(
                overlaps, sizes[left_rows, None] + sizes[right_rows] - overlaps
            )
        )
        groups = tile["group"].to_numpy()
        left = groups[left_rows[matches[0]]]
        right = groups[right_rows[matches[1]]]
        nodes, roots = local_connected_components(
            left[left != right], right[left != right]
        )
        return pa.table({"left": roots, "right": nodes})

    return compare_tile


def _intersection_sizes(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Count the shingles that each set in ``left_rows`` shares with each set in ``right_rows``."""
    order = np.argsort(shingles)
    _, doc_freqs = arrays.find_runs(shingles[order])
    rows = arrays.owners(arrays.counts_to_offsets(sizes))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns = arrays.owners(arrays.counts_to_offsets(doc_freqs[doc_freqs > 1]))
    overlaps = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for _, chunk_indices in arrays.group_indices_by_key(columns // _COLUMNS_PER_CHUNK):
        chunk_columns = columns[chunk_indices] % _COLUMNS_PER_CHUNK
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk_indices], chunk_columns] = 1
        overlaps += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int64)
    return overlaps
