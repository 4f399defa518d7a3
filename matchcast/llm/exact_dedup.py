"""Exact deduplication with a two-pass Bloom filter, using only built-in DataFrame functions.

Each text is normalized and hashed once. The first pass inserts the hashes into a split-block
counting Bloom filter and keeps only the cells hit at least twice. The second pass probes those
cells with each hash. Rows that miss the filter are guaranteed to be unique and skip the shuffle.
The remaining candidates are shuffled and grouped by their full hash, so false positives cost time
but never affect the result.

A filter that is too large to broadcast stays distributed. In that case only a three-column probe
is shuffled for each row, and the results are joined back to the bucketed rows as bitmaps, so the
unique rows themselves are still not shuffled.

A growing corpus is deduplicated incrementally, batch by batch. Only the hashes of earlier results
are read, and only those that pass a Bloom filter of the new batch are counted and shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    count,
    expr,
    getbit,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    try_sum,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from matchcast.operators.frames import column
from matchcast.operators.joins import apply_bloom_filter, skew_aware_join
from matchcast.sources.workspace import materialize, materialize_bucketed

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

# A block has four lanes, each a long of fifteen 4-bit counters. A hash increments one per lane.
_LANES, _CELLS, _COUNTER_BITS = 4, 15, 4
_COUNTER_LOW_BITS_MASK = sum(1 << _COUNTER_BITS * cell for cell in range(_CELLS))
# Gives a false positive rate of just under 1%.
ROWS_PER_BLOCK = 4
# Each block takes two longs. At a 5% duplicate rate, this covers the filter for 60 million rows.
MAX_BROADCAST_BLOCKS = 4_000_000

# Bit offset of the partition id in ``monotonically_increasing_id``.
_PARTITION_SHIFT = 33
# A chunk is a range of consecutive rows that fits in one Spark bitmap.
_CHUNK_SHIFT = 15


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as an empty string."""
    return regexp_replace(
        coalesce(text.cast("string"), lit("")), r"\s{2,}+|[\t-\r]", " "
    )


def group_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[str] | None = None,
    rows_per_block: float = ROWS_PER_BLOCK,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with the same text after ``normalize_whitespace`` form a duplicate group, in which the
    smallest ``doc_id`` is kept. The columns in ``carry`` (all by default) are materialized once
    with the hashes and come first in the output. A filter with more than ``max_broadcast_blocks``
    blocks is not broadcast, which does not affect the result.

    ``earlier`` holds the results of previous batches. A text found there retains its previously
    kept row, even if a new row has a smaller id, and the earlier rows count towards ``group_size``.

    Null and empty texts form one group, and texts are never truncated before hashing. Null ids sort
    last. If rows have the same id and text, exactly one is kept and all count towards the group
    size. Empty input produces empty output, and existing result columns are replaced.
    """
    requested_cols = documents.columns if carry is None else carry
    carry_cols = [name for name in requested_cols if name.lower() not in RESULT_COLUMNS]
    carry_aliases = [f"carried_{i}" for i in range(len(carry_cols))]
    numbered_df = documents.select(
        *(column(name).alias(alias) for name, alias in zip(carry_cols, carry_aliases)),
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(normalize_whitespace(col("text")), 256)).alias("digest"),
        monotonically_increasing_id().alias("row_no"),
    )
    hashed_df = materialize_bucketed(
        numbered_df.withColumn("chunk", _chunk_id()), "chunk"
    )
    existing_df = (
        None if earlier is None else _lookup_existing_groups(earlier, hashed_df)
    )
    flagged_df = flag_duplicate_candidates(
        hashed_df, rows_per_block, max_broadcast_blocks, existing_df
    )
    unique_df = flagged_df.filter(~col("may_repeat")).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    combined_df = unique_df.unionByName(
        _assign_groups(flagged_df.filter("may_repeat"), existing_df)
    )
    result_df = combined_df.withColumn("text_sha256", lower(F.hex("digest")))
    return result_df.select(*carry_aliases, *RESULT_COLUMNS).toDF(
        *carry_cols, *RESULT_COLUMNS
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``group_exact_duplicates``, without its result columns."""
    return group_exact_duplicates(documents).filter("kept").drop(*RESULT_COLUMNS)


def flag_duplicate_candidates(
    hashed_df: DataFrame,
    rows_per_block: float = ROWS_PER_BLOCK,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``may_repeat`` flag that is true for every row with a duplicate digest.

    ``hashed_df`` must have ``digest`` and ``row_no`` columns. Digests in ``existing_df`` are also
    counted. If the filter is too large to broadcast, the rows must be bucketed by ``chunk``.
    """
    digest = col("digest")
    digests_df = (
        hashed_df
        if existing_df is None
        else hashed_df.select(digest).union(existing_df.select(digest))
    )
    block = pmod(xxhash64(digest), lit(int(digests_df.count() / rows_per_block) + 1))
    increments = [_counter_increment(digest, lane) for lane in range(_LANES)]
    keyed_df = hashed_df.withColumns(
        {"block": block, "cells": _interleave_lanes(increments)}
    )
    may_repeat = col("cells").bitwiseAND(bitwise_not(zeroifnull("hit_twice"))) == 0

    filter_df = materialize(
        _find_collision_blocks(digests_df.withColumn("block", block), increments)
    )
    if filter_df.count() <= max_broadcast_blocks:
        joined_df = keyed_df.join(broadcast(filter_df), "block", "left")
        return joined_df.select(*hashed_df.columns, may_repeat.alias("may_repeat"))
    probes_df = keyed_df.select("block", "cells", "row_no")
    matched_df = skew_aware_join(
        probes_df, filter_df, ["block"], spread_by="row_no", how="inner"
    )
    return _flag_candidate_rows(hashed_df, matched_df.filter(may_repeat))


def _lookup_existing_groups(earlier: DataFrame, hashed_df: DataFrame) -> DataFrame:
    """Return ``earlier_id`` and ``earlier_size`` for earlier digests that may be in this batch."""
    digests_df = earlier.select(unhex("text_sha256").alias("digest"), "keep_id")
    key = xxhash64("digest").alias("key")
    grouped = apply_bloom_filter(
        digests_df.select("*", key), hashed_df.select(key), "key"
    ).groupBy("digest")
    keep_id = F.min(col("keep_id").cast("long"))
    group_size = count("*")
    return materialize(
        grouped.agg(keep_id.alias("earlier_id"), group_size.alias("earlier_size"))
    )


def _chunk_id() -> Column:
    return shiftright("row_no", _CHUNK_SHIFT)


def _flag_candidate_rows(hashed_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Add ``may_repeat`` from the candidates' row numbers, shuffled as one bitmap per chunk."""
    bit_pos = col("row_no") % 2**_CHUNK_SHIFT
    bitmaps_df = candidates_df.groupBy(_chunk_id().alias("chunk")).agg(
        bitmap_construct_agg(bit_pos).alias("map")
    )
    row_byte = substring("map", shiftright(bit_pos, 3).cast("int") + 1, 1)
    row_bit = getbit(
        conv(F.hex(row_byte), 16, 10).cast("int"), (bit_pos % 8).cast("int")
    )
    joined_df = hashed_df.join(
        materialize(bitmaps_df).hint("shuffle_hash"), "chunk", "left"
    )
    return joined_df.select(
        *hashed_df.columns, row_bit.eqNullSafe(1).alias("may_repeat")
    )


def _counter_increment(digest: Column, lane: int) -> Column:
    """Return a long with the digest's counter in this lane set to 1 and all others set to 0."""
    counter_idx = pmod(F.hash(lit(lane), digest), lit(_CELLS))
    return call_function("shiftleft", lit(1).cast("long"), counter_idx * _COUNTER_BITS)


def _bitwise_or_all(bitmasks: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bitmasks)


def _interleave_lanes(lanes: Sequence[Column]) -> Column:
    """Pack lanes whose counters are all 0 or 1 into a single long."""
    return _bitwise_or_all(shiftleft(bits, lane) for lane, bits in enumerate(lanes))


def _find_collision_blocks(
    digests_df: DataFrame, increments: Sequence[Column]
) -> DataFrame:
    """Return the filter blocks that may contain a duplicate hash.

    Counters are sums, which allows map-side partial aggregation. If a block has enough rows to
    overflow a counter, all of its cells are treated as hit twice.
    """
    may_overflow = count("*") >= 2**_COUNTER_BITS

    def flag_repeated_cells(counters: Column) -> Column:
        higher_bits = (shiftright(counters, bit) for bit in range(1, _COUNTER_BITS))
        flags = _bitwise_or_all(higher_bits).bitwiseAND(_COUNTER_LOW_BITS_MASK)
        return when(may_overflow, _COUNTER_LOW_BITS_MASK).otherwise(flags)

    lanes = [flag_repeated_cells(try_sum(increment)) for increment in increments]
    blocks_df = digests_df.groupBy("block").agg(
        _interleave_lanes(lanes).alias("hit_twice"),
        reduce(operator.and_, (flags != 0 for flags in lanes)).alias("in_every_lane"),
    )
    return blocks_df.filter("in_every_lane").drop("in_every_lane")


def _assign_groups(
    candidates_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Assign each row to its duplicate group, salting by input partition to avoid skew.

    Each group is first aggregated to one row per partition. However large the group, no task then
    receives more of its rows than a single input partition held.
    """
    salted_df = candidates_df.withColumn(
        "origin", shiftright("row_no", _PARTITION_SHIFT)
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_no")
    digest_window = Window.partitionBy("digest")
    groups_df = salted_df.groupBy("digest", "origin").agg(
        F.min(F.min(sort_key)).over(digest_window).alias("first"),
        F.sum(count("*")).over(digest_window).alias("group_size"),
    )
    if existing_df is not None:
        groups_df = _merge_existing_groups(groups_df, existing_df)
    return salted_df.join(groups_df.hint("merge"), ["digest", "origin"]).select(
        *candidates_df.columns,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("first.row_no")).alias("kept"),
    )


def _merge_existing_groups(groups_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge in existing groups, keeping the earlier row with a ``row_no`` that no new row has."""
    first_row = col("first")
    earlier_size = col("earlier_size")
    earlier_row = expr("struct(false AS lacks_id, earlier_id AS doc_id, -1L AS row_no)")
    return groups_df.join(existing_df, "digest", "left").select(
        "digest",
        "origin",
        when(earlier_size.isNull(), first_row).otherwise(earlier_row).alias("first"),
        (col("group_size") + zeroifnull(earlier_size)).alias("group_size"),
    )
