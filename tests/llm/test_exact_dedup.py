"""Tests for exact deduplication against an in-memory reference that groups normalised text."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, sha2, unhex, when

from matchcast.llm import queries
from matchcast.llm.exact_dedup import (
    RESULT_COLUMNS,
    drop_exact_duplicates,
    flag_duplicate_candidates,
    group_exact_duplicates,
)
from tests.llm.corpus import (
    digest,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import get_physical_plan

LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [None, "", " ", "\t\r\n", "a b", "a \v\fb", " a b", "a b ", "A b", "a b"]
    ),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.replace(" ", "\n "),
            LONG_TEXT + "!",
            "a\x1cb",
            "a\x85b",
            "é",
        ],
        start=20,
    ),
    *[(30, "twice"), (30, "twice"), (30, "other"), (None, "twice"), (-(2**63), "é")],
    *[(None, "no id"), (None, "no  id"), (None, "alone")],
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
    return Counter(
        (doc_id, ids[0], len(ids), position == 0, text_hash)
        for text_hash, ids in groups.items()
        for position, doc_id in enumerate(ids)
    )


def count_result_rows(result):
    return Counter(map(tuple, result.select("doc_id", *RESULT_COLUMNS).collect()))


def test_query_groups_all_documents_without_python_udfs(spark, sample_tables):
    result = queries.exact_duplicate_groups(spark, sample_tables)
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    assert (
        count_result_rows(result) == reference_duplicate_groups(rows)
        and result.filter("NOT kept").count() > 0
    )
    assert [dtype for _, dtype in result.dtypes] == [
        *3 * ["bigint"],
        "boolean",
        "string",
    ]
    assert not re.search("Python|Arrow|RDD", get_physical_plan(result))


@pytest.mark.parametrize(
    "settings", [{}, {"rows_per_block": 1e6}, {"max_broadcast_blocks": 0}]
)
def test_handles_edge_cases_and_varied_group_sizes_across_filter_settings(
    spark, configure, settings
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    group_sizes = [*range(1, 35), 256, 257, 4097]
    duplicates = [f"copy of {size}" for size in group_sizes for _ in range(size)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*duplicates, *map(str, range(2000))], start=100),
    ]
    result = group_exact_duplicates(create_documents_df(spark, rows, 5), **settings)
    assert count_result_rows(result) == reference_duplicate_groups(rows)


def test_filter_flags_all_duplicates_with_few_false_positives_and_no_shuffle(spark):
    value = when(col("id") < 2000, col("id") % 1000).otherwise(col("id"))
    hashed = spark.range(50_000).select(
        col("id").alias("row_no"),
        unhex(sha2(value.cast("string"), 256)).alias("digest"),
    )
    flagged = flag_duplicate_candidates(hashed)
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged)
    candidates = flagged.filter("may_repeat")
    assert candidates.filter("row_no < 2000").count() == 2000
    assert candidates.filter("row_no >= 2000").count() < 0.012 * 48_000


def test_distributed_filter_does_not_shuffle_unique_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = when(col("id") % 3 == 0, -1).otherwise(col("id") % 140_001).cast("string")
    df = spark.range(0, 150_000, 1, 2).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    result = group_exact_duplicates(df, max_broadcast_blocks=0)
    assert count_result_rows(result) == reference_duplicate_groups(df.collect())

    # The first scan reads the unique rows, and their operators appear above it in the plan.
    unique_rows_plan, scan = get_physical_plan(result).split("FileScan")[:2]
    assert (
        "Exchange" not in unique_rows_plan
        and "carried_1" in scan
        and "Bucketed: true" in scan
    )
    assert not re.search("Python|Arrow|RDD|Broadcast", get_physical_plan(result))


def test_preserves_extra_columns_and_replaces_conflicting_ones(spark):
    extra_columns = [
        "digest",
        "block",
        "row_no",
        "carried_0",
        "a.b",
        "Kept",
        "group_size",
    ]
    df = create_documents_df(spark, [(2, "x  y"), (1, "x y"), (3, "z")])
    df = df.withColumns({name: lit(name) for name in extra_columns})
    assert group_exact_duplicates(df).columns == [*df.columns[:-2], *RESULT_COLUMNS]
    assert sorted(drop_exact_duplicates(df).collect()) == [
        (1, "x y", *extra_columns[:-2]),
        (3, "z", *extra_columns[:-2]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("settings", [{}, {"max_broadcast_blocks": 0}])
def test_incremental_batches_match_full_recompute(spark, tmp_path, settings):
    rows = [
        (n, "hot" if n % 3 == 0 else str(n % 701) if n % 50 else None)
        for n in range(900)
    ]
    previous_results = None
    for end in (300, 600, 900):
        batch = create_documents_df(spark, rows[end - 300 : end], 3)
        result = group_exact_duplicates(batch, earlier=previous_results, **settings)
        expected = reference_duplicate_groups(rows[:end])
        assert count_result_rows(result) == Counter(
            row for row in expected if row[0] >= end - 300
        )
        result.write.mode("append").parquet(str(tmp_path))
        previous_results = spark.read.parquet(str(tmp_path))
    assert not re.search("Python|Arrow|RDD", get_physical_plan(result))


def test_later_batch_never_replaces_previously_kept_row(spark):
    previous_results = group_exact_duplicates(
        create_documents_df(spark, [(9, "a b"), (None, ""), (8, "gone")])
    )
    batch = create_documents_df(spark, [(1, "a\tb"), (1, "a b"), (2, None), (3, "new")])
    result = group_exact_duplicates(batch, ["doc_id"], earlier=previous_results).drop(
        "text_sha256"
    )
    expected = [
        (1, 9, 3, False),
        (1, 9, 3, False),
        (2, None, 2, False),
        (3, 3, 1, True),
    ]
    assert sorted(result.collect()) == expected
    assert (
        group_exact_duplicates(batch.limit(0), earlier=previous_results).collect() == []
    )
    first_batch = group_exact_duplicates(batch, earlier=previous_results.limit(0))
    assert count_result_rows(first_batch) == reference_duplicate_groups(batch.collect())
