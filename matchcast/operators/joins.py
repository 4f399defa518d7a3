"""Join strategies for skewed keys and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matchcast.operators.frames import estimate_size_bytes
from matchcast.session import get_shuffle_partitions
from matchcast.sources.workspace import materialize

# A key with more than 1/500 of the rows is hot, and is split into at most 500 salt buckets.
MAX_HOT_KEYS = 500
SALTS_PER_PARTITION = 16

# Each key sets six bits in one Bloom filter word, for a false positive rate of 1 in 3,000.
KEYS_PER_FILTER_WORD = 2
BITS_PER_KEY = 6
SPARE_FILTER_WORDS = 4_096
# 32 MiB. With 30 million keys, the filter still rejects 97% of non-matching keys.
MAX_FILTER_WORDS = 2**22


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the threshold; leave larger ones to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def approximate_semi_join(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join on an integer key without shuffling the facts, allowing rare false positives.

    The result is exact if ``keys`` can be broadcast. Larger key sets use ``apply_bloom_filter``.
    """
    if fits_broadcast(keys := keys.select(key)):
        return facts.join(broadcast(keys), key, "left_semi")[facts.columns]
    return apply_bloom_filter(facts, keys, key)


def apply_bloom_filter(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter facts with a bounded-size Bloom filter built from integer keys.

    Unlike a join, this is a plain predicate, which the optimizer pushes down ahead of other work.
    """
    keys = keys.select(key).dropna()
    num_words = min(
        keys.count() // KEYS_PER_FILTER_WORD + SPARE_FILTER_WORDS, MAX_FILTER_WORDS
    )
    value = col(key).cast("bigint")
    word_index = pmod(F.hash(value), lit(num_words))
    mask = _bloom_bit_mask(value)
    zero_words = keys.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("set"))
    )
    bloom = materialize(
        words.agg(sort_array(collect_list(struct("*")))["set"].alias("all"))
    )
    return facts.filter(
        value.isNotNull() & (get(bloom.scalar(), word_index).bitwiseAND(mask) == mask)
    )


def _bloom_bit_mask(value: Column) -> Column:
    """Return a key's 64-bit mask, taking each bit position from six bits of the key's hash."""
    one = lit(1).cast("bigint")
    hashed = xxhash64(value)
    positions = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension table, salting hot keys to handle skew.

    A small dimension table is broadcast. Otherwise, one pass over the facts' join keys finds the
    hot keys. Their fact rows are salted, and only their dimension rows are replicated once per
    salt. The salt is derived from the ``spread_by`` column and the input partition ID, so it
    distributes even exact duplicates and is deterministic across task retries. ``how`` must be
    ``left`` or ``inner``.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)

    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    frequent_items = facts.select(key_hash.alias("key")).freqItems(
        ["key"], 1 / MAX_HOT_KEYS
    )
    hot_key_hashes = frequent_items.first()[0]
    salts_per_hot_key = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession), MAX_HOT_KEYS
    )
    num_salts = when(key_hash.isin(hot_key_hashes), salts_per_hot_key).otherwise(1)
    salt_seed = F.hash(spread_by).cast("bigint") + spark_partition_id()
    salted = facts.withColumn("_salt", pmod(salt_seed, num_salts).cast("int"))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
