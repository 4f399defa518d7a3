"""Mix sources to target weights by allocating a token budget hierarchically."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from math import isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from matchcast.llm.batches import computed_columns, checkpoint_stage, text_variant_hash
from matchcast.llm.texts import TextBatch, decoded
from matchcast.operators.frames import map_values
from matchcast.operators.joins import skew_aware_join

TokenCounter = Callable[[pa.Array], np.ndarray]

_ADDED_COLUMNS = ("domain", "epoch", "order_key", "n_tokens", "n_budgeted")
# Radix search for the cutoff: 256 order key ranges, then 4,096 subranges, then individual keys.
_ORDER_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights for a domain > language > source hierarchy.

    Weights are relative to the siblings present in the corpus. Unlisted names, including null,
    get ``default_weight``, and a weight of zero excludes the branch. Sources missing from
    ``domain_of_source`` map to the domain "other". Each source is used at most ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str | None, float] = field(default_factory=dict)
    sources: Mapping[str | None, float] = field(default_factory=dict)
    default_weight: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (weight for level in self.levels for weight in level.values())
        if not all(
            isfinite(x) and x >= 0
            for x in (*weights, self.default_weight, self.max_epochs)
        ):
            raise ValueError("weights and epochs must be finite and not negative")

    @property
    def levels(self) -> tuple[Mapping, ...]:
        return self.domains, self.languages, self.sources

    def weight(self, level: int) -> Column:
        """Return the weight of the node at the given level of the ``path`` column."""
        configured_weight = map_values(col("path")[level], self.levels[level])
        return coalesce(configured_weight, lit(self.default_weight)).cast("double")

    def order_key(self, epoch: Column) -> Column:
        """Return a document's seeded pseudorandom sort key for an epoch."""
        return xxhash64(lit(self.seed), epoch.cast("long"), "identity")


def count_words(column: pa.Array) -> np.ndarray:
    return TextBatch.of(column).split().counts()


def load_token_counter(path: str) -> TokenCounter:
    """Load a token counter from a ``tokenizers`` JSON file. Executors do not need the file."""
    # Import lazily so that other operators do not require this optional dependency.
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def count_tokens(column: pa.Array) -> np.ndarray:
        tokenizer.encode_special_tokens = True
        encodings = tokenizer.encode_batch_fast(
            decoded(column), add_special_tokens=False
        )
        return np.fromiter(map(len, encodings), np.int64)

    return count_tokens


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    budget: int | None = None,
    count_tokens: TokenCounter = count_words,
) -> DataFrame:
    """Upsample or downsample documents by ``lang`` and ``source`` to meet a token budget.

    The budget defaults to the corpus size and is split by ``allocate_leaf_budgets``. Each leaf
    takes documents epoch by epoch, in a new seeded order each time, until its budget is reached.
    The output has one row per selected document and ``epoch``, with its ``domain``, its
    ``order_key`` in that epoch, ``n_tokens`` and ``n_budgeted`` (the tokens within the budget,
    which is below ``n_tokens`` only for a leaf's last document). Texts are never truncated.

    Only token counts are shuffled, and no leaf is sorted, regardless of size. A null language or
    source is treated as a regular value. Texts with no tokens are dropped. Duplicate rows each
    count and are selected together, splitting the remaining budget if they fall on the cutoff.
    Empty input gives empty output. Other columns pass through unless an added column replaces them.
    """
    domain = coalesce(map_values(col("source"), mixture.domain_of_source), lit("other"))
    path = array(domain, col("lang").cast("string"), col("source").cast("string"))
    counted_docs = (
        documents.drop(*_ADDED_COLUMNS)
        .select(
            struct("*").alias("document"),
            path.alias("path"),
            xxhash64(col("doc_id").cast("long"), text_variant_hash()).alias("identity"),
            computed_columns(
                lambda column: {"n_tokens": count_tokens(column)},
                "n_tokens long",
                col("text").cast("string"),
            ),
        )
        .filter("n_tokens > 0")
    )
    token_counts = checkpoint_stage(counted_docs.drop("document"))
    leaves = checkpoint_stage(
        token_counts.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    )
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    cutoffs = _find_budget_cutoffs(
        token_counts, allocate_leaf_budgets(leaves, mixture, budget), mixture
    )

    epoch = col("epoch")
    order_key = col("order_key")
    in_last_epoch = epoch == col("last_epoch")
    tokens_at_cutoff = when(
        in_last_epoch & (order_key == col("end")), ceil(col("rest") / col("rows"))
    )
    return (
        skew_aware_join(
            counted_docs, cutoffs, ["path"], spread_by="identity", how="inner"
        )
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("order_key", mixture.order_key(epoch))
        .filter(~in_last_epoch | (order_key <= col("end")))
        .select(
            "document.*",
            col("path")[0].alias("domain"),
            "epoch",
            "order_key",
            "n_tokens",
            coalesce(tokens_at_cutoff, "n_tokens").alias("n_budgeted"),
        )
    )


def allocate_leaf_budgets(
    leaves: DataFrame, mixture: MixtureConfig, budget: int
) -> DataFrame:
    """Add a ``budget`` column to leaves that have a three-level ``path`` and a ``tokens`` count.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed
    to its siblings, also by weight, and only moves to the parent's siblings once they are all
    exhausted. The total is under budget only if the corpus is too small, or due to rounding.
    """
    levels = range(len(mixture.levels))
    has_positive_weight = least(*map(mixture.weight, levels)) > 0
    supply = when(has_positive_weight, floor(col("tokens") * mixture.max_epochs))
    eligible_leaves = leaves.withColumn("supply", supply).filter("supply > 0")

    allocations = None
    for level in levels:
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, level + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {"weight": mixture.weight(level), "parent": F.slice("path", 1, level)}
            )
        )
        if allocations is None:
            nodes = nodes.withColumn("budget", lit(budget))
        else:
            nodes = nodes.join(
                allocations.withColumnRenamed("path", "parent"), "parent"
            )
        allocations = _allocate_sibling_budgets(nodes)
    rounded_budget = coalesce(F.round("budget").cast("long"), lit(0))
    return leaves.join(allocations, "path", "left").withColumn("budget", rounded_budget)


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit weight, capped at supply."""
    sibling_window = Window.partitionBy("parent")
    saturation_order = struct(col("supply") / col("weight"), "path")
    preceding_supply = F.sum("supply").over(
        sibling_window.orderBy(saturation_order)
    ) - col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(saturation_order.desc())
    )
    # Each rate assumes exactly the preceding siblings are exhausted; the true rate is the maximum.
    rates = nodes.withColumn(
        "rate", (col("budget") - preceding_supply) / remaining_weight
    )
    allocation = least("supply", col("weight") * F.max("rate").over(sibling_window))
    return rates.select("path", allocation.alias("budget"))


def _find_budget_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Find each leaf's ``last_epoch`` and the order key (``end``) at which its budget is reached.

    ``rows`` is the number of documents with that key, and ``rest`` is the budget left for them.
    """
    cutoffs = checkpoint_stage(
        budgets.filter("budget > 0").selectExpr(
            "path",
            "(budget - 1) DIV tokens AS last_epoch",
            "(budget - 1) % tokens + 1 AS rest",
        )
    )
    order_key = mixture.order_key(col("last_epoch"))
    in_cutoff_range = lit(True)
    for shift in _ORDER_SHIFTS:
        ranges = (
            skew_aware_join(
                token_counts, cutoffs, ["path"], spread_by="identity", how="inner"
            )
            .filter(in_cutoff_range)
            .groupBy(
                "path", "last_epoch", "rest", shiftright(order_key, shift).alias("end")
            )
            .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("rows"))
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("end")
        ) - col("tokens")
        ranges = ranges.withColumn("rest", col("rest") - preceding_tokens)
        cutoff_ranges = ranges.filter("rest BETWEEN 1 AND tokens").drop("tokens")
        cutoffs = checkpoint_stage(cutoff_ranges.hint("rebalance"))
        in_cutoff_range = shiftright(order_key, shift) == col("end")
    return cutoffs
