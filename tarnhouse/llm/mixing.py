"""Mix sources to target weights by allocating a token budget down a tree of domains, languages and sources.

Only a few numbers per document are shuffled. They determine each leaf's number of full epochs and a sampling cutoff
for the final partial epoch, which are then used to filter the documents without shuffling them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.names import unique_column_name
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import materialize, materialize_and_measure

MAX_EPOCHS = 2.0
# Number of leading bits of a leaf's cutoff resolved by each search pass.
_BITS_PER_PASS = 8

# The default mixture. Unlisted sources belong to the web domain, and sources within a language have equal weight.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that assigns documents to nodes, and the relative sibling weights.

    Weights need not sum to 1. Null and unlisted names also form nodes, with the `default` weight.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """Return the weight of the named node."""
        return _lookup_or_default(
            name,
            {node: float(weight) for node, weight in self.weights.items()},
            float(self.default),
        )


def default_levels() -> list[MixtureLevel]:
    """Return the default mixture levels for documents with `lang` and `source` columns."""
    domain_by_source = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    return [
        MixtureLevel(
            _lookup_or_default(F.col("source"), domain_by_source, "web"), DOMAIN_WEIGHTS
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words as a token estimate that needs no tokenizer. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    doc_id: str = "doc_id",
    epoch: str = "epoch",
) -> DataFrame:
    """Sample the mixture, returning each selected row once per zero-based `epoch` in which it is used.

    `budget` defaults to the corpus's total `tokens` and is split by `allocate_leaf_budgets`. Each leaf is read in
    epochs, each with its own order derived from `seed` and the ids. Its sample is the prefix of that stream whose token
    count is closest to its budget, the longer one on a tie. The result doesn't depend on partitioning.

    Null and negative token counts are treated as 0, and a leaf without tokens yields no rows. Rows in a leaf with the
    same id, including null, are selected or dropped together.
    """
    level_columns = [
        F.col(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    ]
    leaf = F.array(*(column.cast("string") for column in level_columns))
    token_count = F.greatest(tokens.cast("bigint"), F.lit(0))
    doc_tokens = materialize(
        docs.select(
            leaf.alias("leaf"), F.col(doc_id).alias("id"), token_count.alias("tokens")
        )
    )
    leaves, max_leaf_rows = materialize_and_measure(
        doc_tokens.groupBy("leaf").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("members")
        ),
        F.max("members"),
    )
    budgets = allocate_leaf_budgets(leaves, levels, budget, max_epochs)
    allocations = materialize(
        budgets.selectExpr(
            "leaf", "int(budget DIV tokens) AS epochs", "budget % tokens AS rest"
        )
    )
    cutoffs = allocations.join(
        _find_sampling_cutoffs(doc_tokens, allocations, seed, max_leaf_rows or 1),
        "leaf",
        "left",
    )

    key_col, plan_col, copies_col = (
        unique_column_name(docs.columns, name) for name in ("leaf", "plan", "copies")
    )
    plans = materialize(
        cutoffs.select(
            F.col("leaf").alias(key_col),
            F.struct("epochs", "cut", "inclusive").alias(plan_col),
        )
    )
    full_epochs, cutoff, inclusive = (
        F.col(plan_col)[name] for name in ("epochs", "cut", "inclusive")
    )
    sampling_key = _sampling_key(F.col(doc_id), full_epochs, seed)
    in_partial_epoch = F.when(
        (sampling_key < cutoff) | (inclusive & (sampling_key == cutoff)), 1
    ).otherwise(0)
    return (
        skew_join(docs.withColumn(key_col, leaf), plans, [key_col], spread_by=[doc_id])
        .withColumn(copies_col, full_epochs + in_partial_epoch)
        .filter(F.col(copies_col) > 0)
        .withColumn(epoch, F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1)))
        .drop(key_col, plan_col, copies_col)
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Return `leaf` (an array of node names), `tokens` and `budget` for each leaf with positive tokens and weight.

    A node's budget is capped at `max_epochs` times its tokens. Any shortfall is redistributed to its siblings by
    weight, and only the remainder they can't cover goes to the parent's siblings. If the whole corpus is too small,
    every leaf is allocated its full capacity.
    """
    if not levels or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "mixing needs a level, a positive number of epochs and a budget that isn't negative"
        )
    total_budget = F.sum("tokens") if budget is None else F.lit(budget)
    nodes = leaves.groupBy(F.slice("leaf", 1, 0).alias("leaf")).agg(
        total_budget.cast("double").alias("budget")
    )

    weights = [
        level.weight_of(F.get("leaf", depth)) for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.filter(F.least("tokens", *weights) > 0)
    for depth, weight in enumerate(weights):
        child_tokens = eligible_leaves.groupBy(
            F.slice("leaf", 1, depth + 1).alias("leaf")
        ).agg(F.sum("tokens").alias("tokens"))
        children = child_tokens.withColumns(
            {
                "parent": F.slice("leaf", 1, depth),
                "weight": weight,
                "capacity": F.col("tokens") * float(max_epochs),
            }
        ).join(nodes.select(F.col("leaf").alias("parent"), "budget"), "parent")
        nodes = _allocate_child_budgets(children)
    return nodes.withColumn("budget", F.round("budget").cast("bigint"))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split the parent's `budget` by water-filling: each child gets a shared rate times `weight`, up to `capacity`.

    Children saturate in order of capacity per weight. Each child yields a candidate rate by assuming that all preceding
    children are saturated, and the highest candidate is the correct rate.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "leaf")
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("leaf")
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    with_rates = children.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity) / F.sum("weight").over(desc_window),
    )
    child_budget = F.least(
        "capacity", F.max("rate").over(sibling_window) * F.col("weight")
    )
    return with_rates.select("leaf", "tokens", child_budget.alias("budget"))


def _sampling_key(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Return the deterministic hash that orders documents within an epoch."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _find_sampling_cutoffs(
    doc_tokens: DataFrame, allocations: DataFrame, seed: int, max_leaf_rows: int
) -> DataFrame:
    """Find the sampling key (`cut`, possibly `inclusive`) at which each leaf's partial epoch reaches `rest` tokens.

    To avoid sorting a leaf, each pass builds a token histogram over more leading bits of the sampling key, then narrows
    the search to the bin where the budget is reached.
    """
    num_passes = math.ceil(math.log2(max_leaf_rows) / _BITS_PER_PASS)
    search_ranges = allocations.withColumns(
        {"low": F.lit(-(2**63)), "high": F.lit(2**63 - 1)}
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("low")
    ) - F.col("tokens")
    for shift in [
        *(64 - _BITS_PER_PASS * pass_no for pass_no in range(1, num_passes)),
        0,
    ]:
        bins = (
            skew_join(
                doc_tokens, search_ranges.drop("tokens"), ["leaf"], spread_by=["id"]
            )
            .withColumn("lot", _sampling_key(F.col("id"), F.col("epochs"), seed))
            .filter("lot BETWEEN low AND high")
            .groupBy("leaf", "epochs", "rest", F.shiftright("lot", shift).alias("bin"))
            .agg(
                F.sum("tokens").alias("tokens"),
                F.min("lot").alias("low"),
                F.max("lot").alias("high"),
            )
        )
        search_ranges = materialize(
            bins.withColumn("rest", F.col("rest") - preceding_tokens).filter(
                "rest BETWEEN 1 AND tokens"
            )
        )
    return search_ranges.selectExpr(
        "leaf", "low AS cut", "2 * rest >= tokens AS inclusive"
    )


def _lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key),
        F.lit(default),
    )


def query_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the default mixture: one row per document and epoch, with its domain, language, source and word count."""
    levels = default_levels()
    doc_tokens = read_table(spark, folder, "documents").select(
        "doc_id",
        levels[0].name.alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(materialize(doc_tokens), levels, F.col("n_tokens"))
