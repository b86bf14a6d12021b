"""Corpus sampling to target weights over a hierarchy, such as domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight.
Any allocation above a child's capacity is redistributed to its siblings, and moves further up the
tree only when all siblings are at capacity. Each leaf then samples its documents epoch by epoch, in
a different seeded order each time, up to and including the document that fills its budget.

Only token counts are shuffled. Each leaf's sample is defined by a number of full epochs and a
cutoff for the final partial epoch, so the texts only need to be scanned and replicated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from counterweight.functions.columns import nested_literal, unique_column_name
from counterweight.functions.randomness import DEFAULT_SEED, random_bits
from counterweight.llm.hot_keys import look_up
from counterweight.llm.texts import WHITE_SPACE, text_or_empty
from counterweight.operators.ordering import range_partitioned_totals
from counterweight.workspace import frees_scratch, materialize


def word_count(text: Column | str = "text") -> Column:
    """Count the tokens in a text, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(f"[^{WHITE_SPACE}]+")).cast("long")


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping key and the relative weights of sibling groups.

    Unlisted groups and the null group use the default weight ``others``.
    """

    group: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.others]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, group_name: Column) -> Column:
        """Look up a group's weight, falling back to ``others``."""
        configured = try_element_at(
            nested_literal(dict(self.weights), "map<string, double>"), group_name
        )
        return coalesce(configured, lit(float(self.others)))


@dataclass(frozen=True)
class Mixture:
    """A sampling configuration: hierarchy levels (top first), token count expression and budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    Each document is sampled at most ``max_epochs`` times, and zero-weight groups are excluded. The
    budget is capped at the number of tokens available under these constraints.
    """

    levels: Sequence[MixtureLevel]
    tokens: Column = field(default_factory=word_count)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = DEFAULT_SEED

    def budgets(self, docs: DataFrame) -> DataFrame:
        """Return ``path``, ``n_tokens`` and ``budget`` for each leaf eligible for sampling."""
        return self._budgets(self._sizes(docs))

    @frees_scratch
    def draw(self, docs: DataFrame, epoch_column: str | None = None) -> DataFrame:
        """Sample the mixture, returning each row with all its columns once per sampled epoch.

        If ``epoch_column`` is set, it receives the zero-based epoch. Each leaf exceeds its budget
        by less than one document. Rows within an epoch are ordered by a hash of the seed, epoch and
        ``doc_id``, so rows in a leaf with the same or a null id are sampled together. Zero-token
        documents use no budget and are sampled if they sort before the cutoff. A leaf containing
        only zero-token documents produces no rows.
        """
        doc_sizes = materialize(self._sizes(docs))
        leaves = materialize(self._budgets(doc_sizes)).selectExpr(
            "path", "budget div n_tokens AS whole_epochs", "budget % n_tokens AS rest"
        )
        rules = leaves.join(self._cut_offs(doc_sizes, leaves), "path", "left")
        rules = rules.select("path", struct("whole_epochs", "cut_off"))

        temp_col = unique_column_name(docs, "_rule")
        with_rules = look_up(docs, self._path(), rules, temp_col, "doc_id")
        rule = col(temp_col)
        in_partial_epoch = when(
            self._order(rule.whole_epochs) <= rule.cut_off, 1
        ).otherwise(0)
        n_epochs = (rule.whole_epochs + in_partial_epoch).cast("int")
        sampled = with_rules.withColumn(
            temp_col, explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        return (
            sampled.withColumn(epoch_column, col(temp_col)) if epoch_column else sampled
        ).drop(temp_col)

    def _path(self) -> Column:
        groups = [level.group for level in self.levels]
        return array(
            *[(col(g) if isinstance(g, str) else g).cast("string") for g in groups]
        )

    def _order(self, epoch: Column) -> Column:
        return random_bits("epoch", self.seed, epoch, "doc_id")

    def _sizes(self, docs: DataFrame) -> DataFrame:
        n_tokens = greatest(self.tokens.cast("long"), lit(0))
        return docs.select(
            self._path().alias("path"), "doc_id", n_tokens.alias("n_tokens")
        )

    def _budgets(self, doc_sizes: DataFrame) -> DataFrame:
        weights = [
            level.weight(col("path")[depth]) for depth, level in enumerate(self.levels)
        ]
        is_eligible = array_min(array(*weights)) > 0
        capacity = when(is_eligible, col("n_tokens") * self.max_epochs).otherwise(0)
        leaves = doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("n_tokens"))
        leaves = materialize(leaves.withColumn("supply", capacity))
        corpus_tokens, total_capacity = (
            leaves.agg(F.sum("n_tokens"), F.sum("supply")).fillna(0).first()
        )
        total_budget = self.total_tokens
        if total_budget is None:
            total_budget = int(corpus_tokens * self.corpus_share)

        leaves, parents = leaves.filter("supply > 0"), None
        for depth, weight in enumerate(weights):
            nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
                F.sum("n_tokens").alias("n_tokens"), F.sum("supply").alias("supply")
            )
            nodes = nodes.withColumns(
                {"parent": F.slice("path", 1, depth), "weight": weight}
            )
            if parents is None:
                nodes = nodes.withColumn(
                    "to_share", lit(min(total_budget, total_capacity))
                )
            else:
                parent_budgets = parents.selectExpr(
                    "path AS parent", "budget AS to_share"
                )
                nodes = nodes.join(parent_budgets, "parent")
            parents = _allocate_tokens(nodes)
        return parents.select("path", "n_tokens", "budget")

    def _cut_offs(self, doc_sizes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Return the inclusive sort key cutoff for each leaf with a partial final epoch."""
        partial_epochs = leaves.filter("rest > 0").select(
            "path", struct("whole_epochs", "rest")
        )
        joined = look_up(
            doc_sizes, col("path"), partial_epochs, "leaf", "doc_id"
        ).dropna(subset="leaf")
        sort_key = self._order(col("leaf.whole_epochs")).alias("place")
        key_totals = joined.groupBy("path", "leaf.rest", sort_key).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        running_totals = range_partitioned_totals(
            key_totals, ["path"], ["place"], ["n_tokens"]
        )
        selected = running_totals.filter("n_tokens_through - n_tokens < rest")
        return selected.groupBy("path").agg(F.max("place").alias("cut_off"))


def _allocate_tokens(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weight into integer shares, capped at each child's capacity.

    This is weighted water-filling, with one row per sibling in each window partition. Siblings are
    sorted by capacity-to-weight ratio. Those before a split point are filled to capacity, and the
    rest share the remaining budget. The correct split point maximises their tokens per unit weight.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("supply") / col("weight"), "path"
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    running_window = sibling_window.rowsBetween(start, 0)
    full_window = sibling_window.rowsBetween(start, end)
    reverse_window = (
        Window.partitionBy("parent").orderBy(desc("turn")).rowsBetween(start, 0)
    )

    prior_capacity = F.sum("supply").over(running_window) - col("supply")
    nodes = nodes.withColumns(
        {"turn": row_number().over(sibling_window), "before": prior_capacity}
    )
    rate = (col("to_share") - col("before")) / F.sum("weight").over(reverse_window)
    share = least(F.max("rate").over(full_window) * col("weight"), col("supply"))
    nodes = nodes.withColumn("rate", rate).withColumn("share", floor(share))

    has_capacity = col("share") < col("supply")
    remainder = col("to_share") - F.sum("share").over(full_window)
    gets_extra_token = has_capacity & (
        count_if(has_capacity).over(running_window) <= remainder
    )
    return nodes.withColumn("budget", col("share") + gets_extra_token.cast("long"))
