"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count through that document, divided by the source's target. Sorting by that
time keeps the sources in their target proportions throughout the mixture, so it can be truncated at
the budget. Prefix sums are computed over range partitions, so no source has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from stayline.llm.frames import (
    range_partition,
    salted_left_join,
    row_key,
    stored,
    with_prefix_sums,
    unique_column_name,
)
from stayline.llm.spans import word_count


@dataclass(frozen=True)
class DataMixture:
    """A deterministic weighted mixture of documents, with sizes measured in words.

    A null source is treated as a separate source. Documents with no words, including null texts, are
    never sampled. Rows are deduplicated on id, source and text; ids may be null or non-unique.
    Ties in finish time are broken by hash. Empty input gives an empty mixture.

    Attributes:
        weights: Either a mapping from source name to weight, where unlisted sources get 0, or a
            sequence of weights assigned cyclically to the sources in sorted order, with null last.
        budget_share: The word budget, as a multiple of the corpus word count.
        max_epochs: The maximum number of times a document may be sampled. A source's target is capped at
            this multiple of its size, and the excess is redistributed to the other sources by weight.
    """

    docs: DataFrame
    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )

    def documents(self) -> DataFrame:
        """Return the mixture in training order, with one full row for each time a document is sampled.

        Adds `epoch`, the document's zero-based repetition index, and `position`, its word offset in the
        mixture. Existing columns with these names are overwritten.
        """
        join_key = unique_column_name(self.docs, "row")
        docs = (
            self.docs.withColumn(join_key, self._row)
            .drop("epoch", "position")
            .dropDuplicates([join_key])
        )
        positions = self._schedule.select(
            col("row").alias(join_key), "epoch", "position"
        )
        return docs.join(positions, join_key).drop(join_key).orderBy("position")

    def report(self) -> DataFrame:
        """Return each document's id, `size`, `source_size`, source `target` and sampled word count (`taken`)."""
        sampled_words = self._schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return self._targeted.join(sampled_words, "row", "left").select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    @property
    def _row(self) -> Column:
        return row_key(self.id_column, self.text_column, self.source_column)

    @cached_property
    def _sizes(self) -> DataFrame:
        """Keys and word counts of the distinct documents. `source` is a non-null struct that sorts null names last."""
        source_name = col(self.source_column)
        sizes = self.docs.select(
            col(self.id_column).alias("id"),
            self._row.alias("row"),
            struct(
                source_name.isNull().alias("unnamed"), source_name.alias("name")
            ).alias("source"),
            word_count(col(self.text_column)).alias("size"),
        )
        return stored(sizes.distinct(), "sizes")

    @cached_property
    def _sources(self) -> DataFrame:
        """Each source's size and weight."""
        sources = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        if isinstance(self.weights, Mapping):
            cases = (
                when(col("source.name").eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            )
            weight = coalesce(*cases, lit(0))
        else:
            sources = with_prefix_sums(
                range_partition(sources, "source"), [], ["source"], rank=lit(1)
            )
            weight = lit(list(self.weights))[
                (col("rank") % len(self.weights)).cast("int")
            ]
        return stored(
            sources.select(
                "source", "source_size", weight.cast("double").alias("weight")
            ),
            "sources",
        )

    @cached_property
    def _totals(self) -> tuple[float, float]:
        """The budget in words, and the sum of all weights."""
        total_words, total_weight = self._sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        return self.budget_share * (total_words or 0), total_weight or 0.0

    @cached_property
    def _targeted(self) -> DataFrame:
        """The documents joined with their source's size and target word count.

        Targets are allocated by water-filling: each is the weight times a common level, up to the
        source's cap. Sources saturate in order of cap / weight. Each source gives a candidate level by
        assuming that exactly the sources before it are capped. No candidate overestimates the true
        level and one equals it, so the maximum is used.
        """
        budget, total_weight = self._totals
        cap = col("source_size") * self.max_epochs
        weight = col("weight")
        active_sources = self._sources.where(weight > 0).withColumn(
            "full_at", cap / weight
        )
        order = ["full_at", "source"]
        cumulative = with_prefix_sums(
            range_partition(active_sources, *order),
            [],
            order,
            capped=cap,
            capped_weight=weight,
        )
        candidate_levels = (budget - col("capped")) / greatest(
            total_weight - col("capped_weight"), weight
        )
        level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
        targets = self._sources.select(
            "source", "source_size", least(cap, weight * level).alias("target")
        )
        return stored(
            salted_left_join(self._sizes, targets, ["source"], spread_by=["row"]),
            "targets",
        )

    @cached_property
    def _schedule(self) -> DataFrame:
        """One row per sampled document and epoch. The last is included if at least half of it fits the budget."""
        size = col("size")
        queued = (
            self._targeted.where((size > 0) & (col("target") > 0))
            .select(
                "row",
                "source",
                "size",
                "target",
                explode(lit(list(range(self.max_epochs)))).alias("epoch"),
            )
            .withColumn("draw", xxhash64(lit(self.seed), "epoch", "row"))
        )
        queue_order = ["epoch", "draw", "row"]
        offsets = with_prefix_sums(
            range_partition(queued, "source", *queue_order),
            ["source"],
            queue_order,
            sent=size,
        )
        finish_times = offsets.select(
            *queue_order, size, ((col("sent") + size) / col("target")).alias("finish")
        )
        mixture_order = ["finish", *queue_order]
        positions = with_prefix_sums(
            range_partition(finish_times, *mixture_order),
            [],
            mixture_order,
            position=size,
        )
        within_budget = col("position") + size / 2 <= self._totals[0]
        return positions.where(within_budget).select("row", "epoch", "position", "size")
