"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated for a few epochs. A draw finishes at a
virtual time: the words that its source has given up to and including it, over the source's weight.
The mix is all draws in the order of that time, cut off at the budget. So every stretch of the mix
has the target proportions, and a source that runs out leaves its share to the others by weight.

Everything is done with DataFrame functions, and only ids and sizes are sorted. A source may hold
any share of the rows, and there may be any number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.running_totals import with_exclusive_prefix_sums
from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize

_HASH_COLUMNS = ["high", "low"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in turn, by code point and with null last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_prefix_sums(
        sources, [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


@dataclass(frozen=True)
class MixturePlan:
    """A planned mix of ``docs``: each document's place in its queue, and the draws taken."""

    docs: DataFrame
    seed: int
    queued: DataFrame
    draws: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> Self:
        """Draw whole documents for at most ``budget`` words, by default as many as they all have.

        ``weights`` gives each ``source`` its ``weight``; several rows for a source add up, and one
        without a positive weight is not drawn. Null is a source like any other. A document is drawn
        at most ``max_epochs`` times, and never if its text is null or has no word. Rows that agree
        in id, source and text are one document, also if the id is null. Draws that finish together
        go in the order of their sources. The same rows and ``seed`` always give the same mix,
        whatever other columns they have, and an empty table gives an empty one.
        """
        size = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
            "long"
        )
        described = docs.select(
            "doc_id", _source_join_key(), _lot(seed), size.alias("size")
        )
        sized = materialize(described.distinct())
        sources, budget = _allocate_budget(sized, weights, budget, max_epochs)

        in_queues = join_lookup(sized, sources, ["queue"])
        queued = materialize(
            with_exclusive_prefix_sums(in_queues, ["queue", "lot"], start=F.col("size"))
        )
        epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
        finish = "(epoch * source_size + start - queue_start + size) / weight AS finish"
        offered = queued.filter("size > 0 AND weight > 0").select("*", epochs)
        offered = offered.selectExpr("lot", "size", "epoch", "start", finish)
        ordered = with_exclusive_prefix_sums(
            offered, ["finish", "start", "epoch"], position=F.col("size")
        )
        draws = ordered.filter(F.col("position") + F.col("size") <= budget)
        return cls(docs, seed, queued, draws.select("lot", "epoch", "position"))

    def shares(self) -> DataFrame:
        """Per document: its ``size`` in words, how often it is drawn and the words so ``taken``.

        Beside these stand its ``source``, the ``source_size`` and the source's ``target``.
        """
        counts = self.draws.groupBy("lot").count()
        return self.queued.join(counts, "lot", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * zeroifnull(count) AS taken",
            "zeroifnull(count) AS n_draws",
            "queue.source AS source",
        )

    def documents(self) -> DataFrame:
        """One row per draw, with the document's columns, its ``epoch`` and its ``position``.

        The position is the number of words before the draw, so it orders the mix. Columns of these
        two names are replaced.
        """
        docs = self.docs.drop("epoch", "position")
        # A struct key would be cast for the join, which would shuffle every text a second time.
        rows = docs.select(_lot(self.seed), F.struct("*").alias("row")).select(
            "lot.*", "row"
        )
        draws = self.draws.select("lot.*", "epoch", "position")
        copy = F.row_number().over(
            Window.partitionBy(*_HASH_COLUMNS).orderBy(*_HASH_COLUMNS)
        )
        once = rows.withColumn("copy", copy).filter("copy = 1")
        return once.join(draws, _HASH_COLUMNS).select("row.*", "epoch", "position")


def _source_join_key() -> Column:
    """The source inside a struct, where null joins like any other value."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _lot(seed: int) -> Column:
    """128 hashed bits that shuffle the documents and tell them apart."""
    parts = [F.xxhash64(name) for name in ("doc_id", "source", "text")]
    halves = (
        F.xxhash64(F.lit(seed), F.lit(half), *parts).alias(half)
        for half in _HASH_COLUMNS
    )
    return F.struct(*halves).alias("lot")


def _allocate_budget(
    sized: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Each queue's size, weight and target, with the words of all earlier queues; and the budget.

    The targets are ``min(level * weight, cap)`` at the level where they add up to the budget. For
    each source, assume that just those are capped that run out before it. Every such assumption
    gives at most the true level, and one of them is right, so the level is their maximum.
    """
    usable = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    by_queue = usable.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(by_queue, "queue", "left").fillna({"weight": 0.0}))
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = (total_size or 0) if budget is None else budget

    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    by_exhaustion = [cap / weight, "queue"]
    drawn = with_exclusive_prefix_sums(
        sources.filter(weight > 0), by_exhaustion, capped=cap, gone=weight
    )
    weight_left = F.greatest(F.lit(total_weight) - F.col("gone"), weight)
    level = drawn.agg(F.max((budget - F.col("capped")) / weight_left)).first()[0] or 0.0

    aimed = sources.withColumn("target", F.least(weight * level, cap.cast("double")))
    return (
        with_exclusive_prefix_sums(aimed, ["queue"], queue_start=F.col("source_size")),
        budget,
    )
