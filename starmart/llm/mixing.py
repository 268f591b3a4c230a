"""Source mixing by weighted fair queueing, using only built-in DataFrame functions.

Each source is a queue of its documents in random order, which restarts when it is exhausted. A
document's virtual finish time is its source's cumulative token count up to and including it,
divided by the source's target. Merging all queues in that order keeps every prefix of the mix at
the target proportions, so the mix can simply be truncated at the token budget.

Only ids and sizes are shuffled. Running totals are computed over evenly sized ranges of the sort
order, so a source of any size is distributed across all tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    join_annotations,
    pack_columns,
    unpack_columns,
    word_count,
)
from starmart.operators.frames import join_null_safe
from starmart.operators.windows import SlicedWindows, add_row_numbers
from starmart.scratch import materialize

Weights = DataFrame | Callable[[DataFrame], DataFrame]

_DOCUMENT_KEYS = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    `sources` has each `source` with its `weight`, `source_size` and `target`. `schedule` has one
    row per sampled copy of a document, with its zero-based `epoch` and token offset `mix_start`.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `size`, source statistics, sampled `copies` and tokens `taken`."""
        copy_counts = self.schedule.groupBy(*_DOCUMENT_KEYS).agg(
            F.count("*").alias("copies")
        )
        doc_stats = join_null_safe(
            self.sizes, copy_counts, _DOCUMENT_KEYS, "left"
        ).fillna({"copies": 0})
        enriched = join_null_safe(doc_stats, self.sources, ["source"], "left")
        sampled_tokens = F.col("copies") * F.col("size")
        return enriched.withColumn("taken", sampled_tokens).drop("text_hash", "rows")

    def rows(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy, with `epoch` and `mix_start`."""
        samples_by_doc = self.schedule.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list(F.struct("epoch", "mix_start")).alias("uses")
        )
        keyed_docs = pack_columns(self.documents, **_identity())
        if not self.sizes.where(F.col("rows") > 1).isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(_DOCUMENT_KEYS)
        sampled = join_annotations(
            keyed_docs, samples_by_doc, _DOCUMENT_KEYS, "inner"
        ).select("row", F.inline("uses"))
        return unpack_columns(
            sampled, epoch=F.col("epoch"), mix_start=F.col("mix_start")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` tokens, defaulting to the size of the corpus.

    `documents` has `doc_id`, `source` and `text`. `size` is a row's token count and defaults to its
    word count. `weights` is a DataFrame of `source` and `weight`, or a function that builds one
    from the DataFrame of sources. The budget is allocated by weight, with each source capped at
    `max_epochs` times its size; the excess is redistributed to the others by weight. The mix is
    deterministic for a given `seed`.

    Null is a valid source and a valid id. Empty documents and sources without a positive weight are
    never sampled. Rows are deduplicated by id, source and text, which also break ties in finish
    time. Other columns do not affect the plan, and empty input produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    sizes = materialize(
        pack_columns(documents, **_identity(), size=size)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.max("size").alias("size"), F.count("*").alias("rows"))
    )
    sources = _with_weights(sizes, weights)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = _with_targets(sources, budget, max_epochs)

    eligible_docs = join_null_safe(sizes, sources, ["source"], "inner").where(
        "size > 0 and target > 0"
    )
    doc_epochs = eligible_docs.select(
        *_DOCUMENT_KEYS,
        "size",
        "target",
        F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"),
    ).withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash"))
    finish_times = SlicedWindows(["source"]).running(
        doc_epochs,
        ["epoch", "lot", "doc_id", "text_hash"],
        sums={"sent": F.col("size")},
    )
    finish_times = finish_times.select(
        *_DOCUMENT_KEYS, "epoch", "size", F.expr("sent / target").alias("finish_time")
    )
    interleaved = SlicedWindows([]).running(
        finish_times,
        ["finish_time", *_DOCUMENT_KEYS, "epoch"],
        sums={"mix_end": F.col("size")},
    )
    schedule = interleaved.where(F.col("mix_end") <= budget).select(
        *_DOCUMENT_KEYS,
        "epoch",
        "finish_time",
        F.expr("mix_end - size").alias("mix_start"),
    )
    return MixPlan(documents, sizes, sources, schedule)


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a function assigning `weights` round-robin to sources (code point order, null last)."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_numbers(
            sources, [F.col("source").asc_nulls_last()], "rank", start=0
        )
        weight = F.lit(list(map(float, weights)))[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.select("source", weight.alias("weight"))

    return assign_weights


def _identity() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }


def _with_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weights_df = weights if isinstance(weights, DataFrame) else weights(sources)
    source_weights = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(sources, source_weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    return materialize(weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))))


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise tokens per unit weight until no new source is capped."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * rate
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * rate)
            )
        rate = max(rate, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_n_capped = n_capped
