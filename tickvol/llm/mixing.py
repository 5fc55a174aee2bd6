"""Resample sources to target weights, with a cap on the number of epochs per source.

Only native Spark expressions are used. Window functions run over aggregates only, and text is not
shuffled as long as the per-source plan is small enough to broadcast.

Sizes are word counts, and a null text has size 0. A null ``source`` is treated as its own source,
and sources without a positive weight are excluded. Rows with the same id and text are sampled
together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    inline,
    least,
    lit,
    nanvl,
    shiftright,
    struct,
    try_add,
    try_divide,
    when,
    xxhash64,
)

from tickvol.frames import BROADCAST_ROWS
from tickvol.llm.documents import pack_rows, unpack_rows, word_count
from tickvol.llm.staging import scratch, materialize

_STRATUM_BITS = 16

Weights = Callable[[Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """``weights`` maps a column of source names to their weights, which need not sum to 1.

    The mix targets ``volume`` times the corpus word count, with each source capped at
    ``max_epochs`` times its own. If the caps sum to less than that target, each source gets its cap.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive"
            )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        row_number = F.row_number().over(
            _global_window(source).orderBy(source.asc_nulls_last())
        )
        return lit([float(weight) for weight in cycle])[(row_number - 1) % len(cycle)]

    return get_weight


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Each source is repeated for as many full epochs as fit in its target. The remainder is sampled
    in seeded hash order, so the resulting word count is within half a document of the target.
    """
    sample_hash = xxhash64(lit(settings.seed), "doc_id", "text").alias("draw")
    packed = pack_rows(
        docs,
        struct("source").alias("key"),
        word_count("text").alias("size"),
        sample_hash,
    )
    with scratch(docs.sparkSession, "mix") as stage:
        doc_sizes = stage(packed.drop("row"))
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        targets = stage(_water_fill(sources, settings))
        plan = materialize(
            targets.join(_compute_sampling_cutoffs(doc_sizes, targets), "key", "left"),
            "mix-plan",
        )
    planned = packed.join(
        broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan, "key"
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    planned = planned.withColumn("copies", col("epochs") + extra_copy)
    return unpack_rows(planned, ["size", "source_size", "target", "copies"])


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the planned number of copies of each document, with its columns unchanged."""
    planned = plan_mix(
        pack_rows(docs, *map(col, ["doc_id", "text", "source"])), settings
    )
    return planned.select(inline(array_repeat("row", col("copies").cast("int"))))


def _global_window(any_column: Column) -> WindowSpec:
    return Window.partitionBy(xxhash64(any_column) * 0)


def _water_fill(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a ``remainder`` in words.

    Sources reach their caps in order of cap-to-weight ratio. Each row is one water-filling step:
    its level is the allocation per unit of weight when all preceding sources are capped and the
    rest share the remaining budget. Capping a source that exceeds its cap raises the level, while
    capping any other lowers it, so the maximum level gives the final allocation.
    """
    weighted = sources.withColumn(
        "weight", settings.weights(col("key.source")).cast("double")
    )
    weight = when(nanvl("weight", lit(0.0)) > 0, col("weight")).otherwise(0.0)
    size = col("source_size")
    cap = when(weight > 0, size * float(settings.max_epochs)).otherwise(0.0)

    window = _global_window(col("key"))
    asc_window = window.orderBy(try_divide(cap, weight), "key")
    capped_words = F.sum(cap).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = window.orderBy(try_divide(cap, weight).desc(), desc("key"))
    uncapped_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = F.sum(size).over(window) * float(settings.volume) - coalesce(
        capped_words, lit(0.0)
    )
    levels = weighted.withColumn("level", try_divide(remaining_budget, uncapped_weight))

    allocated = levels.withColumn(
        "target", least(cap, weight * F.max("level").over(window))
    )
    epochs = coalesce(floor(try_divide("target", size)), lit(0))
    remainder = (col("target") - epochs * size).alias("remainder")
    return allocated.select("key", size, "target", epochs.alias("epochs"), remainder)


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``last_draw``, the inclusive hash cutoff that fills each source's remainder.

    Word counts are first aggregated into strata by hash prefix. Only the stratum containing the
    cutoff, about 1/65,536 of the source, is then sorted by the full hash.
    """
    stratified = doc_sizes.withColumn("stratum", shiftright("draw", 64 - _STRATUM_BITS))

    def with_words_before(df: DataFrame, order_column: str) -> DataFrame:
        sums = df.groupBy("key", order_column).agg(F.sum("size").alias("words"))
        running_total = F.sum("words").over(
            Window.partitionBy("key").orderBy(order_column)
        )
        return sums.withColumn("before", running_total - col("words"))

    strata = with_words_before(stratified, "stratum").join(targets, "key")
    cutoff_strata = strata.where(
        "before < remainder AND remainder <= before + words"
    ).select("key", "stratum", (col("remainder") - col("before")).alias("missing"))
    candidates = stratified.join(cutoff_strata, ["key", "stratum"], "semi")
    draws = with_words_before(candidates, "draw").join(cutoff_strata, "key")
    reduces_error = col("before") + col("words") / 2 < col("missing")
    cutoff = coalesce(
        F.max(when(reduces_error, col("draw"))), try_add(F.min("draw"), lit(-1))
    )
    return draws.groupBy("key").agg(cutoff.alias("last_draw"))
