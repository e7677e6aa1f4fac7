"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.3 times its size contributes one full copy of every document, plus a
sample for the remaining 0.3. To sample, documents are ranked by their random odds divided by their
inclusion odds and selected in rank order until the target word count is reached. Unlike Bernoulli
sampling, this misses the target by at most half a document.

To avoid a full sort, a source's n ranks are aggregated into about √n bands, and only the band
containing the cutoff is sorted. The result is one cutoff per source, so texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from strayscan.llm.frames import WORD, nest_columns, text_or_empty, unnest_columns
from strayscan.operators.grouping import Grouping
from strayscan.sources.scratch import ScratchTables, materialize

BUDGET = 1.5
MAX_COPIES = 2
WEIGHT_CYCLE = (5, 2, 1)
SEED = 22

_SOURCE_GROUPING = Grouping(("source",))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each row (`doc_id`, `text`, `source`) to include in the mix.

    Allocates `budget` times the total word count across sources in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_copies` times the source size, and the
    excess is redistributed by weight. Within a source, a document's inclusion probability is
    proportional to `priority`, which defaults to its size.

    Adds `size` (in words), `source_size`, the source's `target`, `n_copies` and `taken` (total
    words across those copies), overwriting columns of the same name. The result is deterministic
    for the same rows and seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and texts that are null or have no words are never selected. A null or negative
    priority ranks last. Rows with the same id and text are counted separately but tie in rank, so
    they are selected or skipped together. Empty input produces empty output.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, priority, seed)
    plan = plan.withColumn("taken", col("n_copies") * col("size"))
    return unnest_columns(plan, "size", "source_size", "target", "n_copies", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per copy selected by `plan_mix`, with a 1-based `copy_no`."""
    plan = _build_mix_plan(docs, weights, budget, max_copies, priority, seed)
    copy_numbers = F.slice(
        sequence(lit(1), lit(max_copies)), 1, col("n_copies").cast("int")
    )
    return unnest_columns(plan.withColumn("copy_no", explode(copy_numbers)), "copy_no")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    order = asc_nulls_last("source")
    partition_id = spark_partition_id().alias("part")
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(sources.select("source", partition_id))
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    index = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = lit([float(value) for value in cycle])[(index % len(cycle)).cast("int")]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    rows = docs.select(
        nest_columns(docs.columns),
        "source",
        size.alias("size"),
        greatest(size if priority is None else priority, lit(0.0)).alias("priority"),
        (uniform / (1 - uniform)).alias("random_odds"),
    )
    with ScratchTables() as scratch:
        doc_stats = scratch.store(rows.drop("row"))
        sources = scratch.store(_source_totals(doc_stats, weights))
        by_source = _SOURCE_GROUPING.counted_in(sources)
        sources = _with_targets(sources, budget, max_copies)
        cutoffs = _compute_rank_cutoffs(
            by_source.attach(doc_stats, sources, size="n_docs"), by_source
        )
        sources = materialize(_left_join_on_source(sources, cutoffs))
    extra_copy = coalesce(_pareto_rank() <= col("cutoff"), lit(False)).cast("bigint")
    n_copies = when(col("size") > 0, col("whole_copies") + extra_copy).otherwise(0)
    return by_source.attach(rows, sources, size="n_docs").withColumn(
        "n_copies", n_copies
    )


def _source_totals(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    # Decimal sums are exact, so ranks do not depend on row order.
    mass = F.sum((col("size") * col("priority")).cast("decimal(38, 9)")).cast("double")
    totals = doc_stats.groupBy("source").agg(
        count("*").alias("n_docs"),
        F.sum("size").alias("source_size"),
        mass.alias("mass"),
    )
    max_weights = weights.groupBy("source").agg(
        F.max(nanvl("weight", lit(0.0))).alias("weight")
    )
    return _left_join_on_source(totals, max_weights).withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling until the budget is spent or every source is capped."""
    size = col("source_size")
    weight = col("weight")
    level, n_capped = 0.0, None
    while True:
        is_capped = weight * level >= max_copies * size
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(size).alias("all_words"),
            F.sum(when(is_capped, max_copies * size).otherwise(0)).alias("spent"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        n_capped = totals.n_full
        level = max(
            level, (budget * totals.all_words - totals.spent) / totals.open_weight
        )
    target = least(weight * level, max_copies * size)
    whole_copies = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.withColumns(
        {
            "target": target,
            "whole_copies": whole_copies,
            "sample_size": target - whole_copies * size,
        }
    )


def _pareto_rank() -> Column:
    """Return the Pareto rank q / (1 + q), where q is random odds divided by inclusion odds.

    The rank is 0 when inclusion is certain and 1 when the inclusion probability is zero.
    """
    prob = try_divide(col("sample_size") * col("priority"), col("mass"))
    numerator = col("random_odds") * (1 - prob)
    return (
        when(prob >= 1, 0.0)
        .when(prob > 0, numerator / (numerator + prob))
        .otherwise(1.0)
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, by_source: Grouping) -> DataFrame:
    """Find the rank cutoff per source that brings the sample closest to its target size."""
    ranked = doc_stats.filter("size > 0 AND sample_size > 0").withColumn(
        "rank", _pareto_rank()
    )
    ranked = ranked.withColumn("band", floor(col("rank") * sqrt("n_docs")))

    def with_remaining_budget(
        df: DataFrame, order_col: str, budget_col: str
    ) -> DataFrame:
        """Sum sizes by `order_col` and add the budget remaining before each group as `room`."""
        totals = df.groupBy("source", "n_docs", budget_col, order_col).agg(
            F.sum("size").alias("size")
        )
        spent = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")
        return totals.withColumn("room", col(budget_col) - spent)

    last_band = with_remaining_budget(ranked, "band", "sample_size").filter(
        "room > 0 AND room <= size"
    )
    last_band = last_band.selectExpr(
        "source", "band AS last_band", "room", "n_docs AS n_rows"
    )
    last_band_docs = by_source.attach(ranked, last_band, size="n_rows").filter(
        "band = last_band"
    )
    ranks = with_remaining_budget(last_band_docs, "rank", "room")
    max_selected_rank = F.max(when(col("size") <= 2 * col("room"), col("rank")))
    below_min_rank = F.min("rank") * (1 - 2.0**-52) - 2.0**-1000
    return ranks.groupBy("source").agg(
        coalesce(max_selected_rank, below_min_rank).alias("cutoff")
    )


def _left_join_on_source(sources: DataFrame, other: DataFrame) -> DataFrame:
    other = other.withColumnRenamed("source", "same_source")
    return sources.join(other, expr("source <=> same_source"), "left").drop(
        "same_source"
    )
