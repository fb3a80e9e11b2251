"""Upsample or downsample documents so that each source contributes a target share of the training tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.columns import token_count, uniform, unique_column_name
from opslake.operators.frames import with_sql_columns
from opslake.operators.joins import broadcast_if_small
from opslake.operators.ordering import with_position
from opslake.runtime import stage


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. ``size`` defaults to the whitespace-delimited token count."""
    return docs.groupBy("source").agg(
        F.sum(token_count() if size is None else size).alias("source_size")
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, ordering sources by name with nulls last."""
    ranked = with_position(
        with_sql_columns(sources, unnamed="source IS NULL"),
        "turn",
        [],
        ["unnamed", "source"],
    )
    weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("unnamed", "turn")


def plan_mixture(
    sources: DataFrame, epochs: float = 1.0, max_epochs: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` token count and sampling ``rate``, based on its ``source_size`` and ``weight``.

    The token budget is ``epochs`` times the total size and is allocated by weight. Each source is capped at
    ``max_epochs`` repetitions, and any excess is redistributed to the others. Sources with no tokens or no weight get
    no allocation. If the caps sum to less than the budget, every source is allocated its cap.
    """
    sources = stage(sources)
    weight = F.coalesce("weight", F.lit(0.0))
    size = F.col("source_size")
    token_cap = size * float(max_epochs)

    # Water-filling: each iteration either caps at least one more source or leaves tokens_per_weight unchanged.
    tokens_per_weight, capped_count = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= token_cap
        totals = sources.agg(
            F.count_if(is_capped).alias("full_sources"),
            (
                F.sum(size) * float(epochs)
                - F.sum(F.when(is_capped, token_cap).otherwise(0.0))
            ).alias("budget_left"),
            F.sum(F.when(~is_capped, weight)).alias("weight_left"),
        ).first()
        if totals.full_sources == capped_count or not totals.weight_left:
            break
        tokens_per_weight = max(
            tokens_per_weight, totals.budget_left / totals.weight_left
        )
        capped_count = totals.full_sources

    plan = sources.withColumn("target", F.least(weight * tokens_per_weight, token_cap))
    return with_sql_columns(plan, rate="coalesce(try_divide(target, source_size), 0D)")


def sample_mixture(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(``rate``) times, plus once more with probability equal to the rate's fractional part.

    Sampling hashes ``seed`` and ``doc_id``, so it is deterministic across reruns and task retries, and rows with the
    same id (including null) get the same random value. A null source is treated as its own source, and sources missing
    from ``plan`` are dropped. Empty texts are sampled at their source's rate. The output has the same columns as
    ``docs``. Text is only shuffled if the plan is too large to broadcast.
    """
    source_col, rate_col, copy_col = (
        unique_column_name(docs, name) for name in ("planned_source", "rate", "copy")
    )
    rates = broadcast_if_small(
        plan.selectExpr(f"source AS {source_col}", f"rate AS {rate_col}")
    )
    docs_with_rates = docs.join(rates, F.col("source").eqNullSafe(F.col(source_col)))
    base_copies = F.floor(rate_col)
    copies = base_copies + (
        uniform(seed, "doc_id") < F.col(rate_col) - base_copies
    ).cast("int")
    return docs_with_rates.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    ).drop(source_col, rate_col, copy_col)
