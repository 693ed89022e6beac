"""Resample sources to target mixture weights using Pareto order sampling (Rosén 1997).

Each source has a target word count. Its documents are first replicated as many times as the whole source fits into that
target. The remainder is filled by a sample with a fixed word budget: documents are ranked by random odds divided by
inclusion odds, and selected in rank order as long as doing so moves the source closer to its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.frames import nested_literal, prepare_lookup_table
from wildgrid.llm.text import WORD_PATTERN
from wildgrid.sources.scratch import materialise

_RANK_BINS = 4096


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = doc_sizes.select("source").distinct().repartitionByRange(order)
    sources = materialise(sources.withColumn("part", F.spark_partition_id()))
    counts = sources.groupBy("part").count()
    offsets = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"),
    )
    source_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.get(
        nested_literal(list(weight_cycle), "array<double>"),
        (source_index % len(weight_cycle)).cast("int"),
    )
    # The offsets table is safe to broadcast: it has one row per partition.
    return sources.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


class SourceMix:
    """A sampling plan that sets each document's copy count, using only its ``doc_id``, ``source`` and ``size``.

    The word budget is ``budget_ratio`` times the total document size, split across sources by their ``weight`` in
    ``weights``. Sources without a weight get no budget. Each target is capped at ``max_copies`` times the size of its
    source, and the excess is redistributed.

    The probability of an extra copy grows with the logarithm of the document size, which favours complete texts over
    fragments. Each source ends up within half a document of its target. A null source is treated like any other.
    Rows with the same id, source and size, including null ids, share a random draw and are sampled together. Null and
    empty texts have size 0 and add no words; a source containing only those gets no copies. Other columns are ignored,
    and empty input produces an empty mix.
    """

    def __init__(
        self,
        doc_sizes: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ):
        self._seed = seed
        doc_sizes = doc_sizes.select("doc_id", "source", "size")
        quotas = prepare_lookup_table(
            _compute_quotas(doc_sizes, weights, budget_ratio, max_copies)
        )
        ranked = _join_on_source(doc_sizes, quotas).select(
            "source", "size", "remainder", self._rank().alias("rank")
        )
        self._plan = prepare_lookup_table(
            _join_on_source(
                quotas, _compute_rank_cutoffs(ranked.filter("remainder > 0"))
            )
        )

    def allot(self, doc_sizes: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row."""
        rows = _join_on_source(doc_sizes.select("doc_id", "source", "size"), self._plan)
        return rows.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            self._copies().alias("copies"),
        )

    def take(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return each row, unchanged, once per planned copy. Texts are only shuffled if there are many sources."""
        rows = docs.select(
            "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
        )
        repeats = F.explode(F.array_repeat(F.lit(True), self._copies()))
        return _join_on_source(rows, self._plan).select("row", repeats).select("row.*")

    def _copies(self) -> Column:
        return (
            F.col("whole") + F.when(self._rank() < F.col("cutoff"), 1).otherwise(0)
        ).cast("int")

    def _rank(self) -> Column:
        """Return the Pareto rank q / (1 + q), where q is random odds over inclusion odds. Probability 1 gives rank 0."""
        row_hash = F.xxhash64(
            F.lit(self._seed), "doc_id", "source", F.col("size").cast("bigint")
        )
        uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
        inclusion_prob = F.least(
            F.lit(1.0), F.col("chance_per_appeal") * _sampling_weight()
        )
        return (
            uniform
            * (1 - inclusion_prob)
            / (uniform * (1 - inclusion_prob) + inclusion_prob * (1 - uniform))
        )


def _sampling_weight() -> Column:
    return F.log(F.col("size") + 2)


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "same_source")
    return df.join(
        lookup, F.col("source").eqNullSafe(F.col("same_source")), "left"
    ).drop("same_source")


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Compute each source's target and split it into ``whole`` copies and a ``remainder`` in words."""
    # Sum integers so that the result does not depend on row order.
    weighted_size = F.sum(
        F.round(F.col("size") * _sampling_weight()).cast("bigint")
    ).alias("appeal")
    sources = doc_sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"), weighted_size
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialise(_join_on_source(sources, weights).fillna({"weight": 0.0}))
    cap = F.col("source_size") * max_copies
    target = F.least(
        cap.cast("double"),
        F.col("weight") * _solve_words_per_weight(sources, cap, budget_ratio),
    )
    full_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    remainder = target - full_copies * F.col("source_size")
    prob_scale = F.coalesce(F.try_divide(remainder, "appeal"), F.lit(0.0))
    columns = {
        "target": target,
        "whole": full_copies,
        "remainder": remainder,
        "chance_per_appeal": prob_scale,
    }
    return sources.withColumns(columns).drop("weight", "appeal")


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_ratio: float
) -> float:
    """Find the words per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_words = F.sum("source_size") * budget_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        )
        next_level = sources.agg(
            F.try_divide(remaining_words.cast("double"), uncapped_weight.cast("double"))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute the rank cutoff for each source; documents ranked below it are sampled.

    A histogram of the ranks locates the bin containing the cutoff, which avoids sorting an entire source.
    """
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * _RANK_BINS))
    bins = ranked.groupBy("source", "remainder", "bin").agg(
        F.sum("size").alias("words")
    )
    bins = bins.withColumn(
        "wanted", F.col("remainder") - _cumulative_words_before("bin")
    )
    cutoff_bins = bins.filter("wanted > 0 AND wanted <= words").selectExpr(
        "source", "bin AS last_bin", "wanted"
    )
    ranks = (
        _join_on_source(ranked, prepare_lookup_table(cutoff_bins))
        .filter("bin = last_bin")
        .groupBy("source", "bin", "wanted", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "too_many",
            _cumulative_words_before("rank") + F.col("words") / 2 > F.col("wanted"),
        )
    )
    cutoff = F.when(F.col("too_many"), F.col("rank")).otherwise(
        (F.col("bin") + 1) / _RANK_BINS
    )
    return ranks.groupBy("source").agg(F.min(cutoff).alias("cutoff"))


def _cumulative_words_before(order_col: str) -> Column:
    return F.sum("words").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "words"
    )
