"""Weighted source mixing using Pareto order sampling (Rosén 1997).

Sizes and targets are word counts. Each document first gets one guaranteed copy for every time its
entire source fits in the target. The remainder is filled by a sample with a fixed word budget:
documents are ranked by their random odds divided by their inclusion odds, and selected in that
order while they fit. Later documents that still fit fill the remaining gap, so a source deviates
from its target by at most half the size of the shortest document that did not fit.

Null or blank text has size zero and gets only the guaranteed copies. A null source is treated as a
separate source. The random draw is a hash of id, text and seed, so results are deterministic
regardless of partitioning. Rows with the same id, text and source are all counted and share one
draw, and as many of them are selected as fit. Other columns only break ties between those rows.
Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from genelean.llm.rows import doc_id, row_struct
from genelean.llm.texts import WORD
from genelean.operators.joins import LookupTable, lookup
from genelean.operators.ordered import with_running_sums
from genelean.operators.sampling import deterministic_uniform
from genelean.session import get_group_split_threshold
from genelean.workspace import checkpoint, checkpoint_measuring

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Grouping key for rows that share a random draw.
_DRAW_COLUMNS = ("group", "ranking", "size")
_PARETO_RANK_SQL = (
    "if(inclusion >= 1, 0D, try_divide(draw / (1 - draw), inclusion / (1 - inclusion)))"
)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources_df.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a round-robin weighting over the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        counts_df = sources_df.withColumns({"all": lit(True), "rows": lit(1)})
        numbered_df = with_running_sums(
            counts_df, ["all"], [asc_nulls_last("source")], ["rows"]
        )
        weight_index = ((col("rows_so_far") - 1) % len(weights)).cast("int")
        return numbered_df.select(
            *sources_df.columns,
            lit(list(map(float, weights)))[weight_index].alias("weight"),
        )

    return add_weights


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``budget_share`` of the total word count across sources by weight.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed.
    Sources without a positive weight get no allocation. Within a source, inclusion probabilities
    are proportional to document size raised to ``length_bias``; zero makes them uniform.
    """

    weigh: Weighting
    budget_share: float = 1.0
    max_repeats: int = 3
    length_bias: float = 0.5
    seed: int = 0

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each row."""
        sized_df = checkpoint(docs.select(doc_id(), *self._sampling_columns()))
        return self._with_copies(sized_df, *self._plan(sized_df)).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "group.*",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per allocated copy and all columns preserved.

        The sampling plan has one row per source and per filler. Text is not shuffled as long as the
        plan is small enough to broadcast.
        """
        plan = self._plan(checkpoint(docs.select(*self._sampling_columns())))
        copies_df = self._with_copies(
            docs.select(row_struct(), *self._sampling_columns()), *plan
        )
        return copies_df.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    def _sampling_columns(self) -> list[Column]:
        word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
        draw = deterministic_uniform(self.seed, doc_id(), "text")
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct(col("source").cast("string").alias("source"))
        return [source_key.alias("group"), word_count.alias("size"), draw.alias("draw")]

    def _with_copies(
        self, sized_df: DataFrame, sources_df: DataFrame, fillers: LookupTable
    ) -> DataFrame:
        ranked_df = fillers.join(
            self._with_ranking(lookup(sized_df, sources_df, "group"))
        )
        marked_df = ranked_df.withColumn("drawn", expr("ranking < cut OR quota = rows"))
        if fillers.measured["partial"]:
            partial_df = _mark_sampled_rows(
                ranked_df.where("quota < rows"), sized_df.columns
            )
            marked_df = marked_df.where("quota <=> rows").unionByName(partial_df)
        return marked_df.withColumn("copies", expr("int(certain + if(drawn, 1, 0))"))

    def _with_ranking(self, df: DataFrame) -> DataFrame:
        """Add ``inclusion`` and the Pareto ``ranking``, which is null for ineligible documents."""
        inclusion = when(
            col("size") > 0, col("scale") * F.pow("size", self.length_bias)
        )
        return df.withColumn("inclusion", inclusion).withColumn(
            "ranking", expr(_PARETO_RANK_SQL)
        )

    def _plan(self, sized_df: DataFrame) -> tuple[DataFrame, LookupTable]:
        """Build the per-source sampling plan and the lookup table of fillers.

        Each source has a target, a guaranteed copy count (``certain``) and a cutoff (``cut``). All
        rankings below the cutoff are sampled. A filler is a draw at or above the cutoff that has
        ``quota`` of its ``rows`` selected.
        """
        by_size_df = checkpoint(
            sized_df.groupBy("group", "size").agg(F.sum("size").alias("words"))
        )
        targets = LookupTable(self._targets(by_size_df), "group")
        sources = LookupTable(self._with_scales(targets.join(by_size_df)), "group")
        draws_df = _with_quotas(
            self._with_ranking(sources.join(sized_df))
            .where("ranking IS NOT NULL")
            .groupBy(*_DRAW_COLUMNS)
            .agg(count("*").alias("rows"), F.max("remainder").alias("gap"))
        )
        cutoffs = LookupTable(_find_cutoffs(draws_df), "group")
        fillers_df = (
            cutoffs.join(draws_df)
            .withColumn("quota", expr("quota + int(struct(size, ranking) <=> extra)"))
            .where("ranking >= cut AND quota > 0")
            .select(*_DRAW_COLUMNS, "rows", "quota")
        )
        plan_df = cutoffs.join(sources.table).drop("extra")
        return plan_df, LookupTable(
            fillers_df, _DRAW_COLUMNS, partial=expr("count_if(quota < rows)")
        )

    def _targets(self, by_size_df: DataFrame) -> DataFrame:
        totals_df = by_size_df.groupBy("group").agg(F.sum("words").alias("source_size"))
        weighted_df = self.weigh(totals_df.select("group.source", "source_size"))
        sources_df = checkpoint(
            weighted_df.withColumn("weight", greatest("weight", lit(0.0)))
        )
        max_words = col("source_size") * self.max_repeats
        target = least(
            max_words, col("weight") * self._words_per_weight(sources_df, max_words)
        )
        return sources_df.withColumn("target", target).selectExpr(
            "struct(source) AS group",
            "source_size",
            "target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS certain",
            "target - certain * source_size AS remainder",
        )

    def _words_per_weight(self, sources_df: DataFrame, max_words: Column) -> float:
        """Compute words per unit weight, redistributing the budget until no new source is capped."""
        words_per_weight, num_capped = 0.0, -1
        while True:
            is_capped = col("weight") * words_per_weight >= max_words
            stats = sources_df.agg(
                count_if(is_capped).alias("full"),
                F.sum("source_size").alias("words"),
                F.sum(when(is_capped, max_words).otherwise(0)).alias("placed"),
                F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))).alias(
                    "weight"
                ),
            ).first()
            if stats.full <= num_capped or not stats.weight:
                return words_per_weight
            num_capped = stats.full
            remaining_budget = self.budget_share * stats.words - stats.placed
            words_per_weight = max(
                words_per_weight, remaining_budget / float(stats.weight)
            )

    def _with_scales(self, by_size_df: DataFrame) -> DataFrame:
        """Compute the per-source ``scale`` at which the expected word count equals the remainder.

        Inclusion probabilities are capped at 1. Each distinct size is tried as the largest uncapped
        size, and the maximum resulting factor is the correct one. A source of n words has at most
        sqrt(2n) distinct sizes, so the window partitions stay small.
        """
        size_window = Window.partitionBy("group").orderBy("size")
        capped_words = col("source_size") - F.sum("words").over(size_window)
        weighted_words = F.sum(col("words") * F.pow("size", self.length_bias)).over(
            size_window
        )
        return (
            by_size_df.withColumn(
                "scale", try_divide(col("remainder") - capped_words, weighted_words)
            )
            .groupBy("group", "source_size", "target", "certain", "remainder")
            .agg(F.max("scale").alias("scale"))
        )


def _with_quotas(draws_df: DataFrame) -> DataFrame:
    """Greedily assign each draw a ``quota``: how many of its ``rows`` fit in the source's ``gap``.

    Each pass selects draws in rank order up to the first that does not fully fit, and excludes
    those whose size exceeds the remaining gap. The rest carry over to the next pass, until none are
    left. Every such pass selects at least one more row and reduces the gap.
    """
    is_pending = expr("quota = 0 AND size <= gap")
    resolved_dfs, split_groups = [], True
    while True:
        quotas_df, metrics = checkpoint_measuring(
            _run_quota_pass(draws_df, split_groups), open=count_if(is_pending)
        )
        resolved_dfs.append(quotas_df.where(~is_pending))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        draws_df, split_groups = quotas_df.where(is_pending), metrics[
            "open"
        ] > get_group_split_threshold(draws_df.sparkSession)


def _run_quota_pass(draws_df: DataFrame, split_groups: bool) -> DataFrame:
    """Compute ``quota`` from a running sum and update ``gap`` to the remaining word budget."""
    group_cols = _DRAW_COLUMNS[:1]
    order_cols = _DRAW_COLUMNS[1:]
    sized_df = draws_df.withColumn("words", expr("size * rows"))
    max_rows_expr = "floor(gap - (words_so_far - words)) div size"
    quotas_df = with_running_sums(
        sized_df, group_cols, order_cols, ["words"], split_groups
    ).selectExpr(
        *_DRAW_COLUMNS,
        "rows",
        "gap",
        f"least(rows, greatest({max_rows_expr}, 0)) AS quota",
    )
    allocated_df = quotas_df.withColumn("words", expr("size * quota"))
    return with_running_sums(
        allocated_df, group_cols, order_cols, ["words"], split_groups
    ).selectExpr(*_DRAW_COLUMNS, "rows", "quota", "gap - words_total AS gap")


def _find_cutoffs(draws_df: DataFrame) -> DataFrame:
    """Return each source's ranking cutoff (``cut``) and optional ``extra`` draw.

    The cutoff is the ranking of the first draw that does not fully fit. ``extra`` is the shortest
    draw with unselected rows, if selecting one more of them brings the total closer to the target.
    """
    return (
        draws_df.groupBy("group")
        .agg(
            expr("min(if(quota < rows, ranking, double('inf'))) AS cut"),
            expr("min(if(quota < rows, struct(size, ranking), NULL)) AS shortest"),
            expr("min(gap) AS gap"),
        )
        .selectExpr(
            "group", "cut", "if(shortest.size < 2 * gap, shortest, NULL) AS extra"
        )
    )


def _mark_sampled_rows(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Mark the first ``quota`` rows of each draw as ``drawn``, ordered by a hash of ``hash_cols``.

    A generated id, made stable by checkpointing, breaks ties between identical rows. Only the keys
    are sorted.
    """
    row_hash = xxhash64(*(col(name).cast("string") for name in hash_cols))
    sort_key = struct(
        row_hash.alias("digest"), monotonically_increasing_id().alias("serial")
    )
    keyed_df = checkpoint(df.withColumn("turn", sort_key))
    sort_keys_df = keyed_df.selectExpr(*_DRAW_COLUMNS, "quota", "turn", "1 AS rows")
    numbered_df = with_running_sums(sort_keys_df, _DRAW_COLUMNS, ["turn"], ["rows"])
    cutoffs_df = numbered_df.where("rows_so_far = quota").selectExpr(
        *_DRAW_COLUMNS, "turn AS last_turn"
    )
    marked_df = lookup(keyed_df, cutoffs_df, _DRAW_COLUMNS).withColumn(
        "drawn", expr("turn <= last_turn")
    )
    return marked_df.drop("turn", "last_turn")
