"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

If a source's target is 2.4 times its size, every document is included at least twice. The remainder is
sampled without replacement: documents are ranked by random odds divided by their inclusion odds, and
those with the smallest values are selected. Sample sizes and targets are both measured in words, so a
source misses its target by at most half the size of the document at the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.llm.texts import WORD_PATTERN, text_or_empty
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.numbering import number_rows
from shelfpick.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return add_weights


def weights_in_rotation(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
        )

    return add_weights


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources to the others."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _source_key() -> Column:
    """Return a non-null join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _sampling_columns(preference: Column, seed: int) -> list[Column]:
    """Build the per-document sampling columns. The random value hashes the seed, id and text, so it is reproducible."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2.0**52
    preference_or_null = F.nanvl(preference.cast("double"), F.lit(None))
    return [
        _source_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        (uniform / (1 - uniform)).alias("random_odds"),
        F.greatest(preference_or_null, F.lit(1e-12)).alias("preference"),
    ]


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or null if the source needs no extra copies.

    The source's odds are scaled by the document's preference, and reduced for documents that are
    large relative to the number of words to sample, since they would make the source miss its target.
    """
    size_factor = F.try_divide("wanted", F.col("wanted") + F.col("size"))
    return F.try_divide(
        "random_odds", F.col("source_odds") * F.col("preference") * size_factor
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the value of `order_col` at which each source's cumulative size reaches `wanted`.

    In the result, `size` is the total size at that value and `wanted` is the amount still needed from it.
    """
    totals = df.groupBy("source_key", order_col, "wanted").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("size")
    return totals.withColumn("wanted", F.col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= size"
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's cutoff rank and whether the document at the cutoff is included.

    To avoid a full sort, sizes are summed in about sqrt(n) rank bands and only the cutoff's band is searched.
    """
    quantile = 1 - 1 / (1 + F.col("rank") * F.col("source_odds"))
    ranked = lookup_join(
        doc_stats, sources.filter("wanted > 0"), "source_key"
    ).withColumn("rank", _pareto_rank())
    ranked = ranked.select(
        "source_key",
        "size",
        "wanted",
        "rank",
        F.floor(quantile * F.sqrt("n_docs")).alias("band"),
    )
    cutoff_bands = materialize(
        _find_cumulative_cutoff(ranked, "band").drop("size"), "bands"
    )
    cutoffs = _find_cumulative_cutoff(
        lookup_join(ranked.drop("wanted"), cutoff_bands, ["source_key", "band"]), "rank"
    )
    return cutoffs.selectExpr(
        "source_key", "rank AS cut", "2 * wanted >= size AS cut_is_taken"
    )


@dataclass(frozen=True)
class Mix:
    """Result of `mix_sources`.

    `allocation` has one row per document: the input row as `doc`, plus `size`, `source_size`, `target` and `copies`.
    """

    allocation: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, repeated `copies` times."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self.allocation.select("doc", copies).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Resample sources by weight to `share` of the total word count, with at most `max_copies` of each document.

    `preference` multiplies a document's inclusion odds. Texts are read twice, and are only shuffled if
    there are too many sources to broadcast.

    A null text has size 0, and a null source is treated as its own source. Sources with no words or zero
    weight contribute nothing. Null ids are allowed; a null, NaN or negative preference is treated as the
    minimum. Duplicate rows have the same rank and are included or excluded together. Empty input gives
    empty output.
    """
    sampling_cols = _sampling_columns(
        F.lit(1) if preference is None else preference, seed
    )
    doc_stats = materialize(docs.select("source", *sampling_cols), "sizes")
    sources = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = _with_target_sizes(
        weighting(materialize(sources, "sources")), share, max_copies
    ).selectExpr(
        "source_key",
        "source_size",
        "n_docs",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies",
        "target - whole_copies * source_size AS wanted",
        "try_divide(wanted, source_size - wanted) AS source_odds",
    )
    plan = materialize(
        sources.join(_compute_rank_cutoffs(doc_stats, sources), "source_key", "left"),
        "mix-plan",
    )
    rank, cutoff = _pareto_rank(), F.col("cut")
    extra_copy = F.when(
        (rank < cutoff) | (rank == cutoff) & F.col("cut_is_taken"), 1
    ).otherwise(0)
    joined = lookup_join(
        docs.select(F.struct("*").alias("doc"), *sampling_cols),
        plan,
        "source_key",
        like=doc_stats,
    )
    return Mix(
        joined.select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.col("whole_copies") + extra_copy).alias("copies"),
        )
    )
