"""Two-pass exact deduplication: a Bloom filter finds candidate duplicates, and only those rows are shuffled.

Texts are compared byte for byte, with null treated as the empty string. The row with the largest `doc_id` is
kept from each group; null ids sort lowest. Groups are aggregated before the shuffle, so large ones cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.bloom import build_maybe_duplicate_condition
from shelfpick.llm.texts import select_id_and_text, text_or_empty
from shelfpick.operators.joins import lookup_join
from shelfpick.sources.scratch import materialize


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    `keep_id` is the id retained for the text, and `kept` is true when `doc_id` equals it. Fully duplicated
    rows all count towards `group_size` and get the same result. Empty input gives empty output, and other
    columns are ignored.
    """
    digests = materialize(
        select_id_and_text(docs).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
        ),
        "digests",
    )
    is_candidate = build_maybe_duplicate_condition(digests, F.col("digest"))
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    labelled = lookup_join(
        candidates, materialize(groups, "groups"), "digest"
    ).unionByName(unique_docs)
    return labelled.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per text, with all columns. Rows the Bloom filter identifies as unique are not shuffled."""
    is_candidate = build_maybe_duplicate_condition(docs, text_or_empty())
    max_id_row = F.max_by(F.struct("*"), F.struct("doc_id")).alias("stays")
    deduplicated = (
        docs.filter(is_candidate)
        .groupBy(F.sha2(text_or_empty(), 256).alias("digest"))
        .agg(max_id_row)
    )
    return docs.filter(~is_candidate).union(deduplicated.select("stays.*"))
