"""Corpus processing jobs that read Parquet and write atomically to a new output directory."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from shelfpick.llm.bpe import encode_documents
from shelfpick.llm.chat import format_conversations
from shelfpick.llm.embedding_dedup import find_embedding_duplicates
from shelfpick.llm.exact_dedup import drop_exact_duplicates
from shelfpick.llm.mixing import mix_sources, weights_by_name
from shelfpick.llm.near_dedup import drop_near_duplicates
from shelfpick.llm.plans import MIN_QUALITY
from shelfpick.llm.quality import fit_quality_model
from shelfpick.llm.suffix_dedup import remove_repeated_strings
from shelfpick.llm.token_files import write_token_files
from shelfpick.llm.url_filter import RULES_SCHEMA, apply_url_rules
from shelfpick.sources.files import read_text
from shelfpick.sources.scratch import publish_table


def filter_quality(
    spark: SparkSession,
    docs_path: str,
    labels_path: str,
    output_path: str,
    min_score: float = MIN_QUALITY,
) -> None:
    """Train a quality model on the labelled documents and keep all documents that meet the minimum score."""
    docs = spark.read.parquet(docs_path)
    labels = spark.read.parquet(labels_path)
    publish_table(
        spark,
        lambda: docs.filter(fit_quality_model(docs, labels).score() >= min_score),
        output_path,
    )


def judge_pages(
    spark: SparkSession,
    pages_path: str,
    rules_path: str,
    output_path: str,
    default: str = "allow",
) -> None:
    """Allow or block each page's URL using rules from a CSV file with the header verdict,host,path."""
    pages = spark.read.parquet(pages_path)
    rules = spark.read.csv(rules_path, RULES_SCHEMA, header=True, enforceSchema=False)
    publish_table(spark, lambda: apply_url_rules(pages, rules, default), output_path)


def dedup_exact(spark: SparkSession, docs_path: str, output_path: str) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    publish_table(
        spark, lambda: drop_exact_duplicates(spark.read.parquet(docs_path)), output_path
    )


def dedup_near(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    min_percent: int = 75,
    shingle_words: int = 5,
) -> None:
    """Remove near duplicates, keeping one document per cluster of similar texts."""
    docs = spark.read.parquet(docs_path)
    publish_table(
        spark,
        lambda: drop_near_duplicates(docs, min_percent, shingle_words),
        output_path,
    )


def cut_repeats(
    spark: SparkSession, docs_path: str, output_path: str, min_bytes: int = 100
) -> None:
    """Remove substrings that duplicate earlier text, and write each document's removed spans and remaining bytes."""
    publish_table(
        spark,
        lambda: remove_repeated_strings(spark.read.parquet(docs_path), min_bytes),
        output_path,
    )


def group_embeddings(
    spark: SparkSession, vectors_path: str, output_path: str, min_cosine: float = 0.95
) -> None:
    """Write each vector's near-duplicate count, its component id, and whether it is kept."""
    publish_table(
        spark,
        lambda: find_embedding_duplicates(spark.read.parquet(vectors_path), min_cosine),
        output_path,
    )


def mix(
    spark: SparkSession,
    docs_path: str,
    weights_path: str,
    output_path: str,
    share: float = 1.0,
    max_copies: int = 3,
) -> None:
    """Resample documents to the source weights in a JSON file like {"web": 2, "books": 5}; drop unlisted sources."""
    docs = spark.read.parquet(docs_path)
    weighting = weights_by_name(json.loads(read_text(spark, weights_path)))
    publish_table(
        spark,
        lambda: mix_sources(docs, weighting, share, max_copies).documents(),
        output_path,
    )


def format_chats(spark: SparkSession, turns_path: str, output_path: str) -> None:
    """Write conversations as segments with loss flags, marking each conversation as valid or invalid."""
    publish_table(
        spark, lambda: format_conversations(spark.read.parquet(turns_path)), output_path
    )


def encode(
    spark: SparkSession, docs_path: str, tokenizer_path: str, output_path: str
) -> None:
    """Write each document's token ids as Parquet."""
    publish_table(
        spark,
        lambda: encode_documents(spark.read.parquet(docs_path), tokenizer_path),
        output_path,
    )


def write_tokens(
    spark: SparkSession,
    docs_path: str,
    tokenizer_path: str,
    output_path: str,
    end_id: int = 0,
) -> None:
    """Write all token ids as binary files for training, in document order."""
    write_token_files(
        spark.read.parquet(docs_path), output_path, tokenizer_path, end_id
    )


JOBS = (
    filter_quality,
    judge_pages,
    dedup_exact,
    dedup_near,
    cut_repeats,
    group_embeddings,
    mix,
    format_chats,
    encode,
    write_tokens,
)
