"""Predefined plans that run the corpus operators on a data directory. Reports cover all rows and hash long values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.llm.bpe import encode_documents, resolve_tokenizer_path
from shelfpick.llm.chat import (
    format_conversations,
    formatted_text,
    merge_parts,
    parse_turns,
    extract_training_text,
)
from shelfpick.llm.embedding_dedup import find_embedding_duplicates
from shelfpick.llm.exact_dedup import find_exact_duplicates
from shelfpick.llm.mixing import Mix, mix_sources, weights_in_rotation
from shelfpick.llm.near_dedup import find_near_duplicates
from shelfpick.llm.quality import QualityModel, fit_quality_model
from shelfpick.llm.suffix_dedup import remove_repeated_strings
from shelfpick.llm.token_files import read_token_files, write_token_files
from shelfpick.llm.url_filter import RULES_SCHEMA, apply_url_rules
from shelfpick.session import create_literal_df
from shelfpick.sources.scratch import new_scratch_path
from shelfpick.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources by `SOURCE_WEIGHTS`, targeting the corpus word count with at most three copies per document."""
    return mix_sources(
        docs, weights_in_rotation(SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def round_trip_digests() -> list[Column]:
    """Return columns for a document's token count and the digests of its token `ids` and `decoded` text."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the re-parsed turns and the training text."""
    segments = F.col("segments")
    conversations = merge_parts(format_conversations(turns)).select(
        "conv_id",
        "valid",
        "complete",
        formatted_text(segments).alias("formatted"),
        extract_training_text(segments).alias("trained"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 75%."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), min_percent=75, shingle_words=5
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    allocation = build_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).allocation
    return allocation.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes, and report each document's bytes removed and a digest of the rest."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbour count and duplicate group at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULES_SCHEMA),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether it meets `MIN_QUALITY`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_classifier(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER), with_decoded=True
    ).select("doc_id", *round_trip_digests())
