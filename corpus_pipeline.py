"""From raw documents to token ids: filter by quality, drop exact and near duplicates, mix the sources, encode.

Each stage takes the Spark session, the input documents and the data directory. Every stage except the last
returns input rows with all columns preserved, regardless of name. Null text is treated as empty and stays null.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpick.llm.bpe import encode_documents, resolve_tokenizer_path
from shelfpick.llm.exact_dedup import drop_exact_duplicates
from shelfpick.llm.near_dedup import drop_near_duplicates
from shelfpick.llm.plans import (
    MIN_QUALITY,
    TOKENIZER,
    train_quality_classifier,
    read_corpus_table,
    round_trip_digests,
    build_standard_mix,
)
from shelfpick.session import build_session
from shelfpick.sources.scratch import materialize_and_clean_up, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by a quality score based only on their text. Keep all rows unless both labels are present."""
    return docs.filter(
        train_quality_classifier(spark, docs, sf_dir).score() >= MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Fully identical rows are deduplicated too."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts. Rows without words or an id stay."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to meet its source's target. Repeated rows keep the original id."""
    return build_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, with digests of the ids and the decoded text."""
    encoded = encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER), with_decoded=True
    )
    return encoded.select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_path", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
