import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpick.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    read_tokenizer,
    resolve_tokenizer_path,
)
from shelfpick.llm.plans import bpe_round_trip, read_corpus_table
from shelfpick.llm.texts import rebatch_by_bytes
from shelfpick.llm.word_memo import WordTokenCache
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, sha256
from tests.support import collect_sorted_rows

CHARACTERS = "ab Z1'.,!?\n\t\ré×\u00a0\u2003\x85\x1c漢🙂\u0c5c\U00011db0"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "<|endoftext|>", "<|", "  ", "the"]
tricky_texts = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return BytePairCodec(read_tokenizer(tokenizer_path))


@given(texts=st.lists(tricky_texts, max_size=5))
@settings(max_examples=400, deadline=None)
def test_direct_and_cached_encoding_match_reference_tokenizer(codec, ids_of, texts):
    expected = list(map(ids_of, texts))
    assert list(map(codec.encode, texts)) == expected
    small_cache = WordTokenCache(lambda words: map(codec.encode, words), capacity=4)
    for _ in range(2):
        assert small_cache.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(
    id_lists=st.lists(
        st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300)), max_size=12),
        max_size=4,
    )
)
@settings(max_examples=200, deadline=None)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, library, id_lists):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_edge_case_documents_round_trip(spark, tokenizer_path, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 200_000, generate_text(1, 30_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    encoded = encode_documents(create_test_df(spark, rows), tokenizer_path)
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(
        ((i, ids_of(text)) for i, text in rows), key=str
    )
    assert set(collect_sorted_rows(decode_documents(encoded, tokenizer_path))) == {
        (i, text or "") for i, text in rows
    }


def test_handles_empty_input_and_null_token_ids(spark, tokenizer_path):
    assert (
        encode_documents(
            create_test_df(spark, []), tokenizer_path, with_decoded=True
        ).collect()
        == []
    )
    no_tokens_df = create_test_df(
        spark, [(1, None), (2, [])], "doc_id int, ids array<int>"
    )
    assert collect_sorted_rows(decode_documents(no_tokens_df, tokenizer_path)) == [
        (1, ""),
        (2, ""),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_rebatch_splits_by_size_and_preserves_rows_in_order():
    texts = ["x" * size for size in (0, 500, 10, 3000, 0, 0, 700, 700, 1)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:2], [], texts[2:])
    ]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 1000)]
    assert rebatched == [texts[:4], texts[4:8], texts[8:]]


def test_round_trip_plan_returns_token_counts_and_digests(spark, sample_dir, ids_of):
    expected = [
        (
            doc_id,
            len(ids := ids_of(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected
