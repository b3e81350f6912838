import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpick.llm import elias_fano
from shelfpick.llm.plans import read_corpus_table, token_file_report
from shelfpick.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.support import collect_sorted_rows


@given(
    values=st.lists(
        st.one_of(st.integers(0, 50), st.integers(0, 2**64 - 1)), max_size=40
    ).map(sorted)
)
@settings(deadline=None)
def test_elias_fano_round_trip(values):
    encoded = elias_fano.encode(np.array(values, np.uint64))
    sequence = elias_fano.EliasFano(encoded + b"what follows")
    assert (sequence.values().tolist(), sequence.n_bytes) == (values, len(encoded))


def test_elias_fano_supports_random_access_in_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 3000))
    sequence = elias_fano.EliasFano(elias_fano.encode(offsets))
    assert [
        sequence.values(index, index + 1)[0] for index in range(3000)
    ] == offsets.tolist()
    assert sequence.values(250, 1030).tolist() == offsets[250:1030].tolist()
    assert 8 * sequence.n_bytes / 3000 < np.log2(1000) + 2.3
    with pytest.raises(IndexError):
        sequence.values(3000, 3001)


def test_files_contain_all_documents_in_id_order(spark, at, tokenizer_path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 30) for seed in range(200)),
    ]
    rows = [
        (-(2**63), "lowest"),
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (2**63 - 1, "top"),
        (None, "none"),
    ]
    write_token_files(
        create_test_df(spark, rows[::-1]),
        at("tokens"),
        tokenizer_path,
        end_id=7,
        ids_per_file=1000,
    )
    expected = [[*ids_of(text), 7] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)

    actual = sorted(
        read_token_files(spark, at("tokens")).collect(), key=lambda row: row.start
    )
    assert [row[:3] for row in actual] == [
        (row[0], offset, len(token_ids))
        for row, offset, token_ids in zip(rows, offsets, expected)
    ]
    assert [np.frombuffer(row.packed_ids, "<u4").tolist() for row in actual] == expected

    files = [
        TokenFile(np.memmap(path, mode="r"))
        for path in sorted(Path(at("tokens")).glob("part-*"))
    ]
    assert len(files) > 10
    assert [
        file[index].tolist() for file in files for index in range(len(file))
    ] == expected


def test_token_ids_over_16_bits_use_wider_dtype(spark, at, tokenizer_path):
    write_token_files(
        create_test_df(spark, [(1, None)]), at("tokens"), tokenizer_path, end_id=70_000
    )
    assert collect_sorted_rows(read_token_files(spark, at("tokens"))) == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, at, tokenizer_path):
    write_token_files(create_test_df(spark, []), at("tokens"), tokenizer_path)
    assert read_token_files(spark, at("tokens")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_test_df(spark, []), at("tokens"), tokenizer_path)


def test_plan_with_multiple_range_partitions(
    spark, sample_dir, ids_of, many_partitions
):
    docs = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    token_arrays = [np.array([*ids_of(text), 0], "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc[0], offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(docs, offsets, token_arrays)
    ]
    assert collect_sorted_rows(token_file_report(spark, sample_dir)) == expected
