"""Test token counts, encodings and token files against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewatch.llm import bpe, chunks, queries
from platewatch.llm.elias_fano import EliasFano
from platewatch.llm.queries import tokenizer_path
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.token_counts import count_tokens
from platewatch.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    in_order,
    generate_random_texts,
    make_documents_df,
)

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXTS = [*EDGE_CASE_TEXTS, *generate_random_texts(2000), "twice", "twice"]


def encode_with_reference(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def decode_with_reference(name: str, ids: list[list[int]]) -> list[str]:
    return Tokenizer.from_file(tokenizer_path(name)).decode_batch(
        ids, skip_special_tokens=False
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    counts_df = count_tokens(
        make_documents_df(spark, TEXTS, "N_TOKENS"), tokenizer_path(name)
    )
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(TEXTS, encode_with_reference(name, TEXTS))
    ]
    assert in_order(counts_df, "n_bytes", "n_tokens") == expected


def test_token_counts_match_reference_on_corpus(spark, sample_dir, sample_texts):
    expected = [
        (len(ids), len(ids) > 4096)
        for ids in encode_with_reference(PIECES, sample_texts)
    ]
    assert (
        in_order(queries.token_counts(spark, sample_dir), "n_tokens", "over_limit")
        == expected
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_round_trip_matches_reference_on_edge_cases(spark, name):
    path = tokenizer_path(name)
    ids = encode_with_reference(name, TEXTS)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, TEXTS, "token_ids", "decoded"), path), path
    )
    assert in_order(decoded_df, "token_ids", "decoded") == list(
        zip(ids, decode_with_reference(name, ids))
    )


def test_decode_handles_missing_and_invalid_token_ids(spark):
    rows = enumerate([None, [], [64, None], [-1], [10**6], [64, 127]])
    decoded_df = bpe.decode(
        make_df(spark, "doc_id int, token_ids array<int>", rows), tokenizer_path(BYTES)
    )
    assert in_order(decoded_df, "decoded") == [
        ("",),
        ("",),
        (None,),
        (None,),
        (None,),
        ("a�",),
    ]


def test_round_trip_matches_reference_on_corpus(spark, sample_dir, sample_texts):
    all_ids = encode_with_reference(WORDS, sample_texts)
    expected = [
        (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(all_ids, decode_with_reference(WORDS, all_ids))
    ]
    assert (
        in_order(
            queries.bpe_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_chunk_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 50_000)
    cache = chunks.ChunkCache(
        chunks.word_cuts,
        lambda cache_misses: RaggedArray.from_strings(pa.array(cache_misses)),
    )
    for seed in range(20):
        texts = generate_random_texts(30, seed)
        assert cache(pa.array(texts)).to_strings().to_pylist() == texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**40), min_size=1, max_size=8),
    st.integers(1, 100),
    st.data(),
)
def test_elias_fano_select_returns_requested_slice(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1000) + 2.2
    )


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        *((3 * index - 50, text) for index, text in enumerate(TEXTS)),
        (2**62, "a"),
        (2**62, "a"),
        (None, "no id"),
    ]
    ids = [
        [*encoded, 7]
        for encoded in encode_with_reference(BYTES, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(row_ids), row_ids)
        for (doc_id, _), start, row_ids in zip(rows, offsets, ids)
    ]

    docs = make_df(spark, "doc_id bigint, text string", rows[::-1]).selectExpr(
        "*", "1 AS ids", "2 AS part"
    )
    write_token_files(docs, str(tmp_path), tokenizer_path(BYTES), end_id=7)
    stored = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")
    assert [tuple(row.values()) for row in stored.to_pylist()] == expected
    filtered_df = read_token_files(spark, str(tmp_path), doc_ids=[-50, 2950, 2951])
    assert sorted(map(tuple, filtered_df.collect())) == [expected[0], expected[1000]]


def test_token_file_index_matches_reference_on_corpus(spark, sample_dir, sample_texts):
    ids = [[*encoded, 0] for encoded in encode_with_reference(BYTES, sample_texts)]
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            (zlib.crc32(pack_token_ids(row)) for row in ids),
        )
    )
    assert (
        in_order(
            queries.token_file_index(spark, sample_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_write_token_files_rejects_lossy_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="leaves the text"):
        write_token_files(
            make_documents_df(spark, ["a"]),
            str(tmp_path),
            tokenizer_path(WORDS),
            end_id=0,
        )
