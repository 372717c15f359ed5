"""Test that word-by-word encoding and decoding match the reference tokenizer on whole texts."""

from collections import Counter
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, pre_tokenizers

from racelake.llm import bpe
from racelake.llm import tokenizer as words
from racelake.llm.tokenizer import WordEncoder, load_encoder
from racelake.session import overriding
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    make_documents_df,
    make_clean_rows,
    encode_text,
    tokenizer,
)
from tests.support import get_physical_plan, rows

FRAGMENTS = [*"aZé'sß1.,!&|< \t\n\r\x1c\x85\xa0 　́Σ漢", "'ll", "<|endoftext|>"]
text_strategy = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@cache
def encoder_of(path):
    return WordEncoder(Path(path).read_text(encoding="utf-8"))


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word ends", "byte level"])
@settings(deadline=None, max_examples=300)
@given(batch=st.lists(text_strategy, min_size=1, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(path, batch):
    ids, offsets = encoder_of(path).encode_texts(pa.array(batch, pa.string()), end_id=7)
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        [*encode_text(path, text), 7] for text in batch
    ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word ends", "byte level"])
@settings(deadline=None, max_examples=300)
@given(word=st.from_regex(" ?[A-Za-zÀ-ÿ]{1,12}", fullmatch=True))
def test_plain_word_fast_path_preserves_token_ids(path, word):
    assert encoder_of(path).encode_texts(pa.array([word]), 7)[0].tolist() == [
        *encode_text(path, word),
        7,
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 50)
    for _, text, _, _ in make_clean_rows(6):
        assert encoder_of(WORD_BPE).encode_texts(pa.array([text]), 7)[0].tolist() == [
            *encode_text(WORD_BPE, text),
            7,
        ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word ends", "byte level"])
def test_edge_case_rows_match_reference_across_blocks_and_batches(spark, path):
    input_rows = make_clean_rows(40) + EDGE_CASE_ROWS
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, small_batch_conf):
        encoded_df = bpe.encode(
            make_documents_df(spark, input_rows), path, block_bytes=4000
        )
        actual = bpe.decode(encoded_df.selectExpr("*", "ids AS pos"), path).collect()
    expected = [(doc_id, encode_text(path, text)) for doc_id, text, _, _ in input_rows]
    assert Counter((row.doc_id, tuple(row.pos), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids), tokenizer(path).decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_word_shared_across_blocks_is_encoded_once():
    requested_words = []
    spy_encoder = SimpleNamespace(
        encode_words=lambda new_words: requested_words.extend(new_words)
        or [b"\0\0"] * len(new_words)
    )
    batch = pa.record_batch(
        {"doc_id": range(30), "text": [f"the word {i % 4}" for i in range(30)]}
    )
    blocks = [
        block["words"][0].as_py() for block in bpe._split_into_blocks(600, 3, [batch])
    ]
    requests = pa.Table.from_pylist(
        [
            request | {"block": block_id}
            for block_id, block in enumerate(blocks)
            for request in block
        ]
    )
    list(
        bpe._join_word_table(
            SimpleNamespace(get=lambda: spy_encoder), [requests.sort_by("bucket")]
        )
    )
    assert len(blocks) > 10
    assert sorted(requested_words) == [b" 0", b" 1", b" 2", b" 3", b" word", b"the"]


def test_only_words_and_their_ids_are_shuffled(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = bpe.encode(
            make_documents_df(spark, [(1, None), (2, "")]), WORD_BPE
        )
        assert (
            get_physical_plan(bpe.decode(encoded_df, WORD_BPE)).count(") Exchange") == 2
        )
        assert rows(encoded_df) == [(1, []), (2, [])]


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.sql(
        "FROM VALUES (1, NULL), (2, array(999999, 64, NULL, 65)), (3, array(127)) AS t(key, ids)"
    )
    assert rows(bpe.decode(encoded_df, BYTE_BPE)) == [(1, ""), (2, "ab"), (3, "�")]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(bpe.decode(bpe.encode(make_documents_df(spark, []), WORD_BPE), WORD_BPE))
        == []
    )


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    unsupported = Tokenizer.from_file(BYTE_BPE)
    unsupported.pre_tokenizer, unsupported.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=True),
        decoders.WordPiece(),
    )
    unsupported.save(path := str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="word by word"):
        load_encoder(spark, path)
    with pytest.raises(ValueError, match="piece by piece"):
        bpe.decode(spark.sql("SELECT array(1) AS ids"), path)
