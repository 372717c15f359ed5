"""Tests that sequence packing preserves all token IDs, leaves no gaps and keeps similar documents together."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from racelake.llm.hilbert import hilbert_keys
from racelake.llm.offsets import with_offsets
from racelake.llm.packing import pack_documents, build_sequences
from racelake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    make_documents_df,
    make_clean_rows,
    generate_text,
    encode_text,
    unpack_token_ids,
)
from tests.support import LARGE_DATA_CONF, largest_task_share, rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_offsets_match_global_window_prefix_sum(spark):
    input_df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "nullif(hash(id) % 40, 7) AS key", "id % 5 AS weight"
    )
    expected_offset = F.sum("weight").over(Window.orderBy("key", "id")) - col("weight")
    assert rows(
        with_offsets(input_df, "key", ["id"], col("weight")), "id", "before"
    ) == rows(input_df.select("id", expected_offset))


def test_packs_edge_case_rows_without_gaps(spark):
    input_rows = make_clean_rows(30) + EDGE_CASE_ROWS
    packed_df = pack_documents(
        make_documents_df(spark, input_rows), WORD_BPE, length=100, end_id=1
    )
    token_stream, rebuilt_docs = [], []
    for segment in sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        assert divmod(len(token_stream), 100) == (segment.sequence_id, segment.offset)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 100 - segment.offset
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(segment.ids))
        token_stream += unpack_token_ids(segment.ids)
    expected = [
        (doc_id, (*encode_text(WORD_BPE, text), 1)) for doc_id, text, _, _ in input_rows
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in rebuilt_docs
    ) == Counter((doc_id, len(ids), ids) for doc_id, ids in expected)
    padded = rows(
        build_sequences(packed_df, 100, pad_id=9), "sequence_id", "n_tokens", "ids"
    )
    unpadded = [unpack_token_ids(ids)[:n_tokens] for _, n_tokens, ids in padded]
    assert unpadded == [
        token_stream[start : start + 100] for start in range(0, len(token_stream), 100)
    ]


def test_short_sequence_is_padded_unless_length_is_power_of_two(spark):
    segments_df = spark.sql(
        "SELECT *, 0 AS offset, unhex(repeat('05000000', length)) AS ids"
        " FROM VALUES (0, 1, 3), (1, 2, 4) AS t(sequence_id, doc_id, length)"
    )
    padded = rows(build_sequences(segments_df, 6, pad_id=300), "sequence_id", "ids")
    assert [unpack_token_ids(ids) for _, ids in padded] == [
        [5, 5, 5, 300, 300, 300],
        [5, 5, 5, 5],
    ]


def test_order_groups_similar_documents_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_clean_rows(300))
    original, repartitioned = (
        rows(
            pack_documents(df, WORD_BPE, 512, 1).where("start = 0"),
            "sequence_id",
            "offset",
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(2))
    )
    assert original == repartitioned
    assert sum(
        prev[2] % 3 == curr[2] % 3 for prev, curr in pairwise(original)
    ) > 0.75 * len(original)


def test_order_matches_sort_by_hilbert_key_and_doc_id_hash(spark):
    def compute_sort_key(doc_id, text):
        ids = [*encode_text(WORD_BPE, text), 1]
        frequencies = np.bincount(
            [token * 0x9E3779B1 % 2**32 >> 23 for token in ids], minlength=512
        ) / len(ids)
        point = np.sqrt(frequencies) @ np.random.default_rng(0).standard_normal(
            (512, 4)
        )
        cell = np.round((np.tanh(point / 2) + 1) / 2 * 511)
        return hilbert_keys(cell[None], 9)[0], xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little"), seed=42
        )

    input_rows = [row[:2] for row in make_clean_rows(80)] + [
        (doc_id, generate_text(0)) for doc_id in range(100, 110)
    ]
    actual = rows(
        pack_documents(make_documents_df(spark, input_rows), WORD_BPE, 256, 1).where(
            "start = 0"
        ),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert [doc_id for _, _, doc_id in actual] == [
        doc_id
        for doc_id, _ in sorted(input_rows, key=lambda row: compute_sort_key(*row))
    ]


def test_large_duplicate_group_is_spread_across_tasks(spark):
    duplicates_df = make_documents_df(
        spark, [(doc_id, generate_text(0, words=5)) for doc_id in range(4000)]
    )
    with overriding(spark, LARGE_DATA_CONF):
        assert largest_task_share(pack_documents(duplicates_df, WORD_BPE, 64, 1)) < 0.4


def test_handles_empty_input(spark):
    assert rows(pack_documents(make_documents_df(spark, []), WORD_BPE, 64, 1)) == []
