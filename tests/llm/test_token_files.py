"""Round-trip tests for Simple-8b encoding and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from racelake.llm import simple8b
from racelake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    encode_text,
    unpack_token_ids,
)
from tests.support import rows

near_power_of_two_strategy = st.builds(
    lambda bits, offset: max(2**bits - offset, 0), st.integers(0, 32), st.integers(1, 2)
)
run_length_strategy = st.sampled_from([1, 1, 2, 7, 61, 250, 2047])
token_runs_strategy = st.lists(
    st.tuples(
        near_power_of_two_strategy | st.integers(0, 2**32 - 1), run_length_strategy
    )
)


@settings(deadline=None)
@given(token_runs_strategy, st.data())
def test_decodes_any_slice_of_encoded_ids(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    encoded = simple8b.encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert simple8b.decode(encoded, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize(
    ("ids", "words", "escapes"),
    [
        ([0] * 360, [0 << 60, 1 << 60], []),
        ([1, 2, 3], [13 << 60 | 3 << 40 | 2 << 20 | 1], []),
        ([50_000] + [0] * 59, [2 << 60 | 1], [50_000]),
        ([2**32 - 1], [15 << 60 | 2**32 - 1], []),
    ],
)
def test_encoded_word_layout(ids, words, escapes):
    encoded = simple8b.encode(np.array(ids, np.uint32))
    assert (encoded.words.tolist(), encoded.escapes.tolist()) == (words, escapes)
    assert encoded.blocks.tolist() == [[0, 0], [len(words), len(escapes)]]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    input_rows = make_clean_rows(60) + EDGE_CASE_ROWS
    output_dir = tmp_path / "my tokens"
    index = write_token_files(
        make_documents_df(spark, input_rows),
        BYTE_BPE,
        str(output_dir),
        end_id=2,
        segment_ids=700,
    )
    input_rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
            row[1] or "",
        )
    )
    expected = [
        (doc_id, [*encode_text(BYTE_BPE, text), 2]) for doc_id, text, _, _ in input_rows
    ]
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, ids) in zip(start_offsets, expected)
    ]
    segments = rows(index, "file", "position", "start", "size")
    assert [start for _, _, start, _ in segments] == sorted(
        start for _, _, start, _ in segments
    )
    files = list(output_dir.glob("*.s8b"))
    assert 4 < len(files) < len(segments)
    assert sum(file.stat().st_size for file in files) == sum(
        size for *_, size in segments
    )


def test_rows_with_null_ids_are_distributed_across_files(spark, tmp_path):
    input_rows = [
        (doc_id if doc_id % 2 else None, *rest)
        for doc_id, *rest in make_clean_rows(400)
    ]
    index = write_token_files(
        make_documents_df(spark, input_rows), BYTE_BPE, str(tmp_path), end_id=2
    )
    assert (
        max(count for _, count in rows(index.groupBy("file").sum("n_documents")))
        < len(input_rows) / 5
    )
    actual = rows(read_token_files(spark, str(tmp_path)), "start", "doc_id")
    assert [doc_id for _, doc_id in actual] == [None] * 200 + list(range(1, 400, 2))


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs = make_documents_df(spark, make_clean_rows(1))
    write_token_files(docs, BYTE_BPE, str(tmp_path), end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, BYTE_BPE, str(tmp_path), end_id=2)
    (file,) = tmp_path.glob("*.s8b")
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            write_token_files(
                make_documents_df(spark, []), BYTE_BPE, str(tmp_path), end_id=2
            )
        )
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
