"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from racelake.llm.tables import store
from racelake.sources import storage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    make_documents_df,
    make_clean_rows,
    generate_text,
    encode_text,
)
from tests.support import rows


def test_each_stage_drops_expected_rows_and_keeps_clean_rows(spark):
    clean_rows = make_clean_rows(300)
    edge_rows = [
        row for row in EDGE_CASE_ROWS if row[0] in (None, 900, 901, 902, 904, 907)
    ]
    # Synthetic cases: an unseen script, a short text, all-caps text, an exact duplicate and a near-duplicate.
    injected_rows = [
        (1000, generate_text(0, 100, "dd"), None, "web"),
        (1001, generate_text(1001, 12), "aa", "web"),
        (1002, generate_text(1002).upper(), "aa", "web"),
        (1003, clean_rows[5][1], "cc", "mirror"),
        (1004, EDGE_CASE_ROWS[-1][1] + " more", "aa", "mirror"),
    ]
    docs_df = make_documents_df(spark, clean_rows + edge_rows + injected_rows)
    columns = docs_df.columns
    remaining_ids = Counter(row[0] for row in clean_rows + edge_rows + injected_rows)
    dropped_ids_by_stage = [
        [None, 900, 901, 902, 1000],
        [1001, 1002],
        [904, 1003, 1004],
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df, remaining_ids = store(
            stage(spark, docs_df, "")
        ), remaining_ids - Counter(dropped_ids)
        assert docs_df.columns == columns
        assert Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id")) == remaining_ids
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    token_counts = [
        (doc_id, len(encode_text(WORD_BPE, text)) + 1)
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    assert Counter(
        rows(packed_df.where("start + length = doc_tokens"), "doc_id", "doc_tokens")
    ) == Counter(token_counts)


def test_handles_empty_corpus_and_removes_intermediate_outputs(
    spark, tmp_path, monkeypatch
):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
    # Besides the final stage's output, only the small table of connected-component IDs remains.
    assert sorted(
        path.name.partition("-")[0] for path in (tmp_path / "racelake").iterdir()
    ) == ["packing", "table"]
