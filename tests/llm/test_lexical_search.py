"""Tests for BM25 rankings against brute-force scoring, and for the upper bounds used to prune documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from racelake.llm import lexical_search
from racelake.llm.lexical_search import (
    IndexBlock,
    Bm25Params,
    build_index,
    open_index,
    search,
    term_hashes,
)
from racelake.llm.tasks import iter_rows
from racelake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, make_df, get_physical_plan, rows


def tokenize(text):
    lower_case = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_case)


def brute_force_rankings(input_rows, queries, k=10):
    docs = [
        (row[0], counts, counts.total())
        for row in input_rows
        if (counts := Counter(tokenize(row[1])))
    ]
    total_terms = sum(doc_len for *_, doc_len in docs)
    doc_freqs = Counter(term for _, counts, _ in docs for term in counts)

    def score_term(term, tf, doc_len):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * tf
            // (1000 * tf + 8 * (25 + 75 * doc_len * len(docs) // total_terms))
        )

    rankings = Counter()
    for query_id, text in set(queries):
        query_tfs = Counter(tokenize(text))
        scores = [
            (
                sum(
                    query_tfs[term] * score_term(term, tfs[term], doc_len)
                    for term in query_tfs & tfs
                ),
                doc_id,
            )
            for doc_id, tfs, doc_len in docs
        ]
        top_k = sorted(
            (hit for hit in scores if hit[0] > 0),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1]),
        )[:k]
        rankings.update(
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        )
    return rankings


def make_items_df(spark, items):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


@pytest.mark.parametrize(
    "size", [1 << 20, 9000], ids=["few blocks", "many blocks and batches"]
)
def test_rankings_match_brute_force_with_many_duplicates(spark, monkeypatch, size):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS_PER_BATCH", size // 100)
    input_rows = make_clean_rows(300) + [
        (1000 - i, generate_text(5)) for i in range(150)
    ]
    queries = [(i, generate_text(i, 1 + 3 * i, ["aa", "bb"][i % 2])) for i in range(12)]
    queries += [(20, generate_text(5)), (21, "th th")]
    with overriding(spark, LARGE_DATA_CONF):
        result_df = search(
            build_index(make_documents_df(spark, input_rows), block_bytes=size),
            make_items_df(spark, queries),
        )
        assert Counter(rows(result_df)) == brute_force_rankings(input_rows, queries)
        assert "Cartesian" not in get_physical_plan(
            result_df
        ) and "Broadcast" not in get_physical_plan(result_df)


def test_handles_edge_case_documents_and_queries(spark):
    input_rows = (
        make_clean_rows(20)
        + EDGE_CASE_ROWS
        + [(None, "one"), (5, "ONE"), (908, "--- ...")]
    )
    queries = [row[:2] for row in EDGE_CASE_ROWS] + [
        (1, "unheard"),
        (2, "İSTANBUL οδος"),
    ]
    result_df = search(
        build_index(make_documents_df(spark, input_rows)),
        make_items_df(spark, queries),
        k=4,
    )
    assert Counter(rows(result_df)) == brute_force_rankings(input_rows, queries, k=4)


@pytest.mark.parametrize(
    "texts", [[], [None, "?"], ["same"] * 600], ids=["no rows", "no terms", "no weight"]
)
def test_degenerate_corpus_returns_no_results(spark, texts):
    index = build_index(make_documents_df(spark, enumerate(texts)))
    assert (
        rows(search(index, make_items_df(spark, [(1, "same")] if texts else []))) == []
    )


def test_index_supports_incremental_appends(spark, tmp_path):
    input_rows = [*make_clean_rows(60), (60, None)]
    queries = [(1, generate_text(3, 20)), (2, generate_text(57, 20))]
    for batch in (input_rows[:25], input_rows[25:60], input_rows[60:]):
        build_index(make_documents_df(spark, batch), str(tmp_path))
    result_df = search(open_index(spark, str(tmp_path)), make_items_df(spark, queries))
    assert Counter(rows(result_df)) == brute_force_rankings(input_rows, queries)


def test_upper_bounds_hold_and_prune_most_documents(spark):
    index = build_index(
        make_documents_df(spark, make_clean_rows(2000) + EDGE_CASE_ROWS).coalesce(1)
    )
    (block_row,) = iter_rows(index.toArrow().to_batches())
    block = IndexBlock(
        block_row,
        Bm25Params(),
        block_row["n_documents"].as_py(),
        block_row["n_terms"].as_py(),
    )
    terms = pa.array(
        [term.encode() for term in sorted(set(tokenize(generate_text(-1, 30))))]
    )
    term_indices = (
        pc.index_in(terms, block.vocabulary).fill_null(len(block.vocabulary)).to_numpy()
    )
    weights = np.arange(1, len(terms) + 1)
    bounds = block.upper_bounds(term_hashes(terms), weights)
    scores = block.scores(np.arange(len(bounds)), term_indices, weights)
    assert (bounds >= scores).all()
    assert np.count_nonzero(bounds >= np.sort(scores)[-10]) < 40
