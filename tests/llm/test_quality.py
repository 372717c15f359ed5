"""Test quality counts against brute force, sketches against exact quantiles, and per-group thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from racelake.llm import quality, sketches
from racelake.llm.quality import (
    PROSE_POLICY,
    QualityPolicy,
    filter_by_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import make_df, get_physical_plan, rows


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def make_table_like_text(seed):
    return generate_text(seed).replace(" ", " | ")


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(rng.choices(["a", "b", "b\n", "é#"][: 2 + size % 3], k=size))
        for size in range(0, 300, 7)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "a\n a\na\r\na\n \n \n",
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
    ]
    texts += [
        " ".join(unique_words[: 100 - size] + unique_words[:size])
        for size in (7, 15, 16)
    ]
    input_rows = EDGE_CASE_ROWS + list(enumerate(texts))
    docs = make_documents_df(spark, input_rows)
    actual = evaluate_quality(docs).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text, *_ in input_rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(rows(filtered_df, "doc_id")) == Counter(
        (row.doc_id,) for row in actual if row.kept
    )


def test_same_text_is_rejected_in_one_source_and_kept_in_another(spark):
    table_rows = [(1000 + i, make_table_like_text(i), "aa", None) for i in range(55)]
    # Synthetic outliers: table-like text among prose in a large and a tiny source, and all-caps text with no language.
    outliers = [
        (2000, make_table_like_text(0), "aa", "web"),
        (2001, make_table_like_text(0), "aa", "tiny"),
        (2002, generate_text(0).upper()),
    ]
    verdicts = evaluate_quality(
        make_documents_df(spark, make_clean_rows(900) + table_rows + outliers)
    )
    assert rows(
        verdicts.where("NOT kept"), "doc_id", "base_failed", "failed_rules"
    ) == [
        (2000, False, ["symbol_share", "non_letter_share"]),
        (2001, False, ["symbol_share", "non_letter_share"]),
        (2002, False, ["capital_share"]),
    ]


def make_text_with_symbols(seed, n_symbols):
    """Generate a 400-word text in which ``n_symbols`` words end in a symbol."""
    return generate_text(seed, 400).replace(" ", "# ", n_symbols)


def test_thresholds_adapt_to_moderately_different_sources(spark):
    forum = [
        (doc_id, make_text_with_symbols(doc_id, 50 + doc_id % 21), "aa", "forum")
        for doc_id in range(300)
    ]
    news = [
        (doc_id, make_text_with_symbols(doc_id, 10 + doc_id % 5), "aa", "news")
        for doc_id in range(300, 600)
    ]
    outliers = [
        (1000, make_text_with_symbols(0, 60), "aa", "news"),
        (1001, make_text_with_symbols(0, 250), "aa", "forum"),
    ]
    docs = make_documents_df(spark, forum + news + outliers)
    rejected_df = evaluate_quality(docs).where("NOT kept")
    assert rows(rejected_df.selectExpr("doc_id", "failed_rules[0]")) == [
        (1000, "symbol_share"),
        (1001, "symbol_share"),
    ]
    assert not re.search(r"\) Exchange", get_physical_plan(filter_by_quality(docs)))


def test_thresholds_and_verdicts_match_exact_quantiles(spark):
    def exact_quantiles(values, probabilities):
        return np.quantile(values, probabilities, method="inverted_cdf").tolist()

    rng = random.Random(2)
    groups = (
        [("aa", "web")] * 201
        + [("aa", None)] * 49
        + [("aa", "new")] * 51
        + [("bb", "web")] * 31
        + [(None, "x")]
    )
    input_rows = [
        (
            doc_id,
            make_text_with_symbols(doc_id, int(rng.lognormvariate(2, 1.5))),
            *group,
        )
        for doc_id, group in enumerate(groups)
    ]
    counts = {
        doc_id: (text.count("#"), len("".join(text.split())))
        for doc_id, text, *_ in input_rows
    }
    signals = {
        doc_id: (n_symbols + 1) / n_chars
        for doc_id, (n_symbols, n_chars) in counts.items()
    }
    prior_probabilities = (np.arange(50) + 0.5) / 50
    docs = make_documents_df(spark, input_rows)
    policy = QualityPolicy(rules=[PROSE_POLICY.rules[1]])
    thresholds = rows(
        quality.compute_thresholds(
            quality.sketch_signals(quality.compute_quality_metrics(docs), policy),
            policy,
        )
    )
    expected = {}
    for lang, source, _, _, actual_threshold in thresholds:
        lang_signals = [
            signals[row[0]] for row in input_rows if row[2] == lang
        ] + exact_quantiles(list(signals.values()), prior_probabilities)
        doc_ids = [row[0] for row in input_rows if row[2:] == (lang, source)]
        q1, q3 = exact_quantiles(
            [signals[doc_id] for doc_id in doc_ids]
            + exact_quantiles(lang_signals, prior_probabilities),
            [0.25, 0.75],
        )
        expected_threshold = q3 + 5 * (q3 - q1)
        assert actual_threshold == pytest.approx(
            expected_threshold, rel=2 * sketches.RELATIVE_ACCURACY
        )
        expected |= {
            doc_id: counts[doc_id][0] - 3 * counts[doc_id][0] ** 0.5
            <= expected_threshold * counts[doc_id][1]
            for doc_id in doc_ids
        }
    assert rows(evaluate_quality(docs, policy), "doc_id", "kept") == sorted(
        expected.items()
    ) and not all(expected.values())


def test_merged_sketches_match_single_sketch_and_exact_quantiles(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 1700).tolist()
    df = make_df(
        spark,
        "key int, part int, value double",
        [(1, i % 7, value) for i, value in enumerate([*values, None])],
    )
    merged = sketches.merge(
        sketches.build_sketch(df, ["key", "part"], "value"), ["key"]
    )
    assert rows(merged) == rows(sketches.build_sketch(df, ["key"], "value"))
    probabilities = [0.1, 0.25, 0.5, 0.99, 1.0]
    ((_, count, *estimates),) = rows(
        sketches.estimate_quantiles(
            merged, ["key"], {f"q{i}": p for i, p in enumerate(probabilities)}
        )
    )
    assert count == 2000
    assert estimates == pytest.approx(
        np.quantile(values, probabilities, method="inverted_cdf"),
        rel=sketches.RELATIVE_ACCURACY,
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        quality,
        "store",
        lambda df, store=quality.store: plans.append(get_physical_plan(df))
        or store(df),
    )
    assert (
        rows(
            evaluate_quality(
                make_documents_df(spark, make_clean_rows(1)).where("rand() > 2")
            )
        )
        == []
    )
    assert len(plans) == 3 and not re.search("Python|Pandas|Arrow", "".join(plans))
