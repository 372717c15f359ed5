"""Tests for the license scanner on held-out notices. Copyright holders and projects are fictional."""

import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from racelake.llm import license_templates
from racelake.llm.licenses import document_licenses, scan_licenses, train
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import make_df, rows

HELD_OUT_LICENSE_TEXTS = {
    "AGPL": ["Quuxd is offered under the GNU Affero General Public License v3."],
    "Apache": [
        "The code comes under the Apache License 2.0.",
        "// SPDX-License-Identifier: Apache-2.0 (see NOTICE)",
    ],
    "BSD": [
        "Available under a BSD 3-Clause licence.",
        " * Redistribution and use in source and binary forms, with",
    ],
    "CC-BY": ["Photo by Someone, CC BY 4.0."],
    "CC-BY-NC": [
        "Figure reused under CC BY-NC-SA 2.5.",
        "Shared as Creative Commons Attribution-NonCommercial 3.0.",
    ],
    "CC-BY-ND": ["Republish this story under CC BY-ND 4.0."],
    "CC-BY-SA": ["User contributions are licensed under cc by-sa 4.0."],
    "GPL": ["Frobnicate is covered by the GNU General Public License, version 3."],
    "LGPL": [
        "The bindings fall under the GNU Lesser General Public License, version 2.1."
    ],
    "MIT": [
        "(c) 2031 Example Corp. All rights reserved. MIT License.",
        "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE",
    ],
    "MPL": ["Portions are subject to the Mozilla Public License 2.0."],
    "proprietary": ["Copyright 2031 Example Corp. All Rights Reserved."],
    "public-domain": [
        "These tables are dedicated to the public domain by their compilers."
    ],
    "unknown": [
        "Wir fahren mit dem Zug und mit dem Rad.",
        "MIT and Apache both published new work on software.",
        "Their fishing license was released by the general office.",
        "All tables were reserved.",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_detects_held_out_notices_inside_documents(spark, model):
    cases = [
        (family, text)
        for family, texts in HELD_OUT_LICENSE_TEXTS.items()
        for text in texts
    ]
    assert not set(cases) & {
        example[:2] for example in license_templates.iter_training_examples()
    }
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)}\n{text}\n{generate_text(-doc_id)}")
            for doc_id, (_, text) in enumerate(cases)
        ],
    )
    report = (
        document_licenses(docs_df, scan_licenses(docs_df, model))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, text) for row, (_, text) in zip(report, cases)] == cases
    for row in report[: -len(HELD_OUT_LICENSE_TEXTS["unknown"])]:
        text_through_notice = f"{generate_text(row.doc_id)}\n{cases[row.doc_id][1]}"
        assert row.paragraph_no == len(
            re.findall(r"\. ?\n+|\n(?=// SPDX)", text_through_notice)
        )
        assert 0.3 < row.probability <= 1 and row.similarity >= 0.8


def format_as_block_comment(*paragraphs):
    return "\n *\n".join(
        textwrap.fill(text, 60, initial_indent=" * ", subsequent_indent=" * ")
        for text in paragraphs
    )


def test_handles_line_wrapped_dual_license_and_negated_notices(spark, model):
    notices = license_templates.LICENSE_NOTICES
    cases = {
        "Creative Commons Attribution-\nNonCommercial 4.0": ["CC-BY-NC"],
        format_as_block_comment(*notices["AGPL"]): ["AGPL"],
        format_as_block_comment(*notices["LGPL"]).replace("\n", "\r\n"): ["LGPL"],
        format_as_block_comment(*notices["Apache"]): ["Apache"],
        format_as_block_comment(*notices["MPL"]): ["MPL"],
        format_as_block_comment(
            "Copyright (c) 2031 Example Corp.", "All rights reserved.", *notices["BSD"]
        ): ["BSD"],
        "MIT License or the GNU General Public License": ["GPL", "MIT"],
        "SPDX-License-Identifier: MPL-2.0\nSPDX-License-Identifier: Apache-2.0": [
            "Apache",
            "MPL",
        ],
        "This file is not released under the MIT License": [],
        "It is no longer under the Apache License 2.0 but under the GNU GPL.": ["GPL"],
        "These photographs aren't in the public domain.": [],
    }
    docs_df = make_documents_df(spark, enumerate(cases))
    actual = rows(
        document_licenses(docs_df, scan_licenses(docs_df, model)), "doc_id", "licenses"
    )
    assert dict(zip(cases, (licenses for _, licenses in actual))) == cases


def test_probabilities_match_reference_softmax_and_are_calibrated_on_held_out_data(
    spark, model
):
    def predict(text):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        logits = (
            sum(
                (np.array(model.weights[ngram]) for ngram in ngrams),
                np.array(model.intercepts),
            )
            / model.temperature
        )
        exp_logits = np.exp(
            logits + model.unknown_offset * (np.arange(len(logits)) == 0)
        )
        return model.families[exp_logits.argmax()], exp_logits.max() / exp_logits.sum()

    texts = [
        text
        for texts in HELD_OUT_LICENSE_TEXTS.values()
        for text in texts
        if not re.search(r"\b(or|and)\b|[;/]|\. ", text)
    ]
    expected = [(doc_id, *predict(text)) for doc_id, text in enumerate(texts)]
    actual = rows(
        scan_licenses(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "family",
        "probability",
    )
    assert actual == [
        (doc_id, predicted, pytest.approx(prob, abs=1e-5))
        for doc_id, predicted, prob in expected
        if predicted != "unknown"
    ]

    held_out_predictions = [
        (family, *predict(text))
        for family, text, held_out in license_templates.iter_training_examples()
        if held_out
    ]
    assert "photographer" not in model.weights
    assert np.mean(
        [
            (family == predicted) - prob
            for family, predicted, prob in held_out_predictions
        ]
    ) == pytest.approx(0, abs=0.05)


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    # Words from the MIT notice, deliberately reordered.
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                "hereby granted: obtaining any person, documentation files free of restriction",
            )
        ],
    )
    findings_df = scan_licenses(docs_df, model)
    assert rows(findings_df, "family", "confirmed") == [("MIT", False)]
    assert rows(document_licenses(docs_df, findings_df), "license", "n_notices") == [
        ("unknown", 0)
    ]


def test_handles_edge_case_rows(spark, model):
    mixed_license_text = "Released under the MIT License.\nProprietary and confidential.\nReleased under the MIT License."
    trailing_notice_text = (
        generate_text(1, 50_000).replace("\n", " ") + " Licensed under the GNU GPL."
    )
    input_rows = (
        make_clean_rows(20)
        + EDGE_CASE_ROWS
        + [
            (50, mixed_license_text),
            (51, mixed_license_text),
            (51, mixed_license_text),
            (52, trailing_notice_text),
            (None, "MIT License"),
        ]
    )
    docs_df = make_documents_df(spark, input_rows)
    report_df = document_licenses(docs_df, scan_licenses(docs_df, model))
    assert report_df.count() == len(input_rows)
    assert rows(
        report_df.where("license <> 'unknown'"), "doc_id", "licenses", "n_notices"
    ) == [
        (None, ["MIT"], 1),
        *[(doc_id, ["MIT", "proprietary"], 3) for doc_id in (50, 51, 51)],
        (52, ["GPL"], 1),
    ]
    assert (
        len(
            set(
                rows(
                    report_df.where("doc_id IN (50, 51)"), "probability", "paragraph_no"
                )
            )
        )
        == 1
    )


def test_learns_new_license_family_from_custom_examples(spark):
    examples = [
        ("house", f"Zorblat covenant number {number} binds this page")
        for number in range(40)
    ]
    custom_model = train(
        spark,
        make_df(spark, "family string, text string", [*examples, (None, None)]),
        max_labelled=30,
    )
    docs_df = make_documents_df(spark, [(1, "The Zorblat covenant binds this page.")])
    assert rows(scan_licenses(docs_df, custom_model), "family") == [("house",)]


def test_handles_empty_input(spark, model):
    docs_df = make_documents_df(spark, [])
    assert rows(document_licenses(docs_df, scan_licenses(docs_df, model))) == []
