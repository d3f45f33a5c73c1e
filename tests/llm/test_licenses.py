"""Test the license classifier, including on notices it was not trained on."""

import pytest

from starsift.llm.license_templates import HARD_NEGATIVES, NOTICES
from starsift.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents_from_texts,
    make_prose,
)
from tests.support import explain_plan, rows_of, collect_sorted

# Synthetic notices and negative examples written for this test.
UNSEEN_NOTICES = {
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "# This code is released under the MIT license, see LICENSE.txt": "MIT",
    "The tool is licensed under the Apache License (version 2.0)": "Apache",
    "Our photos are licensed under CC BY-NC 4.0, so ask before selling them.": "CC-BY-NC",
    "Content licensed under CC BY-SA 3.0": "CC-BY-SA",
    "The data set is licensed under CC BY 4.0": "CC-BY",
    "Fooplot is licensed under the GNU General Public License, version 2.": "GPL",
    "It is licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Fishing without a license is prohibited on this lake.": "unknown",
    "We reserved a table, and all of us had the right idea.": "unknown",
    "The new version was released to the public in June.": "unknown",
    "Er kam mit dem Zug und ging mit dem Hund.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    """Model trained on a corpus that contains notices, which must not be learned as unknown."""
    texts = [
        f"Released under the MIT License. {n}" if n % 4 else make_prose(n)
        for n in range(400)
    ]
    return train_license_model(documents_from_texts(spark, texts))


def predict_licenses(spark, model, texts: list[str], **options) -> list[str]:
    scanned = scan_licenses(documents_from_texts(spark, texts), model, **options)
    return [family for _, family in collect_sorted(scanned, "doc_id", "license")]


def test_detects_every_known_notice_embedded_in_a_document(spark, model):
    pairs = [
        (notice, family) for family, notices in NOTICES.items() for notice in notices
    ]
    pairs += [(sentence, "unknown") for sentence in HARD_NEGATIVES]
    texts = [
        f"{make_prose(1)}\n{make_prose(2, 8)} {notice}\n{make_prose(3)}"
        for notice, _ in pairs
    ]
    assert dict(zip(dict(pairs), predict_licenses(spark, model, texts))) == dict(pairs)


def test_classifies_unseen_notices(spark, model):
    assert (
        dict(zip(UNSEEN_NOTICES, predict_licenses(spark, model, list(UNSEEN_NOTICES))))
        == UNSEEN_NOTICES
    )


def test_model_is_sparse_and_predicts_unknown_without_cue_words(spark, model):
    weights = {ngram: w for slot in model.weights for ngram, w in slot.items()}
    assert (
        sum(w.count(0) for w in weights.values())
        > len(weights) * len(model.classes) / 2
    )
    assert all(set(ngram.split()) & set(model.cue_words) for ngram in weights)
    no_cue_df = spark.sql("SELECT array('nothing') AS grams")
    probabilities = no_cue_df.select(model.probabilities(no_cue_df.grams)).first()[0]
    assert sum(probabilities) == pytest.approx(1) and probabilities[0] > 0.8


def test_lists_all_notices_and_requires_template_confirmation(spark, model):
    text = f"{LONG_TEXT}\nLicensed under the Apache License 2.0\nAll rights reserved."
    scanned = scan_licenses(documents_from_texts(spark, [text]), model, min_overlap=0.9)
    (row,), last_paragraph = rows_of(scanned), text.count("\n")
    assert [(n["paragraph"], n["family"], n["confirmed"]) for n in row["notices"]] == [
        (last_paragraph - 1, "Apache", False),
        (last_paragraph, "proprietary", True),
    ]
    assert row["license"] == "proprietary" and row["notices"][0]["overlap"] == 5 / 7
    assert not any(
        node in explain_plan(scanned) for node in ("Exchange", "Python", "Pandas")
    )


def test_ties_go_to_the_first_notice_and_paragraphs_can_span_lines(spark, model):
    texts = [
        "Released under the MIT License.\n\nAll rights reserved.",
        "All\nrights\nreserved.",
    ]
    assert predict_licenses(spark, model, texts) == ["MIT", "unknown"]
    assert predict_licenses(spark, model, texts, separator=r"\n\s*\n") == [
        "MIT",
        "proprietary",
    ]


def test_edge_case_rows_have_unknown_license(odd_documents):
    scanned = scan_licenses(odd_documents, train_license_model(odd_documents))
    assert scanned.columns == odd_documents.columns
    assert collect_sorted(scanned, "license", "notices") == [("unknown", [])] * len(
        EDGE_CASE_ROWS
    )


def test_learns_custom_license_families_with_an_empty_corpus(spark, no_documents):
    # A fictional license written for this test.
    custom_model = train_license_model(
        no_documents, {"house": ["Shared under the Example House Terms."]}
    )
    assert rows_of(scan_licenses(no_documents, custom_model)) == []
    texts = ["shared under the example house terms", "house"]
    assert predict_licenses(spark, custom_model, texts) == ["house", "unknown"]
