from __future__ import annotations

import random
import textwrap

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import documents, prose, random_sentence
from uptake_atlas.llm.licence_texts import NOTICES
from uptake_atlas.llm.licences import find_licences, fit_licence_model, licence_report

# Synthetic statements and their expected licence family. None matches a template verbatim.
LICENCE_STATEMENTS = {
    "Our code is released under the MIT license, enjoy!": "mit",
    "// SPDX-License-Identifier: Apache-2.0 (see NOTICE)": "apache",
    "All photos here are licensed under CC BY-SA 4.0": "cc-by-sa",
    "These notes are licensed under CC BY-NC 4.0 by their author.": "cc-by-nc",
    "The data is available under CC BY 4.0.": "cc-by",
    "This library is distributed under the terms of the GNU Lesser General Public License.": "lgpl",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    textwrap.fill(
        NOTICES["gpl"][1], 70, initial_indent="# ", subsequent_indent="# "
    ): "gpl",
    textwrap.fill(
        NOTICES["bsd"][0], 60, initial_indent=" * ", subsequent_indent=" * "
    ): "bsd",
    "Licensed under the Frobnitz Community Terms.": "unknown",
    "My neighbour lost his fishing license last spring.": "unknown",
    "They met at MIT.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    # Real licence statements in the training corpus must not be learnt as negative examples.
    rows = [
        (doc_id, prose(rng) + "\nReleased under the MIT License." * (doc_id % 2))
        for doc_id in range(100)
    ]
    return fit_licence_model(documents(spark, [*rows, (None, None)]))


def test_classifies_unseen_wordings_and_reports_other_text_as_unknown(spark, model):
    rng = random.Random(2)
    rows = [
        (doc_id, f"{prose(rng, 2)}\n{text}\n{prose(rng, 1)}")
        for doc_id, text in enumerate(LICENCE_STATEMENTS)
    ]
    report = licence_report(documents(spark, rows), model)
    assert_same_rows(
        report.select("doc_id", "licence"), enumerate(LICENCE_STATEMENTS.values())
    )


def test_handles_edge_case_rows_long_texts_and_multiple_licences(spark, model):
    rng = random.Random(3)
    mit = "Released under the MIT License."
    cases = [
        (1, None, []),
        (2, "", []),
        (None, mit, ["mit"]),
        *[(3, mit, ["mit"])] * 2,
        (3, "Nothing.", []),
    ]
    cases += [(4, f"{random_sentence(rng, 50_000)} {mit}", ["mit"])]
    cases += [(5, f"All rights reserved.\n{mit}", ["mit", "proprietary"])]
    report = licence_report(
        documents(spark, [case[:2] for case in cases]), model
    ).toArrow()
    assert_same_rows(
        report.select(["doc_id", "families"]),
        [(doc_id, families) for doc_id, _, families in cases],
    )
    mit_probs = [
        row["probability"]
        for row in report.to_pylist()
        if row["doc_id"] in (None, 3) and row["families"]
    ]
    assert mit_probs == pytest.approx([mit_probs[0]] * 3)


def test_notice_with_reordered_words_is_not_confirmed(spark, model):
    notice = NOTICES["mit"][1]
    findings = find_licences(
        documents(spark, [(1, notice), (2, " ".join(sorted(notice.split())))]), model
    )
    assert_same_rows(
        findings.select("row_key.doc_id", "family", "confirmed"),
        [(1, "mit", True), (2, "mit", False)],
    )
