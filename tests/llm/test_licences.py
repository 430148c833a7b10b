"""Tests for licence scanning, using synthetic notices held out from the training data."""

import pytest

from intakehouse.llm import licences
from tests.llm.corpus import create_documents_df, generate_edge_case_docs, generate_text
from tests.support import to_multiset, get_final_plan, create_df

HELD_OUT_EXAMPLES = {
    "Our toolkit ships under the MIT licence, so have fun.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    " * Made available under the\n * Apache License (v2); enjoy.": "Apache",
    "© 2019 Acme. All rights reserved.\nProvided under a BSD-style license.": "BSD",
    "(c) Acme Ltd - ALL RIGHTS RESERVED": "Proprietary",
    "Photo by A. N. Other, CC-BY-SA 3.0, via the archive": "CC-BY-SA",
    "Shared as CC BY-NC-SA 2.0 by its makers": "CC-BY-NC",
    "The data set has the licence CC BY 4.0.": "CC-BY",
    "You received a copy of the GNU Lesser General Public License with it.": "LGPL",
    "You received a copy of the GNU General Public License with it.": "GPL",
    "The server falls under the GNU Affero General Public License v3.": "AGPL",
    "Subject to the Mozilla Public License Version 1.1.": "MPL",
    "Waived with CC0 1.0.": "Public-Domain",
    "Licensed under the Frobnitz License, Version 2.0.": "unknown",
    "He lost his license near MIT in a public park.": "unknown",
    "The Apache people reserved their rights to the land.": "unknown",
    "Er kam mit Lizenz und mit dem Rad.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark) -> licences.Classifier:
    return licences.train_classifier(licences.build_default_examples(spark))


def test_classifies_held_out_notices_and_labels_other_text_unknown(spark, classifier):
    scanned_df = licences.scan_licences(
        create_documents_df(spark, ((0, t, None) for t in HELD_OUT_EXAMPLES)),
        classifier,
    )
    assert dict(scanned_df.select("text", "licence").collect()) == HELD_OUT_EXAMPLES
    assert "Python" not in get_final_plan(scanned_df)


def test_prediction_requires_template_confirmation(spark, classifier):
    docs_df = create_documents_df(
        spark, [(1, "Hello.\nReleased under the MIT License.", None)]
    )
    [row] = licences.scan_licences(
        docs_df, classifier, {"MIT": ["Quite another license"]}
    ).collect()
    [notice] = row.notices
    assert (notice.paragraph, notice.family, notice.confirmed) == (1, "MIT", False)
    assert notice.probability > classifier.threshold >= 0.5 and row.licence == "unknown"


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark, rng, classifier):
    docs_df = create_documents_df(
        spark,
        [
            *generate_edge_case_docs(rng),
            (1, generate_text(rng, 70_000) + " MIT License", None),
        ],
    )
    scanned_df = licences.scan_licences(docs_df, classifier)
    assert to_multiset(scanned_df.drop("licence", "notices")) == to_multiset(
        docs_df.drop("licence", "notices")
    )
    assert to_multiset(
        scanned_df.filter("licence != 'unknown'"), "doc_id", "licence"
    ) == {(1, "MIT"): 1}
    assert licences.scan_licences(docs_df.limit(0), classifier).isEmpty()


def test_training_requires_licence_family_and_unknown_class(spark):
    with pytest.raises(ValueError, match="unknown"):
        licences.train_classifier(
            create_df(spark, "text string, family string", [(None, "MIT")])
        )
